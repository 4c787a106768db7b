"""Custom exceptions raised by jobs."""


class DataCheckError(RuntimeError):
    """Raised when data fails a check that must pass before publishing."""


class SchemaError(ValueError):
    """Raised when a table does not have the columns that a job requires."""
