"""Data quality checks for issues in the sources, sheets or rules that distort the reports."""
