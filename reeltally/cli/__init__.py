"""Command-line interface with one subcommand per job, intended for use by a scheduler."""
