"""Exceptions for expected job failures. Published datasets are unchanged when one is raised."""


class MissingColumnsError(ValueError):
    """An input is missing required columns, which usually means it is the wrong input."""


class LoadValidationError(Exception):
    """The incoming rows failed validation."""


class SqlStatementError(Exception):
    """A user-supplied SQL statement failed to execute."""
