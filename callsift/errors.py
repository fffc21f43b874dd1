"""Exceptions raised when a job's input is invalid or missing."""

from collections.abc import Sequence


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]) -> None:
        super().__init__(f"{source} lacks the required columns {', '.join(columns)}")


class InvalidRecordsError(ValueError):
    """Raised in strict mode when a record fails schema validation."""


class ModelNotFoundError(LookupError):
    """Raised when no model exists or the requested version is not found."""
