"""Exceptions that fail a job."""


class DataError(ValueError):
    """Raised when input data violates an assumption required for a correct result."""
