"""Exceptions raised by ridelake jobs."""


class DataQualityError(ValueError):
    """Raised when data fails a blocking quality check."""
