"""Exceptions raised by the library."""


class NotEnoughRows(ValueError):
    """Raised when the input has too few valid rows to fit a model."""


class NothingToLearnFrom(ValueError):
    """Raised when there are rows to score but no usable training rows."""
