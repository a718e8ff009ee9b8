"""Exceptions that abort a load when the input data is invalid."""


class DataQualityError(Exception):
    """Raised when the input fails a validation check that must pass before any write."""


class LayoutError(DataQualityError):
    """Raised when a table or workbook lacks the sheets or columns expected in a POS export."""
