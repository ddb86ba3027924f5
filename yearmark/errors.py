"""User-facing exceptions with actionable error messages."""


class YearmarkError(ValueError):
    """Raised when a job cannot continue with the given inputs or configuration."""


class InputError(YearmarkError):
    """Raised when a table is missing or has an invalid schema or keys."""


class ModelError(YearmarkError):
    """Raised when a model cannot be fitted to the data or applied to the given features."""
