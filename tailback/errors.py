"""Exceptions that callers can handle."""


class TailbackError(Exception):
    """Base class for this library's errors."""


class InvalidSetting(TailbackError, ValueError):
    """A parameter has a value that the job does not support."""


class UnreadableInput(TailbackError):
    """An input directory contains files, but none of them can be read."""


class IncompatibleTableType(TailbackError):
    """Files cannot be appended to a location because its readers would not see them."""


class ConcurrentWrite(TailbackError):
    """Another writer owns the table or model, or committed to it first."""


class ModelUnavailable(TailbackError):
    """A required model or scaler has not been saved."""


class ModelMismatch(TailbackError):
    """A saved model or scaler is incompatible with the input features."""


class ModelFailed(TailbackError):
    """A custom model fails to load, raises an error or does not return a number."""
