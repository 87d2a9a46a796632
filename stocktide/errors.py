"""Exceptions for invalid requests and input, as opposed to Spark failures."""


class StocktideError(Exception):
    """Base class for all stocktide errors. The message explains what to fix."""


class InvalidArgumentError(StocktideError, ValueError):
    """Raised when an argument or setting is invalid for the job."""


class UnknownMetricError(StocktideError, LookupError):
    """Raised when the requested metric name is not in the catalog."""


class NotPublishedError(StocktideError, FileNotFoundError):
    """The table is a known one, but nothing has been stored for it in this folder."""


class BadLineError(StocktideError, ValueError):
    """Raised when a line of replay input is not a valid JSON object."""


class OutOfOrderError(StocktideError, ValueError):
    """Raised when a job whose results are final receives events that precede those already processed."""
