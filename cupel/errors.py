"""Non-retryable errors that require manual intervention."""


class CupelError(Exception):
    """Base class for all errors raised explicitly by this library."""


class ConfigError(CupelError, ValueError):
    """A config, setting or argument is incomplete, inconsistent or incompatible with the data."""


class MissingDataError(CupelError, FileNotFoundError):
    """A required source path or table does not exist."""


class RetriesExhaustedError(CupelError, RuntimeError):
    """A stage has reached its retry limit for a run id."""


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, omitting the query plan or stack trace that Spark appends."""
    return str(error).strip().partition("\n")[0]
