"""Custom exceptions raised by the jobs."""


class EmptyInputError(ValueError):
    """A job received no files or no symbols, which usually indicates a wrong path or a broken feed."""


class MalformedInputError(ValueError):
    """A strict import encountered an unreadable archive or an invalid record."""


class LayoutError(RuntimeError):
    """A table's stored partitioning does not match the layout it was opened with."""


class MigrationError(RuntimeError):
    """A migration's written and rejected row counts do not add up to the number of rows read."""


class ServiceError(RuntimeError):
    """The market-data service did not respond, or returned an error status or a non-JSON body.

    ``failure`` is ``no_response``, ``http_error`` or ``bad_json``. ``status`` and ``body`` hold the response, if any.
    """

    def __init__(
        self,
        message: str,
        failure: str | None = None,
        status: int | None = None,
        body: str | None = None,
    ):
        super().__init__(message)
        self.failure = failure
        self.status = status
        self.body = body


def require_positive(**settings: int) -> None:
    """Raise ``ValueError`` if any of the given settings is zero or negative."""
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
