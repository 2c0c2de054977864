"""Exceptions raised by strict entry points and stores. Elsewhere, failures are reported as rows."""


class InvalidRequestError(ValueError):
    """A request failed validation against the service's rules. Nothing was fetched."""


class ServiceError(RuntimeError):
    """The service did not return a usable response."""


class StoreMismatchError(ValueError):
    """A directory does not contain the store that the job expects. Its data was not read or modified."""
