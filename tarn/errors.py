"""Exceptions raised when a job cannot proceed."""


class TarnError(Exception):
    """Base class for all Tarn exceptions."""


class NotFoundError(TarnError):
    """A table, column, branch, version or audit id does not exist or has been removed."""


class AlreadyExistsError(TarnError):
    """A table, column or branch with this name already exists."""


class SchemaMismatchError(TarnError):
    """A batch or schema change is incompatible with the table."""


class PublishConflictError(TarnError):
    """Publishing would apply a change twice or overwrite a newer one."""


class ConcurrentWriteError(TarnError):
    """Another process modified the table concurrently."""


class InvalidMessageError(TarnError):
    """A message could not be decoded during strict ingestion."""


class ResumeError(TarnError):
    """A stream or incremental sync cannot resume from its offset without data loss or duplicates."""


class ConvergenceError(TarnError):
    """A model failed to converge within its tolerance."""
