"""Exceptions that indicate a problem with the inputs rather than a bug in the code."""


class InputError(ValueError):
    """The inputs are invalid or insufficient for the requested job."""


class MissingColumnsError(InputError):
    """A table is missing columns required by its declared schema."""


class NoBarsError(InputError):
    """No price bars match the requested series and date range."""


class NoTrainingRowsError(InputError):
    """No row has a complete set of features and targets."""


class NoModelsError(InputError):
    """An inference-only job found no complete model bundle."""


class UnreadySeriesError(InputError):
    """Strict validation found series that cannot be forecast."""


class ConcurrentWriteError(InputError):
    """A write was not committed because another job modified the table concurrently."""


class FitPausedError(Exception):
    """Training paused as requested. The next run resumes from the checkpointed trees."""
