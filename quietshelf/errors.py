"""Exceptions that callers can handle."""


class QuietshelfError(Exception):
    """Base class for all quietshelf exceptions."""


class MissingDataError(QuietshelfError):
    """Raised when a source or saved dataset is missing or only partially written."""


class MissingColumnError(QuietshelfError):
    """Raised when a source is missing a required column."""


class StageFailedError(QuietshelfError):
    """Raised when a pipeline stage fails; the original exception is chained as the cause."""

    def __init__(self, stage: str, finished: int, total: int):
        super().__init__(
            f"stage '{stage}' failed; {finished} of {total} stages finished"
        )
        self.stage = stage
        self.finished = finished
