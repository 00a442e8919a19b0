"""Exceptions raised when a job's input or output fails validation."""


class JobError(Exception):
    """Base class for errors that stop a job. The message explains the cause."""


class MissingInputError(JobError, FileNotFoundError):
    """A feed file or saved model does not exist."""


class MissingColumnError(JobError):
    """A feed's header is missing a required column."""


class InvalidRowsError(JobError):
    """Strict mode found rows with a missing ID, name or code, or an invalid number."""


class LabelCheckError(JobError):
    """The stored labels do not contain exactly one label per patient."""


class BatchOrderError(JobError):
    """A new delivery has a lower batch number than one that has already been applied."""


class MissingSharedDirectoryError(JobError):
    """The cluster has no shared directory configured for intermediate results."""


class FitError(JobError):
    """A model cannot be fitted to the given patient data."""


class TooFewPatientsError(FitError):
    """There are not enough patients to fit a model."""
