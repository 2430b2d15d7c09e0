"""Exceptions raised by wardflow jobs."""


class WardflowError(Exception):
    """Base class for all wardflow exceptions."""


class MissingTableError(WardflowError):
    """A table was read before any version of it was committed."""


class InvalidDeliveryError(WardflowError):
    """Strict ingestion found a file with an invalid header, count or syntax."""


class UnknownLabelError(WardflowError):
    """Strict cleaning found a label that is not in the taxonomy."""


class TrainingError(WardflowError):
    """The training data is insufficient to fit a classifier."""


class MissingModelError(WardflowError):
    """The requested model or variant was not found."""


class UnknownBackendError(WardflowError):
    """The requested backend precision is not supported."""


class GateFailedError(WardflowError):
    """A model failed a release gate in strict mode."""


class SizeLimitError(WardflowError):
    """A lookup table is too large to broadcast."""


class FinishedJobError(WardflowError):
    """A streaming job was restarted after its input was marked as complete."""
