"""Exceptions that callers are expected to handle."""


class UnknownTargetError(ValueError):
    """Raised when the target book or author is not in the job's input."""


class OutputExistsError(FileExistsError):
    """Raised when the output location already contains an earlier result."""


class UnfinishedOutputError(FileNotFoundError):
    """Raised when reading an output that no run has completed."""


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` for the first argument that is zero or negative."""
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, got {value}")
