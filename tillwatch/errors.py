"""Exceptions for data quality failures, as opposed to infrastructure errors."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Base class for failed data checks. These failures are not transient, so they are never retried."""

    def __init__(self, message: str, problems: int = 0) -> None:
        super().__init__(message)
        self.problems = problems


class EmptyInput(CheckFailed):
    """A step received no rows, and continuing would overwrite valid tables with empty ones."""


class QualityGateFailed(CheckFailed):
    """The quality gate rejected the loaded tables; `problems` counts the critical issues."""


class ConstraintsViolated(CheckFailed):
    """Declared constraints were violated; `problems` counts the failed constraints."""


class HistoryChanged(CheckFailed):
    """Source rows changed after a stream processed them; `problems` counts the changed rows."""


@contextmanager
def reported(strict: bool) -> Iterator[None]:
    """Log and suppress a `CheckFailed` raised inside the block, or re-raise it if `strict` is set."""
    try:
        yield
    except CheckFailed as error:
        if strict:
            raise
        logger.error("%s", error)
