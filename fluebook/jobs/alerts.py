"""Alerting for job failures."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)

# Callback that takes the job name and exception. Supply your own for pager, email or chat alerts.
Alert = Callable[[str, Exception], None]


def log_alert(job: str, error: Exception) -> None:
    logger.error("ALERT: %s failed with %s: %s", job, type(error).__name__, error)


@contextmanager
def alerting(job: str, alert: Alert = log_alert) -> Iterator[None]:
    """Call ``alert`` if the block raises, then re-raise the exception."""
    try:
        yield
    except Exception as error:
        alert(job, error)
        raise
