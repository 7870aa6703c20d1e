"""Logging the start, end and failure of a job."""

import logging
import time
from collections.abc import Callable
from functools import wraps


def logged_job[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Log when ``job`` starts and ends. A failure is logged with its cause and raised again."""
    log = logging.getLogger(job.__module__)

    @wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        log.info("%s started", job.__name__)
        started = time.monotonic()
        try:
            result = job(*args, **kwargs)
        except Exception:
            log.exception("%s failed", job.__name__)
            raise
        log.info("%s finished in %.1f s", job.__name__, time.monotonic() - started)
        return result

    return run
