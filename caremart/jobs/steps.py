"""Logging and error handling for job steps."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("caremart")


class StepFailedError(Exception):
    """Raised when a step fails and its job publishes nothing. Chained from the original error."""

    def __init__(self, name: str):
        super().__init__(f"step '{name}' failed; nothing was published")
        self.step = name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the outcome of a block and wrap any exception in `StepFailedError`."""
    try:
        yield
    except Exception as error:
        logger.error("%s: failed: %s", name, error)
        raise StepFailedError(name) from error
    logger.info("%s: done", name)
