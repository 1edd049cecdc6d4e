"""User-facing notices about a job's skipped data and metrics."""

import logging
import sys

logger = logging.getLogger("daytally")


def notify(message: str, *args: object) -> None:
    """Log the message if the library's logger has INFO enabled or an explicit level; otherwise print it to stderr."""
    if logger.isEnabledFor(logging.INFO) or logger.level != logging.NOTSET:
        logger.info(message, *args)
    else:
        print(message % args, file=sys.stderr)
