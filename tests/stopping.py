"""Fault injection that simulates a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from daytally.sources.folders import Folder


@contextmanager
def stopped_at_write(number: int, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure at the `number`th table commit: just after it if `published`, else just before."""
    original_publish = Folder.publish_text
    call_counter = count(1)

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
