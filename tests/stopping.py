"""Fault injection that fails a job after it writes data files but before it commits them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from daybook.sources.files import HadoopPath


@contextmanager
def stopped_at_commit(path_part: str) -> Iterator[None]:
    """Fail commits whose path contains `path_part` and assert that the block raises."""
    original_create_text = HadoopPath.create_text

    def create_text_or_fail(location: HadoopPath, text: str) -> None:
        if path_part in location.path:
            raise InterruptedError("stopped by the test")
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
