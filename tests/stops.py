"""Inject job failures at commit time, when a batch's data is written but not yet committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tickloom.storage import CommitLog


@contextmanager
def stopped_at_commit(commit_number: int, after: bool = False) -> Iterator[None]:
    """Make the block fail just before the given commit (1-based), or just after it if `after` is set."""
    original_add = CommitLog.add
    commit_counter = count(1)

    def add_or_fail(log: CommitLog, record: dict) -> None:
        should_fail = next(commit_counter) == commit_number
        if after or not should_fail:
            original_add(log, record)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "add", add_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
