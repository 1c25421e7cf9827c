"""Fault injection for failing a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from metricloom.sinks.commits import CommitLog


@contextmanager
def stopped_before_commit(table_name: str, commits_allowed: int = 0) -> Iterator[None]:
    """Inject a failure between a table's data write and its commit, and assert that the enclosed job raises."""
    original_commit = CommitLog.commit
    remaining_commits = iter(range(commits_allowed))

    def failing_commit(log: CommitLog, content: dict) -> None:
        if (
            log.path.endswith(f"/{table_name}")
            and next(remaining_commits, None) is None
        ):
            raise RuntimeError("stopped on purpose")
        original_commit(log, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(CommitLog, "commit", failing_commit)
        yield
