"""Fault injection for testing restart recovery of loads that commit incrementally."""

import logging
from collections.abc import Callable
from itertools import count

_log = logging.getLogger(__name__)

PreCommitHook = Callable[[], None] | None


class Stopped(Exception):
    """Raised to interrupt a load with a simulated failure."""


def fail_before_commit(commit_number: int) -> PreCommitHook:
    """Return a hook that raises `Stopped` when the given commit is staged but not yet applied."""
    commit_counter = count(1)

    def before_commit() -> None:
        if next(commit_counter) == commit_number:
            raise Stopped

    return before_commit


def interrupt_and_resume(
    run_load: Callable[[PreCommitHook], None], commit_number: int = 2
) -> None:
    """Interrupt a load just before the given commit, then rerun it to completion."""
    try:
        run_load(fail_before_commit(commit_number))
    except Stopped:
        _log.info("Stopped before commit %d; resuming from stored state", commit_number)
    run_load(None)
