"""Fault injection helpers that crash a job around a batch commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from cohortforge.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(table: str, batch: int, *, finished: bool) -> Iterator[None]:
    """Raise ``SimulatedCrash`` once the rows of ``batch`` have been written to ``table``.

    The crash happens just after the commit marker is written if ``finished`` is true, otherwise just before.
    """
    original_touch = files.touch

    def touch_or_crash(spark, path: str) -> None:
        is_target = path.endswith(f"{table}/_finished/{batch}")
        if finished or not is_target:
            original_touch(spark, path)
        if is_target:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(files, "touch", touch_or_crash):
        yield
