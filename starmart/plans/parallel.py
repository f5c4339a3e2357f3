"""Running independent Spark jobs at the same time.

Loads of different tables and writes of different marts do not depend on
each other; submitting them from a few driver threads lets Spark schedule
their tasks together instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Sequence[Callable[[], T]], workers: int = 4) -> list[T]:
    """Run ``tasks`` concurrently and return their results in order; the first error is raised."""
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
