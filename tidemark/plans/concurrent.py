"""Submitting independent Spark jobs side by side.

The five entities' transforms and the gold tables derived from one fact do
not depend on each other. Submitting them from separate threads lets Spark
schedule their tasks together, so small jobs fill idle cores instead of
waiting in line; large jobs simply share the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_side_by_side(jobs: Mapping[str, Callable[[], T]], max_parallel: int = 5) -> dict[str, T]:
    """Run each job on its own thread; results by name, first error re-raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
