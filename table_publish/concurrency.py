"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_a_time: int = 8,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group, tags and scheduler pool. The first error in input
    order is raised after all calls have finished.
    """
    with ThreadPoolExecutor(at_a_time) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
