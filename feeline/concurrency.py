"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently[A, B](
    spark: SparkSession, action: Callable[[A], B], items: Iterable[A]
) -> list[B]:
    """Apply ``action`` to every item using a thread pool, and return the results in input order.

    This lets small jobs use the task slots that a large job leaves idle. The threads inherit the
    caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def memoize[A](compute: Callable[[], A]) -> Callable[[], A]:
    """Evaluate ``compute`` lazily and cache the result. Other threads block until it is ready."""
    cached_compute, lock = cache(compute), Lock()

    def get_result() -> A:
        with lock:
            return cached_compute()

    return get_result
