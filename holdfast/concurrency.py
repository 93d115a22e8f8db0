"""Concurrent submission of independent Spark jobs to make use of idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run up to ``max_workers`` jobs at a time and return their results in input order.

    Jobs inherit the caller's job group and tags, so cancelling the caller cancels them. Once a
    failure is observed, pending jobs are cancelled and the exception is re-raised.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
