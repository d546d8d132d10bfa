"""Submit independent Spark jobs concurrently, so that short jobs share the cluster."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in threads that inherit the caller's job group; return results in input order."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(wrap_target(action), item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def in_background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a function that submits a background action in the caller's job group. Waits for all actions on exit."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))
