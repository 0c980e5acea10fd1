"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 4

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `func` to each item (e.g. a table name) in a thread pool and return results by item.

    After a failure, pending items are skipped. Running items finish, and then the exception from
    the first failed item is raised.
    """
    failed = Event()

    def run_item(item: Item) -> Result | None:
        try:
            return None if failed.is_set() else func(item)
        except BaseException:
            failed.set()
            raise

    # The wrapper propagates the caller's job group and scheduler pool to the worker threads. Each
    # item needs its own wrapper: Spark tracks the running query in the wrapper's local properties.
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(run_item), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
