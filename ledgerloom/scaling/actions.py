"""Concurrency and caching helpers for jobs that run multiple Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, keeping executors busy while an action plans or commits.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of the context. Blocks lost with an executor are recomputed.

    List each DataFrame after those it depends on. Call ``count()`` to populate the cache before concurrent actions
    read it, or each action will try to compute it.
    """
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()
