"""Helpers for running Spark jobs concurrently and managing session configuration."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool so that small Spark jobs do not block each other.

    Returns results in input order. Each step inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
        return [future.result() for future in futures]


def parallel_map(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


def set_conf_if_missing(
    spark: SparkSession, setting: str, value: str | int | bool
) -> None:
    """Set a Spark config value for the rest of the session, unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


@contextmanager
def preferring(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it.

    The change is visible to other threads, so the setting must be safe to unset mid-query.
    """
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
