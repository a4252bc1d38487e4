"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share their cleaning and pairing steps, so the generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for the shelter jobs. Any other Spark 4.1 session also works, except Spark Connect."""
    builder = SparkSession.builder.appName("kennelworks").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for actions inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    Results are returned in input order. If an action fails, its exception is raised after the others
    finish. Worker threads inherit the caller's job group and tags, so cancellation still works.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
