"""Spark session defaults and metricworks-specific configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = "spark.metricworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Each job runs several queries, so the settings below reduce per-query overhead.
    # Skip call site capture for column expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid re-rendering the full plan after every AQE stage.
    "spark.sql.ui.explainMode": "simple",
    # Share the codegen cache across all queries in the application.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_MAX_CONCURRENT_STEPS = 8
_Result = TypeVar("_Result")


def build_session(
    name: str = "metricworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and cluster sizing to ``spark-submit``."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], _Result]]
) -> dict[str, _Result]:
    """Run independent steps in a thread pool so that small jobs can share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in steps.values()
        ]
    return {name: future.result() for name, future in zip(steps, futures)}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key or ordered group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
