"""Intermediate tables written to the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from metricworks.functions.columns import alias_columns
from metricworks.session import rows_per_task
from metricworks.sources.storage import TemporaryFolder

SHARED_FOLDER = "spark.checkpoint.dir"

# By default Parquet buffers 100 rows before checking the page size.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to the system temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {SHARED_FOLDER} to a folder that every executor can reach")


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path, cleaned up when the application or ``scratch_scope`` ends."""
    parent = _scope.get() or _run_folder(spark, shared_folder(spark))
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Publish results before exiting."""
    with temporary_location(spark, "scope") as location:
        token = _scope.set(location)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, *, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage like a reliable checkpoint, while also giving the optimizer accurate
    size statistics and allowing column pruning. Set ``large_rows`` for rows of around 1 MB, so that
    only a few are written and read at a time.
    """
    location = scratch_location(df.sparkSession, "table")
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS if large_rows else {}).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_observed(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the row count (``rows``) and the given ``metrics``.

    The aggregates are observed during the write, so they need no extra pass over the data.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count("*").alias("rows"), *alias_columns(metrics))
    )
    return materialized_df, observation.get


def materialize_sized(df: DataFrame) -> tuple[DataFrame, bool]:
    """Like ``materialize``, but also return whether ``df`` is small enough to sort in one task."""
    materialized_df, metrics = materialize_observed(df)
    return materialized_df, metrics["rows"] <= rows_per_task(df.sparkSession)


@contextmanager
def temporary_location(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like ``scratch_location``, but delete the path when the context exits."""
    temp_dir = TemporaryFolder(spark, _run_folder(spark, shared_folder(spark)), purpose)
    try:
        yield f"{temp_dir.location}/content"
    finally:
        temp_dir.remove()


@contextmanager
def temporary_table(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so micro-batches do not accumulate."""
    with temporary_location(spark, "batch") as location:
        df.write.parquet(location)
        yield spark.read.schema(df.schema).parquet(location)


@cache
def _run_folder(spark: SparkSession, parent: str) -> str:
    run_dir = TemporaryFolder(spark, parent, "metricworks")
    run_dir.remove_at_exit()
    return run_dir.location
