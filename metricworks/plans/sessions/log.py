"""Readers for historical and experiment sessions, and the session success criterion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from metricworks.sources.inputs import Source
from metricworks.sources.schemas import APP_SESSIONS

ARMS = ("A", "B")
MIN_PAGES = 4


def read_historical_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Read sessions that are not part of any experiment."""
    return APP_SESSIONS.read(spark, source).filter(isnull("test_group"))


def read_experiment_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Read sessions in the experiment's control and treatment arms."""
    return APP_SESSIONS.read(spark, source).filter(col("test_group").isin(*ARMS))


def is_good_session(min_pages: int = MIN_PAGES) -> Column:
    """Check for at least ``min_pages`` page views. A null page count never counts as a success."""
    return col("page_counter") >= min_pages
