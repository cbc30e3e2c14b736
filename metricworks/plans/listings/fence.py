"""Percentile-based outlier filter applied before all property reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricworks.operators.cleaning import (
    PercentileBound,
    compute_percentile_limits,
    within_percentile_limits,
)
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import FLAT_LISTINGS

# Sellers often omit attributes, so nulls are allowed, except in total_area, which is required
# to compute the price per unit area.
OUTLIER_BOUNDS = (
    PercentileBound("total_area", "below", 0.99, nulls_pass=False),
    PercentileBound("rooms", "below", 0.99),
    PercentileBound("balcony", "below", 0.99),
    PercentileBound("ceiling_height", "above", 0.01),
    PercentileBound("ceiling_height", "below", 0.99),
)


def read_listings_without_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Read the listings that are within all outlier bounds, keeping every column."""
    listings = FLAT_LISTINGS.read(spark, source)
    return listings.filter(
        within_percentile_limits(compute_percentile_limits(listings, OUTLIER_BOUNDS))
    )


def listing_outlier_fence(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Filter out listings with outlier measurements, which are likely data entry errors.

    The thresholds are percentiles of the full table and are included in the report.
    """
    listings = FLAT_LISTINGS.read(spark, source)
    limits = compute_percentile_limits(listings, OUTLIER_BOUNDS)
    JobOutput(spark, output).report(
        "listing_outlier_fence",
        **{f"{bound.column}_{bound.keep}": limit for bound, limit in limits.items()},
    )
    measurement_columns = dict.fromkeys(bound.column for bound in OUTLIER_BOUNDS)
    return listings.filter(within_percentile_limits(limits)).select(
        "listing_id", *measurement_columns
    )
