"""Time-on-market and seasonality reports for flat listings, by region and locality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dense_rank,
    desc,
    floor,
    lit,
    month,
    when,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import alias_columns
from metricworks.functions.dates import month_name
from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution
from metricworks.operators.joins import equi_join
from metricworks.operators.ordering import with_ntile
from metricworks.operators.reshape import explode_labelled_rows, melt
from metricworks.operators.segments import group_total
from metricworks.plans.listings.fence import read_listings_without_outliers
from metricworks.sources.inputs import Source

MAIN_CITY = "Velmorsk"
# The range of calendar years with complete listing data.
FIRST_YEAR, LAST_YEAR = 2015, 2018
# A month of 30.4 days, in tenths so that rounding works on an exact fraction.
_TENTH_DAYS_PER_MONTH = 304

_COUNTED_FEATURES = (
    "rooms",
    "balcony",
    "floor_no",
    "floors_total",
    "parks_around3000",
    "ponds_around3000",
)
_MEANS = (
    "avg_price_per_m2",
    "avg_total_area",
    "avg_living_area",
    "avg_studio_area",
    "avg_ceiling_height",
)
_MEDIANS = tuple(f"median_{feature}" for feature in _COUNTED_FEATURES)
_SHARES = ("share_studio", "share_apartment", "share_open_plan")


def listing_time_on_market(
    spark: SparkSession,
    source: Source,
    *,
    main_city: str = MAIN_CITY,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Summarise sold town listings by region (main city or province) and time on market.

    Segment bounds are whole days; durations that fall outside every range get a null segment.
    """
    days_on_market = col("days_exposition")
    sold_listings = read_listings_without_outliers(spark, source).filter(
        _is_town() & _opened_in(first_year, last_year) & days_on_market.isNotNull()
    )
    group_columns = {
        "region": when(col("city") == main_city, "main_city").otherwise("province"),
        "segment": when(days_on_market.between(1, 30), "month")
        .when(days_on_market.between(31, 90), "quarter")
        .when(days_on_market.between(91, 180), "half_year")
        .when(days_on_market > 180, "longer"),
    }
    summary = _summarize_listings(
        sold_listings.withColumns(group_columns),
        list(group_columns),
        avg_airport_km=avg("airports_nearest") / 1000,
    )
    share = ratio("count_ads", group_total("count_ads", ["region"]), 2).alias(
        "share_in_region"
    )
    return summary.select(
        *group_columns,
        "count_ads",
        share,
        *_MEANS,
        "avg_airport_km",
        *_MEDIANS,
        *_SHARES,
    )


def listing_seasonality(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compare town listings opened and closed per calendar month, ranking months by volume.

    Both sets of metrics cover the same listings: those opened and closed within the year range.
    """
    listings = read_listings_without_outliers(spark, source).filter(
        _is_town()
        & _opened_in(first_year, last_year)
        & _closed_in(first_year, last_year)
    )
    close_date = date_add("first_day_exposition", floor("days_exposition").cast("int"))
    columns_by_side = {
        "opened": {"month_number": month("first_day_exposition")},
        "closed": {"month_number": month(close_date)},
    }
    monthly_stats = (
        explode_labelled_rows(
            listings, "side", columns_by_side, keep=["last_price", "total_area"]
        )
        .groupBy("side", "month_number")
        .agg(
            count("*").alias("ads"),
            avg(_price_per_m2()).alias("avg_price_per_m2"),
            avg("total_area").alias("avg_area"),
        )
        .withColumn(
            "rank", dense_rank().over(Window.partitionBy("side").orderBy(desc("ads")))
        )
    )
    pivot_aggs = [
        F.max(when(col("side") == side, col(metric))).alias(f"{metric}_{side}")
        for side in columns_by_side
        for metric in ("ads", "rank", "avg_price_per_m2", "avg_area")
    ]
    month_label = month_name("month_number").alias("month_name")
    return monthly_stats.groupBy("month_number", month_label).agg(*pivot_aggs)


def listing_locality_liquidity(
    spark: SparkSession,
    source: Source,
    *,
    main_city: str = MAIN_CITY,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    min_ads: int = 70,
) -> DataFrame:
    """Summarise provincial localities and assign time-to-sale quartiles from 1 (fastest) to 4.

    Quartiles are computed over all localities, before the ``min_ads`` filter is applied.
    """
    listings = read_listings_without_outliers(spark, source).filter(
        (col("city") != main_city)
        & (_opened_in(first_year, last_year) | _closed_in(first_year, last_year))
    )
    closed_count = count("days_exposition")
    liquidity_aggs = {
        "count_closed": closed_count,
        "share_closed": ratio(closed_count, count("*"), 2),
        "months_to_close": ratio(
            F.sum("days_exposition") * 10, closed_count * _TENTH_DAYS_PER_MONTH, 2
        ),
    }
    locality_stats = (
        _summarize_listings(listings, ["city"], **liquidity_aggs)
        .select("city", "count_ads", *liquidity_aggs, *_MEANS, *_MEDIANS, *_SHARES)
        .fillna(
            0, ["avg_studio_area", "median_parks_around3000", "median_ponds_around3000"]
        )
    )
    ranked_localities = with_ntile(
        locality_stats, 4, ["months_to_close", "city"], "sale_rank"
    )
    return ranked_localities.filter(col("count_ads") >= min_ads)


def _summarize_listings(
    listings: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``count_ads``, feature means, medians and shares, and ``extra_aggs`` per group."""
    listing_count = count("*")
    is_studio = col("rooms") == 0
    group_stats = listings.groupBy(*by).agg(
        listing_count.alias("count_ads"),
        avg(_price_per_m2()).alias("avg_price_per_m2"),
        avg("total_area").alias("avg_total_area"),
        avg("living_area").alias("avg_living_area"),
        avg(when(is_studio, col("total_area"))).alias("avg_studio_area"),
        avg("ceiling_height").alias("avg_ceiling_height"),
        ratio(count_if(is_studio), listing_count, 3).alias("share_studio"),
        ratio(count_if(col("is_apartment") == 1), listing_count, 3).alias(
            "share_apartment"
        ),
        ratio(count_if(col("open_plan") == 1), listing_count, 3).alias(
            "share_open_plan"
        ),
        *alias_columns(extra_aggs),
    )
    feature_values = melt(listings, _COUNTED_FEATURES, by, "feature", "value", "int")
    pivot_aggs = {
        name: F.max(when(col("feature") == feature, col("median")))
        for name, feature in zip(_MEDIANS, _COUNTED_FEATURES)
    }
    medians = (
        Distribution.of(feature_values, "value", [*by, "feature"])
        .summarize(median=distribution.discrete_quantile(0.5))
        .groupBy(*by)
        .agg(*alias_columns(pivot_aggs))
    )
    return equi_join(group_stats, medians, by, match_nulls=True)


def _price_per_m2() -> Column:
    return ratio("last_price", "total_area")


def _is_town() -> Column:
    return col("settlement_type") == "town"


def _opened_in(first_year: int, last_year: int) -> Column:
    return col("first_day_exposition").between(
        date(first_year, 1, 1), date(last_year, 12, 31)
    )


def _closed_in(first_year: int, last_year: int) -> Column:
    """Check the closing year using durations, since an extreme duration would overflow a date."""
    start_offset, end_offset = (
        datediff(lit(date(year, 1, 1)), "first_day_exposition")
        for year in (first_year, last_year + 1)
    )
    return (col("days_exposition") >= start_offset) & (
        col("days_exposition") < end_offset
    )
