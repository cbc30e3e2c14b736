"""Job that refreshes all delivery dashboard tables in a single run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_distinct, isnotnull, when

from metricworks.operators.reshape import union_all
from metricworks.plans.delivery import audience, earnings
from metricworks.plans.delivery.log import END, ORDER, START, round_money, is_order
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import DELIVERY_EVENTS
from metricworks.sources.scratch import materialize

_AUDIENCE_REPORTS = (
    audience.delivery_dau,
    audience.delivery_daily_conversion,
    audience.delivery_retention,
    audience.delivery_cohort_retention,
)
_EARNINGS_REPORTS = (
    earnings.delivery_average_order_value,
    earnings.delivery_top_restaurants,
    earnings.delivery_top_dishes,
)
REPORTS = _AUDIENCE_REPORTS + _EARNINGS_REPORTS


def delivery_dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    start: date = START,
    end: date = END,
    city: str | None = None,
) -> DataFrame:
    """Publish the dashboard's seven reports and return one row of KPIs per city.

    Each report overwrites the table of the same name, or only one city's rows if ``city`` is set.
    The log is scanned twice, for activity and for sales, and all reports are built from those two
    extracts. The KPIs are computed from the published tables to guarantee consistency.
    """
    job_output = JobOutput(spark, output)
    in_scope = isnotnull("city_name") if city is None else col("city_name") == city
    events = DELIVERY_EVENTS.read(spark, source).filter(in_scope)
    in_period = col("log_date").between(start, end)
    activity = _daily_user_activity(
        events.filter(in_period | col("first_date").between(start, end))
    )
    sales = materialize(events.filter(in_period & isnotnull("revenue")))

    tables = {}
    for report_fns, extract in (
        (_AUDIENCE_REPORTS, activity),
        (_EARNINGS_REPORTS, sales),
    ):
        for report_fn in report_fns:
            report_df = report_fn(
                spark, {DELIVERY_EVENTS.name: extract}, start=start, end=end
            )
            target_table = job_output.table(report_fn.__name__)
            if city is not None:
                other_cities_df = (
                    target_table.create_if_absent(report_df.schema)
                    .read()
                    .filter(~in_scope)
                )
                report_df = report_df.unionByName(other_cities_df)
            tables[report_fn.__name__] = report_df
    return _build_kpi_summary(job_output.publish_all(**tables)).filter(in_scope)


def _daily_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate to one event per city, user and day, marked as an order if the user placed any."""
    events_by_user_day = events.groupBy(
        "city_name", "user_id", "first_date", "log_date"
    )
    daily_activity = materialize(
        events_by_user_day.agg(when(bool_or(is_order()), ORDER).alias("event_name"))
    )
    return union_all([events.limit(0), daily_activity])


def _build_kpi_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-city KPIs by unioning the reports and aggregating once, avoiding six joins."""
    is_top_ranked = col("place") == 1
    is_day_1 = col("day_since_install") == 1
    kpi_inputs = [
        reports["delivery_dau"].select("city_name", "dau"),
        reports["delivery_daily_conversion"].select("city_name", "conversion_rate"),
        reports["delivery_average_order_value"],
        reports["delivery_top_restaurants"]
        .filter(is_top_ranked)
        .select("city_name", "rest_id"),
        reports["delivery_top_dishes"]
        .filter(is_top_ranked)
        .select("city_name", "dish_name"),
        reports["delivery_retention"]
        .filter(is_day_1)
        .select("city_name", "retention_rate"),
        reports["delivery_cohort_retention"].select("city_name", "cohort_month"),
    ]
    return (
        union_all(kpi_inputs)
        .groupBy("city_name")
        .agg(
            avg("dau").alias("mean_dau"),
            avg("conversion_rate").alias("mean_conversion_rate"),
            F.sum("order_count").alias("order_count"),
            round_money(F.sum("commission_total")).alias("commission_total"),
            F.max("rest_id").alias("top_rest_id"),
            F.max("dish_name").alias("top_dish_name"),
            F.max("retention_rate").alias("day_1_retention"),
            count_distinct("cohort_month").alias("cohort_count"),
        )
    )
