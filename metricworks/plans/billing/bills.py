"""Monthly bills and per-tariff billing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from metricworks.operators.joins import join_lookup
from metricworks.operators.profiling import find_multi_valued_keys, row_count
from metricworks.plans.billing.tariffs import read_tariffs, with_charges
from metricworks.plans.billing.usage import (
    BILLED_TOTALS,
    USER_MONTH,
    aggregate_monthly_usage,
    to_meter_readings,
)
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import SUBSCRIBERS, USAGE_RECORDS


def compute_monthly_bills(
    usage: DataFrame, subscribers: DataFrame, tariffs: str | None
) -> DataFrame:
    """Compute one bill per user, month and subscribed tariff from monthly usage totals.

    ``is_active`` flags active contracts. Unknown users and unpriced tariffs keep their usage and
    get null charges, so no rows are silently dropped.
    """
    price_list = read_tariffs(usage.sparkSession, tariffs)
    return with_charges(join_contracts(usage, subscribers, price_list))


def join_contracts(
    usage: DataFrame, subscribers: DataFrame, tariff_lookup: DataFrame
) -> DataFrame:
    """Left-join monthly usage to each of the user's tariffs and its ``tariff_lookup`` row."""
    contracts = subscribers.groupBy("user_id", "tariff").agg(
        bool_or(isnull("churn_date")).alias("is_active")
    )
    priced_contracts = join_lookup(
        contracts,
        tariff_lookup,
        ["tariff"],
        "left",
        spread_by="user_id",
        sample_from=subscribers,
    )
    return usage.join(priced_contracts, "user_id", "left")


def monthly_bills(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tariffs: str | None = None,
) -> DataFrame:
    """Bill every month with usage at the tariff's monthly fee plus overage charges.

    ``tariffs`` is a JSON price list or a source containing the ``price_list`` table. The
    ``monthly_bills`` table is fully overwritten and partitioned by month. The run report counts
    issues that need manual review: undated records, unpriced bills and users with multiple
    tariffs.
    """
    out = JobOutput(spark, output)
    records = USAGE_RECORDS.read(spark, source)
    subscribers = SUBSCRIBERS.read(spark, source)
    computed_bills = compute_monthly_bills(
        aggregate_monthly_usage(to_meter_readings(records)), subscribers, tariffs
    ).select(
        *USER_MONTH,
        "tariff",
        *BILLED_TOTALS,
        "duration_over",
        "gb_traffic_over",
        "sms_over",
        "monthly_fee",
        col("total_cost").cast("double"),
    )
    bills = out.publish("monthly_bills", computed_bills, partition_by="dt_month")
    multi_tariff_users = find_multi_valued_keys(subscribers, "user_id", "tariff")
    metrics = bills.agg(
        count_if(isnull("total_cost")).alias("unpriced_bills")
    ).withColumns(
        {
            "undated_records": row_count(records.filter(isnull("usage_date"))),
            "users_with_several_tariffs": row_count(multi_tariff_users),
        }
    )
    out.report("monthly_bills", **metrics.first().asDict())
    return bills


def plan_revenue(
    spark: SparkSession, source: Source, *, tariffs: str | None = None
) -> DataFrame:
    """Return the active subscriber count and average monthly bill per tariff."""
    return _summarize_by_tariff(_compute_active_bills(spark, source, tariffs))


def plan_overpayment(
    spark: SparkSession, source: Source, *, tariffs: str | None = None
) -> DataFrame:
    """Count active subscribers with overage charges per tariff, and average those charges."""
    overage_cost = col("total_cost") - col("monthly_fee")
    overage_bills = _compute_active_bills(spark, source, tariffs).filter(
        overage_cost > 0
    )
    return _summarize_by_tariff(
        overage_bills, _mean_amount(overage_cost).alias("overcost")
    )


def plan_switch_savings(
    spark: SparkSession, source: Source, *, tariffs: str | None = None
) -> DataFrame:
    """Count active subscribers by current and cheapest tariff, with their average monthly saving.

    Each billed month is repriced under every tariff in the price list. Ties go to the current one.
    """
    price_list = read_tariffs(spark, tariffs).withColumnRenamed("tariff", "offer")
    offers = price_list.agg(collect_list(struct("*"))).scalar()
    is_current = col("offer") == col("tariff")
    saving = F.max(when(is_current, col("cost"))) - F.min("cost")
    usage_with_offers = (
        _compute_active_bills(spark, source, tariffs)
        .filter(isnotnull("monthly_fee"))
        .withColumn("offers", offers)
        .select("user_id", "tariff", *BILLED_TOTALS, inline("offers"))
    )
    return (
        with_charges(usage_with_offers)
        .groupBy("user_id", "tariff", "offer")
        .agg(avg("total_cost").alias("cost"))
        .groupBy("user_id", "tariff")
        .agg(
            min_by("offer", struct("cost", ~is_current, "offer")).alias(
                "cheapest_tariff"
            ),
            saving.alias("saving"),
        )
        .groupBy("tariff", "cheapest_tariff")
        .agg(
            count("*").alias("total_users"),
            avg("saving").cast("double").alias("avg_monthly_saving"),
        )
    )


def _compute_active_bills(
    spark: SparkSession, source: Source, tariffs: str | None
) -> DataFrame:
    usage = aggregate_monthly_usage(
        to_meter_readings(USAGE_RECORDS.read(spark, source))
    )
    bills = compute_monthly_bills(usage, SUBSCRIBERS.read(spark, source), tariffs)
    return bills.filter(col("is_active") & isnotnull("tariff"))


def _summarize_by_tariff(bills: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return bills.groupBy("tariff").agg(
        count_distinct("user_id").alias("total_users"),
        count("*").alias("bill_count"),
        _mean_amount(col("total_cost")).alias("avg_total_cost"),
        *extra_aggregates,
    )


def _mean_amount(amount: Column) -> Column:
    return F.round(avg(amount), 2).cast("double")
