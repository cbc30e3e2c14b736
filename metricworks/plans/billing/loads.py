"""Incremental bill upserts from usage loads, including late-arriving records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from metricworks.plans.billing.bills import compute_monthly_bills
from metricworks.plans.billing.usage import (
    BILLED_TOTALS,
    EXACT_TOTALS,
    USER_MONTH,
    aggregate_monthly_usage,
    to_meter_readings,
)
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.published import PublishedTable
from metricworks.sources.schemas import SUBSCRIBERS, USAGE_RECORDS
from metricworks.sources.scratch import materialize

log = logging.getLogger(__name__)

RUNNING_BILLS = "running_bills"


def monthly_bills_upsert(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    load_id: str,
    tariffs: str | None = None,
) -> DataFrame:
    """Upsert one usage load into the ``running_bills`` table and return all bills in the table.

    ``source`` provides the load as ``usage_records``. ``load_id`` is committed together with the
    bills, so the load is applied exactly once even if it is redelivered or the job is interrupted.
    Only the affected month partitions are rewritten, and only the affected bills are
    recomputed.
    """
    table = JobOutput(spark, output).table(RUNNING_BILLS)
    table.finish_moves()
    if table.has_receipt(load_id):
        log.info("load %s is already part of %s", load_id, table.location)
    else:
        records = USAGE_RECORDS.read(spark, source)
        subscribers = SUBSCRIBERS.read(spark, source)
        bills = _recompute_affected_bills(table, records, subscribers, tariffs)
        table.replace_partitions(bills, "dt_month", receipt=load_id)
    return table.read().drop("call_minutes")


def _recompute_affected_bills(
    table: PublishedTable,
    records: DataFrame,
    subscribers: DataFrame,
    tariffs: str | None,
) -> DataFrame:
    def compute_bills(usage: DataFrame) -> DataFrame:
        # Store the unrounded minutes so that rounding does not accumulate across loads.
        return compute_monthly_bills(usage, subscribers, tariffs).select(
            *USER_MONTH,
            "tariff",
            *BILLED_TOTALS,
            col("total_cost").cast("double"),
            "call_minutes",
        )

    new_usage = aggregate_monthly_usage(to_meter_readings(records))
    if not table.exists():
        return compute_bills(new_usage)

    join_keys = list(USER_MONTH)
    usage_columns = [*USER_MONTH, *EXACT_TOTALS]
    new_usage = materialize(new_usage.select(*usage_columns))
    (affected_months,) = new_usage.agg(collect_set("dt_month")).first()
    stored_bills = table.read_partitions("dt_month", affected_months)
    # Deduplicate, because a user with two tariffs has the same totals on both bills.
    prior_usage = (
        stored_bills.join(new_usage, join_keys, "semi")
        .select(*usage_columns)
        .distinct()
    )
    updated_bills = compute_bills(
        aggregate_monthly_usage(prior_usage.unionByName(new_usage))
    )
    return stored_bills.join(new_usage, join_keys, "anti").unionByName(updated_bills)
