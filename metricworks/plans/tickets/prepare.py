"""Clean and enrich raw ticket orders into the table that all ticket reports read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower

from metricworks.functions.arithmetic import ratio
from metricworks.functions.dates import SEASONS, season_months, season
from metricworks.operators.cleaning import (
    convert_currency,
    compute_quantile_limits,
    within_limits,
)
from metricworks.operators.duplicates import drop_duplicates_ignoring_id
from metricworks.operators.joins import join_lookup
from metricworks.operators.profiling import row_count, summarize_row_loss
from metricworks.sources.inputs import InputTable, Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import FX_RATES, TICKET_EVENTS, TICKET_ORDERS
from metricworks.sources.scratch import materialize

ROUBLE, TENGE = "rub", "kzt"
TRIM_QUANTILE = 0.99

PREPARED_ORDERS = InputTable(
    "prepared_ticket_orders",
    """
    order_id bigint, user_id string, created_dt_msk date, event_id bigint, event_type_main string,
    region_name string, age_limit int, currency_code string, device_type_canonical string,
    service_name string, tickets_count int, days_since_prev double, revenue_rub double,
    one_ticket_revenue_rub double, month_number int, season string
    """,
)


def ticket_orders_prepare(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    trim_level: float = TRIM_QUANTILE,
) -> DataFrame:
    """Clean the raw orders, convert revenue to roubles and publish ``prepared_ticket_orders``.

    First drops orders with unknown events or unsupported currencies, then refunds and each
    currency's upper revenue outliers, which would skew the means, and finally duplicates that
    differ only by order ID. The table is partitioned by month, so seasonal reports benefit from
    partition pruning. The job report records the row loss at each step.
    """
    job_output = JobOutput(spark, output)
    rates = FX_RATES.read(spark, source)
    cleaner = _OrderCleaner(spark, source, trim_level)
    prepared = job_output.publish(
        PREPARED_ORDERS.name, _enrich(cleaner.kept(), rates), "month_number"
    )
    job_output.report(
        "ticket_orders_prepare",
        revenue_limits=cleaner.limits,
        steps=[step.asDict() for step in cleaner.losses(prepared).collect()],
    )
    return prepared


def ticket_cleaning_row_loss(
    spark: SparkSession, source: Source, *, trim_level: float = TRIM_QUANTILE
) -> DataFrame:
    """Count the orders remaining after each cleaning step to detect excessive row loss."""
    cleaner = _OrderCleaner(spark, source, trim_level)
    return cleaner.losses(cleaner.kept())


def read_prepared_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Read prepared orders from ``source`` if present, otherwise build them from its raw orders."""
    if PREPARED_ORDERS.is_in(spark, source):
        return PREPARED_ORDERS.read(spark, source)
    rates = FX_RATES.read(spark, source)
    return _enrich(_OrderCleaner(spark, source, TRIM_QUANTILE).kept(), rates)


def read_season_orders(
    spark: SparkSession, source: Source, season_name: str
) -> DataFrame:
    """Like ``read_prepared_orders``, but for a report that reads a single season only once.

    Raw orders are not materialised. The revenue limits come from a three-column scan, and only the
    season's rows are joined with all their columns and deduplicated.
    """
    if PREPARED_ORDERS.is_in(spark, source):
        return PREPARED_ORDERS.read(spark, source).filter(in_seasons(season_name))
    valid_orders = _read_orders_with_events(spark, source).filter(_is_usable())
    in_range = _in_range(_compute_revenue_limits(valid_orders, TRIM_QUANTILE))
    season_orders = valid_orders.withColumn(
        "month_number", F.month("created_dt_msk")
    ).filter(in_seasons(season_name))
    cleaned_orders = drop_duplicates_ignoring_id(
        season_orders.filter(in_range), "order_id"
    )
    return _enrich(cleaned_orders, FX_RATES.read(spark, source))


def in_seasons(*seasons: str) -> Column:
    """Build a season filter for prepared orders. Raises ``ValueError`` for an unknown season."""
    if not set(seasons) <= set(SEASONS):
        raise ValueError(
            f"the seasons are {', '.join(SEASONS)}, but got {', '.join(seasons)}"
        )
    return col("month_number").isin(
        [month for name in seasons for month in season_months(name)]
    )


class _OrderCleaner:
    """Filter orders by known event, supported currency and revenue limits, then deduplicate them.

    The constructor joins raw orders to events once and materialises the result for later steps.
    """

    def __init__(self, spark: SparkSession, source: Source, trim_level: float):
        self._counts = Observation()
        observed = _read_orders_with_events(spark, source).observe(
            self._counts,
            count("*").alias("raw"),
            count_if("listed").alias("known_event"),
            count_if(_is_usable()).alias("known_currency"),
        )
        self._orders = materialize(observed.filter(_is_usable()).drop("listed"))
        self.limits = _compute_revenue_limits(self._orders, trim_level)
        self._in_range = _in_range(self.limits)

    def kept(self) -> DataFrame:
        """Return the cleaned, deduplicated orders with their event type and region."""
        return drop_duplicates_ignoring_id(
            self._orders.filter(self._in_range), "order_id"
        )

    def losses(self, cleaned_orders: DataFrame) -> DataFrame:
        """Summarise row loss from the raw orders to ``cleaned_orders``, with one row per step."""
        observed_counts = [
            lit(n).cast("bigint").alias(step) for step, n in self._counts.get.items()
        ]
        counts = self._orders.agg(
            *observed_counts, count_if(self._in_range).alias("revenue_in_range")
        )
        return summarize_row_loss(
            counts.withColumn("deduplicated", row_count(cleaned_orders))
        )


def _read_orders_with_events(spark: SparkSession, source: Source) -> DataFrame:
    events = TICKET_EVENTS.read(spark, source).select(
        "event_id", "event_type_main", "region_name", lit(True).alias("listed")
    )
    orders = TICKET_ORDERS.read(spark, source)
    return join_lookup(orders, events, ["event_id"], "left", spread_by="order_id")


def _is_usable() -> Column:
    return col("listed") & _currency().isin(ROUBLE, TENGE)


def _compute_revenue_limits(
    valid_orders: DataFrame, trim_level: float
) -> dict[str, float]:
    # The rouble quantile includes refunds; the tenge quantile uses only positive revenue.
    quantile_input = valid_orders.filter((_currency() == ROUBLE) | (col("revenue") > 0))
    return compute_quantile_limits(
        quantile_input, "revenue", _currency(), [ROUBLE, TENGE], trim_level
    )


def _in_range(limits: dict[str, float]) -> Column:
    revenue = col("revenue")
    is_sale = (revenue > 0) | ((revenue == 0) & (_currency() == ROUBLE))
    return is_sale & within_limits("revenue", _currency(), limits)


def _enrich(orders: DataFrame, tenge_rates: DataFrame) -> DataFrame:
    rates = tenge_rates.withColumns({"currency": lit(TENGE), "rate": col("curs")})
    converted = convert_currency(
        orders,
        rates,
        "revenue",
        "currency_code",
        "created_dt_msk",
        ROUBLE,
        "revenue_rub",
    )
    derived_cols = {
        "currency_code": _currency(),
        "one_ticket_revenue_rub": ratio("revenue_rub", "tickets_count"),
        "month_number": F.month("created_dt_msk"),
        "season": season("created_dt_msk"),
    }
    return converted.withColumns(derived_cols).select(*PREPARED_ORDERS.schema.names)


def _currency() -> Column:
    return lower("currency_code")
