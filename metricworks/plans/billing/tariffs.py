"""Load and validate the price list, and compute charges for monthly usage."""

from __future__ import annotations

import json
import posixpath
from collections import Counter
from decimal import Decimal
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StringType, StructField

from metricworks.sources.constants import constant_table
from metricworks.sources.inputs import InputTable, SchemaError, Source
from metricworks.sources.storage import Folder

PRICE_LIST = InputTable(
    "price_list",
    """
    tariff string, monthly_fee int, minutes_included int, mb_included int, messages_included int,
    minute_price decimal(8,2), gb_price decimal(8,2), message_price decimal(8,2)
    """,
)

_GB_PER_MB = Decimal(1) / 1024
# Price lists are hand-maintained and validated on the driver; a larger table is the wrong input.
_MAX_TARIFFS = 100_000


def read_tariffs(spark: SparkSession, location: Source | None = None) -> DataFrame:
    """Read the price list from a JSON file (default: the bundled one) or a ``price_list`` table.

    Rejects missing fields, duplicate tariffs and amounts that exceed their column's scale.
    """
    if location is None or isinstance(location, str) and location.endswith(".json"):
        entries = _read_json_entries(spark, location)
    else:
        raw_prices = PRICE_LIST.read_as_stored(spark, location)
        entries = [row.asDict() for row in raw_prices.take(_MAX_TARIFFS + 1)]
    if len(entries) > _MAX_TARIFFS:
        raise ValueError(f"a price list holds at most {_MAX_TARIFFS} tariffs")
    tariffs = [
        {field.name: _parse_exact_value(entry, field) for field in PRICE_LIST.schema}
        for entry in entries
    ]
    name_counts = Counter(tariff["tariff"] for tariff in tariffs)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"the price list repeats {', '.join(duplicates)}")
    return constant_table(spark, tariffs, PRICE_LIST.schema)


def with_charges(usage_with_prices: DataFrame) -> DataFrame:
    """Add overage columns and the exact ``total_cost``; all are null for unpriced rows."""
    minutes = _overage("month_duration", "minutes_included")
    messages = _overage("month_sms", "messages_included")
    # Narrow decimal types keep every product within Spark's 38-digit precision, avoiding rounding.
    gigabytes = _overage("month_mb_traffic", "mb_included").cast("decimal(16,2)") * lit(
        _GB_PER_MB
    )
    call_and_message_cost = minutes * col("minute_price") + messages * col(
        "message_price"
    )
    overage_cost = call_and_message_cost.cast("decimal(18,2)") + gigabytes * col(
        "gb_price"
    )
    return usage_with_prices.withColumns(
        {
            "duration_over": minutes,
            "gb_traffic_over": gigabytes.cast("double"),
            "sms_over": messages,
            "total_cost": (col("monthly_fee") + overage_cost).cast("decimal(28,14)"),
        }
    )


def _overage(usage_column: str, allowance_column: str) -> Column:
    excess = zeroifnull(usage_column) - col(allowance_column)
    return when(excess < 0, 0).otherwise(excess)


def _read_json_entries(
    spark: SparkSession, location: str | None
) -> list[dict[str, Any]]:
    if location is None:
        text = resources.files(__package__).joinpath("tariffs.json").read_text()
    else:
        folder, filename = posixpath.split(location)
        text = Folder(spark, folder or ".").read_text(filename)
    return json.loads(text, parse_float=Decimal)


def _parse_exact_value(
    entry: dict[str, Any], field: StructField
) -> str | int | Decimal:
    value = entry.get(field.name)
    tariff = entry.get("tariff")
    if value is None:
        raise SchemaError(f"tariff {tariff} lacks {field.name}")
    if isinstance(field.dataType, StringType):
        return value
    amount = Decimal(str(value))
    scale = getattr(field.dataType, "scale", 0)
    if round(amount, scale) != amount:
        raise ValueError(
            f"{field.name} of tariff {tariff} has over {scale} decimals: {amount}"
        )
    return round(amount, scale) if scale else int(amount)
