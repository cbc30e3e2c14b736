"""Ingest CSV exports of ticket orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricworks.sources.csv_files import read_csv_text
from metricworks.sources.csv_records import RECORD_MB
from metricworks.sources.deliveries import load_delivery, schema_parsers
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import TICKET_ORDERS


def ticket_orders_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    multiline: bool = True,
    record_mb: int = RECORD_MB,
) -> DataFrame:
    """Load a folder of CSV order exports into the typed table ``ticket_orders``.

    Fields that fail to parse are set to null and counted in the report; their rows are kept.
    A header mismatch in any file fails the load. Reloading a folder replaces its rows.
    Returns the whole table.
    """
    job_output = JobOutput(spark, output)
    table = job_output.table(TICKET_ORDERS.name)
    raw_orders = read_csv_text(
        spark, source, TICKET_ORDERS.schema.names, multiline, record_mb
    )
    parse_error_counts = load_delivery(
        table, source, raw_orders, schema_parsers(TICKET_ORDERS.schema)
    )
    job_output.report(
        "ticket_orders_csv_ingest", folder=source, unreadable=parse_error_counts
    )
    return table.read()
