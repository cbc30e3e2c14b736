"""Schema inference and numeric downcasting, with no declared schema required."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from metricworks.operators.cleaning import deduplicate_column_names
from metricworks.operators.column_types import (
    NULL_MARKERS,
    infer_text_types,
    infer_narrowest_types,
    cast_text_columns,
    cast_columns,
)
from metricworks.operators.reshape import union_all
from metricworks.operators.table_profile import compute_column_stats
from metricworks.session import run_concurrently
from metricworks.sources.csv_files import detect_separator, read_csv_text
from metricworks.sources.csv_records import RECORD_MB
from metricworks.sources.inputs import Source, read_table
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import (
    COMPANY_ROUNDS,
    GAME_CATALOG,
    TICKET_EVENTS,
    TICKET_ORDERS,
)
from metricworks.sources.storage import Folder

# Raw tables whose numeric columns are all exported as bigint, int or double.
WIDE_TABLES = (
    TICKET_ORDERS.name,
    TICKET_EVENTS.name,
    COMPANY_ROUNDS.name,
    GAME_CATALOG.name,
)


def csv_inferred_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tables: Sequence[str] = (),
    markers: Sequence[str] = NULL_MARKERS,
    separator: str | None = None,
    multiline: bool = True,
    record_mb: int = RECORD_MB,
) -> DataFrame:
    """Ingest a folder of CSV files with headers, infer the schema and return column statistics.

    The table is named after the folder. If ``tables`` is given, each named subfolder of ``source``
    is loaded as a separate table instead. Reloading a folder overwrites its table.

    A column is inferred as bigint, double, date or timestamp_ntz if all its values in all files
    parse as that type, ignoring empty fields and null ``markers``; otherwise it stays a string.
    Empty fields become null. Markers in non-string columns also become null and are counted in
    ``lost_count``. Blank and duplicate column names are numbered. Unless ``separator`` is given,
    it is detected from each folder's header: comma, semicolon, tab or pipe.
    """
    job_output = JobOutput(spark, output)

    def ingest_table(table: str, path: str) -> tuple[DataFrame, dict]:
        options = {
            "multiline": multiline,
            "separator": separator or detect_separator(spark, path),
        }
        raw_df = read_csv_text(spark, path, record_mb=record_mb, **options)
        raw_df = raw_df.toDF(*deduplicate_column_names(raw_df.columns))
        types = infer_text_types(raw_df, markers)
        published_df = job_output.publish(
            table, cast_text_columns(raw_df, types, markers)
        )
        column_stats = compute_column_stats(published_df, published_df.columns).select(
            lit(table).alias("table_name"),
            "column_name",
            _lookup_by_position([t.name for t in types.values()], "string").alias(
                "inferred_type"
            ),
            "row_count",
            "null_count",
            _lookup_by_position([t.lost for t in types.values()], "bigint").alias(
                "lost_count"
            ),
            *("distinct_count", "min_number", "max_number", "min_time", "max_time"),
        )
        return column_stats, {name: asdict(t) for name, t in types.items()}

    root = Folder(spark, source)
    paths = {table: root.child(table).location for table in tables} or {
        root.name: source
    }
    results = run_concurrently(
        spark, {name: partial(ingest_table, name, path) for name, path in paths.items()}
    )
    job_output.report(
        "csv_inferred_ingest",
        tables={name: types for name, (_, types) in results.items()},
    )
    return union_all(column_stats for column_stats, _ in results.values())


def table_numeric_narrowing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tables: Sequence[str] = WIDE_TABLES,
) -> DataFrame:
    """Downcast each table's numeric columns to the narrowest lossless type.

    Each table is published under its own name, with all rows, values and other columns unchanged,
    and uses less memory when cached or converted to Arrow or pandas. Returns one row per integer
    or floating-point column, with statistics computed from the published table.
    """
    job_output = JobOutput(spark, output)

    def downcast_table(table: str) -> tuple[DataFrame, dict]:
        source_df = read_table(spark, source, table)
        source_types = dict(source_df.dtypes)
        target_types = infer_narrowest_types(source_df)
        published_df = job_output.publish(table, cast_columns(source_df, target_types))
        column_stats = compute_column_stats(published_df, list(target_types)).select(
            lit(table).alias("table_name"),
            "column_name",
            _lookup_by_position(
                [source_types[name] for name in target_types], "string"
            ).alias("source_type"),
            _lookup_by_position(list(target_types.values()), "string").alias(
                "narrow_type"
            ),
            *("row_count", "null_count", "distinct_count"),
            col("min_number").alias("min_value"),
            col("max_number").alias("max_value"),
        )
        return column_stats, target_types

    results = run_concurrently(
        spark, {table: partial(downcast_table, table) for table in tables}
    )
    job_output.report(
        "table_numeric_narrowing",
        tables={name: types for name, (_, types) in results.items()},
    )
    return union_all(column_stats for column_stats, _ in results.values())


def _lookup_by_position(values: list, data_type: str) -> Column:
    return get(lit(values).cast(f"array<{data_type}>"), "position")
