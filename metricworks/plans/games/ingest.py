"""Ingestion of manually maintained game catalogue CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricworks.functions.text import parse_number
from metricworks.operators.cleaning import to_snake_case_names
from metricworks.sources.csv_files import read_csv_text
from metricworks.sources.csv_records import RECORD_MB
from metricworks.sources.deliveries import load_delivery, schema_parsers
from metricworks.sources.inputs import InputTable
from metricworks.sources.outputs import JobOutput

LOADED_CATALOG = InputTable(
    "loaded_game_catalog",
    """
    name string, platform string, year_of_release int, genre string, na_sales double,
    eu_sales double, jp_sales double, other_sales double, critic_score double, user_score double,
    rating string
    """,
)


def game_catalog_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    multiline: bool = True,
    record_mb: int = RECORD_MB,
) -> DataFrame:
    """Load a folder of CSV files into ``loaded_game_catalog``, normalizing column names and types.

    Headers such as ``Year of Release`` become ``year_of_release``; a name collision fails the
    load. Non-numeric values in numeric columns, such as ``tbd``, become null and are counted in
    the report. Reloading a folder replaces its rows. Returns the full table.
    """
    job_output = JobOutput(spark, output)
    raw_games = read_csv_text(spark, source, multiline=multiline, record_mb=record_mb)
    raw_games = raw_games.toDF(*to_snake_case_names(raw_games.columns))
    LOADED_CATALOG.require_columns(raw_games)
    parsers = schema_parsers(LOADED_CATALOG.schema)
    # Spreadsheets export years as 2006.0, which cannot be cast directly to an integer.
    parsers["year_of_release"] = parse_number("year_of_release").try_cast("int")
    table = job_output.table(LOADED_CATALOG.name)
    parse_failures = load_delivery(table, source, raw_games, parsers)
    job_output.report(
        "game_catalog_csv_ingest", folder=source, unreadable=parse_failures
    )
    return table.read()
