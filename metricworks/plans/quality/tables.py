"""Profile raw tables for nulls, unexpected categorical values, incorrect types and duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from metricworks.functions.columns import quoted
from metricworks.operators.duplicates import (
    summarize_duplicates,
    filter_unique_key_rows,
)
from metricworks.operators.nested_fields import (
    as_variant,
    profile_nested_fields,
    nested_columns,
)
from metricworks.operators.profiling import (
    null_profile,
    text_type_profile,
    value_counts,
)
from metricworks.operators.reshape import union_with_label, union_all
from metricworks.operators.table_profile import profile_table
from metricworks.sources.inputs import InputTable, SchemaError, Source, read_table
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import (
    AB_EVENTS,
    AB_PARTICIPANTS,
    APP_SESSIONS,
    COMPANY_ROUNDS,
    GAME_CATALOG,
    TICKET_EVENTS,
    TICKET_ORDERS,
)

# Columns expected to have low cardinality.
_CATEGORY_COLUMNS = {
    TICKET_ORDERS: (
        "cinema_circuit",
        "age_limit",
        "currency_code",
        "device_type_canonical",
        "service_name",
    ),
    APP_SESSIONS: (
        "registration_flag",
        "page_counter",
        "region",
        "device",
        "test_group",
    ),
    GAME_CATALOG: ("platform", "genre", "rating"),
}
# Tables profiled for every new data delivery, mapped to (categorical columns, id columns).
_DEFAULT_PROFILES = {
    TICKET_EVENTS: (
        ("event_type_main", "region_name", "city_name", "venue_name", "organizers"),
        ("event_id",),
    ),
    AB_PARTICIPANTS: (("test_group", "ab_test", "device"), ()),
    COMPANY_ROUNDS: (
        ("category_code", "status", "country_code", "funding_round_type"),
        ("line_no",),
    ),
}


def table_profile(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str,
    categories: Sequence[str] = (),
    ids: Sequence[str] = (),
    json: Sequence[str] = (),
) -> DataFrame:
    """Profile a table: row, duplicate, null and distinct counts, plus categorical values.

    Duplicate detection ignores the ``ids`` columns. String columns in ``json`` are compared as
    parsed JSON, ignoring whitespace and key order. Publishes the result as ``<table>_profile``
    and reports each column's type.
    """
    job_output = JobOutput(spark, output)
    df = read_table(spark, source, table)
    parsed_df = df.withColumns(
        {c: as_variant(quoted(c), df.schema[c].dataType) for c in json}
    )
    profile_df = union_with_label(
        {table: profile_table(parsed_df, categories, ids)}, "table_name"
    )
    published_df = job_output.publish(f"{table}_profile", profile_df)
    job_output.report("table_profile", table=table, column_types=dict(df.dtypes))
    return published_df


def table_profile_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run ``table_profile`` on the ticket events, A/B participants and company rounds tables."""
    return union_all(
        table_profile(
            spark, source, output, table=table.name, categories=categories, ids=ids
        )
        for table, (categories, ids) in _DEFAULT_PROFILES.items()
    )


def nested_field_profile(
    spark: SparkSession,
    source: Source,
    *,
    table: str = COMPANY_ROUNDS.name,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Profile the types, nulls and distinct values of every field in a table's nested columns.

    Defaults to all array, map, struct and VARIANT columns. ``columns`` may also include JSON
    string columns.
    """
    df = read_table(spark, source, table)
    if not (selected_columns := columns or nested_columns(df)):
        raise SchemaError(f"{table} has no nested column; name its JSON columns")
    return profile_nested_fields(df, selected_columns)


def single_enrolment_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = AB_PARTICIPANTS.name,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Keep only rows with a unique key; by default, users with a single enrolment.

    All rows with a duplicate key are dropped because the correct one cannot be determined.
    Publishes the remaining rows as ``single_<table>`` and reports how many were removed.
    """
    job_output = JobOutput(spark, output)
    unique_df, observation = filter_unique_key_rows(
        read_table(spark, source, table), keys
    )
    published_df = job_output.publish(f"single_{table}", unique_df)
    total_count = observation.get["rows"]
    kept_count = observation.get["kept"]
    job_output.report(
        "single_enrolment_users",
        rows_kept=kept_count,
        rows_removed=total_count - kept_count,
        removed_percent=(
            100 * (total_count - kept_count) / total_count if total_count else None
        ),
    )
    return published_df


def column_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data type and null rate of every column in the raw tables."""
    tables = (
        TICKET_ORDERS,
        TICKET_EVENTS,
        AB_EVENTS,
        APP_SESSIONS,
        COMPANY_ROUNDS,
        GAME_CATALOG,
    )
    return _profile_tables(spark, source, tables, null_profile)


def text_column_type_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find string columns that mostly hold numbers or dates, and report what a cast would lose."""
    return _profile_tables(
        spark, source, (GAME_CATALOG, COMPANY_ROUNDS), text_type_profile
    )


def category_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each raw value of the categorical columns to help detect misspellings."""
    counts_by_table = {
        table.name: value_counts(table.read(spark, source), columns)
        for table, columns in _CATEGORY_COLUMNS.items()
    }
    return union_with_label(counts_by_table, "table_name")


def duplicate_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates per raw table, including resent sessions and orders under new ids."""
    dedup_keys = {
        AB_EVENTS: None,
        AB_PARTICIPANTS: None,
        APP_SESSIONS: ["user_id", "session_id"],
        TICKET_ORDERS: [
            name for name in TICKET_ORDERS.schema.names if name != "order_id"
        ],
        GAME_CATALOG: None,
    }
    summaries = {
        table.name: summarize_duplicates(table.read(spark, source), keys)
        for table, keys in dedup_keys.items()
    }
    return union_with_label(summaries, "table_name")


def _profile_tables(
    spark: SparkSession,
    source: Source,
    tables: Sequence[InputTable],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Profile each table with its stored schema, so unexpected columns and types are reported."""
    profiles = {
        table.name: profile_fn(table.read_as_stored(spark, source)) for table in tables
    }
    return union_with_label(profiles, "table_name")
