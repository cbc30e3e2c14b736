"""Data profiling and data quality checks. Each profile scans its input once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from metricworks.functions.arithmetic import percent, ratio
from metricworks.functions.columns import quoted
from metricworks.functions.comparable import as_text
from metricworks.functions.text import is_plain_number, parse_date
from metricworks.operators.reshape import (
    explode_labelled_rows,
    melt,
    union_with_label,
    with_placeholder_rows,
)


def null_profile(df: DataFrame) -> DataFrame:
    """Return the data type, null and non-null counts, and null rate of each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(quoted(name)).alias("filled_count"),
        )
        for name, data_type in df.dtypes
    ]
    counts = df.agg(
        count("*").alias("row_count"), array(*column_stats).alias("columns")
    )
    null_count = col("row_count") - col("filled_count")
    return counts.select("row_count", inline("columns")).select(
        "column_name",
        "data_type",
        "row_count",
        "filled_count",
        null_count.alias("null_count"),
        ratio(null_count, "row_count").alias("null_share"),
    )


def null_share_by_group(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return a column's null count and null rate per group."""
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"), count_if(isnull(column)).alias("missing_count")
    )
    return counts.withColumn("missing_share", ratio("missing_count", "row_count"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each value of each column, including null. Values are shown as strings."""
    string_exprs = {
        name: as_text(quoted(name), df.schema[name].dataType) for name in columns
    }
    unpivoted = melt(
        df.withColumns(string_exprs), columns, [], "column_name", "value_text", "string"
    )
    return unpivoted.groupBy("column_name", "value_text").agg(
        count("*").alias("row_count")
    )


def text_type_profile(df: DataFrame) -> DataFrame:
    """Infer each string column's majority type (number, date or text) and count the mismatches."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = melt(df, columns, [], "column_name", "text", "string")
    # Digits and the minus sign sort before the colon, so this skips pattern matching for words.
    candidate = when(col("text") < ":", col("text"))
    counts = (
        with_placeholder_rows(unpivoted, "column_name", columns)
        .groupBy("column_name")
        .agg(
            count("text").alias("filled_count"),
            count_if(is_plain_number(candidate)).alias("number_count"),
            count(parse_date(candidate)).alias("date_count"),
        )
    )
    non_null_count = col("filled_count")
    number_count = col("number_count")
    date_count = col("date_count")
    is_number = 2 * number_count > non_null_count
    is_date = 2 * date_count > non_null_count
    convertible_count = (
        when(is_number, number_count)
        .when(is_date, date_count)
        .otherwise(non_null_count)
    )
    return counts.withColumns(
        {
            "suggested_type": when(is_number, "number")
            .when(is_date, "date")
            .otherwise("text"),
            "lost_count": non_null_count - convertible_count,
        }
    )


def profile_join_keys(sides: Mapping[str, DataFrame], join_key: str) -> DataFrame:
    """Report the uniqueness of each side's non-null join keys and how many all sides share."""
    keys = union_with_label(
        {side: df.select(join_key).dropna() for side, df in sides.items()}, "side"
    )
    count_cols = {side: col(f"uses_{index}") for index, side in enumerate(sides)}
    key_counts = keys.groupBy(join_key).agg(
        *[
            count_if(col("side") == side).alias(f"uses_{index}")
            for index, side in enumerate(sides)
        ]
    )
    profiles = [
        struct(
            lit(side).alias("side"),
            zeroifnull(F.sum(count_col)).alias("filled"),
            count_if(count_col > 0).alias("distinct_keys"),
            count_if(least(*count_cols.values()) > 0).alias("shared_keys"),
        )
        for side, count_col in count_cols.items()
    ]
    duplicate_count = col("filled") - col("distinct_keys")
    return key_counts.select(inline(array(*profiles))).select(
        "side",
        "filled",
        "distinct_keys",
        duplicate_count.alias("surplus"),
        ratio(duplicate_count, "filled").alias("surplus_share"),
        "shared_keys",
        ratio("shared_keys", "distinct_keys").alias("shared_share"),
    )


def find_multi_valued_keys(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return keys with multiple distinct non-null attribute values, with ``<attribute>_count``."""
    count_col = f"{attribute}_count"
    return (
        df.groupBy(key)
        .agg(count_distinct(attribute).alias(count_col))
        .filter(col(count_col) > 1)
    )


def audit_conditions(
    df: DataFrame,
    conditions: Mapping[str, Column],
    amount_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count, total amount and share of matching rows per group and named condition."""
    condition_stats = [
        struct(
            lit(name).alias("condition"),
            count_if(condition).alias("row_count"),
            zeroifnull(F.sum(when(condition, col(amount_col)))).alias("amount"),
            ratio(count_if(condition), count("*")).alias("row_share"),
        )
        for name, condition in conditions.items()
    ]
    audited = df.groupBy(*by).agg(array(*condition_stats).alias("_findings"))
    return audited.select(*by, inline("_findings"))


def summarize_row_loss(step_counts: DataFrame) -> DataFrame:
    """Report how many rows each cleaning step drops.

    ``step_counts`` is a single row with the raw count followed by the count after each step.
    """
    step_names = step_counts.columns
    steps = {
        name: {
            "step_no": lit(index),
            "rows_kept": col(name),
            "rows_lost": col(previous) - col(name),
        }
        for index, (previous, name) in enumerate(
            zip([step_names[0], *step_names], step_names)
        )
    }
    return explode_labelled_rows(
        step_counts, "step_name", steps, keep=step_names[:1]
    ).select(
        "step_no",
        "step_name",
        "rows_kept",
        "rows_lost",
        percent("rows_lost", step_names[0]).alias("lost_percent"),
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def filter_to_top_entity(df: DataFrame, entity_col: str, item_col: str) -> DataFrame:
    """Return all rows of the entity with the most distinct items, breaking ties by smallest key."""
    item_counts = df.groupBy(entity_col).agg(count_distinct(item_col).alias("_items"))
    top_entity = item_counts.orderBy(desc("_items"), asc_nulls_last(entity_col)).limit(
        1
    )
    return df.filter(equal_null(entity_col, top_entity.select(entity_col).scalar()))
