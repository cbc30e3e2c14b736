"""Profiling of semi-structured columns: field paths, value types and frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    replace,
    schema_of_variant,
    to_variant_object,
    try_parse_json,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from metricworks.functions.columns import quoted
from metricworks.operators.duplicates import group_by_any_type
from metricworks.operators.reshape import explode_labelled_rows, union_all
from metricworks.sources.scratch import materialize_observed

_NESTED_TYPES = ArrayType | MapType | StructType


def nested_columns(df: DataFrame) -> list[str]:
    """Return the names of array, map, struct and VARIANT columns."""
    complex_types = _NESTED_TYPES | VariantType
    return [
        field.name for field in df.schema if isinstance(field.dataType, complex_types)
    ]


def as_variant(value: Column, data_type: DataType) -> Column:
    """Convert a value to VARIANT. Strings are parsed as JSON, or kept as strings if that fails."""
    if isinstance(data_type, _NESTED_TYPES):
        return to_variant_object(value)
    if isinstance(data_type, StringType):
        return coalesce(try_parse_json(value), value.cast("variant"))
    return value.cast("variant")


def profile_nested_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and ``distinct_count`` per ``field_path`` and ``value_type``.

    A path starts at the column name and follows keys and array elements to any depth, as in
    ``staff[].name``. A field with mixed types has one row per type. Explicit nulls have type
    ``null``, and a top-level column with no value has type ``missing``.

    Values are flattened one level at a time, and each level is materialized eagerly. Values are
    deduplicated first, so a payload shared by many rows is exploded only once.
    """
    root_nodes = {
        name: {"node": as_variant(quoted(name), df.schema[name].dataType)}
        for name in columns
    }
    level = explode_labelled_rows(df, "field_path", root_nodes).withColumn(
        "count", lit(1)
    )
    levels = []
    is_container = col("value_type").isin("object", "array")
    while True:
        deduplicated = group_by_any_type(
            level, ["field_path", "node"], F.sum("count").alias("count")
        )
        materialized, metrics = materialize_observed(
            deduplicated.withColumn("value_type", _type_name("node")),
            deeper=count_if(is_container),
        )
        levels.append(materialized)
        if not metrics["deeper"]:
            break
        level = _explode_children(materialized.filter(is_container))
    counts = F.sum("count").alias("value_count"), count("node").alias("distinct_count")
    return union_all(levels).groupBy("field_path", "value_type").agg(*counts)


def _type_name(variant_col: str) -> Column:
    name = lower(regexp_extract(schema_of_variant(variant_col), "^[A-Z_]+", 0))
    return coalesce(replace(name, lit("void"), lit("null")), lit("missing"))


def _explode_children(containers: DataFrame) -> DataFrame:
    entries = containers.sparkSession.tvf.variant_explode(col("node").outer())
    path_suffix = coalesce(concat(lit("."), "key"), lit("[]"))
    return containers.lateralJoin(entries).select(
        concat("field_path", path_suffix).alias("field_path"),
        col("value").alias("node"),
        "count",
    )
