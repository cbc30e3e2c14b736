"""Canonical keys for grouping, joining and counting semi-structured values.

Spark cannot compare VARIANT values, because one value has many encodings, and cannot join on maps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def is_comparable(data_type: DataType) -> bool:
    """Check whether Spark can compare values of this type directly."""
    match data_type:
        case ArrayType():
            return is_comparable(data_type.elementType)
        case StructType():
            return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, VariantType | MapType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a canonical form that preserves nulls, equality and inequality.

    A VARIANT becomes a struct of its JSON string (with sorted keys) and its type. Key order,
    whitespace and integer width are ignored, while 1, "1" and 1.5 stay distinct, as do a date and
    its string form. JSON null is a value, distinct from SQL NULL. A map becomes a sorted array of
    entries. Arrays and structs are converted recursively.
    """
    if is_comparable(data_type):
        return value
    match data_type:
        case ArrayType():
            return transform(
                value, lambda element: to_comparable(element, data_type.elementType)
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return sort_array(to_comparable(map_entries(value), ArrayType(entry_type)))
        case StructType():
            fields = [
                to_comparable(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
        case _:
            fields = [
                to_json(value).alias("json"),
                schema_of_variant(value).alias("type"),
            ]
    return when(value.isNotNull(), struct(*fields))


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value for display. A VARIANT is rendered as JSON to distinguish "1" from 1."""
    return (
        to_json(value) if isinstance(data_type, VariantType) else value.cast("string")
    )
