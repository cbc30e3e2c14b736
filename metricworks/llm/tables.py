"""Corpus table definitions, and helpers for text columns and row structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from metricworks.functions.columns import alias_columns, quoted
from metricworks.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

PAGES = InputTable("pages", "page_id bigint, url string, html string")

LABELS = InputTable("labels", "doc_id bigint, toxic int")

EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<double>")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(name, lit(""))


def pack_row(
    df: DataFrame, *columns: Column | str, without: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns not in ``without``.

    Nesting the input columns avoids name collisions.
    """
    fields = [quoted(name) for name in df.columns if name not in without]
    return df.select(*columns, struct(*fields).alias("row"))


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten a ``pack_row`` struct and append ``new_columns``, replacing same-named fields."""
    replaced = {name.lower() for name in new_columns}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in fields], *alias_columns(new_columns)
    )
