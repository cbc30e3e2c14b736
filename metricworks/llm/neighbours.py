"""Pair each document with the next one without a single-partition sort of the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    when,
)

from metricworks.llm.tables import text_or_empty
from metricworks.session import shuffle_partitions


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and the ``next_text`` in id order, using one shuffle.

    The last row wraps around to the first, so a single row is paired with itself. Null texts become
    empty strings, null ids sort first, and ties on id are broken by text. Other columns are ignored.

    Rows are range-partitioned on existing ids, and these boundaries are computed eagerly when this
    is called. Rows on a range's lower boundary are also replicated to the end of the previous range.
    """
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(np.iinfo(np.int64).min))
    rows = docs.select("doc_id", text_or_empty().alias("text"), sort_key.alias("place"))
    num_tasks = shuffle_partitions(docs.sparkSession)
    # Approximate quantiles are computed as doubles, so snap each one up to the next existing id.
    quantiles = rows.agg(
        percentile_approx("place", lit(np.arange(num_tasks) / num_tasks))
    ).first()[0]
    min_ids = (
        _with_range_id(rows, np.unique(quantiles or [0]))
        .groupBy("range")
        .agg(F.min("place"))
    )
    lower_bounds = np.unique([min_id for _, min_id in min_ids.collect()] or [0])

    is_boundary = col("place") == get(lit(lower_bounds), "range")
    replica_flags = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
    range_window = Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    return (
        _with_range_id(rows, lower_bounds)
        .withColumn("is_guest", explode(replica_flags))
        .withColumn(
            "range", pmod(col("range") - col("is_guest"), lit(len(lower_bounds)))
        )
        .repartitionById(len(lower_bounds), "range")
        .withColumn("next_text", lead("text").over(range_window))
        .filter(col("is_guest") == 0)
        .select("doc_id", "text", "next_text")
    )


def _with_range_id(df: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Add ``range``, the index of the last bound <= ``place`` (0 if none), using binary search."""
    range_id = col("range")
    sorted_bounds = lit(bounds)
    df = df.withColumn("range", lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = range_id + (1 << bit)
        meets_bound = get(sorted_bounds, candidate) <= col("place")
        df = df.withColumn("range", when(meets_bound, candidate).otherwise(range_id))
    return df
