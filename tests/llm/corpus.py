"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row new key size count digest label lines first shard target text_hash".split()
)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, adding columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), *extra_columns
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``INTERNAL_COLUMN_NAMES`` and ``extra_columns``, each set to the literal "extra"."""
    return df.withColumns(
        {name: lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def generate_words(
    rng: random.Random, count: int, syllables: str = "ba ke li mo nu ra se ti"
) -> list:
    """Generate ``count`` synthetic words from random syllables."""
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]
