"""Incremental aggregates with one row per key, updated without shuffling the stored rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from metricworks.session import shuffle_partitions
from metricworks.sources.buckets import BucketSpec
from metricworks.sources.published import PublishedTable


@dataclass(frozen=True)
class KeyedSummary:
    """A published summary ``table`` bucketed by ``keys``.

    ``reduce`` aggregates rows with the table's schema to one row per key. Like sum or min, it must
    give the same result regardless of earlier partial aggregation. Null is a valid key.

    Changes are pre-aggregated, reducing each hot key to one row, then repartitioned to match the
    buckets. Each task merges one bucket with its changes, so only the changes are shuffled,
    regardless of table size. The bucket count is the highest shuffle partition count used by any
    writer. Raising that setting rebuckets a growing table at the cost of one full shuffle.
    """

    table: PublishedTable
    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]

    def with_changes(self, changes: DataFrame) -> DataFrame:
        """Return the stored summary merged with ``changes``, without modifying the table."""
        buckets = self._buckets()
        if buckets != self.table.buckets:
            return self.reduce(self.table.read().unionByName(changes))
        stored_df = buckets.read(
            self.table.spark, self.table.schema, self.table.location
        )
        return self.reduce(stored_df.unionByName(buckets.deal(self.reduce(changes))))

    def merge(self, changes: DataFrame, **properties: Any) -> None:
        """Merge ``changes`` into the table and update its properties in the same commit."""
        self.replace(self.with_changes(changes), **properties)

    def replace(self, summary: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``summary``, which must have one row per key."""
        self.table.replace(summary, buckets=self._buckets(), **properties)

    def _buckets(self) -> BucketSpec:
        current = self.table.buckets
        min_count = shuffle_partitions(self.table.spark)
        return BucketSpec(
            list(self.keys), max(min_count, current.count) if current else min_count
        )
