"""Bucketed reads and writes for Parquet folders that are not registered in a catalog.

Spark only gets bucketing metadata from a catalog, so the folder is temporarily registered as an
external table in the session catalog's default database while writing it or planning a scan.
Dropping the table does not delete the files, which other readers see as plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricworks.functions.columns import quoted


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning by ``keys`` into ``count`` buckets, matching shuffle partitioning."""

    keys: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *map(quoted, self.keys))

    def write(self, df: DataFrame, location: str) -> None:
        """Append rows to a folder, writing one file per non-empty bucket."""
        with self._declared(df.sparkSession, df.schema, location) as table_name:
            self.deal(df).write.insertInto(table_name)

    def read(self, spark: SparkSession, schema: StructType, location: str) -> DataFrame:
        """Read the output of ``write`` so it can be grouped by the keys without a shuffle."""
        with self._declared(spark, schema, location) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _declared(
        self, spark: SparkSession, schema: StructType, location: str
    ) -> Iterator[str]:
        table_name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
        keys = ", ".join(f"`{key.replace('`', '``')}`" for key in self.keys)
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({keys}) INTO {self.count} BUCKETS LOCATION :location",
            {"location": location},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
