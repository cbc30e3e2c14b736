"""Named input tables, validated against a declared schema before processing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricworks.sources.published import PublishedTable
from metricworks.sources.storage import Folder

Source = str | Mapping[str, DataFrame]
"""The source used to resolve a job's input tables by name.

One of: a folder containing ``NAME.parquet``, a Parquet folder ``NAME`` or a table published by
another job; ``catalog:DATABASE``, or just ``catalog:`` for the current database and temporary
views; or a mapping from names to DataFrames.
"""

_CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """An input is missing required columns."""


@dataclass(frozen=True)
class InputTable:
    """An input table defined by its name and DDL schema."""

    name: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.ddl)

    def is_in(self, spark: SparkSession, source: Source) -> bool:
        """Return whether the table exists in ``source``."""
        if isinstance(source, Mapping):
            return self.name in source
        if source.startswith(_CATALOG_PREFIX):
            return spark.catalog.tableExists(self._catalog_name(source))
        return self.location(spark, source) is not None

    def location(self, spark: SparkSession, source: Source) -> str | None:
        """Return the table's path, or ``None`` if ``source`` is not a folder containing it."""
        if isinstance(source, Mapping) or source.startswith(_CATALOG_PREFIX):
            return None
        folder = Folder(spark, source)
        for entry in (f"{self.name}.parquet", self.name):
            if folder.holds(entry):
                return f"{source.rstrip('/')}/{entry}"
        return None

    def read(self, spark: SparkSession, source: Source, *extra_cols: str) -> DataFrame:
        """Read the declared columns, cast to their declared types, followed by ``extra_cols``."""
        df = self.read_as_stored(spark, source)
        self.require_columns(df, *extra_cols)
        actual_types = dict(df.dtypes)
        casts = {
            field.name: df[field.name].cast(field.dataType)
            for field in self.schema
            if actual_types[field.name] != field.dataType.simpleString()
        }
        columns = list(dict.fromkeys([*self.schema.names, *extra_cols]))
        return (
            df.withColumns(casts).select(*columns)
            if casts or columns != df.columns
            else df
        )

    def read_stream(
        self, spark: SparkSession, source: str, files_per_batch: int
    ) -> DataFrame:
        """Stream the table's existing and newly arriving Parquet files, oldest first."""
        location = self._required_location(spark, source)
        if PublishedTable(spark, location).exists():
            raise ValueError(
                f"{location} is a published table, not a folder of arriving files"
            )
        if spark.read.schema(self.schema).parquet(location).inputFiles():
            self.require_columns(spark.read.parquet(location))
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(location)

    def require_columns(self, df: DataFrame, *extra_cols: str) -> None:
        """Raise ``SchemaError`` for missing columns, which Spark would silently read as null."""
        if missing := [
            name for name in (*self.schema.names, *extra_cols) if name not in df.columns
        ]:
            raise SchemaError(f"{self.name} lacks the column(s) {', '.join(missing)}")

    def read_as_stored(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the table with its stored schema, without validation or casting."""
        if isinstance(source, Mapping):
            return source[self.name]
        if source.startswith(_CATALOG_PREFIX):
            return spark.table(self._catalog_name(source))
        location = self._required_location(spark, source)
        if not location.endswith(".parquet"):
            published = PublishedTable(spark, location)
            if published.exists() or published.is_unfinished():
                return published.read()
        return spark.read.parquet(location)

    def _catalog_name(self, source: str) -> str:
        database = source.removeprefix(_CATALOG_PREFIX)
        return f"{database}.{self.name}" if database else self.name

    def _required_location(self, spark: SparkSession, source: str) -> str:
        if location := self.location(spark, source):
            return location
        raise FileNotFoundError(f"{source} holds no table named {self.name}")


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named table from ``source`` without schema validation."""
    return InputTable(name, "").read_as_stored(spark, source)
