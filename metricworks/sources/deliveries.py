"""File discovery and idempotent loading of typed rows from delivery folders."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, struct
from pyspark.sql.types import StructType

from metricworks.functions.columns import alias_columns, quoted
from metricworks.functions.text import parse_as
from metricworks.sources.published import PublishedTable
from metricworks.sources.storage import Folder


@dataclass(frozen=True)
class DeliveredFiles:
    """The paths and reader options needed to read all files in a delivery folder."""

    spark: SparkSession
    paths: list[str]
    options: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession, folder: str, pattern: str) -> DeliveredFiles:
        """Resolve a folder's input paths, including hidden files that match ``pattern``.

        Spark skips files whose names start with an underscore or a dot. These are read in place
        through aliases in a Hadoop ViewFS mount table scoped to this reader.
        """
        delivery = Folder(spark, folder)
        mount_table = f"hidden-{uuid.uuid4().hex}"
        # Skip the "._" AppleDouble files that macOS uses to store file attributes.
        hidden = [
            name
            for name in delivery.matching(f"[_.]{pattern}")
            if not name.startswith("._")
        ]
        aliases = {
            f"/{index}/{_to_visible_name(name)}": name
            for index, name in enumerate(hidden)
        }
        options = {
            f"fs.viewfs.mounttable.{mount_table}.link.{alias}": delivery.child(name).uri
            for alias, name in aliases.items()
        }
        return cls(
            spark,
            [folder, *(f"viewfs://{mount_table}{alias}" for alias in aliases)],
            options,
        )

    @property
    def reader(self) -> DataFrameReader:
        """A new reader configured to open ``paths``."""
        return self.spark.read.options(**self.options)


def schema_parsers(schema: StructType) -> dict[str, Column]:
    """Map each field to an expression that parses the string column of the same name."""
    return {
        field.name: parse_as(quoted(field.name), field.dataType) for field in schema
    }


def load_delivery(
    table: PublishedTable, folder: str, raw_df: DataFrame, parsers: Mapping[str, Column]
) -> dict[str, int]:
    """Write a delivery's typed rows and return the number of parse failures per column.

    Each ``folder`` maps to one table partition: reloading a folder overwrites its partition, and
    loading a new folder adds one. Failures are counted during the write, so the input is read only
    once.
    """
    staged = raw_df.select(
        struct(*[(quoted(name) != "").alias(name) for name in parsers]).alias("filled"),
        struct(*alias_columns(parsers)).alias("typed"),
    )
    has_value, typed = col("filled"), col("typed")
    failure_counts = {
        name: count_if(has_value[name] & isnull(typed[name])) for name in parsers
    }
    observation = Observation()
    typed_df = staged.observe(observation, *alias_columns(failure_counts)).select(
        "typed.*"
    )
    folder_hash = hashlib.sha256(Folder(table.spark, folder).uri.encode()).hexdigest()
    table.put_partition(typed_df, "delivery", f"from-{folder_hash[:32]}")
    return observation.get


def _to_visible_name(hidden_name: str) -> str:
    """Strip the hidden-file prefix and replace characters that a glob could interpret."""
    return re.sub(r"^(?=[_.])|[^\w. -]", "-", hidden_name[1:])
