"""Constant tables built from job parameters, such as price lists or report labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and can
    read them without a Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
