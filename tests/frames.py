"""Helpers for building small test DataFrames."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricworks.sources.constants import constant_table
from metricworks.sources.inputs import InputTable
from metricworks.sources.outputs import JobOutput


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    return constant_table(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def source(spark: SparkSession, tables: Mapping[InputTable, Iterable[dict]]) -> dict:
    """Build a job's input DataFrames from row dicts, which may omit irrelevant columns."""
    return {
        table.name: constant_table(spark, rows, table.schema)
        for table, rows in tables.items()
    }


def write_parquet(path: Path, table: InputTable, rows: Iterable[dict]) -> None:
    """Write the rows as one Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[Callable[[], str]]:
    """Capture the physical plan of every Parquet write.

    Yields a function that returns and clears the plans captured on the calling thread.
    """
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans[threading.get_ident()].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        with patch.object(JobOutput, "publish_all", _publish_sequentially):
            yield lambda: "\n".join(plans.pop(threading.get_ident(), []))


def _publish_sequentially(out: JobOutput, **tables: DataFrame) -> dict[str, DataFrame]:
    return {name: out.publish(name, df) for name, df in tables.items()}
