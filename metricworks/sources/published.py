"""Output tables stored as plain Parquet directories, published only once fully written.

A table is committed when its metadata file exists, which is always written last. A new table is
written directly to its final location. Spark's overwrite mode would delete the old rows before
computing the new ones, so changes to an existing table are first written to a staging directory.
A pending-commit manifest then records that staging is complete, the old data is archived under
``_superseded``, and the staged data is moved into place. The next run resumes an interrupted commit
from any step, even partway through a move, which on an object store copies file by file. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import asdict
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricworks.functions.columns import quoted
from metricworks.sources.buckets import BucketSpec
from metricworks.sources.constants import constant_table
from metricworks.sources.storage import Folder

# Parquet readers ignore file names that start with an underscore.
_METADATA_FILE = "_table.json"
# Distinguishes a directory left by an interrupted run from one this library does not own.
_STARTED_MARKER = "_started"
_PENDING, _CLEARED = "pending.json", "cleared"


class PublishedTable:
    """A table in a job's output directory, with a metadata file for its schema and properties."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._folder = Folder(spark, self.location)
        self._drafts = Folder(spark, self.beside("_drafts"))

    def exists(self) -> bool:
        """Return whether the table is fully written and committed."""
        return self._folder.holds(_METADATA_FILE)

    def is_unfinished(self) -> bool:
        """Return whether an in-progress or interrupted write may have left partial data."""
        return not self.exists() and (
            self._folder.holds(_STARTED_MARKER) or self._drafts.holds(_PENDING)
        )

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties committed with the data, such as the last included batch."""
        return self._description()["properties"] if self.exists() else {}

    @property
    def schema(self) -> StructType:
        """The schema the table was written with."""
        return StructType.fromJson(self._description()["schema"])

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec, or ``None`` if the table is not bucketed."""
        bucket_spec = self._description().get("buckets") if self.exists() else None
        return BucketSpec(**bucket_spec) if bucket_spec else None

    def beside(self, dir_name: str) -> str:
        """Return the auxiliary path ``<parent>/<dir_name>/<table name>``, outside the table."""
        parent, name = posixpath.split(self.location)
        return posixpath.join(parent, dir_name, name)

    def read(self) -> DataFrame:
        """Read the table using its stored schema."""
        if not self.exists():
            raise FileNotFoundError(
                f"no complete table has been published at {self.location}"
            )
        return self._scan([self.location])

    def read_partitions(self, column: str, values: list[Any]) -> DataFrame:
        """Read the given date or numeric partitions without listing other partitions' files."""
        partition_names = sorted({f"{column}={value}" for value in values})
        return self._scan(
            [
                f"{self.location}/{name}"
                for name in partition_names
                if self._folder.holds(name)
            ]
        )

    def create_if_absent(
        self, schema: StructType | str, **settings: Any
    ) -> PublishedTable:
        """Create an empty table if none exists, and return the table ready for writes.

        ``settings`` are parameters that the stored data depends on and cannot be changed later.
        """
        self.finish_moves()
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._claim_folder()
            self._folder.create_text(
                _METADATA_FILE, _serialize_metadata(table_schema, settings)
            )
        stored_settings = {name: self.properties.get(name) for name in settings}
        if stored_settings != settings:
            raise ValueError(
                f"{self.location} was started with {stored_settings}, not {settings}"
            )
        return self

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        buckets: BucketSpec | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite the table with ``df`` and update its properties in the same commit."""
        if partition_by and buckets:
            raise ValueError("a table has either partitions or buckets")
        self.finish_moves()
        is_new = not self.exists()
        properties = self.properties | properties
        write_dir = self._claim_folder() if is_new else self._new_draft()
        if buckets:
            buckets.write(df, write_dir.location)
        else:
            df.write.parquet(write_dir.location, "append", partition_by)
        data_glob = f"{partition_by}=*" if partition_by else "part-*"
        if (partition_by or buckets) and not write_dir.last_name(data_glob):
            # Write an empty Parquet file so that other readers can still infer the schema.
            constant_table(self.spark, [], df.schema).write.parquet(
                write_dir.location, "append"
            )
            buckets = None
        metadata_json = _serialize_metadata(df.schema, properties, buckets)
        if is_new:
            self._folder.create_text(_METADATA_FILE, metadata_json)
        else:
            self._install(write_dir, metadata_json, entries=None)

    def replace_partitions(
        self, df: DataFrame, partition_by: str, receipt: str
    ) -> None:
        """Overwrite the partitions present in ``df`` and write a commit marker for ``receipt``."""
        staging_dir = self._new_draft()
        df.write.parquet(staging_dir.location, partitionBy=partition_by)
        staging_dir.create_text(_receipt_name(receipt), receipt)
        self._install_entries(staging_dir, df.schema)

    def put_partition(self, df: DataFrame, column: str, value: str) -> None:
        """Overwrite the partition ``column=value`` with ``df``.

        ``df`` must not contain ``column``, and ``value`` must not need path escaping.
        """
        staging_dir = self._new_draft()
        df.write.parquet(f"{staging_dir.location}/{column}={value}")
        self._install_entries(staging_dir, df.schema)

    def append(self, df: DataFrame, partition_by: str) -> None:
        """Append rows with Spark's native writer. Callers that retry must tolerate duplicates."""
        # Rebalance so that tasks do not each write a small file to every partition.
        df.hint("rebalance", partition_by).write.parquet(
            self.location, "append", partition_by
        )

    def has_receipt(self, receipt: str) -> bool:
        """Return whether the write identified by ``receipt`` has been committed."""
        return self.exists() and self._folder.holds(_receipt_name(receipt))

    def finish_moves(self) -> None:
        """Complete any pending commit, including one left partly applied by an interrupted run."""
        if not self._drafts.holds(_PENDING):
            return
        manifest = json.loads(self._drafts.read_text(_PENDING))
        commit_dir = self._drafts.child(manifest["change"])
        if not commit_dir.holds(_CLEARED):
            self._folder.child(_METADATA_FILE).finish_move_to(
                commit_dir.child(_METADATA_FILE)
            )
            archive_dir = self._superseded(commit_dir.name)
            if manifest["entries"] is None:
                self._folder.finish_move_to(archive_dir)
            for name in manifest["entries"] or ():
                self._folder.child(name).finish_move_to(archive_dir.child(name))
            commit_dir.create_text(_CLEARED, "")
        commit_dir.child("rows").finish_move_to(self._folder)
        if not self.exists():
            self._folder.create_text(_METADATA_FILE, manifest["description"])
        self._drafts.child(_PENDING).finish_move_to(commit_dir.child(_PENDING))

    def _claim_folder(self) -> Folder:
        if self._folder.holds(_STARTED_MARKER):
            self._folder.move_to(self._superseded(f"_unfinished-{uuid.uuid4().hex}"))
        elif self._folder.exists():
            raise FileExistsError(
                f"{self.location} holds something other than a published table"
            )
        self._folder.create_empty(_STARTED_MARKER)
        return self._folder

    def _install_entries(self, staging_dir: Folder, schema: StructType) -> None:
        self.create_if_absent(schema)
        self._install(
            staging_dir, self._folder.read_text(_METADATA_FILE), staging_dir.names()
        )

    def _install(
        self, staging_dir: Folder, metadata_json: str, entries: list[str] | None
    ) -> None:
        commit_id = posixpath.basename(posixpath.dirname(staging_dir.location))
        manifest = {
            "change": commit_id,
            "entries": entries,
            "description": metadata_json,
        }
        self._drafts.create_text(_PENDING, json.dumps(manifest))
        self.finish_moves()

    def _description(self) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_METADATA_FILE))

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self.schema
        if not paths:
            return constant_table(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _new_draft(self) -> Folder:
        return self._drafts.child(f"{uuid.uuid4().hex}/rows")

    def _superseded(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.beside('_superseded')}/{name}")


def _serialize_metadata(
    schema: StructType, properties: dict[str, Any], buckets: BucketSpec | None = None
) -> str:
    metadata = {"schema": schema.jsonValue(), "properties": properties}
    if buckets:
        metadata["buckets"] = asdict(buckets)
    return json.dumps(metadata, indent=2, default=str)


def _receipt_name(receipt: str) -> str:
    return f"_receipt-{quote(receipt, safe='')}"
