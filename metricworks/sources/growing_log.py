"""Incremental reads of an append-only, file-based log, used to keep a summary up to date.

New files may contain late-arriving rows and duplicates, but a duplicate has the same timestamp as
its original. A summary therefore needs the new files, plus only the affected days from older ones.
It keeps a manifest of the processed files and the days in each, so no other file is scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    to_date,
    unix_date,
    unix_micros,
    xxhash64,
)

from metricworks.operators.joins import join_lookup
from metricworks.sources.inputs import InputTable, Source
from metricworks.sources.scratch import materialize, materialize_observed

# Above this many files, filter by modification time range instead of by path.
_MOST_NAMED_FILES = 20_000
_NO_DAY = -(2**31)


@dataclass(frozen=True)
class LogIncrement:
    """Newly appended data: the new files' manifest (``record``) and the count of affected ``days``.

    ``rows`` holds all rows for those days, read from ``files_read`` files, with an ``is_new`` flag.
    """

    record: DataFrame
    rows: DataFrame
    days: int
    files_read: int


class HistoryChangedError(ValueError):
    """Processed files were rewritten or deleted, so the summary cannot be updated incrementally."""


class IncrementalLog:
    """Incremental reader for an input table's ``rows``, assigned to days by the ``time`` column.

    A table that is not backed by a directory, such as a view, is treated as a single file whose
    fingerprint changes whenever its rows do.
    """

    def __init__(
        self, spark: SparkSession, source: Source, table: InputTable, time: str
    ):
        self.rows = table.read(spark, source)
        self._location = table.location(spark, source)
        self._day = coalesce(unix_date(to_date(time)), lit(_NO_DAY))

    def record(self) -> DataFrame:
        """Return a manifest of each non-empty ``file``, its fingerprint ``stamp`` and ``days``."""
        return self._record_of(self.rows)

    def growth_since(self, record: DataFrame) -> LogIncrement:
        """Return the data appended since the ``record`` manifest, across any number of files.

        Raises ``HistoryChangedError`` on any change other than an append. Runs Spark jobs eagerly.
        """
        is_new = isnull("days")
        files, metrics = materialize_observed(
            self._listing().join(record, ["file", "stamp"], "full"),
            gone=count_if(isnull("modified")),
            new=count_if(is_new),
        )
        if metrics["gone"]:
            raise HistoryChangedError(
                f"{metrics['gone']} of its files have changed or gone"
            )
        all_rows_as_new = self.rows.withColumn("is_new", lit(True))
        if not metrics["new"]:
            return LogIncrement(
                record.limit(0), all_rows_as_new.limit(0), days=0, files_read=0
            )
        if not self._location:
            # The table counts as a single file, which is new only if it was previously empty.
            new_manifest = materialize(self.record())
            return LogIncrement(
                new_manifest,
                all_rows_as_new,
                len(_collect_distinct_days(new_manifest)),
                files_read=1,
            )

        new_files = files.filter(is_new)
        scanned_manifest = self._record_of(
            self.rows.filter(_file_pruning_filter(new_files))
        )
        new_manifest = materialize(
            scanned_manifest.join(new_files.select("file"), "file", "semi")
        )
        affected_days = _collect_distinct_days(new_manifest)
        should_read = is_new | arrays_overlap(
            "days", lit(affected_days).cast("array<int>")
        )
        files_to_read, metrics = materialize_observed(
            files.filter(should_read).select("file", "modified", is_new.alias("is_new"))
        )
        rows = self.rows.filter(
            _file_pruning_filter(files_to_read) & self._day.isin(affected_days)
        ).select("*", _file_path())
        flagged_rows = join_lookup(rows, files_to_read.drop("modified"), ["file"]).drop(
            "file"
        )
        return LogIncrement(
            new_manifest, flagged_rows, len(affected_days), metrics["rows"]
        )

    def _listing(self) -> DataFrame:
        if not self._location:
            return self.record().select("file", "stamp", lit(0).alias("modified"))
        reader = self.rows.sparkSession.read.option("recursiveFileLookup", True)
        return reader.load(self._location, "binaryFile").select(
            _file_path(), _file_fingerprint(), _file_modified_micros()
        )

    def _record_of(self, rows: DataFrame) -> DataFrame:
        days = collect_set(self._day).alias("days")
        if self._location:
            return rows.groupBy(_file_path(), _file_fingerprint()).agg(days)
        checksum = xxhash64(F.sum(xxhash64(*rows.columns).cast("decimal(28,0)")))
        return rows.groupBy(lit("").alias("file")).agg(checksum.alias("stamp"), days)


def _file_path() -> Column:
    return col("_metadata.file_path").alias("file")


def _file_fingerprint() -> Column:
    return xxhash64("_metadata.file_size", "_metadata.file_modification_time").alias(
        "stamp"
    )


def _file_modified_micros() -> Column:
    return unix_micros("_metadata.file_modification_time").alias("modified")


def _collect_distinct_days(record: DataFrame) -> list[int]:
    return [day for (day,) in record.select(explode("days")).distinct().collect()]


def _file_pruning_filter(files: DataFrame) -> Column:
    """Build a predicate that matches at least these files and lets Spark prune others."""
    paths = [path for (path,) in files.select("file").take(_MOST_NAMED_FILES + 1)]
    if len(paths) <= _MOST_NAMED_FILES:
        return _file_path().isin(paths)
    return _file_modified_micros().between(
        *files.agg(F.min("modified"), F.max("modified")).first()
    )
