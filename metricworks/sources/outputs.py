"""Publish a job's output tables and run reports."""

from __future__ import annotations

import json
import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from metricworks.session import run_concurrently
from metricworks.sources.published import PublishedTable
from metricworks.sources.scratch import scratch_location
from metricworks.sources.storage import Folder

log = logging.getLogger(__name__)

_REPORT_GLOB = "[0-9]*.json"


class JobOutput:
    """A folder of published tables, with the reports of each run under ``_reports/``.

    Without a location, the output goes to scratch space and lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or scratch_location(spark, "output")).rstrip("/")

    def table(self, name: str) -> PublishedTable:
        """Return a handle to the named table, which may not exist yet."""
        return PublishedTable(self.spark, f"{self.location}/{name}")

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows."""
        table = self.table(name)
        table.replace(df, partition_by)
        log.info("published %s", table.location)
        return table.read()

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish independent tables concurrently so that small jobs can share the cluster."""
        steps = {name: partial(self.publish, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, steps)

    def report(self, job: str, **metrics: Any) -> None:
        """Log a run's metrics and save them as the job's next numbered JSON report."""
        log.info("%s: %s", job, metrics)
        reports = self._reports(job)
        report_number = 1 + int(
            (reports.last_name(_REPORT_GLOB) or "0").removesuffix(".json")
        )
        report_json = json.dumps(metrics, indent=2, ensure_ascii=False, default=str)
        reports.create_text(f"{report_number:08d}.json", report_json)

    def for_report(self, name: str) -> dict[str, Any]:
        """Where a published table is and how many rows it has, for a report that refers to it."""
        table = self.table(name)
        return {"table": table.location, "row_count": table.read().count()}

    def last_report(self, job: str) -> dict[str, Any]:
        """Return the job's latest run report."""
        reports = self._reports(job)
        if not (filename := reports.last_name(_REPORT_GLOB)):
            raise FileNotFoundError(f"{job} has left no report in {self.location}")
        return json.loads(reports.read_text(filename))

    def _reports(self, job: str) -> Folder:
        return Folder(self.spark, f"{self.location}/_reports/{job}")
