"""Ingestion and deduplication of the shop's event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, to_date

from metricworks.operators.joins import equi_join
from metricworks.plans.conversion.event_counts import is_notice
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import AB_EVENTS
from metricworks.sources.scratch import temporary_table
from metricworks.streaming.batches import FILES_PER_BATCH, run_batches

DATE_COLUMN = "event_date"


def stream_event_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate user actions and append them to ``landed_events``.

    The table is partitioned by ``event_date``, and a duplicate has the same date as the original
    however late it arrives. Each batch is therefore checked only against its own date partitions,
    the stream is stateless, and replaying a batch is idempotent.
    """
    table = JobOutput(spark, output).table("landed_events")
    table.create_if_absent(f"{AB_EVENTS.ddl}, {DATE_COLUMN} date")
    actions_df = AB_EVENTS.read_stream(spark, source, files_per_batch).filter(
        ~is_notice()
    )

    def append_new_events(batch_df: DataFrame, _: int) -> None:
        observation = Observation()
        join_keys = AB_EVENTS.schema.names
        distinct_df = batch_df.distinct().withColumn(DATE_COLUMN, to_date("event_dt"))
        with temporary_table(
            spark,
            distinct_df.observe(
                observation, collect_set(DATE_COLUMN).alias(DATE_COLUMN)
            ),
        ) as staged_df:
            existing_df = table.read_partitions(
                DATE_COLUMN, observation.get[DATE_COLUMN]
            )
            # Put the batch on the right so Spark can broadcast it and avoid shuffling the history.
            duplicates_df = equi_join(
                existing_df, staged_df, join_keys, "semi", match_nulls=True
            )
            table.append(
                equi_join(
                    staged_df, duplicates_df, join_keys, "anti", match_nulls=True
                ),
                DATE_COLUMN,
            )

    run_batches(actions_df, append_new_events, table, every_seconds)
    return table.read().drop(DATE_COLUMN)
