"""Shared streaming utilities: new-key detection and exactly-once micro-batch processing."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from metricworks.functions.columns import alias_columns
from metricworks.session import SHUFFLE_PARTITIONS, overridden
from metricworks.sources.published import PublishedTable
from metricworks.sources.storage import Folder

FILES_PER_BATCH = 1000
# Batch timestamp column, available to the aggregates passed to ``aggregate_with_new_key_flag``.
BATCH_COLUMN = "_batch"
# Table property recording the last batch compacted into a table that lags behind its stream.
COMPACTED_UNTIL_KEY = "folded_until"

# Use RocksDB because state that never expires would outgrow the default on-heap state store.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each batch's distinct keys with their running aggregates and an ``is_new`` flag.

    ``dropDuplicates`` would also find new keys, but it shuffles every duplicate of a key to one
    task, whereas an aggregation combines them map-side. The current timestamp is constant within a
    batch, even on replay, so it distinguishes a key's first batch from later ones.
    """
    timestamped_df = stream_df.withColumn(BATCH_COLUMN, current_timestamp())
    is_new = F.min(BATCH_COLUMN) == F.max(BATCH_COLUMN)
    return timestamped_df.groupBy(*keys).agg(
        is_new.alias("is_new"), *alias_columns(aggregates)
    )


def run_batches(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    table: PublishedTable,
    every_seconds: int | None,
    state_partitions: int | None = None,
) -> None:
    """Apply each micro-batch to ``table`` exactly once, storing the checkpoint next to the table.

    The last batch is replayed after a restart, so ``apply_batch`` must be idempotent. If its final
    step replaces ``table`` and sets the ``batch_id`` property, already committed batches are
    skipped instead. A batch from a stateful stream should be read only once.
    """
    spark = table.spark
    checkpoint = table.beside("_checkpoints")
    if (
        table.properties.keys() & {"batch_id", COMPACTED_UNTIL_KEY}
        and not Folder(spark, checkpoint).exists()
    ):
        # Batch IDs would restart from 0, so the first batches would be treated as already applied.
        raise FileNotFoundError(
            f"{checkpoint} is gone; start over with a new output folder"
        )

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.properties.get("batch_id", -1):
            apply_batch(batch_df, batch_id)
        else:
            # Streaming state only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply_once)
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    if state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    # A streaming query copies the session config when it starts.
    with _QUERY_START_LOCK, overridden(spark, settings):
        if every_seconds is None:
            query = writer.trigger(availableNow=True).start()
        else:
            query = writer.trigger(processingTime=f"{every_seconds} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
