"""Keyed output tables for streaming jobs: each micro-batch appends its changed rows.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new value of
every key that changed.  :func:`start_upserts` writes those rows into the output folder
as one partition per batch id (``batch_id=N``), replacing that partition if the batch is
replayed after a failure, so a restart from the checkpoint never writes a batch twice.
:func:`read_upserts` reads the table's current content: for every key, the row of the
latest batch that touched it.  Each batch writes only the keys it changed, so the cost
of a batch grows with the batch, not with the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.tables import SCHEMAS, table_path

BATCH_COLUMN = "batch_id"

#: Files of a table that one micro-batch takes at most, so that a backlog is worked off in steps.
MAX_FILES = 200
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Table ``name`` of ``folder`` read as a stream of Parquet files with its declared schema.

    The table may be a folder that new files are added to, or a single file in ``folder``.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
    return reader.parquet(path)


def write_batch(batch: DataFrame, batch_id: int, output: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``output``, replacing a replay.

    ``partition_by`` adds partition columns under the batch (for example a key bucket),
    so that readers can prune to the partitions they need.
    """
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(output)
    )


def start_upserts(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    name: str | None = None,
    processing_time: str | None = None,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Start writing an ``update``-mode streaming DataFrame into a keyed output table.

    By default the query processes everything available and stops; pass
    ``processing_time`` (e.g. ``"1 minute"``) to keep it running.  Unless the session names a state
    store, it is set to RocksDB, which keeps the state of all keys on disk and not in the heap.
    """
    conf = updates.sparkSession.conf
    if not conf.get(STATE_STORE, None):
        conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id) if transform else batch, batch_id, output)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def is_unwritten(error: AnalysisException) -> bool:
    """Whether reading a table failed because no micro-batch has written to it yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest_rows(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Of a log of batches, the latest row of every key."""
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys]), BATCH_COLUMN).alias("row")
    )
    return latest.select(*[F.col(k) if k in keys else F.col(f"row.{k}").alias(k) for k in columns])


def read_upserts(spark: SparkSession, output: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current content of a keyed output table: the latest row of every key."""
    return latest_rows(spark.read.parquet(output), keys, columns)
