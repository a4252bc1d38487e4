"""Micro-batch ingestion of incoming files into warehouse tables.

Each streaming job has a dedicated warehouse section, which also stores its checkpoints. When
restarted on the same warehouse, a job resumes after the last committed batch. Spark replays an
interrupted batch, and the batch label makes its writes idempotent.
"""

from __future__ import annotations

import posixpath
import threading
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kennelworks.datasets import Dataset
from kennelworks.functions.times import parse_timestamp_ntz
from kennelworks.operators.frames import literal_table
from kennelworks.shelter import Shelter
from kennelworks.sources.tables import stream_table
from kennelworks.storage import is_local, temporary_results
from kennelworks.warehouse import Warehouse

LATE_THRESHOLD_HOURS = 72

# Duplicates can arrive at any time, so deduplication state never expires and must be stored off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings. Without ``poll_every`` (e.g. '1 minute'), the job stops once caught up."""

    files_per_batch: int = 10_000
    poll_every: str | None = None


AVAILABLE_NOW = TriggerConfig()
SINGLE_BATCH = TriggerConfig(files_per_batch=2**30)


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and the handler that writes its micro-batches to a table.

    ``handle`` takes the batch and its label. It must label all its writes and write ``table`` last.
    Each ``series`` has its own checkpoint and labels.
    """

    table: str
    rows: DataFrame
    handle: Callable[[DataFrame, str], object]
    series: str = ""


def stream_feed(
    shelter: Shelter, dataset: Dataset, trigger: TriggerConfig
) -> DataFrame:
    return stream_table(
        shelter.spark,
        shelter.folder,
        dataset.feed_table,
        dataset.feed_types,
        trigger.files_per_batch,
    )


def is_late() -> Column:
    """Return whether a valid feed record exceeds the lateness threshold, or null if it has no timestamp."""
    return F.col("received_at") > parse_timestamp_ntz(F.col("datetime")) + F.expr(
        f"INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs so that streaming queries inherit them at startup."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and committing the default 200 is slow on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    sink: Sink, warehouse: Warehouse, trigger: TriggerConfig
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{sink.series}batch-{batch_id}"
        if warehouse.has_label(sink.table, label):
            # A replayed batch must still be evaluated, or Spark will not commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_results():
                sink.handle(batch_df, label)

    trigger_kwargs = (
        {"processingTime": trigger.poll_every}
        if trigger.poll_every
        else {"availableNow": True}
    )
    return (
        sink.rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            posixpath.join(warehouse.root, "checkpoints", sink.series + sink.table),
        )
        .trigger(**trigger_kwargs)
        .start()
    )


def run_streams(warehouse: Warehouse, trigger: TriggerConfig, *sinks: Sink) -> None:
    """Run one query per sink concurrently until all terminate. If one fails, the others are stopped."""
    with warehouse.as_only_writer(), ExitStack() as stack:
        active_queries = []
        with _state_store_defaults(warehouse.spark):
            for sink in sinks:
                active_queries.append(_start_query(sink, warehouse, trigger))
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    for sink in sinks:
        if not warehouse.exists(sink.table):
            # No files have arrived yet; create an empty table so downstream reads do not fail.
            sink.handle(
                literal_table(warehouse.spark, [], sink.rows.schema.toDDL()), "no-input"
            )


def process_new_files(
    shelter: Shelter,
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Pass the stream's files not yet ingested into ``table`` to ``handler`` as one batch; see `Sink`.

    Progress is checkpointed per source directory and resets when the table is rebuilt.
    """
    series = f"{warehouse.generation(table)}-{zlib.crc32(shelter.folder.encode()):08x}-"
    run_streams(warehouse, SINGLE_BATCH, Sink(table, df, handler, series))
