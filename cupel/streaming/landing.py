"""Landing zone sources and helpers for streaming them into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cupel.schemas import varchar_to_string
from cupel.session import changed_settings
from cupel.storage.scratch import scratch_step
from cupel.storage.warehouse import Warehouse

# Writes a micro-batch under a batch ID. Returns True if it was written, or False if it was already committed.
StoreBatch = Callable[[DataFrame, str], bool]

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LandingZone:
    """A folder where a source system delivers complete files.

    If ``poll_every`` is set to a trigger interval, such as ``"1 minute"``, the stream keeps running. Otherwise it
    processes the available files and stops, which suits scheduled jobs.
    """

    folder: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        ).option("maxFileAge", "36500d")

    def read_parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream the folder's Parquet files with the given schema."""
        return self.reader(spark).schema(varchar_to_string(schema)).parquet(self.folder)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    landing: LandingZone,
    name: str,
    store_batch: StoreBatch,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each micro-batch of ``stream_df`` to ``store_batch``."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_step(warehouse.spark):
            is_new_batch = store_batch(batch_df, f"{name}#{batch_number}")
        if not is_new_batch:
            # A replayed batch must still be evaluated so that stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": landing.poll_every}
        if landing.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.queryName(f"{warehouse.name}_{name}")
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    writer = writer.option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    ).trigger(**trigger)
    # Use RocksDB because state never expires and would outgrow the heap. A query keeps the config it starts with.
    with changed_settings(
        stream_df.sparkSession,
        {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER},
    ):
        return writer.start()


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries if isinstance(queries, list) else [queries]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
