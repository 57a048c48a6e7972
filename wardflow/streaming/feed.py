"""Shared file source, checkpointing and upsert sink for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.session import temporary_settings
from wardflow.sources.files import escape_glob
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.tables import SCHEMAS

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keys are never evicted from state, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream a source table's Parquet files, reading any backlog in size-limited micro-batches."""
    # Raise maxFileAge because the default skips files with timestamps more than a week old.
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="100000d"
    )
    # Use a glob so the path can also be a single file, which the file source otherwise rejects.
    return reader.parquet(f"{escape_glob(data_dir)}/{table_name}[.]parquet")


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that incrementally updates a result table.

    `folder` holds the table and the checkpoint. A job restarted with the same folder resumes from
    the checkpoint without losing or duplicating rows. Jobs with few keys can set
    `state_partitions` below the session's shuffle partition count. State is stored in RocksDB
    unless the session configures its own state store provider.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    state_partitions: int | None = None

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # A streaming query captures the session settings at startup, so overrides can be temporary.
        settings = (
            {}
            if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_ROCKSDB_STATE_SETTINGS)
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with temporary_settings(self.spark, settings):
            return writer.trigger(**trigger_options).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query triggered every `interval`; call `read` for current results."""
        return self._start(processingTime=interval)


def get_result_table_path(folder: str) -> str:
    """Return the path of a streaming job's result table."""
    return f"{folder}/table"


def build_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    state_partitions: int | None = None,
) -> StreamingJob:
    """Build a job that upserts only the changed rows of a streaming aggregate into a `KeyedTable`.

    No watermark is set because late data must never be dropped, so state retains every key.
    """
    table = KeyedTable(
        aggregated_df.sparkSession,
        get_result_table_path(folder),
        aggregated_df.schema,
        key_columns,
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamingJob(table.spark, writer, folder, table.read, state_partitions)
