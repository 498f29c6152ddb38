"""Run streaming queries with exactly-once writes to stored tables.

Spark may replay the last batch after a restart. Each table commits the batch ID atomically with that
batch's rows, so a replayed batch is detected and skipped. The stream's checkpoint is stored inside
its table's directory, so the two stay together.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clausemill.sources.store import StoredTable

# Late rows are never dropped, so state is retained indefinitely and must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A mounted file system already has atomic renames and Hadoop checksums. Spark's default mechanisms for
# both spawn a dozen processes per checkpoint file on such a file system.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming query.

    ``interval`` is the trigger interval, e.g. ``"1 minute"``. If unset, the stream processes available data and stops.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    ``light_checkpoints`` speeds up checkpointing on a mounted file system by relying only on Hadoop's checksums.
    ``sweep_seconds`` is the minimum interval between scans of a watched directory for empty files.
    """

    interval: str | None = None
    state_partitions: int | None = None
    light_checkpoints: bool = False
    sweep_seconds: float = 3600.0


AVAILABLE_NOW = StreamOptions()


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    number: int

    def is_new_to(self, table: StoredTable) -> bool:
        return table.notes().get("batch", -1) < self.number

    @property
    def stamp(self) -> dict:
        """The batch ID metadata to commit with this batch's rows."""
        return {"batch": self.number}


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger, so that a batch runs even when there is no new data."""
    heartbeats = stream.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream.unionByName(heartbeats.select(), allowMissingColumns=True)


def start(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    table: StoredTable,
    options: StreamOptions = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each batch not yet committed to ``table``.

    ``table`` must be the last table that ``process_batch`` writes to.
    """

    def process_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id)
        if batch.is_new_to(table):
            process_batch(batch)
        else:
            # A skipped batch must still be evaluated for Spark to commit the stream's state.
            batch_df.write.format("noop").mode("append").save()

    spark = stream.sparkSession
    use_light_checkpoints = options.light_checkpoints and table.folder.uri().startswith(
        "file:"
    )
    defaults = _STATE_DEFAULTS | (
        _MOUNTED_FOLDER_DEFAULTS if use_light_checkpoints else {}
    )
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch_if_new)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _START_LOCK, _override_settings(spark, settings):
        return writer.start(checkpointLocation=f"{table.folder.path}/_checkpoint")


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
