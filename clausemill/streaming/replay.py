"""Parquet streaming sources that watch a directory or replay a table to backfill a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession

from clausemill.runtime import new_scratch_path
from clausemill.sources.schemas import TABLES
from clausemill.sources.tables import Tables
from clausemill.streaming.runner import StreamOptions

REPLAY_BATCHES = 3
FILES_PER_BATCH = 1_000
_MIN_FILE_BYTES = 512 << 10


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of table ``name``, regardless of modification time."""
    reader = spark.readStream.schema(TABLES[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(folder)


def replay(tables: Tables, name: str, min_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Stream all rows of a table, unchanged, in at least ``min_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a scratch directory.
    """
    spark = tables.spark
    folder = f"{tables.folder.path}/{name}.parquet"
    n_files = tables.folder.count(f"{name}.parquet/*.parquet")
    if n_files < min_batches:
        files_per_batch = math.ceil(tables.size(name) / min_batches / _MIN_FILE_BYTES)
        n_files = min_batches * min(
            files_per_batch, spark.sparkContext.defaultParallelism
        )
        folder = new_scratch_path(spark, name)
        tables.read(name).repartition(n_files).write.parquet(folder)
    return stream_table(
        spark, folder, name, min(n_files // min_batches, FILES_PER_BATCH)
    )


def replay_options(tables: Tables, name: str) -> StreamOptions:
    """Return replay options with at most one state partition per core, and fewer for a small table.

    This overrides the session's shuffle partitions. In every batch, each state partition writes files and sends the
    driver a metric for every other partition, so the overhead is quadratic in the partition count. Lightweight
    checkpoints are sufficient because a replay can be rerun.
    """
    cores = tables.spark.sparkContext.defaultParallelism
    n_partitions = min(math.ceil(tables.size(name) / _MIN_FILE_BYTES), cores)
    return StreamOptions(state_partitions=n_partitions, light_checkpoints=True)
