"""Distributed listing, reading and writing of directory trees of any size.

Spark's built-in file sources list on the driver, treat paths as glob patterns, and skip empty files and names
that begin with ``_`` or ``.``. Here the executors do the I/O, listings are DataFrames, and paths are literal.
"""

import math
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clausemill.runtime import stage
from clausemill.sources.files import Folder

PAGE_ENTRIES = 10_000
HIDDEN_PREFIXES = (".", "_")

_ENTRY_SCHEMA = "path string, n_bytes bigint, modified_at timestamp"
_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_HEAD_BYTES = 64 << 10


@dataclass(frozen=True)
class FileTree:
    """The files under a ``root`` directory. All paths are relative to it and use ``/`` as the separator."""

    system: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "FileTree":
        """Return the tree rooted at ``folder``, resolving the path as Spark does."""
        uri = urlsplit(Folder(spark, folder).uri().replace("s3a://", "s3://", 1))
        if uri.scheme == "file":
            return cls(LocalFileSystem(), unquote(uri.path))
        return cls(*FileSystem.from_uri(uri.geturl()))

    def files(
        self,
        spark: SparkSession,
        hidden: bool = False,
        page_entries: int = PAGE_ENTRIES,
    ) -> DataFrame:
        """Recursively list each file's ``path``, ``n_bytes`` and ``modified_at``. Raise if the root is missing.

        Files and directories whose names begin with ``_`` or ``.`` are skipped unless ``hidden`` is set.
        The traversal is breadth-first: each level's directories are distributed across the cluster, and their entries
        are staged before the next level starts. A mounted directory is read in pages of ``page_entries``. Metadata is
        fetched immediately for the first page only; the remaining lookups are distributed with the next level. Other
        file systems return all direct children of a directory at once.
        """
        if self.system.get_file_info(self.root).type != FileType.Directory:
            raise FileNotFoundError(f"There is no folder {self.root}.")

        def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            paths = (path for batch in batches for path in batch["path"].to_pylist())
            entries = (
                entry for path in paths for entry in self._look_at(path, page_entries)
            )
            included_entries = (
                entry for entry in entries if hidden or not _is_hidden(entry[0])
            )
            for page in batched(included_entries, page_entries):
                yield pa.RecordBatch.from_struct_array(pa.array(page, _ENTRY_TYPE))

        levels = []
        pending = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
        n_pending = 1
        while n_pending:
            metrics = Observation()
            is_pending = F.isnull("n_bytes")
            level = pending.mapInArrow(list_level, _ENTRY_SCHEMA).observe(
                metrics, F.count_if(is_pending).alias("unseen")
            )
            level = stage(level, "listing")
            levels.append(level.where(~is_pending))
            n_pending = metrics.get["unseen"]
            n_partitions = min(max(n_pending, 1), spark.sparkContext.defaultParallelism)
            pending = level.where(is_pending).select("path").repartition(n_partitions)
        return reduce(DataFrame.union, levels)

    def file(self, spark: SparkSession, path: str) -> DataFrame | None:
        """Return a single-row listing for ``path``, or None if there is no such file."""
        info = self.system.get_file_info(self._located(path))
        if not info.is_file:
            return None
        return spark.createDataFrame(
            pa.Table.from_struct_array(pa.array([_to_entry(path, info)], _ENTRY_TYPE)),
            _ENTRY_SCHEMA,
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Add each file's ``content`` to a listing. Only metadata is shuffled, into partitions sized by file bytes."""
        schema = StructType([*files.schema, *StructType.fromDDL("content binary")])

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                boundaries = (
                    np.flatnonzero(
                        np.diff(
                            np.cumsum(batch["n_bytes"].to_numpy()) // _BYTES_PER_BATCH
                        )
                    )
                    + 1
                )
                for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                    batch_slice = batch.slice(start, end - start)
                    contents = [
                        self._content(path) for path in batch_slice["path"].to_pylist()
                    ]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

        n_files, n_bytes = files.agg(F.count("*"), F.sum("n_bytes")).first()
        n_partitions = math.ceil(
            ((n_bytes or 0) + n_files * _HEAD_BYTES) / _BYTES_PER_TASK
        )
        n_partitions = max(
            n_partitions,
            min(n_files, files.sparkSession.sparkContext.defaultParallelism),
            1,
        )
        return files.repartition(n_partitions).mapInArrow(read_files, schema)

    def write(self, df: DataFrame, path: Column, content: Column) -> int:
        """Write one file per row and return the file count. A null ``content`` produces an empty file.

        Each file is written to a hidden temporary path and then renamed, so streaming readers never see a partial
        file and task retries are idempotent.
        """

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                target_paths = [
                    self._located(name) for name in batch["path"].to_pylist()
                ]
                for parent in set(map(posixpath.dirname, target_paths)):
                    self.system.create_dir(parent)
                for target_path, body in zip(target_paths, batch["content"]):
                    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
                    with self.system.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(body.as_py() or b"")
                    self.system.move(temp_path, target_path)
                yield pa.record_batch({"files": [batch.num_rows]})

        self.system.create_dir(self.root)
        files = df.select(path.alias("path"), content.cast("binary").alias("content"))
        return (
            files.mapInArrow(write_files, "files bigint").agg(F.sum("files")).first()[0]
            or 0
        )

    def _located(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"The path {path!r} leads out of {self.root}.")
        return f"{self.root}/{path}" if path else self.root

    def _content(self, path: str) -> bytes:
        with self.system.open_input_stream(
            self._located(path), compression=None
        ) as stream:
            return stream.read()

    def _look_at(self, path: str, page_entries: int) -> Iterable[tuple]:
        """Yield a file's entry or a directory's direct children. Entries without a size still need to be visited."""
        info = self.system.get_file_info(self._located(path))
        if info.is_file:
            yield _to_entry(path, info)
        elif info.type == FileType.Directory and isinstance(
            self.system, LocalFileSystem
        ):
            with os.scandir(info.path) as children:
                for index, child in enumerate(children):
                    child_info = (
                        self.system.get_file_info(child.path)
                        if index < page_entries
                        else FileInfo(child.path)
                    )
                    yield _to_entry(posixpath.join(path, child.name), child_info)
        elif info.type == FileType.Directory:
            for child in self.system.get_file_info(FileSelector(info.path)):
                yield _to_entry(posixpath.join(path, child.base_name), child)


def _to_entry(path: str, info: FileInfo) -> tuple:
    return (path, info.size, info.mtime) if info.is_file else (path, None, None)


def _is_hidden(path: str) -> bool:
    return posixpath.basename(path).startswith(HIDDEN_PREFIXES)
