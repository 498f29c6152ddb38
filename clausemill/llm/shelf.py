"""Store blocks of rows in shared storage so that any task can read them without a shuffle."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clausemill.runtime import new_scratch_path
from clausemill.sources.trees import FileTree


@dataclass(frozen=True)
class Shelf:
    """A Parquet block store. Each block is written once and read directly, instead of being shuffled to every task.

    Spark writes and commits the files, so they survive executor loss. Tasks read them through Arrow's file systems.
    """

    tree: FileTree

    @classmethod
    def stock(cls, df: DataFrame, label: str) -> "Shelf":
        """Write ``df`` partitioned by the integer block id ``shelf_mark``. A block has one file per writing task."""
        path = new_scratch_path(df.sparkSession, label)
        df.write.partitionBy("shelf_mark").parquet(path)
        return cls(FileTree.at(df.sparkSession, path))

    def read(self, block_id: int) -> pa.Table:
        """Read one block, with no guaranteed row order. Raises an error if the block does not exist."""
        partition_path = f"{self.tree.root}/shelf_mark={block_id}"
        return pq.read_table(
            partition_path,
            filesystem=self.tree.system,
            partitioning=None,
            use_threads=False,
        )
