"""Access to the tables in the input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clausemill.sources.files import Folder
from clausemill.sources.schemas import TABLES
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CLAUSE_TYPES, CONTRACT_TYPES

MAX_CATEGORIES = 1_000
# Spark's minimum split size for a scan, regardless of the processing cost per row.
_BYTES_PER_SCAN_TASK = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_FILES_TO_INSPECT = 32


class Tables:
    """Resolves table ``NAME`` to ``NAME.parquet`` (a file or directory), falling back to the stored table ``NAME``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def has(self, name: str) -> bool:
        return self.folder.exists(f"{name}.parquet") or self.folder.exists(name)

    def size(self, name: str) -> int:
        return self.folder.size(
            f"{name}.parquet" if self.folder.exists(f"{name}.parquet") else name
        )

    def read(self, name: str) -> DataFrame:
        if self.folder.exists(f"{name}.parquet"):
            return self.spark.read.schema(TABLES[name]).parquet(
                f"{self.folder.path}/{name}.parquet"
            )
        return StoredTable(self.spark, f"{self.folder.path}/{name}").read()

    def tasks(self, name: str) -> int | None:
        """Return a size-based partition count if scanning the table would leave cores idle, otherwise None."""
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = self.size(name)
        if (
            size_bytes >= cores * _BYTES_PER_SCAN_TASK
            and not self._has_fewer_row_groups(name, cores)
        ):
            return None
        return min(cores, size_bytes // _MIN_BYTES_PER_TASK + 1)

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for expensive per-row processing.

        The table is repartitioned by its first column only if its scan would leave cores idle.
        """
        df = self.read(name)
        n_partitions = self.tasks(name)
        return df.repartition(n_partitions, df.columns[0]) if n_partitions else df

    def contract_types(self) -> list[str]:
        """Return contract types in match priority order, or the defaults if the table does not exist."""
        return self._categories("contract_types", CONTRACT_TYPES)

    def clause_types(self) -> list[str]:
        """Return tracked clause types in match priority order, or the defaults if the table does not exist."""
        return self._categories("clause_types", CLAUSE_TYPES)

    def _has_fewer_row_groups(self, name: str, threshold: int) -> bool:
        pattern = (
            f"{name}.parquet"
            if self.folder.is_file(f"{name}.parquet")
            else f"{name}.parquet/*.parquet"
        )
        has_few_files = (
            0 < self.folder.count(pattern) < min(threshold, _MAX_FILES_TO_INSPECT)
        )
        return has_few_files and self.folder.row_groups(pattern) < threshold

    def _categories(self, name: str, default: Sequence[str]) -> list[str]:
        if not self.has(name):
            return list(default)
        rows = self.read(name).take(MAX_CATEGORIES + 1)
        if len(rows) > MAX_CATEGORIES:
            raise ValueError(f"{name} has more than {MAX_CATEGORIES:,} rows.")
        return [category for _, category in sorted(rows)]
