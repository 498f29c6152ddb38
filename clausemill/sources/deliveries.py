"""Read and write delivered JSON files, laid out as ``FOLDER/CORPUS/FILE`` or as one file per corpus.

All delivery readers return ``(source_file, corpus, exported_at, body)``, one row per file. ``source_file`` is the
path relative to the corpus folder, ``exported_at`` is the modification time in UTC, and ``body`` is null if
the file is not valid UTF-8.

Explicitly specified files are read regardless of name. When listing a folder, names starting with ``_`` or ``.``
are skipped as marker files or incomplete uploads, and the remaining names are percent-decoded.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.session import copy_session
from clausemill.sources.files import Folder
from clausemill.sources.trees import HIDDEN_PREFIXES, FileTree

FILES_PER_BATCH = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_EMPTY_NAME_PLACEHOLDER = "%"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files recursively. Files directly under ``folder`` use the folder's name as their corpus."""
    tree = FileTree.at(spark, folder)
    return _tree_to_deliveries(tree, tree.read(tree.files(spark)))


def read_named_files(spark: SparkSession, files: Mapping[str, str] | str) -> DataFrame:
    """Read one file per corpus, from a corpus-to-path mapping or a folder whose file names are the corpus names."""
    if isinstance(files, str):
        return read_deliveries(spark, files).withColumn("corpus", F.col("source_file"))

    def read_corpus_file(corpus: str, path: str) -> DataFrame:
        parent, _, name = Folder(spark, path).qualified().rpartition("/")
        tree = FileTree.at(spark, parent)
        if (file := tree.file(spark, name)) is None:
            raise FileNotFoundError(
                f"There is no file {path} for the corpus {corpus!r}."
            )
        return _to_deliveries(tree.read(file), F.col("path"), F.lit(corpus))

    return reduce(
        DataFrame.union, (read_corpus_file(*entry) for entry in files.items())
    )


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream files from ``folder`` regardless of modification time. Files must be moved into it atomically.

    A zero-byte file triggers a micro-batch but produces no row, so also pass the folder to the streaming job as
    ``watched``. By default, Spark lists a batch's files with one task per file, which takes far longer than reading
    them, so the stream uses a copy of the session with one listing task per core.
    """
    session = copy_session(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    files = session.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **options)
    files = files.withColumnRenamed("modificationTime", "modified_at")
    return _to_deliveries(
        files, *_parse_delivery_path(F.col("path"), Folder(spark, folder).qualified())
    )


def empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files, which indicate failed exports but are skipped by the streaming source."""
    tree = FileTree.at(spark, folder)
    return _tree_to_deliveries(
        tree, tree.files(spark).where("n_bytes = 0").withColumn("content", F.lit(b""))
    )


def write_deliveries(deliveries: DataFrame, folder: str, by_corpus: bool = True) -> int:
    """Write each ``body`` to ``folder/corpus/source_file`` or ``folder/source_file`` and return the file count."""
    path_columns = ["corpus", "source_file"] if by_corpus else ["source_file"]
    path = F.concat_ws("/", *(_escape(F.col(name)) for name in path_columns))
    return FileTree.at(deliveries.sparkSession, folder).write(
        deliveries, path, F.col("body")
    )


def read_delivery_list(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Read each expected file's ``path`` from a manifest: text with one path per line, or a ``*.parquet`` table."""
    if manifest_path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(manifest_path).select("path")
    return spark.read.text(manifest_path).toDF("path")


def decode_file_body() -> Column:
    """Decode a file's ``content`` as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.col("content").cast("string")).alias("body")


def _escape(name: Column) -> Column:
    """Percent-encode a name to prevent path traversal and keep it from being treated as a hidden file or glob."""
    escaped = F.replace(
        F.replace(F.url_encode(name), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )
    for prefix in HIDDEN_PREFIXES:
        escaped = F.regexp_replace(escaped, f"^[{prefix}]", f"%{ord(prefix):02X}")
    return F.when(name == "", _EMPTY_NAME_PLACEHOLDER).otherwise(escaped)


def _unescape(segment: Column) -> Column:
    decoded = F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    return F.when(segment == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        F.coalesce(decoded, segment)
    )


def _parse_delivery_path(path: Column, root: str) -> tuple[Column, Column]:
    """Extract ``source_file`` and ``corpus`` from a path that starts with ``root``."""
    segments = F.split(path, "/")
    corpus_index = F.least(F.lit(root.count("/") + 2), F.size(segments) - 1)
    relative_segments = F.transform(
        F.slice(segments, corpus_index + 1, F.size(segments)), _unescape
    )
    return F.array_join(relative_segments, "/"), _unescape(
        F.element_at(segments, corpus_index)
    )


def _tree_to_deliveries(tree: FileTree, files: DataFrame) -> DataFrame:
    return _to_deliveries(
        files,
        *_parse_delivery_path(F.concat(F.lit(f"{tree.root}/"), "path"), tree.root),
    )


def _to_deliveries(files: DataFrame, source_file: Column, corpus: Column) -> DataFrame:
    modified_utc = F.convert_timezone(
        None, F.lit("UTC"), F.col("modified_at").cast("timestamp_ntz")
    )
    path_columns = (source_file.alias("source_file"), corpus.alias("corpus"))
    return files.select(
        *path_columns, modified_utc.alias("exported_at"), decode_file_body()
    )
