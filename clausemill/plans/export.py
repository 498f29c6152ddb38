"""Export the articles table as JSON corpus files for external fine-tuning and evaluation tools.

Like a stored table, an export is replaced atomically. Files are written to a new folder, which is published only
after they have been read back and validated, so the current export never contains files from an earlier or failed run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.operators.deliveries import explode_delivered_articles
from clausemill.operators.packing import (
    ARTICLES_PER_FILE,
    count_dropped_content,
    pack_articles,
)
from clausemill.plans.corpus import validate_deliveries
from clausemill.runtime import new_scratch_path
from clausemill.sources.deliveries import read_deliveries, write_deliveries
from clausemill.sources.store import StoredTable

# Zero-padded to fit any file number, so that file names sort in numeric order.
_FILE_NAME_FORMAT = "%010d.json"


def export_corpus(
    articles: DataFrame, output: str, articles_per_file: int = ARTICLES_PER_FILE
) -> DataFrame:
    """Replace the current export with the titled articles, as ``CORPUS/NUMBER.json`` under ``get_export_folder``.

    Content that cannot be written to a valid file is counted in the ``output/dropped`` table. Returns the articles
    as read back from the files: ``corpus``, ``file_no``, ``article_pos``, ``title`` and ``paragraphs``.
    """
    spark = articles.sparkSession
    folder_name = f"files-{uuid.uuid4().hex[:12]}"
    files = pack_articles(articles, articles_per_file).withColumn(
        "source_file", F.format_string(_FILE_NAME_FORMAT, "file_no")
    )
    write_deliveries(files, f"{output}/{folder_name}")
    written = read_deliveries(spark, f"{output}/{folder_name}")
    validated = explode_delivered_articles(
        validate_deliveries(written, new_scratch_path(spark, "export"), strict=True)
    )
    _dropped_content_table(spark, output).replace(
        count_dropped_content(articles), notes={"files": folder_name}
    )
    file_no = F.substring_index("source_file", ".", 1).cast("int").alias("file_no")
    return validated.select("corpus", file_no, "article_pos", "title", "paragraphs")


def get_export_folder(spark: SparkSession, output: str) -> str:
    """Return the path of the current export, which has the same layout as a deliveries folder."""
    folder_name = _dropped_content_table(spark, output).notes().get("files")
    if folder_name is None:
        raise FileNotFoundError(f"There is no finished export in {output}.")
    return f"{output}/{folder_name}"


def _dropped_content_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/dropped")
