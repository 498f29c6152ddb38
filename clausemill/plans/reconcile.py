"""Reconcile a supplier's delivery manifest with the files received, and load the matching files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.corpus_json import OK
from clausemill.operators.deliveries import validate_files, get_rejected_files
from clausemill.plans.corpus import InvalidDeliveryError
from clausemill.runtime import stage
from clausemill.sources.deliveries import decode_file_body
from clausemill.sources.store import StoredTable
from clausemill.sources.trees import FileTree

MISSING, UNLISTED = "missing", "unlisted"


def reconcile_deliveries(
    root: str, manifest: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Compare the manifest's ``path`` column with the files under ``root``, and load the listed files.

    Paths are relative to the root and matched literally, with no globbing, escaping or hidden-file filtering. They
    are only matched against the directory listing, so a manifest cannot access files outside the root. Paths are
    deduplicated, and null or empty paths are ignored.

    Writes and returns ``report``: one row per listed or existing ``path``, with its ``status`` (``missing``,
    ``unlisted``, ``ok``, ``unreadable`` or ``bad_layout``), ``n_bytes`` and ``n_articles``. Invalid files are written
    to ``quarantine`` and articles from valid files to ``delivered``. Unlisted files are never opened. With ``strict``,
    a missing or invalid file raises an error; the report and quarantine are still written, but no articles are.
    """
    spark = manifest.sparkSession
    tree = FileTree.at(spark, root)
    listed_paths = manifest.where("path != ''").select(
        "path", F.lit(True).alias("listed")
    )
    all_paths = listed_paths.unionByName(
        tree.files(spark, hidden=True), allowMissingColumns=True
    )
    paths = all_paths.groupBy("path").agg(
        F.max("n_bytes").alias("n_bytes"), F.expr("count(listed) > 0 AS is_listed")
    )
    paths = stage(paths, "reconciled-paths")
    is_matched = F.expr("is_listed AND n_bytes IS NOT NULL")

    files = tree.read(paths.where(is_matched)).select(
        "path", "n_bytes", decode_file_body()
    )
    validated = stage(validate_files(files), "checked-files")
    StoredTable(spark, f"{output}/quarantine").replace(
        get_rejected_files(validated).hint("rebalance")
    )

    matched = validated.select(
        "path", "status", "n_bytes", F.array_size("articles").alias("n_articles")
    )
    status = F.when(F.col("is_listed"), MISSING).otherwise(UNLISTED).alias("status")
    unmatched = paths.where(~is_matched).select("path", status, "n_bytes")
    report_table = StoredTable(spark, f"{output}/report")
    report = report_table.replace(
        matched.unionByName(unmatched, allowMissingColumns=True)
    )
    if strict and (
        failure := report.where(~F.col("status").isin(OK, UNLISTED)).first()
    ):
        raise InvalidDeliveryError(
            f"{failure.path} is {failure.status}; see {report_table.folder.path}."
        )

    articles = validated.select(
        "path", F.posexplode("articles").alias("article_pos", "article")
    )
    StoredTable(spark, f"{output}/delivered").replace(
        articles.select("path", "article_pos", "article.*")
    )
    return report
