"""Validate delivered files and extract their articles and contracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.corpus_json import OK, parse_corpus_file
from clausemill.functions.keywords import title_type
from clausemill.operators.contracts import CONTRACT_KEY, concat_articles
from clausemill.runtime import broadcast_if_small
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CONTRACT_TYPES

FILE_ORDER = ["source_file", "article_pos"]
DELIVERY_ORDER = ["exported_at", "source_file"]


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``status`` and parsed ``articles``. Only rejected files keep their ``body``."""
    # A generator blocks predicate pushdown, so each file is parsed once regardless of downstream filters.
    parsed_files = deliveries.select(
        "*", F.inline(F.array(parse_corpus_file(F.col("body"))))
    )
    return parsed_files.withColumn("body", F.when(F.col("status") != OK, F.col("body")))


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.where(F.col("status") != OK).drop("articles")


def explode_delivered_articles(validated_files: DataFrame) -> DataFrame:
    """Explode accepted files into one row per article, with its position in the file."""
    articles = validated_files.select(
        "*", F.posexplode("articles").alias("article_pos", "article")
    )
    return articles.select(
        *FILE_ORDER, "corpus", "exported_at", "article.title", "article.paragraphs"
    )


def with_article_metadata(
    articles: DataFrame, contract_types: Sequence[str] = CONTRACT_TYPES
) -> DataFrame:
    """Add ``contract_type`` (derived from the title), ``n_paragraphs`` and ``n_questions``."""
    return articles.withColumns(
        {
            "contract_type": title_type("title", contract_types),
            "n_paragraphs": F.size("paragraphs"),
            "n_questions": F.size(F.flatten("paragraphs.qas")),
        }
    )


def get_latest_versions(articles: DataFrame) -> DataFrame:
    """Return each contract's ``text`` and delivery columns from the latest delivery that has text for it."""
    versions = concat_articles(articles, order=["article_pos"], by=DELIVERY_ORDER)
    latest_versions = versions.groupBy(*CONTRACT_KEY).agg(
        F.max(F.struct(*DELIVERY_ORDER, "text")).alias("version")
    )
    return latest_versions.select(*CONTRACT_KEY, "version.*")


def filter_newer_versions(versions: DataFrame, table: StoredTable) -> DataFrame:
    """Keep versions that are new or come from a later delivery than the stored one. Reads ``versions`` twice.

    The stored table is filtered to the delivered titles at scan time.
    """
    stored_versions = table.read(
        only=broadcast_if_small(versions.select(*CONTRACT_KEY))
    )
    stored_deliveries = stored_versions.groupBy(*CONTRACT_KEY).agg(
        F.max(F.struct(*DELIVERY_ORDER)).alias("stored_delivery")
    )
    is_newer = F.col("stored_delivery").isNull() | (
        F.struct(*DELIVERY_ORDER) > F.col("stored_delivery")
    )
    return (
        versions.join(stored_deliveries, CONTRACT_KEY, "left")
        .where(is_newer)
        .drop("stored_delivery")
    )
