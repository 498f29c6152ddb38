"""Jobs that ingest delivered JSON files and keep the contract table up to date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clausemill.functions.keywords import title_type
from clausemill.operators.contracts import (
    CONTRACT_KEY,
    MIN_CLASS_SIZE,
    assemble_contracts,
    assemble_blocks,
    is_eligible_class,
    concat_articles,
    concat_blocks,
    get_labelled_articles,
)
from clausemill.operators.deliveries import (
    DELIVERY_ORDER,
    FILE_ORDER,
    validate_files,
    explode_delivered_articles,
    get_latest_versions,
    filter_newer_versions,
    get_rejected_files,
)
from clausemill.operators.questions import audit_answers
from clausemill.operators.skew import with_offsets
from clausemill.runtime import materialize, stage
from clausemill.sources.deliveries import read_deliveries, read_named_files
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CONTRACT_TYPES


class InvalidDeliveryError(ValueError):
    """Raised in strict mode when a delivered file is not a valid corpus file."""


def validate_deliveries(
    deliveries: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse each file once and record rejected files with their status in ``output/quarantine``."""
    validated = stage(validate_files(deliveries), "checked-files")
    quarantine = StoredTable(deliveries.sparkSession, f"{output}/quarantine")
    rejected = quarantine.replace(get_rejected_files(validated).hint("rebalance"))
    if strict and (file := rejected.select("corpus", "source_file", "status").first()):
        raise InvalidDeliveryError(
            f"{file.corpus}/{file.source_file} is {file.status}; see {quarantine.folder.path}."
        )
    return validated


def _read_articles(
    spark: SparkSession, folder: str, output: str, strict: bool
) -> DataFrame:
    return explode_delivered_articles(
        validate_deliveries(read_deliveries(spark, folder), output, strict)
    )


def convert_corpus(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the articles in a delivery folder, with their source file positions, to ``output/delivered``."""
    articles = _read_articles(spark, folder, output, strict)
    return StoredTable(spark, f"{output}/delivered").replace(
        articles.drop("exported_at")
    )


def import_articles(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Ingest a delivery folder into ``output/articles``, the source table for all downstream jobs.

    ``article_id`` is sequential from 1, ordered by corpus, file name and position in the file.
    """
    ordered = _read_articles(spark, folder, output, strict).orderBy(
        "corpus", *FILE_ORDER
    )
    # These ids follow the sort order but depend on partitioning, so materialize them before use.
    indexed = materialize(
        ordered.withColumns(
            {"position": F.monotonically_increasing_id(), "one": F.lit(1)}
        )
    )
    articles = with_offsets(indexed, ["one"], "one").selectExpr(
        "offset + 1 AS article_id",
        "corpus",
        "bigint(NULL) AS filer_id",
        "exported_at AS received_at",
        "title",
        "paragraphs",
    )
    return StoredTable(spark, f"{output}/articles").replace(articles)


def load_contracts(
    spark: SparkSession,
    folder: str,
    output: str,
    min_class_size: int = MIN_CLASS_SIZE,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Assemble labelled contracts from a delivery folder and write them to ``output/contracts``."""
    labelled = get_labelled_articles(
        _read_articles(spark, folder, output, strict), contract_types, min_class_size
    )
    contracts = assemble_contracts(
        labelled, order=FILE_ORDER, by=["contract_type"], block=F.col("source_file")
    )
    return StoredTable(spark, f"{output}/contracts").replace(
        contracts.select(*CONTRACT_KEY, "text", "contract_type")
    )


def load_named_files(
    spark: SparkSession,
    files: Mapping[str, str] | str,
    output: str,
    min_class_size: int = MIN_CLASS_SIZE,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Like ``load_contracts``, but with one file per corpus. ``files`` is a corpus-to-path mapping or a folder.

    Returns all contracts, each with the ``class_size`` of its type within its file and a ``kept`` flag.
    """
    articles = explode_delivered_articles(
        validate_deliveries(read_named_files(spark, files), output, strict)
    )
    # Each corpus is a single file that was read as one row, so that row's size bounds every group below.
    contracts = (
        concat_articles(articles.repartition("corpus"), FILE_ORDER)
        .select(
            *CONTRACT_KEY,
            "text",
            title_type("filename", contract_types).alias("contract_type"),
        )
        .withColumn(
            "contracts",
            F.count("*").over(Window.partitionBy("corpus", "contract_type")),
        )
        .withColumn("kept", is_eligible_class(min_class_size))
    )
    contracts = stage(
        contracts.withColumnRenamed("contracts", "class_size"), "named-files"
    )
    StoredTable(spark, f"{output}/contracts").replace(
        contracts.where("kept").drop("class_size", "kept")
    )
    return contracts


def contract_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the contract table: one row per contract (or per ``block`` if oversized), with its delivery and ``action``."""
    return StoredTable(spark, f"{output}/current_contracts")


def init_contract_table(articles: DataFrame, output: str) -> None:
    """Initialize ``output/current_contracts`` from the corpus, and write digests to detect changes in later deliveries."""
    spark = articles.sparkSession
    whole, blocks = assemble_blocks(articles)
    contracts = whole.withColumn("block", F.lit(None).cast("bigint"))
    contracts = stage(
        (contracts if blocks is None else contracts.unionByName(blocks)).drop(
            "n_paragraphs"
        ),
        "starting-contracts",
    )
    contract_window = Window.partitionBy(*CONTRACT_KEY)
    digests = contracts.select(
        *CONTRACT_KEY,
        "block",
        F.octet_length("text").alias("size"),
        F.md5("text").alias("digest"),
    )
    offset_cols = {
        "start": F.sum(F.col("size") + 1).over(contract_window.orderBy("block"))
        - F.col("size"),
        "total": F.sum(F.col("size") + 1).over(contract_window) - 1,
    }
    StoredTable(spark, f"{output}/starting_digests").replace(
        digests.withColumns(offset_cols).drop("block")
    )
    metadata_exprs = (
        "CAST(NULL AS timestamp_ntz) AS exported_at",
        "string(NULL) AS source_file",
        "'kept' AS action",
    )
    contract_table(spark, output).replace(contracts.selectExpr("*", *metadata_exprs))


def upsert_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Upsert the latest delivered version of each contract into ``contract_table`` and return the table's rows.

    ``action`` is derived by comparing each contract with the initial snapshot, block by block. Rows store their
    delivery metadata, so the upsert is idempotent and handles out-of-order deliveries.
    """
    spark = deliveries.sparkSession
    table = contract_table(spark, output)
    initial_digests = StoredTable(spark, f"{output}/starting_digests").read()
    versions = stage(
        get_latest_versions(
            explode_delivered_articles(validate_deliveries(deliveries, output))
        ),
        "versions",
    )
    digests_match = F.expr(
        "bool_and(md5(substr(binary(text), int(start), size)) = digest) AS agrees"
    )
    length_matches = versions.withColumn("total", F.octet_length("text")).join(
        initial_digests, [*CONTRACT_KEY, "total"]
    )
    action = "CASE WHEN start IS NULL THEN 'inserted' WHEN agrees THEN 'unchanged' ELSE 'updated' END AS action"
    compared_versions = (
        filter_newer_versions(versions, table)
        .join(
            initial_digests.where("start = 1").select(*CONTRACT_KEY, "start"),
            CONTRACT_KEY,
            "left",
        )
        .join(
            length_matches.groupBy(*CONTRACT_KEY).agg(digests_match),
            CONTRACT_KEY,
            "left",
        )
    )
    updates = compared_versions.selectExpr(
        *CONTRACT_KEY, "text", "bigint(NULL) AS block", *DELIVERY_ORDER, action
    )
    table.merge(updates, on=CONTRACT_KEY)
    return table.read()


def merge_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Run ``upsert_deliveries`` and return each contract's full text with its ``source_file`` and ``action``."""
    contracts = upsert_deliveries(deliveries, output)
    metadata_cols = ["source_file", "action"]
    whole = contracts.where("block IS NULL").select(
        *CONTRACT_KEY, "text", *metadata_cols
    )
    return whole.unionByName(
        concat_blocks(contracts.where("block IS NOT NULL"), metadata_cols)
    )


def audit_annotations(articles: DataFrame, output: str) -> DataFrame:
    """Validate each annotated answer's offset and write those needing review to ``output/to_review``."""
    audit = materialize(audit_answers(articles))
    StoredTable(articles.sparkSession, f"{output}/to_review").replace(
        audit.where("status != 'ok'").hint("rebalance")
    )
    return audit
