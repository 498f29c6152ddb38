"""Group articles into contracts.

An article is a full contract or a part of one. Articles with the same corpus and title form one
contract, ordered by ``article_id``. Titles can be heavily skewed: a placeholder title may cover
any fraction of the corpus. Only ``assemble_contracts`` builds such a contract as a single string,
because its callers require one, and it does so by concatenating blocks in a final step. Everything
else uses ``Contracts``, which keeps oversized contracts in parts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal, ordered_concat
from clausemill.functions.keywords import title_type
from clausemill.functions.text import first_words
from clausemill.operators.skew import BLOCK_BITS, top_n_per_group
from clausemill.runtime import (
    MAX_LOOKUP_ROWS,
    broadcast_if_small,
    collect_if_small,
    materialize,
    stage,
)
from clausemill.taxonomy import CONTRACT_TYPES, UNKNOWN

CONTRACT_KEY = ["corpus", "filename"]
MIN_CLASS_SIZE = 5
MAX_PARTS_PER_ROW = 256
# A Spark row must be smaller than 2**31 bytes. This limit leaves room for the other columns.
MAX_TEXT_BYTES = 2_000_000_000
IS_TRAINING = "corpus = 'train'"
IS_TEST = "corpus = 'test'"
HAS_TEXT = "array_max(paragraphs.context) IS NOT NULL"

_IS_CONTRACT_PART = f"title IS NOT NULL AND {HAS_TEXT}"
_MAX_INLINED_CLASSES = 500

DataFrameTransform = Callable[[DataFrame], DataFrame]


class OversizedContractError(ValueError):
    """Raised when a contract is too large to assemble into a single string."""


@dataclass(frozen=True)
class ContractRows:
    """Per-contract data, stored so that no row aggregates an unbounded number of articles.

    ``whole`` has one row per regular contract, with the key columns and the ``content`` column. ``parts`` has
    multiple rows per oversized contract, with the same keys, or is None if there are none. Keys are never null.
    """

    content: ClassVar[str]
    whole: DataFrame
    parts: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.whole.sparkSession

    @property
    def keys(self) -> list[str]:
        return [name for name in self.whole.columns if name != self.content]

    def transform(self, func: DataFrameTransform) -> Self:
        """Apply ``func`` to both ``whole`` and ``parts``. It must depend only on the key columns."""
        return type(self)(
            func(self.whole), None if self.parts is None else func(self.parts)
        )

    def where(self, condition: Column | str) -> Self:
        return self.transform(lambda df: df.where(condition))

    def with_key(self, name: str, value: Column) -> Self:
        return self.transform(lambda df: df.withColumn(name, value))

    def materialized(self) -> Self:
        """Materialize to Parquet so the key columns can be read without scanning the content."""
        return self.transform(lambda df: stage(df, "contracts"))

    def derive(
        self, whole_transform: DataFrameTransform, parts_transform: DataFrameTransform
    ) -> DataFrame:
        """Apply separate transforms to ``whole`` and ``parts`` and union the results."""
        result = whole_transform(self.whole)
        return (
            result
            if self.parts is None
            else result.unionByName(parts_transform(self.parts))
        )

    def names(self) -> DataFrame:
        """Return the key columns, one row per contract."""
        return self.derive(
            lambda whole: whole.drop(self.content),
            lambda parts: parts.select(*self.keys).distinct(),
        )


class Contracts(ContractRows):
    """Contract ``text``. Oversized contracts are stored as one row per article, with ``position`` and ``text``."""

    content = "text"

    def openings(self, n_words: int) -> DataFrame:
        """Return one row per contract, truncated to ``n_words`` words for models with a limited input length."""
        return self.derive(
            lambda whole: whole.withColumn("text", first_words("text", n_words)),
            lambda parts: get_leading_text_from_parts(parts, self.keys, n_words),
        )


def get_leading_text_from_parts(
    parts: DataFrame, keys: Sequence[str], n_words: int
) -> DataFrame:
    """Return the first ``n_words`` words per key. They span at most that many parts, so the rest are not shuffled."""
    truncated_parts = parts.withColumn("text", first_words("text", n_words))
    leading_parts = top_n_per_group(
        truncated_parts, keys, [F.col("text") == "", "position"], n_words
    )
    concatenated_text = ordered_concat("\n", "text", ["position"])
    return leading_parts.groupBy(*keys).agg(
        first_words(concatenated_text, n_words).alias("text")
    )


def article_text() -> Column:
    """Concatenate an article's non-null paragraph contexts with newlines."""
    return F.concat_ws("\n", "paragraphs.context")


def select_contract_parts(articles: DataFrame) -> DataFrame:
    """Filter to articles that have a title and text, adding the ``filename`` and ``text`` columns."""
    return articles.where(_IS_CONTRACT_PART).withColumns(
        {"filename": F.col("title"), "text": article_text()}
    )


def assemble_contracts(
    articles: DataFrame,
    order: Sequence[str] = ("article_id",),
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Return one row per corpus, title and ``by`` group, with the full ``text`` and ``n_paragraphs``.

    Articles of oversized contracts are first concatenated into blocks in parallel; see ``assemble_blocks``.
    """
    whole, blocks = assemble_blocks(articles, order, by, block)
    if blocks is None:
        return whole
    paragraph_count = F.sum("n_paragraphs").alias("n_paragraphs")
    return whole.unionByName(
        concat_blocks(stage(blocks, "blocks"), by, paragraph_count)
    )


def assemble_blocks(
    articles: DataFrame,
    order: Sequence[str] = ("article_id",),
    by: Sequence[str] = (),
    block: Column | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular contracts fully assembled, and oversized contracts, if any, as one row per ``block``.

    ``block`` must increase with ``order`` and cover a bounded number of articles. It defaults to article ID ranges.
    """
    oversized_titles = _find_oversized_titles(articles, MAX_PARTS_PER_ROW)
    if oversized_titles is None:
        return concat_articles(articles, order, by), None
    regular_articles, oversized_articles = (
        articles.join(oversized_titles, oversized_titles.columns, how)
        for how in ("left_anti", "left_semi")
    )
    oversized_articles = oversized_articles.withColumn(
        "block", F.shiftright("article_id", BLOCK_BITS) if block is None else block
    )
    return concat_articles(regular_articles, order, by), concat_articles(
        oversized_articles, order, [*by, "block"]
    )


def concat_blocks(
    blocks: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Concatenate each contract's blocks into one ``text``. Fail fast, naming the contract, if one is too large."""
    sizes = blocks.groupBy(*CONTRACT_KEY).agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    if oversized := sizes.where(F.col("bytes") > MAX_TEXT_BYTES).first():
        raise OversizedContractError(
            f"The title {oversized.filename!r} of the corpus {oversized.corpus!r} gathers {oversized.bytes:,} bytes, "
            "too many for one value. Leave it out, or use gather, which keeps it in parts."
        )
    return blocks.groupBy(*CONTRACT_KEY, *by).agg(
        ordered_concat("\n", "text", ["block"]).alias("text"), *agg_exprs
    )


def concat_articles(
    articles: DataFrame,
    order: Sequence[str] = ("article_id",),
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Like ``assemble_contracts``, but in one aggregation, for groups of bounded size such as those within one file.

    ``tasks`` sets the partition count, which Spark would otherwise base on data size rather than downstream work.
    """
    parts = select_contract_parts(articles)
    return (
        (parts.repartition(tasks, *CONTRACT_KEY) if tasks else parts)
        .groupBy(*CONTRACT_KEY, *by)
        .agg(
            ordered_concat("\n", "text", list(order)).alias("text"),
            F.expr("sum(size(array_compact(paragraphs.context))) AS n_paragraphs"),
        )
    )


def group_into_contracts(
    articles: DataFrame,
    by: Sequence[str] = (),
    max_parts: int = MAX_PARTS_PER_ROW,
    tasks: int | None = None,
) -> Contracts:
    """Group articles into contracts, keeping those with more than ``max_parts`` articles in parts.

    ``by`` lists additional key columns, which must be functionally dependent on the title. Oversized
    contracts are detected without reading any text.
    """
    oversized_titles = _find_oversized_titles(articles, max_parts)
    if oversized_titles is None:
        return Contracts(_assemble_whole_contracts(articles, by, tasks))
    regular_articles, oversized_articles = (
        articles.join(oversized_titles, oversized_titles.columns, how)
        for how in ("left_anti", "left_semi")
    )
    parts = select_contract_parts(oversized_articles).select(
        *CONTRACT_KEY, *by, F.col("article_id").alias("position"), "text"
    )
    # Operators read the parts several times, so materialize them to avoid repeated full corpus scans.
    return Contracts(
        _assemble_whole_contracts(regular_articles, by, tasks),
        materialize(parts.repartition(tasks, "position") if tasks else parts),
    )


def _find_oversized_titles(articles: DataFrame, max_parts: int) -> DataFrame | None:
    """Return the ``(corpus, title)`` join keys with more than ``max_parts`` articles, or None if there are none."""
    counts = articles.where("title IS NOT NULL").groupBy("corpus", "title").count()
    oversized_titles = counts.where(F.col("count") > max_parts).drop("count")
    collected_titles = collect_if_small(oversized_titles, MAX_LOOKUP_ROWS)
    if collected_titles is None:
        # AQE only splits skewed join keys when the join inputs are plain scans.
        return materialize(oversized_titles.hint("rebalance"))
    return (
        F.broadcast(articles.sparkSession.createDataFrame(collected_titles))
        if collected_titles.num_rows
        else None
    )


def _assemble_whole_contracts(
    articles: DataFrame, by: Sequence[str], tasks: int | None
) -> DataFrame:
    return concat_articles(articles, by=by, tasks=tasks).drop("n_paragraphs")


def label_titles(
    articles: DataFrame, contract_types: Sequence[str] = CONTRACT_TYPES
) -> DataFrame:
    """Label each distinct title with its contract type, using both substring and whole-word matching."""
    titles = (
        articles.where("title IS NOT NULL")
        .select(F.col("title").alias("filename"))
        .distinct()
    )
    return titles.withColumns(
        {
            "contract_type": title_type("filename", contract_types),
            "whole_word_type": title_type("filename", contract_types, whole_words=True),
        }
    )


def is_eligible_class(min_class_size: int) -> Column:
    """Check that ``contract_type`` is known and has enough ``contracts`` to train on."""
    return (F.col("contract_type") != UNKNOWN) & (F.col("contracts") >= min_class_size)


def class_counts(
    articles: DataFrame,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Count contracts per corpus and type, with their ``share`` of the corpus and a ``kept`` eligibility flag."""
    counts = _count_contracts_per_type(
        _count_parts_per_contract(_with_contract_type(articles, contract_types))
    )
    share = F.col("contracts") / F.sum("contracts").over(Window.partitionBy("corpus"))
    return counts.withColumns(
        {"share": share, "kept": is_eligible_class(min_class_size)}
    ).drop("most_parts")


def get_labelled_articles(
    articles: DataFrame,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    min_class_size: int = MIN_CLASS_SIZE,
    names: DataFrame | None = None,
) -> DataFrame:
    """Label articles with their title's contract type, keeping known types with enough contracts in their corpus.

    Types are counted first, so ineligible articles are dropped before any text is shuffled. If ``names`` (the
    labelled contracts' keys and types) is provided, it is counted instead of the articles.
    """
    typed_articles = _with_contract_type(articles, contract_types)
    part_counts = (
        _count_parts_per_contract(typed_articles)
        if names is None
        else names.withColumn("count", F.lit(1))
    )
    return _filter_eligible_classes(typed_articles, part_counts, min_class_size)[0]


def get_labelled_contracts(
    articles: DataFrame,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    min_class_size: int = MIN_CLASS_SIZE,
    tasks: int | None = None,
) -> Contracts:
    """Return the labelled contracts used as input to the classifiers and the index."""
    typed_articles = _with_contract_type(articles, contract_types)
    labelled_articles, may_be_oversized = _filter_eligible_classes(
        typed_articles, _count_parts_per_contract(typed_articles), min_class_size
    )
    by = ["contract_type"]
    return (
        group_into_contracts(labelled_articles, by, tasks=tasks)
        if may_be_oversized
        else Contracts(_assemble_whole_contracts(labelled_articles, by, tasks))
    )


def get_labelled_filenames(
    articles: DataFrame,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Return ``(corpus, filename, contract_type)`` for the labelled contracts, materialized from a single scan."""
    part_counts = materialize(
        _count_parts_per_contract(_with_contract_type(articles, contract_types))
    )
    eligible_contracts, _ = _filter_eligible_classes(
        part_counts, part_counts, min_class_size
    )
    return eligible_contracts.selectExpr("corpus", "title AS filename", "contract_type")


def _with_contract_type(
    articles: DataFrame, contract_types: Sequence[str]
) -> DataFrame:
    return articles.withColumn("contract_type", title_type("title", contract_types))


def _count_parts_per_contract(typed_articles: DataFrame) -> DataFrame:
    return (
        typed_articles.where(_IS_CONTRACT_PART)
        .groupBy("corpus", "contract_type", "title")
        .count()
    )


def _count_contracts_per_type(part_counts: DataFrame) -> DataFrame:
    grouped_by_type = part_counts.groupBy("corpus", "contract_type")
    return grouped_by_type.agg(
        F.expr("count(*) AS contracts"), F.expr("max(count) AS most_parts")
    )


def _filter_eligible_classes(
    rows: DataFrame, part_counts: DataFrame, min_class_size: int
) -> tuple[DataFrame, bool]:
    """Return the rows of eligible types and whether any contract of those types may be oversized."""
    eligible_classes = _count_contracts_per_type(part_counts).where(
        is_eligible_class(min_class_size)
    )
    collected_classes = collect_if_small(eligible_classes, _MAX_INLINED_CLASSES)
    if collected_classes is None:
        return (
            rows.join(
                broadcast_if_small(eligible_classes),
                ["corpus", "contract_type"],
                "left_semi",
            ),
            True,
        )
    class_rows = collected_classes.to_pylist()
    class_keys = typed_literal(
        [[row["corpus"], row["contract_type"]] for row in class_rows],
        "array<array<string>>",
    )
    eligible_rows = rows.where(
        F.array_contains(class_keys, F.array("corpus", "contract_type"))
    )
    return eligible_rows, any(
        row["most_parts"] > MAX_PARTS_PER_ROW for row in class_rows
    )
