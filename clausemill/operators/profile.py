"""Funnel report of record counts per corpus at each pipeline stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.common import let
from clausemill.functions.keywords import first_keyword, title_type
from clausemill.functions.text import words
from clausemill.operators.chunks import CHUNK, MIN_CHUNK_CHARS
from clausemill.operators.contracts import (
    CONTRACT_KEY,
    HAS_TEXT,
    MIN_CLASS_SIZE,
    article_text,
    is_eligible_class,
)
from clausemill.operators.questions import MAX_CONTEXT_CHARS
from clausemill.operators.skew import top_n_per_group
from clausemill.runtime import stage
from clausemill.taxonomy import CLAUSE_TYPES, CONTRACT_TYPES

# A chunk with more words than this always meets MIN_CHUNK_CHARS, regardless of word length.
_TAIL_WORDS = MIN_CHUNK_CHARS // 2


def compute_dataset_counts(
    articles: DataFrame,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    clause_types: Sequence[str] = CLAUSE_TYPES,
) -> DataFrame:
    """Return one row of counts per corpus. ``n_shared`` counts contracts also in another corpus (data leakage).

    The text is scanned once and reduced to per-article statistics, without shuffling it or building chunks.
    """
    article_stats = stage(
        compute_article_stats(articles, clause_types), "article-sizes"
    )
    is_shared = F.count("*").over(Window.partitionBy("filename")) > 1
    type_counts = (
        _count_chunks(article_stats.where("filename IS NOT NULL"))
        .withColumns(
            {
                "is_shared": is_shared,
                "contract_type": title_type("filename", contract_types),
            }
        )
        .groupBy("corpus", "contract_type")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS contracts",
                    "count_if(is_shared) AS n_shared",
                    "sum(chunks) AS chunks",
                ),
            )
        )
    )
    is_eligible = is_eligible_class(MIN_CLASS_SIZE)
    metrics = {
        "n_articles": F.col("articles"),
        "n_contracts": F.col("contracts"),
        "n_shared": F.col("n_shared"),
        "n_labelled": F.when(is_eligible, F.col("contracts")),
        "n_classes": F.when(is_eligible, 1),
        "n_chunks": F.when(is_eligible, F.col("chunks")),
        "n_examples": F.col("n_examples"),
        "n_pairs": F.col("n_pairs"),
    }
    article_counts = article_stats.selectExpr(
        "corpus", "1 AS articles", "n_examples", "n_pairs"
    )
    by_corpus = type_counts.unionByName(
        article_counts, allowMissingColumns=True
    ).groupBy("corpus")
    return by_corpus.agg(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        )
    )


def compute_article_stats(
    articles: DataFrame, clause_types: Sequence[str] = CLAUSE_TYPES
) -> DataFrame:
    """Return each article's contract ``filename`` (if any), word count, trailing word lengths and question counts."""

    def accumulate_question_counts(acc: Column, paragraph: Column) -> Column:
        tracked_qas = F.filter(
            paragraph["qas"],
            lambda qa: first_keyword(qa["question"], clause_types).isNotNull(),
        )
        fits_context = F.length(paragraph["context"]) <= MAX_CONTEXT_CHARS
        return let(
            F.coalesce(
                F.when(paragraph["context"].isNotNull(), F.array_size(tracked_qas)),
                F.lit(0),
            ),
            lambda count: F.array(
                acc[0] + count, acc[1] + F.when(fits_context, count).otherwise(0)
            ),
        )

    def compute_word_stats(word_array: Column) -> Column:
        tail = F.slice(
            word_array,
            F.greatest(F.size(word_array) - _TAIL_WORDS, F.lit(0)) + 1,
            _TAIL_WORDS,
        )
        return F.struct(
            F.size(word_array).alias("n_words"),
            F.reverse(F.transform(tail, F.length)).alias("last_lengths"),
        )

    return articles.select(
        "corpus",
        "article_id",
        F.when(F.expr(HAS_TEXT), F.col("title")).alias("filename"),
        let(words(article_text()), compute_word_stats).alias("sizes"),
        F.aggregate(
            "paragraphs", F.array(F.lit(0), F.lit(0)), accumulate_question_counts
        ).alias("asked"),
    ).selectExpr(
        "corpus",
        "article_id",
        "filename",
        "sizes.*",
        "asked[0] AS n_examples",
        "asked[1] AS n_pairs",
    )


def _count_chunks(article_stats: DataFrame) -> DataFrame:
    """Count the ``chunks`` per contract.

    Only the last chunk can be below the minimum length, which is checked using the trailing word lengths.
    """
    word_counts = article_stats.groupBy(*CONTRACT_KEY).agg(
        F.sum("n_words").alias("n_words")
    )
    tail_lengths = (
        top_n_per_group(
            article_stats.where("n_words > 0"),
            CONTRACT_KEY,
            [F.desc("article_id")],
            _TAIL_WORDS,
        )
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(rank, last_lengths))).last_lengths) AS last_lengths"
            )
        )
    )
    remainder = (F.col("n_words") % CHUNK.step).cast("int")
    tail_chars = F.aggregate(
        F.slice("last_lengths", 1, remainder),
        remainder - 1,
        lambda acc, length: acc + length,
    )
    tail_chunk_count = F.when(
        (remainder > _TAIL_WORDS) | (tail_chars >= MIN_CHUNK_CHARS), 1
    ).otherwise(0)
    chunk_count = F.expr(f"n_words DIV {CHUNK.step}") + tail_chunk_count
    return word_counts.join(tail_lengths, CONTRACT_KEY, "left").select(
        *CONTRACT_KEY, chunk_count.alias("chunks")
    )
