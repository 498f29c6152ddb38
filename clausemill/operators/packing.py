"""Pack articles into JSON corpus files for external tools."""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal, let, ordered_concat
from clausemill.operators.skew import with_offsets
from clausemill.runtime import collect_bounded, materialize

ARTICLES_PER_FILE = 500


def sanitize_paragraphs(paragraphs: Column) -> Column:
    """Remove paragraph content that is invalid in the corpus file format.

    At every nesting level, null arrays become empty, and elements that are null or lack a required field are dropped.
    """

    def filter_valid(items: Column, is_valid: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.filter(items, is_valid), F.array())

    def sanitize_question(qa: Column) -> Column:
        answers = filter_valid(
            qa["answers"],
            lambda answer: answer["text"].isNotNull()
            & answer["answer_start"].isNotNull(),
        )
        return qa.withField("answers", answers)

    def sanitize_paragraph(paragraph: Column) -> Column:
        questions = filter_valid(
            paragraph["qas"], lambda qa: qa["question"].isNotNull()
        )
        return paragraph.withField("qas", F.transform(questions, sanitize_question))

    return F.transform(
        filter_valid(paragraphs, lambda paragraph: paragraph["context"].isNotNull()),
        sanitize_paragraph,
    )


def count_dropped_content(articles: DataFrame) -> DataFrame:
    """Count the ``articles``, ``paragraphs``, ``questions`` and ``answers`` dropped from each corpus's files.

    The counts include null elements and everything nested inside a dropped element.
    """

    def count_elements(column_name: str) -> list[Column]:
        questions = F.flatten(F.array_compact(F.col(column_name)["qas"]))
        answers = F.flatten(F.array_compact(questions["answers"]))
        return [
            F.coalesce(F.array_size(items), F.lit(0))
            for items in (F.col(column_name), questions, answers)
        ]

    sanitized = articles.withColumn(
        "valid",
        F.when(F.col("title").isNotNull(), sanitize_paragraphs(F.col("paragraphs"))),
    )
    level_counts = zip(
        ("paragraphs", "questions", "answers"),
        count_elements("paragraphs"),
        count_elements("valid"),
    )
    dropped_counts = (
        F.sum(before - after).alias(name) for name, before, after in level_counts
    )
    return sanitized.groupBy("corpus").agg(
        F.count_if(F.isnull("title")).alias("articles"), *dropped_counts
    )


def pack_articles(
    articles: DataFrame, articles_per_file: int = ARTICLES_PER_FILE
) -> DataFrame:
    """Pack articles with a non-null title into files in id order, returning ``corpus``, ``file_no`` and ``body``.

    Only a corpus's last file can have fewer than ``articles_per_file`` articles. Only the ids are sorted globally,
    to split each corpus into range buckets (``stretch``) aligned to file boundaries. The text is then shuffled
    once, by bucket, regardless of corpus size.
    """
    if articles_per_file < 1:
        raise ValueError("A file must hold at least one article.")
    titled_articles = articles.where("title IS NOT NULL")
    files_per_bucket, bucket = _compute_range_buckets(
        titled_articles.select("corpus", "article_id"), articles_per_file
    )
    entry = F.struct(
        "title", sanitize_paragraphs(F.col("paragraphs")).alias("paragraphs")
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("corpus", "stretch").orderBy("article_id")
        )
        - 1
    )
    file_no = F.col("stretch") * files_per_bucket + F.floor(
        row_index / articles_per_file
    )
    body = F.concat(
        F.lit('{"data":['), ordered_concat(",", "entry", ["article_id"]), F.lit("]}")
    )
    return (
        titled_articles.withColumns(
            {"stretch": bucket, "entry": F.to_json(entry, {"ignoreNullFields": "true"})}
        )
        .withColumn("file_no", file_no.cast("int"))
        .groupBy("corpus", "stretch", "file_no")
        .agg(body.alias("body"))
        .drop("stretch")
    )


def _compute_range_buckets(
    ids: DataFrame, articles_per_file: int
) -> tuple[int, Column]:
    """Return the number of files per bucket and an expression for an article's bucket within its corpus.

    There are fewer boundaries across all corpora than shuffle partitions, so they fit into the plan as a literal.
    """
    num_partitions = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # These positions follow the sort order but depend on the partitioning, so materialize them before use.
    sorted_ids = ids.orderBy("corpus", "article_id").withColumn(
        "position", F.monotonically_increasing_id()
    )
    sorted_ids = materialize(sorted_ids).withColumn("one", F.lit(1))
    files_per_bucket = max(
        math.ceil(sorted_ids.count() / articles_per_file / num_partitions), 1
    )
    is_boundary = (F.col("offset") > 0) & (
        F.col("offset") % (files_per_bucket * articles_per_file) == 0
    )
    boundary_rows = (
        with_offsets(sorted_ids, ["corpus"], "one")
        .where(is_boundary)
        .select("corpus", "article_id")
    )
    bounds_by_corpus = defaultdict(list)
    for row in (
        collect_bounded(boundary_rows, num_partitions, "stretches")
        .sort_by("article_id")
        .to_pylist()
    ):
        bounds_by_corpus[row["corpus"]].append(row["article_id"])

    bounds_map = typed_literal(bounds_by_corpus, "map<string, array<bigint>>")
    bucket = let(
        bounds_map[F.col("corpus")],
        lambda bounds: _bisect_right(bounds, F.col("article_id"), num_partitions),
    )
    return files_per_bucket, bucket


def _bisect_right(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` in a sorted array using binary search. Return 0 for a null array."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(max_size.bit_length()))]),
        F.lit(0),
        advance,
    )
