"""Extract paragraphs, questions and annotated answers from articles without shuffling the text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.answers import gold_answer, nearest_occurrence, valid_answers
from clausemill.functions.common import typed_literal
from clausemill.functions.keywords import first_keyword
from clausemill.runtime import collect_bounded
from clausemill.taxonomy import CLAUSE_TYPES

PARAGRAPH_KEY = ["article_id", "para_pos"]
QUESTION_KEY = [*PARAGRAPH_KEY, "qa_pos"]
REQUEST_KEY = [*PARAGRAPH_KEY, "clause"]
MAX_CONTEXT_CHARS = 8_000
_MAX_SAMPLE_SIZE = 100_000


def flatten_paragraphs(articles: DataFrame) -> DataFrame:
    """Return one row per paragraph with the article's columns, ``para_pos``, ``context`` and ``qas``."""
    exploded = articles.select(
        "*", F.posexplode("paragraphs").alias("para_pos", "paragraph")
    )
    return exploded.select("*", "paragraph.*").drop("paragraphs", "paragraph")


def flatten_questions(articles: DataFrame) -> DataFrame:
    """Return one row per question with the paragraph's columns, ``qa_pos``, the question's fields and ``gold``."""
    exploded = flatten_paragraphs(articles).select(
        "*", F.posexplode("qas").alias("qa_pos", "qa")
    )
    return exploded.select(
        "*", "qa.*", gold_answer(F.col("qa.answers")).alias("gold")
    ).drop("qas", "qa")


def fits_context_limit(max_chars: int = MAX_CONTEXT_CHARS) -> Column:
    """Return whether ``context`` fits into a single language model request."""
    return F.length("context") <= max_chars


def get_clause_paragraphs(
    articles: DataFrame, clause_types: Sequence[str] = CLAUSE_TYPES
) -> DataFrame:
    """Return paragraphs with a non-null context and at least one question about a tracked clause.

    ``questions`` holds those questions as ``(qa_pos, clause, question, answers, gold)``. They stay
    nested so that the context is processed once per paragraph rather than once per question.
    """

    def tag_question(qa: Column, position: Column) -> Column:
        return F.struct(
            position.alias("qa_pos"),
            first_keyword(qa["question"], clause_types).alias("clause"),
            qa["question"].alias("question"),
            valid_answers(qa["answers"], qa["is_impossible"]).alias("answers"),
            gold_answer(qa["answers"]).alias("gold"),
        )

    def project_paragraph(paragraph: Column, position: Column) -> Column:
        tracked_qas = F.filter(
            F.transform(paragraph["qas"], tag_question),
            lambda qa: qa["clause"].isNotNull(),
        )
        return F.struct(
            position.alias("para_pos"),
            paragraph["context"].alias("context"),
            tracked_qas.alias("questions"),
        )

    paragraphs = articles.select(
        "*", F.inline(F.transform("paragraphs", project_paragraph))
    ).drop("paragraphs")
    return paragraphs.where("context IS NOT NULL AND size(questions) > 0")


def get_evaluation_paragraphs(
    articles: DataFrame,
    clause_types: Sequence[str] = CLAUSE_TYPES,
    max_chars: int = MAX_CONTEXT_CHARS,
) -> DataFrame:
    """Return the clause paragraphs used to evaluate extractors: those within every model's context limit."""
    return get_clause_paragraphs(articles, clause_types).where(
        fits_context_limit(max_chars)
    )


def explode_by_question(paragraphs: DataFrame) -> DataFrame:
    """Explode clause paragraphs into one row per question."""
    return paragraphs.select("*", F.inline("questions")).drop("questions")


def distinct_question_clauses() -> Column:
    """Return the distinct clauses in a paragraph's ``questions``."""
    return F.array_distinct("questions.clause")


def explode_by_clause(paragraphs: DataFrame) -> DataFrame:
    """Return one row per paragraph and ``clause``, with ``questions`` filtered to that clause."""
    exploded = paragraphs.withColumn("clause", F.explode(distinct_question_clauses()))
    return exploded.withColumn(
        "questions", F.filter("questions", lambda qa: qa["clause"] == F.col("clause"))
    )


def summarize_question_tags(
    articles: DataFrame, clause_types: Sequence[str] = CLAUSE_TYPES
) -> DataFrame:
    """Return each distinct question text with its ``asked`` and ``answered`` counts and its ``clause``.

    A null clause marks annotations that do not match any tracked clause.
    """
    has_answer = F.size(valid_answers(F.col("answers"), F.col("is_impossible"))) > 0
    question_counts = (
        flatten_questions(articles)
        .where("question IS NOT NULL")
        .groupBy("question")
        .agg(F.count("*").alias("asked"), F.count_if(has_answer).alias("answered"))
    )
    return question_counts.withColumn("clause", first_keyword("question", clause_types))


def take_first_articles(articles: DataFrame, sample_size: int = 20) -> DataFrame:
    """Return the ``sample_size`` articles with the lowest ids, indexed by ``sample_pos``, as a fixed-budget sample.

    Apply this before any other filters, so that the sample does not depend on them.
    """
    lowest_ids = articles.select("article_id").orderBy("article_id").limit(sample_size)
    ids = sorted(
        collect_bounded(lowest_ids, _MAX_SAMPLE_SIZE, "sampled articles")[
            "article_id"
        ].to_pylist()
    )
    # A simple range predicate on the id is pushed down to the scan, which skips the rest of the corpus.
    sample = articles.where(F.col("article_id") <= max(ids, default=None))
    position = (
        F.array_position(typed_literal(ids, "array<bigint>"), F.col("article_id")) - 1
    )
    return sample.withColumn("sample_pos", position.cast("int"))


def audit_answers(articles: DataFrame) -> DataFrame:
    """Validate each annotated answer's offset against its context and report the actual offset."""
    answers = flatten_questions(articles).select(
        "*", F.posexplode("answers").alias("answer_pos", "answer")
    )
    context = F.col("context")
    text = F.col("answer.text")
    start = F.col("answer.answer_start")
    is_complete = context.isNotNull() & start.isNotNull() & (text != "")
    located = answers.withColumn(
        "true_start", F.when(is_complete, nearest_occurrence(context, text, start))
    )
    status = (
        F.when(F.col("true_start") == start, "ok")
        .when(F.col("true_start").isNotNull(), "shifted")
        .when(is_complete, "absent")
        .otherwise("incomplete")
    )
    audited = located.withColumns(
        {"status": status, "contradicted": F.expr("is_impossible IS TRUE")}
    )
    return audited.select(
        *QUESTION_KEY, "answer_pos", "status", "true_start", "contradicted"
    )
