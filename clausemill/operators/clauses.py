"""Aggregate clause annotations by contract, contract type and filer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.operators.contracts import CONTRACT_KEY, select_contract_parts
from clausemill.operators.questions import get_clause_paragraphs, explode_by_question
from clausemill.taxonomy import ALL, CLAUSE_TYPES


def _explode_clause_answers(
    articles: DataFrame, clause_types: Sequence[str]
) -> DataFrame:
    """Return one row per annotated answer, plus a row with a null ``wording`` for each unanswered question."""
    examples = explode_by_question(get_clause_paragraphs(articles, clause_types))
    return examples.select(
        "*", F.posexplode_outer("answers.text").alias("answer_pos", "wording")
    )


def build_clause_register(
    labelled_articles: DataFrame,
    clause_types: Sequence[str] = CLAUSE_TYPES,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return the status and first wording of every clause for each contract in ``labelled_articles``.

    Pass ``names`` (the contracts' keys and types) to avoid a second scan of the articles.
    """
    clause_wordings = (
        _explode_clause_answers(labelled_articles, clause_types)
        .groupBy("corpus", F.col("title").alias("filename"), "clause")
        .agg(
            F.expr(
                "min_by(wording, struct(article_id, para_pos, qa_pos)) FILTER (WHERE answer_pos = 0) AS wording"
            ),
            F.count_distinct("wording").alias("n_wordings"),
        )
    )
    if names is None:
        names = (
            select_contract_parts(labelled_articles)
            .select(*CONTRACT_KEY, "contract_type")
            .distinct()
        )
    contract_clauses = names.withColumn(
        "clause", F.explode(typed_literal(list(clause_types), "array<string>"))
    )
    return contract_clauses.join(
        clause_wordings, [*CONTRACT_KEY, "clause"], "left"
    ).selectExpr(
        *CONTRACT_KEY,
        "clause",
        "contract_type",
        "CASE WHEN n_wordings > 0 THEN 'present' WHEN n_wordings = 0 THEN 'absent' ELSE 'not_asked' END AS status",
        "wording",
        "coalesce(n_wordings, 0) AS n_wordings",
    )


def compute_clause_coverage(register: DataFrame) -> DataFrame:
    """Compute each clause's presence rate per contract type and its lift over the corpus-wide rate."""
    grouping_sets = [["corpus", "clause", "contract_type"], ["corpus", "clause"]]
    counts = register.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("contracts"),
        F.expr("count_if(status != 'not_asked') AS asked"),
        F.expr("count_if(status = 'present') AS present"),
    )
    rate = F.try_divide("present", "asked")
    corpus_rate = F.max(F.when(F.col("contract_type").isNull(), rate)).over(
        Window.partitionBy("corpus", "clause")
    )
    return counts.select(
        "corpus",
        F.coalesce("contract_type", F.lit(ALL)).alias("contract_type"),
        "clause",
        "contracts",
        "asked",
        "present",
        rate.alias("rate"),
        F.try_divide(rate, corpus_rate).alias("lift"),
    )


def build_filer_profiles(
    articles: DataFrame, clause_types: Sequence[str] = CLAUSE_TYPES
) -> DataFrame:
    """Count asked and answered articles and distinct wordings per filer and clause, and get the latest wording.

    Distinct counts include the counted value in the shuffle key, which spreads a skewed filer across all tasks.
    """
    return (
        _explode_clause_answers(articles.where("filer_id IS NOT NULL"), clause_types)
        .groupBy("filer_id", "clause")
        .agg(
            F.count_distinct("article_id").alias("articles_asked"),
            F.expr(
                "count(DISTINCT article_id) FILTER (WHERE answer_pos = 0) AS articles_with"
            ),
            F.count_distinct("wording").alias("n_wordings"),
            F.expr(
                """max_by(wording, struct(received_at, article_id, -para_pos, -qa_pos))
                   FILTER (WHERE answer_pos = 0) AS latest_wording"""
            ),
        )
    )
