"""Evaluate search methods, using the clause annotations as relevance judgements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.functions.keywords import first_keyword
from clausemill.models.interfaces import Encoder
from clausemill.operators.clauses import build_clause_register
from clausemill.operators.contracts import (
    Contracts,
    get_labelled_articles,
    get_labelled_contracts,
)
from clausemill.operators.metrics import ranking_scores
from clausemill.operators.search import DEFAULT_TOP_K, keyword_search, search_chunks
from clausemill.operators.skew import salted_left_join
from clausemill.operators.terms import Bags, Vocabulary
from clausemill.plans.index import add_contracts
from clausemill.runtime import materialize, new_scratch_path, run_concurrently, stage
from clausemill.sources.collection import open_collection
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CLAUSE_TYPES, CONTRACT_TYPES

SEARCH_METHODS = ["keyword", "vector"]


def evaluate_search(
    articles: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    output: str,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    clause_types: Sequence[str] = CLAUSE_TYPES,
    k: int = DEFAULT_TOP_K,
    tasks: int | None = None,
) -> DataFrame:
    """Evaluate keyword and vector search on one corpus's labelled contracts, using questions that mention a clause.

    A contract is relevant if it is annotated with that clause. Writes the top ``k`` contracts per method and
    question to ``hits``, with a relevance flag. Writes and returns ``comparison``, the metrics by method and clause,
    where ``chance`` is the expected precision of a random ranking.
    """
    spark = articles.sparkSession
    queries = questions.select(
        "query_id", "question", first_keyword("question", clause_types).alias("clause")
    )
    queries = queries.where("clause IS NOT NULL")
    labelled = get_labelled_contracts(articles, contract_types, tasks=tasks)
    # Both methods read the texts, so materialize them once; oversized contracts are already stored. A checkpoint is
    # read back row by row, whereas a Parquet scan would hold thousands of contracts in memory at a time.
    contracts = Contracts(materialize(labelled.whole), labelled.parts)
    bags = Bags.of(contracts).materialized()

    def run_keyword_search() -> DataFrame:
        return keyword_search(queries, bags, Vocabulary.fit(bags), k)

    def run_vector_search() -> DataFrame:
        collection = open_collection(
            spark, new_scratch_path(spark, "collections"), create=True
        )
        add_contracts(contracts, encoder, collection)
        return search_chunks(
            queries, collection.read(), encoder, k, one_per_contract=True
        )

    def build_judgements() -> tuple[DataFrame, dict[str, float | None]]:
        names = bags.names()
        register = build_clause_register(
            get_labelled_articles(articles, contract_types, names=names),
            clause_types,
            names,
        )
        return _build_relevance_judgements(register, clause_types)

    *rankings, (judgements, base_rates) = run_concurrently(
        spark, run_keyword_search, run_vector_search, build_judgements
    )
    keyword_hits, vector_hits = (
        ranking.select(F.lit(method).alias("method"), "query_id", "rank", "filename")
        for method, ranking in zip(SEARCH_METHODS, rankings)
    )
    hits = stage(
        keyword_hits.union(vector_hits).join(queries.drop("question"), "query_id"),
        "hits",
    )
    hits = salted_left_join(
        hits, judgements, ["clause", "filename"], salt_by="query_id"
    )
    hits = hits.select(
        "method",
        "query_id",
        "clause",
        "rank",
        "filename",
        F.expr("relevant IS TRUE AS relevant"),
    )
    hits = StoredTable(spark, f"{output}/hits").replace(hits)

    chance = F.coalesce(
        typed_literal(base_rates, "map<string, double>")[F.col("clause")], F.lit(0.0)
    )
    scores = ranking_scores(
        queries.withColumn("chance", chance), hits, SEARCH_METHODS, k
    )
    return StoredTable(spark, f"{output}/comparison").replace(scores)


def _build_relevance_judgements(
    register: DataFrame, clause_types: Sequence[str]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Compute the ``relevant`` (contract, clause) pairs and each clause's base rate across contracts in one pass.

    Duplicated clause types also keep their non-relevant pairs, so the join fans out equally for relevant and other hits.
    """
    pairs = register.selectExpr("filename", "clause", "status = 'present' AS relevant")
    observation = Observation()
    base_rates = (
        F.avg(F.when(F.col("clause") == clause, F.col("relevant").cast("int")))
        for clause in clause_types
    )
    duplicate_clauses = [
        clause for clause in clause_types if clause_types.count(clause) > 1
    ]
    pairs = pairs.observe(observation, F.array(*base_rates).alias("shares"))
    judgements = stage(
        pairs.where(F.col("relevant") | F.col("clause").isin(duplicate_clauses)),
        "judgements",
    )
    return judgements, dict(zip(clause_types, observation.get["shares"]))
