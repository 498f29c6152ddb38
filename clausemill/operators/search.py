"""Chunk and contract search for a table of questions ``(query_id, question)``."""

from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf, sizes_to_offsets, from_rows
from clausemill.functions.common import let, ordered_concat
from clausemill.functions.prompts import format_excerpt
from clausemill.functions.text import SlidingWindow, has_word, normalize_whitespace
from clausemill.functions.vectors import DIMENSIONS, is_searchable, norm
from clausemill.models.interfaces import Encoder
from clausemill.operators.chunks import CHUNK, chunk_id, chunk_texts, word_chunks
from clausemill.operators.inference import ENCODER_BATCH_SIZE, embed_text
from clausemill.operators.metrics import COMPARISON_DECIMALS
from clausemill.operators.neighbours import TopK
from clausemill.operators.skew import top_n_per_group
from clausemill.operators.terms import (
    Bags,
    Vocabulary,
    term_vector,
    term_vectors,
    explode_vector,
)
from clausemill.runtime import broadcast_if_small
from clausemill.taxonomy import UNKNOWN

DEFAULT_TOP_K = 5


def get_searchable_items(
    chunks: DataFrame, *extra_cols: Column | str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the chunks that have a valid embedding, as the item side of a top-k join."""
    valid_chunks = chunks.where(is_searchable("embedding", dimensions))
    return valid_chunks.select(
        F.col("chunk_id").alias("item_id"),
        F.col("embedding").alias("vector"),
        *extra_cols,
    )


def embed_questions(
    questions: DataFrame, encoder: Encoder, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(query_id, vector)`` for each non-null question that has a searchable embedding."""
    non_null_questions = questions.where("question IS NOT NULL")
    encoded = non_null_questions.select(
        "query_id", *keep, embed_text("question", encoder).alias("vector")
    )
    return encoded.where(is_searchable("vector", encoder.dimensions))


def search_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    within_type: bool = False,
    one_per_contract: bool = False,
) -> DataFrame:
    """Return the exact ``k`` nearest chunks for each question, by squared Euclidean ``distance``.

    With ``within_type``, a question that has a ``contract_type`` only matches chunks of that type. With
    ``one_per_contract``, only each contract's nearest chunk is kept, and chunks with a null filename are dropped.
    """
    queries = embed_questions(
        questions, encoder, keep=["contract_type"] if within_type else []
    )
    constraint_cols = []
    if within_type:
        scopes = F.when(F.col("contract_type").isNotNull(), F.array("contract_type"))
        queries = queries.select("query_id", "vector", scopes.alias("scopes"))
        constraint_cols.append(F.col("contract_type").alias("scope"))
    if one_per_contract:
        chunks = chunks.where("filename IS NOT NULL")
        constraint_cols.append(F.col("filename").alias("source"))
    items = get_searchable_items(
        chunks, *constraint_cols, dimensions=encoder.dimensions
    )
    details = chunks.selectExpr(
        "chunk_id AS item_id", "filename", "contract_type", "text"
    )
    hits = TopK(k, one_per_source=one_per_contract).join(queries, items, details)
    return _format_chunk_hits(hits, "filename", "contract_type", "text")


def search_documents(
    questions: DataFrame,
    documents: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    window: SlidingWindow = CHUNK,
) -> DataFrame:
    """Search a ``(doc_id, text)`` table in one pass, without a collection. Distances are rounded to 9 decimals."""
    chunks = chunk_texts(documents.select("doc_id", "text"), window)
    encoded = chunks.select(
        chunk_id("doc_id").alias("item_id"),
        embed_text("text", encoder, 1_024).alias("vector"),
    )
    items = encoded.where(is_searchable("vector", encoder.dimensions))
    hits = TopK(k, round_costs=True).join(embed_questions(questions, encoder), items)
    doc_id = F.regexp_replace("item_id", r"_chunk_\d+\z", "").cast(
        documents.schema["doc_id"].dataType
    )
    return _format_chunk_hits(hits.withColumn("doc_id", doc_id), "doc_id")


def keyword_search(
    questions: DataFrame, bags: Bags, vocabulary: Vocabulary, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each question's top ``k`` contracts from a single corpus, by TF-IDF cosine similarity (``score``).

    Questions and contracts are joined on shared terms. If the query terms are small enough to broadcast, each
    task sums the scores for its own partition of contracts and emits at most ``k`` rows per question.
    """
    queries = questions.where("question IS NOT NULL").withColumn(
        "vector", term_vector("question", vocabulary)
    )
    query_terms = queries.select("query_id", explode_vector()).withColumnRenamed(
        "weight", "asked_weight"
    )
    postings = (
        term_vectors(bags, vocabulary)
        .repartition("filename")
        .select("filename", explode_vector())
    )
    scores = (
        postings.join(broadcast_if_small(query_terms), "term_index")
        .groupBy("filename", "query_id")
        .agg(F.expr("sum(weight * asked_weight) AS score"))
        .withColumn("order", F.floor(F.col("score") * -(10**COMPARISON_DECIMALS) + 0.5))
    )
    return top_n_per_group(scores, ["query_id"], ["order", "filename"], k).select(
        "query_id", "rank", "filename", "score"
    )


def with_retrieved_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each non-null question with its hits' ``chunk_ids`` and cited excerpts (``context``), in rank order."""
    contexts = hits.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id")))["chunk_id"].alias(
            "chunk_ids"
        ),
        ordered_concat(
            "", format_excerpt(F.col("filename"), F.col("text")), ["rank"]
        ).alias("context"),
    )
    joined = questions.where("question IS NOT NULL").join(contexts, "query_id", "left")
    return joined.selectExpr(
        "query_id",
        "question",
        "coalesce(chunk_ids, array()) AS chunk_ids",
        "coalesce(context, '') AS context",
    )


def describe_collection(chunks: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Summarise chunk counts, searchable chunks and embedding norms for each contract type."""
    with_norms = chunks.withColumn(
        "length", F.when(is_searchable("embedding", dimensions), norm("embedding"))
    )
    return with_norms.groupBy(
        F.coalesce("contract_type", F.lit(UNKNOWN)).alias("contract_type")
    ).agg(
        F.count("*").alias("chunks"),
        F.count_distinct("filename").alias("contracts"),
        F.count("length").alias("searchable"),
        F.expr("count_if(text IS NULL OR filename IS NULL) AS incomplete"),
        F.min("length").alias("min_norm"),
        F.max("length").alias("max_norm"),
    )


def compute_retrieval_recall(
    paragraphs: DataFrame, encoder: Encoder, window: SlidingWindow = CHUNK
) -> DataFrame:
    """Compute recall@1, recall@5 and MRR per clause for the chunk that contains the labelled answer.

    Chunks are ranked within their own paragraph. Each paragraph is chunked and encoded once, in a single row,
    for all of its questions.
    """

    def encode_groups(groups: pa.Array) -> list[np.ndarray]:
        rows = groups.to_pylist()
        texts = list(chain.from_iterable(rows))
        starts = range(0, len(texts), ENCODER_BATCH_SIZE)
        vectors = np.vstack(
            [
                encoder.encode(texts[start : start + ENCODER_BATCH_SIZE])
                for start in starts
            ]
        )
        return [
            vectors[start:end]
            for start, end in pairwise(sizes_to_offsets([len(row) for row in rows]))
        ]

    def rank_chunks(questions: pa.Array, chunks: pa.Array) -> pa.Array:
        rankings = [
            (-query_vectors @ chunk_vectors.T)
            .round(COMPARISON_DECIMALS)
            .argsort(axis=1, kind="stable")
            for query_vectors, chunk_vectors in zip(
                encode_groups(questions), encode_groups(chunks)
            )
        ]
        question_rankings = from_rows(list(chain.from_iterable(rankings)), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(ranking) for ranking in rankings]), question_rankings
        )

    answered = F.filter(
        "questions", lambda qa: has_word(F.get(qa["answers"], 0)["text"])
    )
    inputs = F.struct(
        answered.alias("questions"),
        word_chunks("context", window)["text"].alias("chunks"),
    )
    # A second chunk requires more than window.step words, and each takes at least two bytes (character plus space).
    long_paragraphs = paragraphs.where(F.octet_length("context") > 2 * window.step)
    eligible = long_paragraphs.select(F.inline(F.array(inputs))).where(
        "size(questions) > 0 AND size(chunks) > 1"
    )
    rankings = batch_udf(rank_chunks, "array<array<int>>", batch_size=16)(
        "questions.question", "chunks"
    )
    ranked = eligible.withColumn("rankings", rankings)
    examples = ranked.select(
        "chunks", F.inline(F.arrays_zip("questions", "rankings")).alias("qa", "ranking")
    )
    answer_rank = let(
        normalize_whitespace(F.col("qa.answers")[0]["text"]),
        lambda answer: F.array_position(
            F.transform("ranking", lambda i: F.col("chunks")[i].contains(answer)), True
        ),
    )
    return (
        examples.select("qa.clause", answer_rank.alias("place"))
        .groupBy("clause")
        .agg(
            F.count("*").alias("examples"),
            F.expr("avg(int(place = 1)) AS recall_at_1"),
            F.expr("avg(int(place BETWEEN 1 AND 5)) AS recall_at_5"),
            F.expr("avg(if(place > 0, 1 / place, 0)) AS mrr"),
        )
    )


def _format_chunk_hits(hits: DataFrame, *detail_cols: str) -> DataFrame:
    return hits.selectExpr(
        "query_id", "rank", "item_id AS chunk_id", *detail_cols, "cost AS distance"
    )
