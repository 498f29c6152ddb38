import math

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm.top_k import Segment, build_postings, quantize, search_top_k
from tests.llm.builders import shuffle_write_bytes, table, with_clashing_columns

SCHEMA = "vec_id long, terms map<int, long>"


def to_sparse_rows(matrix: np.ndarray) -> list[tuple]:
    return [
        (n, [(term, weight) for term, weight in enumerate(row) if weight])
        for n, row in enumerate(matrix.tolist())
    ]


def make_segment(matrix: np.ndarray) -> Segment:
    entries = [
        [{"term": term, "weight": weight} for term, weight in terms]
        for _, terms in to_sparse_rows(matrix)
    ]
    return Segment(
        build_postings(pa.table({"id": range(len(matrix)), "entries": entries}))
    )


@pytest.mark.parametrize(
    "largest, density, query_sign", [(1000, 1.0, 1), (2, 0.2, 1), (5, 0.5, -1)]
)
def test_top_k_matches_brute_force(spark, largest, density, query_sign):
    """Cover dense signed weights, sparse weights with many ties, and queries with no positive score."""
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest * (query_sign > 0), largest + 1, (9000, 12)) * (
        rng.random((9000, 12)) < density
    )
    matrix[::3] = matrix[0]
    queries = table(
        spark, to_sparse_rows(matrix * query_sign)[::100], SCHEMA
    ).withColumnRenamed("vec_id", "query_id")
    actual = search_top_k(
        queries,
        table(spark, to_sparse_rows(matrix), SCHEMA),
        exclude_own_id=True,
        block_queries=40,
    )
    expected = []
    for query_id in range(0, 9000, 100):
        scores = matrix @ matrix[query_id] * query_sign
        top_ids = [n for n in np.argsort(-scores, kind="stable")[:11] if n != query_id][
            :10
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_many_shards_and_blocks_give_same_results_and_similar_shuffle_size(spark):
    vectors = table(
        spark,
        to_sparse_rows(np.random.default_rng(0).integers(-500, 500, (6000, 16))),
        SCHEMA,
    )
    queries = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    results, shuffle_bytes = [], []
    for options in ({}, {"shard_rows": 400, "block_queries": 4}):
        bytes_before = shuffle_write_bytes(spark)
        results.append(sorted(search_top_k(queries, vectors, **options).collect()))
        shuffle_bytes.append(shuffle_write_bytes(spark) - bytes_before)
    assert results[0] == results[1] and 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_postings_of_non_essential_terms_are_only_probed():
    rng = np.random.default_rng(0)
    matrix = np.hstack(
        [rng.integers(1, 4, (5000, 6)), 100 * (rng.random((5000, 2)) < 0.01)]
    )
    segment = make_segment(matrix)
    ids, _ = segment.at_least(110, np.arange(8), np.ones(8, np.int64))
    assert ids.tolist() == np.flatnonzero(matrix.sum(axis=1) >= 110).tolist()
    assert segment.postings_read < 0.05 * np.count_nonzero(matrix)


def test_score_overflow_raises():
    with pytest.raises(OverflowError):
        make_segment(np.array([[2**40]])).at_least(0, np.array([0]), np.array([2**40]))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1.0, -0.25]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [0.5]),
        (4, [0.5]),
        (5, [-1.0, 0.3, 9.0]),
        (None, [9.0]),
    ]
    rows += [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [math.inf]),
        (10, [-math.inf]),
    ]
    dense = table(spark, rows, "vec_id long, embedding array<float>")
    vectors = with_clashing_columns(
        dense.withColumn("terms", quantize("embedding", 10))
    )
    queries = vectors.where("vec_id IN (1, 3, 6, 8)").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert sorted(map(tuple, search_top_k(queries, vectors).collect())) == [
        *(
            (1, rank, *hit)
            for rank, hit in enumerate(
                [(1, 109), (4, 50), (2, 0), (3, 0), (5, -109)], 1
            )
        ),
        *((3, rank, rank, 0) for rank in range(1, 6)),
    ]
    assert (
        search_top_k(queries.limit(0), vectors).collect()
        == search_top_k(queries, vectors.limit(0)).collect()
        == []
    )
