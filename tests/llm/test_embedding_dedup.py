import math
from collections import Counter

import numpy as np
import pytest

from clausemill.llm.embedding_dedup import (
    find_candidate_interval_pairs,
    embedding_components,
)
from tests.llm.builders import (
    shuffle_write_bytes,
    smallest_reachable,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("width, block_rows", [(3, 10), (64, 700)])
def test_edges_and_components_match_brute_force(many_tasks, width, block_rows):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(40, width))[rng.integers(0, 40, 1800)] + rng.normal(
        0, 0.13, (1800, width)
    )
    vectors[::3] = vectors[0]
    vectors = (vectors * rng.choice([0.5, 1, 4], (1800, 1))).astype(np.float32)
    labels = rng.choice(3, 1800, p=[0.8, 0.19, 0.01])
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1800, dtype=bool)
    )
    components = smallest_reachable(
        range(1800), np.argwhere(np.triu(adjacency)).tolist()
    )

    df = table(
        many_tasks, list(zip(range(1800), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert sorted(
        map(tuple, embedding_components(df, block_rows=block_rows).collect())
    ) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(1800)
    ]


def test_shuffle_size_does_not_grow_with_block_pair_count(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 64))
    df = table(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    shuffle_sizes = []
    for block_rows in (3000, 200):
        before = shuffle_write_bytes(spark)
        assert (
            embedding_components(df, block_rows=block_rows).where("kept").count()
            == 6000
        )
        shuffle_sizes.append(shuffle_write_bytes(spark) - before)
    assert 0 < shuffle_sizes[1] < 1.2 * shuffle_sizes[0]


def test_cosine_similarity_threshold_boundary(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, make_unit_vector(1), 1),
        (2, make_unit_vector(0.98 + 1e-12), 1),
        (3, make_unit_vector(1), 2),
        (4, make_unit_vector(0.98 - 1e-12), 2),
    ]
    actual = embedding_components(
        table(spark, rows, SCHEMA.replace("float", "double")), block_rows=1
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_prunes_distant_interval_pairs():
    positions = np.random.default_rng(0).uniform(0, 4, (20_000, 2))
    positions = positions[np.lexsort(np.floor(positions / 0.2).T[::-1])]
    n_pairs = sum(
        len(a) * len(b)
        for a, b in find_candidate_interval_pairs(
            positions, range(20_000), range(20_000), 0.2
        )
    )
    assert n_pairs < 0.15 * 20_000**2 / 2


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1.0], 1),
        (3, [1e-40, -0.0], 1),
        (3, [1e-40, -0.0], 1),
    ]
    actual = embedding_components(
        with_clashing_columns(table(spark, rows, SCHEMA))
    ).collect()
    connected = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    assert Counter(map(tuple, actual)) == Counter(singletons + connected)


def test_handles_empty_input(spark):
    assert embedding_components(table(spark, [], SCHEMA)).collect() == []
