"""Test top-k joins, clustering and approximate search against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clausemill.operators import cells as cell_operators
from clausemill.operators.cells import Cells, CellTree
from clausemill.operators.neighbours import TopK
from clausemill.operators.precedents import find_similar_passages
from clausemill.operators.search import embed_questions
from clausemill.plans import index
from clausemill.queries import search, search_sql
from clausemill.queries.inputs import Inputs
from tests.builders import make_df, collect_tuples
from tests.compare import run_sql


def read_valid_chunks(folder: str) -> list[dict]:
    chunks = run_sql(
        folder,
        "SELECT * FROM stored_chunks WHERE len(embedding) = 384 ORDER BY chunk_id",
    )
    chunks = [
        chunk | {"embedding": np.array(chunk["embedding"], float)} for chunk in chunks
    ]
    return [
        chunk
        for chunk in chunks
        if np.isfinite(chunk["embedding"]).all() and chunk["embedding"].any()
    ]


def make_passages(spark, vectors, filenames):
    rows = [
        (f"c{i:05d}", None, name, None, list(vector))
        for i, (vector, name) in enumerate(zip(vectors, filenames))
    ]
    chunks = [
        {
            "chunk_id": row[0],
            "filename": row[2],
            "embedding": np.float32(row[4]).astype(float),
        }
        for row in rows
    ]
    return make_df(spark, rows, "stored_chunks"), chunks


def good_neighbour_rate(neighbours_df, chunks: list[dict]) -> float:
    vectors = np.array([chunk["embedding"] for chunk in chunks])
    filenames = np.array([chunk["filename"] for chunk in chunks])
    index_by_id = {chunk["chunk_id"]: i for i, chunk in enumerate(chunks)}
    hits_by_chunk = defaultdict(list)
    in_tolerance = []
    for row in neighbours_df.orderBy("rank").collect():
        hits_by_chunk[index_by_id[row.chunk_id]].append(row)
    for i in range(len(chunks)):
        distances = np.where(
            filenames == filenames[i], np.inf, ((vectors - vectors[i]) ** 2).sum(axis=1)
        )
        exact, hits = np.sort(distances[np.isfinite(distances)])[:3], hits_by_chunk[i]
        assert len({hit.neighbour_id for hit in hits}) == len(hits) == len(exact)
        true_distances = sorted(
            distances[index_by_id[hit.neighbour_id]] for hit in hits
        )
        assert [hit.distance for hit in hits] == pytest.approx(true_distances)
        in_tolerance += [
            hit.distance <= 1.1 * best + 1e-5 for hit, best in zip(hits, exact)
        ]
    return np.mean(in_tolerance)


@pytest.mark.parametrize("max_broadcast", [1_000, 0], ids=["broadcast", "tiles"])
@pytest.mark.parametrize("rule", ["plain", "scopes", "source", "one_per_source"])
def test_top_k_matches_brute_force(spark, rule, max_broadcast):
    rng = np.random.default_rng(3)
    scopes = [None, [], ["x"], ["x", "y"], ["nowhere"]]
    items = [
        (f"i{i:03d}", list(rng.integers(3, size=2) * 1.0), "xyz"[i % 3], f"s{i % 7}")
        for i in range(90)
    ]
    queries = [
        (i, list(rng.integers(3, size=2) * 1.0), scopes[i % 5], f"s{i % 9}")
        for i in range(25)
    ]
    expected = []
    for query_id, vector, query_scopes, query_source in queries:
        hits = {}
        ranked = sorted(
            (np.sum(np.subtract(point, vector) ** 2), name, *rest)
            for name, point, *rest in items
        )
        for distance, item_id, scope, source in ranked:
            eligible = {
                "scopes": query_scopes is None or scope in query_scopes,
                "source": source != query_source,
            }
            if eligible.get(rule, True):
                hits.setdefault(
                    source if rule == "one_per_source" else item_id, (item_id, distance)
                )
        expected += [
            (query_id, rank, *hit) for rank, hit in zip(range(1, 5), hits.values())
        ]

    queries_df = make_df(
        spark,
        queries,
        "query_id bigint, vector array<double>, scopes array<string>, source string",
    )
    items_df = make_df(
        spark, items, "item_id string, vector array<float>, scope string, source string"
    ).repartition(4)
    top_k = TopK(
        4,
        one_per_source=rule == "one_per_source",
        max_broadcast=max_broadcast,
        tile_rows=7,
    )
    assert (
        sorted(
            collect_tuples(
                top_k.join(queries_df.drop(*{"scopes", "source"} - {rule}), items_df)
            )
        )
        == expected
    )


def test_tiled_join_handles_empty_tiles_on_either_side(spark):
    df = spark.range(6).select("id", F.array(F.col("id") * 1.0).alias("vector"))
    hits_df = TopK(1, tile_rows=1).join_in_tiles(
        df.toDF("query_id", "vector"), df.toDF("item_id", "vector")
    )
    assert collect_tuples(hits_df) == [(i, 1, i, 0.0) for i in range(6)]


def test_clustering_converges_to_k_means_optimum(spark, folder):
    chunks = read_valid_chunks(folder)
    assignments = search.cluster_chunks(spark, folder).orderBy("chunk_id").collect()
    assert [row.chunk_id for row in assignments] == [
        chunk["chunk_id"] for chunk in chunks
    ]
    vectors = np.array([chunk["embedding"] for chunk in chunks])
    cells = np.array([row.cell for row in assignments])
    assert 12 <= len(set(cells)) == cells.max() + 1 <= 16
    centroids = np.array(
        [vectors[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in assignments] == pytest.approx(
        distances[np.arange(len(cells)), cells], abs=1e-9
    )
    assert (distances.argmin(axis=1) == cells).mean() >= 0.95
    assert len(np.unique(np.column_stack([vectors, cells]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )


def test_centroids_are_independent_of_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(900, 4))
    vectors_df = make_df(
        spark, [(list(point),) for point in points], "vector array<float>"
    )
    assert np.allclose(
        *(
            Cells.fit(vectors_df.repartition(count), 5, max_passes=3).means
            for count in (1, 4)
        )
    )


def test_centroids_include_all_rows_across_slices(spark, monkeypatch):
    monkeypatch.setattr(cell_operators, "SLICE_ROWS", 20)
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(900, 2)), [[1e4, 0], [0, 1e4]]]
    )
    rows = [(f"i{i}", list(point), None) for i, point in enumerate(points)]
    tree = CellTree.build(
        make_df(spark, rows, "item_id string, vector array<float>, source string"),
        leaf_rows=301,
    )
    centroids = sorted(
        (row.vector for row in tree.cells.collect()),
        key=lambda centroid: centroid[0] + 2 * centroid[1],
    )
    assert np.allclose(centroids, [points[:900].mean(axis=0), *points[900:]], atol=1e-5)
    assert collect_tuples(tree.items.groupBy("scope").count(), "count") == [
        (1,),
        (1,),
        (900,),
    ]


def test_similar_passages_remain_accurate_with_deep_tree(spark, sample_folder):
    """Search about 300 384-dimensional vectors using a four-level tree with a leaf size of 2."""
    chunks = [
        chunk
        for chunk in read_valid_chunks(sample_folder)
        if chunk["filename"] is not None
    ]
    neighbours_df = find_similar_passages(
        Inputs(spark, sample_folder).read("stored_chunks"), leaf_rows=2, fan_out=4
    )
    assert good_neighbour_rate(neighbours_df, chunks) >= 0.9


def test_similar_passages_approximate_nearest_neighbours(spark, folder):
    chunks = [
        chunk for chunk in read_valid_chunks(folder) if chunk["filename"] is not None
    ]
    assert good_neighbour_rate(search.similar_passages(spark, folder), chunks) >= 0.9


@pytest.mark.parametrize("fan_out", [256, 6], ids=["flat", "deep"])
def test_similar_passages_handle_contract_skew_and_duplicate_vectors(spark, fan_out):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [rng.normal(50, 1, (400, 3)), np.ones((400, 3)), rng.normal(0, 1, (400, 3))]
    )
    filenames = (
        ["giant"] * 400 + ["twin"] * 300 + [f"other {i % 150}" for i in range(500)]
    )
    chunks_df, chunks = make_passages(spark, vectors, filenames)
    neighbours_df = find_similar_passages(
        chunks_df, dimensions=3, leaf_rows=4, fan_out=fan_out
    )
    assert good_neighbour_rate(neighbours_df, chunks) >= 0.9


def test_returns_all_candidates_when_fewer_than_k(spark):
    chunks_df, chunks = make_passages(
        spark, np.arange(1.0, 61).reshape(30, 2), ["one"] * 28 + ["two"] * 2
    )
    assert (
        good_neighbour_rate(find_similar_passages(chunks_df, dimensions=2), chunks) == 1
    )


def test_approximate_search_has_high_recall(spark, folder):
    exact = {
        (row["query_id"], row["rank"]): row["distance"]
        for row in run_sql(folder, search_sql.NEAREST_CHUNKS)
    }
    hits = search.approximate_search(spark, folder).collect()
    assert sorted(row[:2] for row in hits) == sorted(exact)
    assert len({(row.query_id, row.chunk_id) for row in hits}) == len(hits)
    assert (
        np.mean([row.distance <= exact[row.query_id, 5] + 1e-5 for row in hits]) >= 0.9
    )


def test_routing_prunes_most_candidates(spark, sample_folder, output):
    inputs = Inputs(spark, sample_folder)
    index.build_approximate_index(inputs.read("stored_chunks"), output)
    tree = index.open_approximate_index(spark, output)
    routed_df = tree.route(
        embed_questions(inputs.read("search_questions"), inputs.encoder()), index.PROBES
    )
    n_candidates = (
        routed_df.select(F.explode("scopes").alias("scope"))
        .join(tree.items, "scope")
        .count()
    )
    assert n_candidates < routed_df.count() * tree.items.count() / 3


def test_probing_all_cells_matches_exact_search(spark, odd_folder, output):
    inputs = Inputs(spark, odd_folder)
    index.build_approximate_index(inputs.read("stored_chunks"), output)
    hits_df = index.search_approximate_index(
        spark, output, inputs.read("search_questions"), inputs.encoder(), probes=1_000
    )
    exact = run_sql(odd_folder, search_sql.NEAREST_CHUNKS)
    expected = {
        (row["query_id"], row["rank"], row["chunk_id"]): pytest.approx(row["distance"])
        for row in exact
    }
    assert {row[:3]: row.distance for row in hits_df.collect()} == expected


def test_routing_matches_shuffle_join_without_replicating_queries(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(120, 6)).tolist()
    rows = [(f"chunk {i}", vector, f"file {i % 9}") for i, vector in enumerate(vectors)]
    items_df = make_df(
        spark, rows, "item_id string, vector array<float>, source string"
    )
    tree = CellTree.build(items_df, leaf_rows=3, fan_out=8)
    queries_df = items_df.withColumnRenamed("item_id", "query_id")

    def collect_leaves(*route_args) -> list[tuple]:
        return collect_tuples(
            tree.route(queries_df, 2, *route_args).select(
                "query_id", F.sort_array("scopes")
            )
        )

    expected = collect_leaves(TopK.join_in_scopes)
    monkeypatch.delattr(TopK, "_tile")
    assert (
        tree.depth == 2 and len(expected) == len(rows) and collect_leaves() == expected
    )
