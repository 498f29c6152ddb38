"""Test the cost of classifier training: caching, computation and data sent to the Spark driver."""

import numpy as np
import pytest
from pyspark import RDD

from clausemill.functions.sparse import multiply, pack_sparse_rows
from clausemill.operators import baseline, softmax
from clausemill.operators.blocks import Blocks
from clausemill.operators.contracts import Contracts
from clausemill.operators.terms import Bags
from clausemill.plans import classify as jobs
from clausemill.queries import classify
from tests.builders import arrow_table, make_df, collect_tuples
from tests.compare import collect_dicts
from tests.exact_classifier import ExactClassifier


@pytest.fixture
def contracts(spark) -> Contracts:
    rows = [
        ("train", f"file {i}", "ABC"[i % 3], f"kind{i % 3} word{i % 7} own{i}")
        for i in range(30)
    ]
    return Contracts(
        make_df(
            spark,
            rows,
            "corpus string, filename string, contract_type string, text string",
        )
    )


@pytest.fixture
def passes(monkeypatch) -> list[Blocks]:
    """Record the cached Blocks instance read by each pass over the data."""
    caches_read, original_total = [], Blocks.total
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda blocks, *args: caches_read.append(blocks)
        or original_total(blocks, *args),
    )
    return caches_read


def test_all_folds_and_full_model_share_one_cache(contracts, passes, output):
    jobs.train_baseline(contracts, output)
    assert len(set(passes)) == 1


@pytest.mark.parametrize("power", [1, 2])
def test_sparse_product_matches_dense_product(power):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 400, (40, 3_000)) * (
        rng.random((40, 3_000)) < np.linspace(0, 1, 40)[:, None] ** 4
    )
    dense, (rows, columns) = rng.random((3_000, 5), np.float32), matrix.nonzero()
    packed = pack_sparse_rows(
        np.count_nonzero(matrix, axis=1),
        columns,
        matrix[rows, columns].astype(np.float32),
    )
    assert np.allclose(
        multiply(packed, dense, power), matrix**power @ dense, rtol=1e-5, atol=0
    )


def test_candidates_share_training_passes(contracts, passes):
    bags = Bags.of(contracts).materialized()
    (single_model,), n_passes = baseline.fit_candidates(bags, [1.0]), len(passes)
    joint_models = baseline.fit_candidates(bags, [1.0] * 3)
    assert len(passes) == 2 * n_passes
    assert all(
        np.allclose(model.coefficients, single_model.coefficients, atol=1e-4)
        for model in joint_models
    )


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record how many results each pass collects to the driver. Force multiple tasks even for small inputs."""
    counts, original_collect = [], RDD.collect

    def collect_and_count(rdd):
        counts.append(len(results := original_collect(rdd)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_count)
    monkeypatch.setattr(baseline, "_MIN_CONTRACTS_PER_TASK", 1)
    return counts


def test_large_results_are_summed_on_executors(spark, collected):
    with Blocks(spark.range(0, 60, 1, 6), len, rows_per_block=7) as blocks:
        (total,) = blocks.total(
            lambda model, block_sizes: [model * sum(block_sizes)], np.ones(100_000)
        )
    assert collected == [1] and (total == 60).all()


def test_wide_rows_are_packed_in_small_blocks(spark):
    df = spark.range(0, 24, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    with Blocks(df, len, rows_per_block=64) as blocks:
        (block_sizes,) = blocks.total(
            lambda _, partition_blocks: [list(partition_blocks)], None
        )
    assert sum(block_sizes) == 24 and max(block_sizes) <= 8


def test_classify_unknown_contracts_collects_one_gradient_per_pass(
    spark, sample_folder, collected
):
    classify.classify_unknown_contracts(spark, sample_folder)
    assert set(collected) == {1}


def test_predict_contract_types_collects_one_gradient_per_pass(
    spark, sample_folder, collected
):
    classify.predict_contract_types(spark, sample_folder)
    assert set(collected) == {1}


def test_packed_block_size_is_proportional_to_nonzero_count():
    rows = [
        (0, list(range(100 * i, 100 * i + 50 + i % 50)), [1.0] * (50 + i % 50))
        for i in range(200)
    ]
    (batch,) = arrow_table(
        rows, "stratum int, indices array<int>, weights array<float>"
    ).to_batches()
    training_set = softmax.TrainingSet(
        np.arange(20_000), np.ones(20_000), np.zeros(1, int), np.ones(1)
    )
    block = softmax._pack_block([training_set], 20_000, batch)
    n_nonzero = sum(len(row[1]) for row in rows)
    assert all(
        n_nonzero <= len(block[layout]["columns"]) < 1.2 * n_nonzero
        for layout in ("by_row", "by_feature")
    )


@pytest.fixture(scope="module")
def boilerplate(spark) -> Contracts:
    """Build synthetic contracts from shared clauses, giving highly correlated terms, with some label noise."""
    rng, rows = np.random.default_rng(0), []
    clauses = [
        " ".join(f"clause{clause_id}word{i}" for i in range(2 + clause_id))
        for clause_id in range(24)
    ]
    for i in range(750):
        class_index = rng.integers(3) if rng.random() < 0.2 else i % 3
        text = " ".join(
            [
                f"kind{class_index}",
                *(clause for clause in clauses if rng.random() < 0.3),
            ]
        )
        rows.append(("train", f"file {i}", "ABC"[i % 3], text))
    return Contracts(
        make_df(
            spark,
            rows,
            "corpus string, filename string, contract_type string, text string",
        )
    )


def assert_matches_exact_classifier(
    model: baseline.BaselineModel, contracts: Contracts, c: float
) -> None:
    reference = ExactClassifier(collect_dicts(contracts.whole), c)
    min_objective = reference.objective(reference.coefficients, reference.intercepts)
    assert reference.objective(model.coefficients, model.intercepts) == pytest.approx(
        min_objective, rel=1e-5
    )
    assert np.allclose(model.coefficients, reference.coefficients, atol=0.02)


def test_preconditioning_solves_ill_conditioned_problem_in_fewer_passes(
    boilerplate, passes, monkeypatch
):
    bags = Bags.of(boilerplate).materialized()
    model = baseline.fit_baseline(bags, c=100)
    n_preconditioned_passes = len(passes)
    monkeypatch.setattr(softmax, "_STEEP_CLASS_WEIGHT", np.inf)
    baseline.fit_baseline(bags, c=100)
    assert n_preconditioned_passes < 0.8 * (len(passes) - n_preconditioned_passes)
    assert_matches_exact_classifier(model, boilerplate, c=100)


@pytest.mark.parametrize("text", ["", "aa", "aa bb cc"])
def test_preconditioning_handles_zero_variance_features(contracts, monkeypatch, text):
    monkeypatch.setattr(softmax, "_STEEP_CLASS_WEIGHT", 0)
    model = baseline.fit_baseline(
        Bags.of(Contracts(contracts.names().selectExpr("*", f"'{text}' AS text")))
    )
    assert np.allclose(np.vstack([model.coefficients, model.intercepts]), 0, atol=1e-4)


def test_predict_candidates_scans_input_once(contracts):
    bags = Bags.of(contracts).materialized()
    models = dict(zip(["firm", "loose"], baseline.fit_candidates(bags, [0.1, 10.0])))
    predictions = baseline.predict_candidates(models, bags)
    assert collect_tuples(predictions) == [
        (name, *row)
        for name, model in models.items()
        for row in collect_tuples(model.predict(bags))
    ]
    assert (
        predictions._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Scan parquet")
        == 1
    )


def test_common_terms_are_excluded_from_sparse_products():
    rows = [(0, [0, 1, 2, 3 + i], [1.0, 2.0, 2.0, 4.0]) for i in range(600)]
    (batch,) = arrow_table(
        rows, "stratum int, indices array<int>, weights array<float>"
    ).to_batches()
    training_set = softmax.TrainingSet(
        np.arange(603), np.ones(603), np.zeros(1, int), np.ones(1)
    )
    block = softmax._pack_block([training_set], 603, batch)
    assert [len(block[layout]["columns"]) for layout in ("by_row", "by_feature")] == [
        600,
        600,
    ]
    assert np.allclose(block["shrinks"], 1 / 5)


def test_fit_converges_with_both_common_and_rare_terms(boilerplate):
    assert_matches_exact_classifier(
        baseline.fit_baseline(Bags.of(boilerplate).materialized()), boilerplate, c=1
    )
