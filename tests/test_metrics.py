from collections import defaultdict

import numpy as np
import pytest

from clausemill.operators import metrics
from clausemill.queries import extract, extract_sql
from tests.builders import make_df, collect_tuples
from tests.compare import run_sql


@pytest.fixture(scope="module")
def predictions(spark):
    counts = {
        "AA": 8,
        "BB": 7,
        "CC": 7,
        "DD": 2,
        "DA": 1,
        "DY": 1,
        "DZ": 1,
        "EE": 7,
        "FF": 6,
        "GG": 6,
    }
    return make_df(
        spark,
        [tuple(pair) for pair in counts for _ in range(counts[pair])],
        "truth string, predicted string",
    )


def test_macro_f1_includes_labels_seen_only_in_predictions(predictions):
    assert collect_tuples(metrics.classification_scores(predictions)) == [
        pytest.approx((46, 9, 0.934783, 0.723623), abs=1e-6)
    ]


def test_report_averages_exclude_absent_labels(predictions):
    report = {
        row.label: row
        for row in metrics.classification_report(
            predictions, labels=["A", "Q"]
        ).collect()
    }
    assert report["Q"] == ("Q", 0, 0, 0, 0)
    assert (report["macro avg"].f1, report["weighted avg"].f1) == pytest.approx(
        (0.723623, 0.943186), abs=1e-6
    )
    assert metrics.classification_report(predictions.limit(0)).collect() == []


def test_mark_best_ignores_floating_point_noise(spark):
    epochs_df = make_df(
        spark, [(1, 0.7), (2, 0.5), (3, 0.5 - 1e-12)], "epoch_no int, loss double"
    )
    marked_df = metrics.mark_best(
        epochs_df,
        metrics.candidate_sort_key("loss", "epoch_no", greater_is_better=False),
    )
    assert collect_tuples(marked_df.where("best"), "epoch_no") == [(2,)]


def test_accuracy_intervals_match_article_level_bootstrap(spark, folder):
    groups = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for row in run_sql(folder, extract_sql.SCORED_REPLIES):
        for clause in (row["clause"], "ALL"):
            groups[row["model"], clause][row["article_id"]] += (1, row["correct"])
    intervals = collect_tuples(extract.accuracy_intervals(spark, folder))
    assert sorted(row[:2] for row in intervals) == sorted(groups)
    assert intervals == collect_tuples(extract.accuracy_intervals(spark, folder))
    for model, clause, n_pairs, n_articles, accuracy, low, high in intervals:
        totals, correct = np.array(list(groups[model, clause].values())).T
        assert (n_pairs, n_articles, accuracy) == (
            totals.sum(),
            len(totals),
            pytest.approx(correct.sum() / totals.sum()),
        )
        draws = np.random.default_rng(0).integers(n_articles, size=(10_000, n_articles))
        bounds = np.quantile(
            correct[draws].sum(axis=1) / totals[draws].sum(axis=1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_usage_totals_are_exact_and_sketch_estimates_are_within_tolerance(
    spark, folder
):
    expected = run_sql(folder, extract_sql.EXACT_MONTHLY_USAGE)
    usage = (
        extract.extraction_cost_latency(spark, folder)
        .orderBy("model", "month")
        .collect()
    )
    for row, exact in zip(usage, expected, strict=True):
        assert row[:5] == tuple(
            exact[name] for name in ("model", "month", "calls", "failed", "tokens")
        )
        assert row.cost_usd == pytest.approx((row.calls - row.failed) / 1_000)
        assert row.approx_articles == pytest.approx(exact["articles"], rel=0.05, abs=2)
        for quantile, latency in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            latencies = exact["latencies"] or [None]
            ranks = [
                rank
                for rank, value in enumerate(latencies, start=1)
                if value == latency
            ]
            assert (
                min(abs(rank - quantile * len(latencies)) for rank in ranks)
                <= 0.005 * len(latencies) + 1
            )
