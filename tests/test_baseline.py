"""Compare the distributed classifier with an exact single-machine solution of the same objective."""

from collections import Counter

import numpy as np
import pytest

from clausemill.operators.baseline import INTERCEPT, BaselineModel, fit_baseline
from clausemill.operators.contracts import Contracts
from clausemill.operators.labels import InsufficientTrainingDataError
from clausemill.operators.terms import Bags
from clausemill.plans import classify as jobs
from clausemill.queries import classify, classify_sql, corpus_sql, datasets_sql
from clausemill.queries.inputs import Inputs
from clausemill.sources.store import StoredTable
from tests.builders import make_df, collect_tuples
from tests.compare import collect_dicts, run_sql
from tests.exact_classifier import ExactClassifier

TOLERANCE = 0.005


@pytest.fixture(scope="module")
def corpus(folder):
    labelled = run_sql(folder, corpus_sql.LABELLED_CONTRACTS)
    return {
        name: {row["filename"]: row for row in labelled if row["corpus"] == name}
        for name in ("train", "test")
    }


@pytest.fixture(scope="module")
def exact(corpus):
    return ExactClassifier(list(corpus["train"].values()))


@pytest.fixture(scope="module")
def test_predictions(spark, folder):
    return collect_dicts(classify.predict_contract_types(spark, folder))


@pytest.fixture(scope="module")
def fold_predictions(spark, folder):
    return collect_dicts(classify.cross_val_predict(spark, folder))


def assert_predicts_most_likely_class(predictions, contracts, exact):
    for row, probs in zip(
        predictions,
        exact.probabilities([contracts[row["filename"]] for row in predictions]),
    ):
        assert probs[row["predicted"]] >= max(probs.values()) - TOLERANCE
        if "probability" in row:
            assert row["probability"] == pytest.approx(
                probs[row["predicted"]], abs=TOLERANCE
            )


def accuracy_and_macro_f1(pairs: list[tuple[str, str]]) -> tuple[float, float]:
    label_counts = Counter(label for pair in pairs for label in pair)
    true_positives = Counter(a for a, b in pairs if a == b)
    return true_positives.total() / len(pairs), np.mean(
        [2 * true_positives[label] / label_counts[label] for label in label_counts]
    )


def label_prediction_pairs(
    rows: list[dict], label_col: str = "contract_type"
) -> list[tuple[str, str]]:
    return [(row[label_col], row["predicted"]) for row in rows]


def make_contracts(spark, texts_by_type: dict[str, list[str]]) -> Contracts:
    labelled = [
        (label, text) for label, texts in texts_by_type.items() for text in texts
    ]
    rows = [
        ("train", f"file {i}", label, text) for i, (label, text) in enumerate(labelled)
    ]
    return Contracts(
        make_df(
            spark,
            rows,
            "corpus string, filename string, contract_type string, text string",
        )
    )


def test_coefficients_minimise_the_objective(spark, folder, exact):
    table = classify.train_classifier(spark, folder).toArrow().to_pandas()
    coefficients = table.pivot(
        index="term", columns="contract_type", values="coefficient"
    )
    assert (set(coefficients.index), list(coefficients.columns)) == (
        {*exact.terms, INTERCEPT},
        exact.labels,
    )
    loss = exact.objective(
        coefficients.loc[exact.terms].to_numpy(), coefficients.loc[INTERCEPT].to_numpy()
    )
    assert loss == pytest.approx(
        exact.objective(exact.coefficients, exact.intercepts), rel=1e-5
    )


def test_predicts_most_likely_type_for_held_out_contracts(
    test_predictions, corpus, exact
):
    assert sorted(row["filename"] for row in test_predictions) == sorted(corpus["test"])
    assert_predicts_most_likely_class(test_predictions, corpus["test"], exact)


def test_cross_validation_predictions_are_out_of_fold(folder, fold_predictions, corpus):
    folds = {
        row["filename"]: row["fold"]
        for row in run_sql(folder, datasets_sql.STRATIFIED_FOLDS)
    }
    assert sorted((row["filename"], row["fold"]) for row in fold_predictions) == sorted(
        folds.items()
    )
    for fold in range(5):
        fold_model = ExactClassifier(
            [row for name, row in corpus["train"].items() if folds[name] != fold]
        )
        assert_predicts_most_likely_class(
            [row for row in fold_predictions if row["fold"] == fold],
            corpus["train"],
            fold_model,
        )


def test_suggests_top_three_types_for_unlabelled_contracts(spark, folder, exact):
    unlabelled = [
        row
        for row in run_sql(folder, corpus_sql.TYPED_DOCUMENTS)
        if row["contract_type"] == "Unknown"
    ]
    expected_probs = {
        (row["corpus"], row["filename"]): probs
        for row, probs in zip(unlabelled, exact.probabilities(unlabelled))
    }
    suggestions = classify.classify_unknown_contracts(spark, folder).collect()
    assert sorted(row[:3] for row in suggestions) == sorted(
        (*key, rank) for key in expected_probs for rank in (1, 2, 3)
    )
    for row in suggestions:
        probs = expected_probs[row.corpus, row.filename]
        assert [
            probs[row.suggested],
            sorted(probs.values())[-row.rank],
        ] == pytest.approx([row.probability] * 2, abs=TOLERANCE)


def test_training_report_covers_cv_and_test_stages(
    spark, folder, corpus, fold_predictions, test_predictions
):
    report = {
        (row.stage, row.label): row
        for row in classify.train_baseline_classifier(spark, folder).collect()
    }
    types = {row["contract_type"] for rows in corpus.values() for row in rows.values()}
    assert len(report) == 2 * (len(types) + 3)
    for stage, pairs in (
        ("cv", label_prediction_pairs(fold_predictions)),
        ("test", label_prediction_pairs(test_predictions)),
    ):
        assert (
            report[stage, "weighted avg"].recall,
            report[stage, "macro avg"].f1,
        ) == pytest.approx(accuracy_and_macro_f1(pairs))
        assert Counter(
            {name: report[stage, name].support for name in types}
        ) == Counter(label for label, _ in pairs)


def test_both_classifiers_are_scored_on_the_test_corpus(
    spark, folder, corpus, test_predictions
):
    sequence_pairs = [
        (corpus["test"][row["filename"]]["contract_type"], row["predicted"])
        for row in run_sql(folder, classify_sql.CLASSIFIED_CONTRACTS)
        if row["corpus"] == "test" and row["filename"] in corpus["test"]
    ]
    counts = len(sequence_pairs), len({label for label, _ in sequence_pairs})
    scores = {
        row.model: row[1:]
        for row in classify.evaluate_classifiers(spark, folder).collect()
    }
    assert scores == {
        "baseline": pytest.approx(
            counts + accuracy_and_macro_f1(label_prediction_pairs(test_predictions))
        ),
        "sequence": pytest.approx(counts + accuracy_and_macro_f1(sequence_pairs)),
    }


def test_tuning_saves_the_best_candidate(spark, folder, corpus, output):
    candidates = jobs.tune_baseline(Inputs(spark, folder).labelled(), output).collect()
    splits = dict(
        collect_tuples(
            StoredTable(spark, f"{output}/split").read(), "filename", "split"
        )
    )
    train_rows = [
        row for name, row in corpus["train"].items() if splits[name] == "train"
    ]
    predictions = collect_dicts(
        StoredTable(spark, f"{output}/validation_predictions").read()
    )
    best_candidate = max(
        candidates, key=lambda row: (row.macro_f1, -float(row.candidate))
    )
    assert sorted(row.candidate for row in candidates) == ["0.1", "1", "10"]
    assert [row for row in candidates if row.best] == [best_candidate]
    for candidate in candidates:
        candidate_predictions = [
            row for row in predictions if row["candidate"] == candidate.candidate
        ]
        exact = ExactClassifier(train_rows, float(candidate.candidate))
        assert_predicts_most_likely_class(candidate_predictions, corpus["train"], exact)
        assert candidate[1:5] == pytest.approx(
            (
                len(train_rows),
                -(-len(splits) // 5),
                *accuracy_and_macro_f1(
                    label_prediction_pairs(candidate_predictions, "truth")
                ),
            )
        )
        if candidate.best:
            saved_model = BaselineModel.load(jobs.model_table(spark, output))
            assert np.allclose(saved_model.coefficients, exact.coefficients, atol=0.02)


def test_binary_model_has_zero_first_class_weights_and_round_trips(spark, output):
    contracts = make_contracts(
        spark, {"A": ["aa bb aa", "aa", "x"], "B": ["bb cc", "cc dd"]}
    )
    model = fit_baseline(Bags.of(contracts))
    assert not model.coefficients[:, 0].any() and model.intercepts[0] == 0
    rows = {row["filename"]: row for row in collect_dicts(contracts.whole)}
    assert_predicts_most_likely_class(
        collect_dicts(model.predict(contracts)),
        rows,
        ExactClassifier(list(rows.values())),
    )
    model.save(StoredTable(spark, output))
    assert collect_tuples(
        BaselineModel.load(StoredTable(spark, output)).suggest(contracts)
    ) == collect_tuples(model.suggest(contracts))


def test_empty_vocabulary_predicts_alphabetically_first_class(spark, output):
    contracts = make_contracts(
        spark, {"A": ["?"] * 7, "B": [""] * 3, "C": ["x y"] * 11}
    )
    fit_baseline(Bags.of(contracts)).save(StoredTable(spark, output))
    predictions = BaselineModel.load(StoredTable(spark, output)).predict(contracts)
    assert (
        collect_tuples(predictions, "predicted", "probability")
        == [("A", pytest.approx(1 / 3))] * 21
    )


def test_rejects_single_class_training_data(spark):
    with pytest.raises(InsufficientTrainingDataError):
        fit_baseline(Bags.of(make_contracts(spark, {"A": ["aa", "bb"]})))


def test_missing_model_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        jobs.evaluate_classifiers(
            make_contracts(spark, {"A": ["aa"]}), output, None, None, output
        )
