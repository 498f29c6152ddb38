from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from clausemill.models.hashing import HashingEncoder
from clausemill.models.networks import LinearHead
from clausemill.operators.blocks import Blocks
from clausemill.operators.softmax import log_softmax
from clausemill.plans import finetune
from clausemill.queries import classify, corpus_sql
from clausemill.queries.inputs import Inputs
from clausemill.sources.store import StoredTable
from tests.builders import collect_tuples
from tests.compare import run_sql


def predict_nearest_centroid(spark, folder: str, texts: list[str]) -> np.ndarray:
    """Predict each text's contract type from the nearest class centroid of the training embeddings."""
    train_rows = run_sql(folder, corpus_sql.TRAINING_CONTRACTS)
    encoder = Inputs(spark, folder).encoder()
    train_vectors, vectors = (
        encoder.encode([" ".join(text.split()[:510]) for text in batch])
        for batch in ([row["text"] for row in train_rows], texts)
    )
    classes, labels = np.unique(
        [row["contract_type"] for row in train_rows], return_inverse=True
    )
    centroids = np.array(
        [train_vectors[labels == label].mean(axis=0) for label in range(len(classes))]
    )
    return classes[np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1)]


def assert_accuracy_near_centroid_baseline(
    spark, folder: str, predictions: list
) -> None:
    contracts = [
        row
        for row in run_sql(folder, corpus_sql.LABELLED_CONTRACTS)
        if row["corpus"] == "test"
    ]
    baseline = predict_nearest_centroid(
        spark, folder, [row["text"] for row in contracts]
    )
    assert len(predictions) == len(contracts)
    assert len({row.epoch_no for row in predictions}) == 1
    accuracy = np.mean([row.predicted == row.contract_type for row in predictions])
    assert (
        accuracy
        >= np.mean(baseline == [row["contract_type"] for row in contracts]) - 0.15
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = LinearHead(6, 3)
    batch = {"vector": rng.normal(size=(2, 6)), "target": np.array([2, 0])}
    weights = {
        name: rng.normal(0, 0.3, initial.shape)
        for name, initial in network.initial_weights().items()
    }

    def compute_loss(perturbed_weights):
        log_probs = log_softmax(network.logits(weights | perturbed_weights, batch))
        return -np.take_along_axis(log_probs, batch["target"][..., None], -1).mean()

    gradients = network.gradients(weights, batch)
    for name, values in weights.items():
        delta = rng.normal(0, 1e-5, values.shape)
        central_diff = (
            compute_loss({name: values + delta}) - compute_loss({name: values - delta})
        ) / 2
        assert central_diff == pytest.approx(np.vdot(gradients[name], delta), rel=1e-4)


def test_encoder_head_accuracy_is_near_centroid_baseline(spark, folder):
    assert_accuracy_near_centroid_baseline(
        spark, folder, classify.train_encoder_head(spark, folder).collect()
    )


def test_trained_head_is_independent_of_task_count(
    spark, sample_folder, tmp_path, monkeypatch
):
    inputs = Inputs(spark, sample_folder)
    original_features = finetune._features
    original_total = Blocks.total
    task_counts = []

    def count_tasks(blocks, compute, model):
        *sums, n_tasks = original_total(
            blocks, lambda *args: [*compute(*args), 1], model
        )
        task_counts.append(n_tasks)
        return sums

    monkeypatch.setattr(
        finetune,
        "_features",
        lambda *args: original_features(*args).repartition(16, "filename"),
    )
    monkeypatch.setattr(Blocks, "total", count_tasks)
    contracts = inputs.labelled().materialized()
    schedule = replace(finetune.HEAD_SCHEDULE, epochs=3)
    serial_head, parallel_head = (
        finetune.fit_head(
            contracts,
            inputs.encoder(),
            f"{tmp_path}/{n_rows}",
            schedule,
            rows_per_task=n_rows,
        )
        for n_rows in (10_000, 1)
    )
    assert task_counts == [1] * 9 + [16] * 9
    assert all(
        np.allclose(
            serial_head.weights[name], parallel_head.weights[name], rtol=0, atol=1e-8
        )
        for name in serial_head.weights
    )
    assert collect_tuples(
        serial_head.predict(contracts, inputs.encoder())
    ) == collect_tuples(parallel_head.predict(contracts, inputs.encoder()))


@pytest.mark.parametrize("steps", [1, 4])
def test_best_epoch_is_saved_and_accurate_across_step_counts(
    spark, sample_folder, output, steps
):
    inputs = Inputs(spark, sample_folder)
    schedule = replace(finetune.HEAD_SCHEDULE, steps_per_epoch=steps)
    predictions = finetune.train_encoder_head(
        inputs.labelled(), inputs.encoder(), output, schedule
    ).collect()
    assert_accuracy_near_centroid_baseline(spark, sample_folder, predictions)

    history = StoredTable(spark, f"{output}/history").read().collect()
    final_model = finetune.FinalModel.load(spark, output)
    best_epoch = max(history, key=lambda row: (round(row.macro_f1, 9), -row.epoch_no))
    assert (
        [row.epoch_no for row in history if row.best]
        == [best_epoch.epoch_no]
        == [final_model.epoch_no]
    )
    assert len(history) == len(list(Path(output).rglob("*.npz"))) == 10
    with pytest.raises(ValueError, match="trained over the encoder"):
        final_model.predict(inputs.labelled(), HashingEncoder())


def test_saved_head_accuracy_on_deliveries_is_near_centroid_baseline(spark, folder):
    contracts = {
        (row["corpus"], row["filename"]): row
        for row in run_sql(folder, corpus_sql.CONTRACTS_BY_FILE)
    }
    baseline = dict(
        zip(
            contracts,
            predict_nearest_centroid(
                spark, folder, [row["text"] for row in contracts.values()]
            ),
        )
    )
    train_classes = {
        row["contract_type"] for row in run_sql(folder, corpus_sql.TRAINING_CONTRACTS)
    }
    predictions = classify.classify_deliveries(spark, folder).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        (*key, row["contract_type"]) for key, row in contracts.items()
    )
    assert {row.predicted for row in predictions} <= train_classes
    eval_rows = [row for row in predictions if row.title_type in train_classes]
    min_correct = (
        sum(baseline[row[:2]] == row.title_type for row in eval_rows)
        - 0.15 * len(eval_rows)
        - 3
    )
    assert sum(row.predicted == row.title_type for row in eval_rows) >= min_correct


def test_training_resumes_from_last_checkpoint(
    spark, odd_folder, tmp_path, monkeypatch
):
    inputs = Inputs(spark, odd_folder)
    schedule = replace(finetune.HEAD_SCHEDULE, epochs=4)
    train = partial(
        finetune.train_encoder_head,
        inputs.labelled().materialized(),
        inputs.encoder(),
        schedule=schedule,
    )
    expected_predictions = collect_tuples(train(f"{tmp_path}/whole"))
    started_epochs = []
    original_train_epoch = finetune.train_epoch

    def interrupt_once(*args):
        started_epochs.append(args[-1])
        if started_epochs == [1, 2, 3]:
            raise InterruptedError
        return original_train_epoch(*args)

    monkeypatch.setattr(finetune, "train_epoch", interrupt_once)
    with pytest.raises(InterruptedError):
        train(f"{tmp_path}/stopped")
    with pytest.raises(FileNotFoundError):
        finetune.FinalModel.load(spark, f"{tmp_path}/stopped")
    assert collect_tuples(train(f"{tmp_path}/stopped")) == expected_predictions
    assert started_epochs == [1, 2, 3, 3, 4]
    expected_history, resumed_history = (
        collect_tuples(StoredTable(spark, f"{tmp_path}/{name}/history").read())
        for name in ("whole", "stopped")
    )
    assert expected_history == resumed_history
