"""The bag-of-words contract classifier: class-balanced logistic regression on TF-IDF features."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf, from_rows, to_matrix, to_rows
from clausemill.functions.common import typed_literal
from clausemill.functions.vectors import argmax
from clausemill.operators.contracts import Contracts
from clausemill.operators.labels import Labels, decode_label
from clausemill.operators.softmax import TrainingSet, fit_softmax, log_softmax
from clausemill.operators.splits import NUM_FOLDS, SEED, stratified_folds
from clausemill.operators.terms import (
    MAX_VOCABULARY_SIZE,
    TEXTS_PER_CALL,
    VOCABULARY_SIZE,
    Bags,
    Vocabulary,
    log_tf_vectors,
    sum_subtotals,
    term_subtotals,
    term_vectors_from_parts,
)
from clausemill.runtime import collect_bounded, materialize, run_concurrently
from clausemill.sources.store import StoredTable

INTERCEPT = "<intercept>"
_NO_FOLD = -1
_MIN_CONTRACTS_PER_TASK = 800
_MAX_CONTRACTS_PER_TASK = 200_000


@dataclass(frozen=True)
class BaselineModel:
    """``coefficients`` has a row per vocabulary term and a column per label; labels are in code point order."""

    vocabulary: Vocabulary
    labels: list[str]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def score(self, contracts: Contracts | Bags) -> DataFrame:
        """Return the contracts' key columns with ``probabilities``, one per label."""
        return _score_models([self], contracts)

    def predict(self, contracts: Contracts | Bags) -> DataFrame:
        """Return the contracts' key columns with the ``predicted`` type and its ``probability``."""
        return self.score(contracts).select(
            *contracts.keys, *_top_prediction_columns(self.labels)
        )

    def suggest(self, contracts: Contracts, top_k: int = 3) -> DataFrame:
        """Return each contract's ``top_k`` most likely types, as ``rank``, ``suggested`` and ``probability``."""
        ranked = F.expr(
            "sort_array(transform(probabilities, (p, label) -> struct(-p AS doubt, label)))"
        )
        top_k_df = self.score(contracts).select(
            "*", F.posexplode(F.slice(ranked, 1, top_k)).alias("place", "choice")
        )
        return top_k_df.select(
            *contracts.keys,
            (F.col("place") + 1).alias("rank"),
            decode_label(F.col("choice.label"), self.labels).alias("suggested"),
            (-F.col("choice.doubt")).alias("probability"),
        )

    def save(self, table: StoredTable) -> DataFrame:
        """Overwrite ``table`` with ``(term, idf, coefficients)`` rows, storing the labels as table metadata."""
        columns = {
            "term": pa.concat_arrays(
                [
                    self.vocabulary.terms,
                    pa.array([INTERCEPT], self.vocabulary.terms.type),
                ]
            ),
            "idf": np.append(self.vocabulary.idf, 0.0),
            "coefficients": from_rows(
                np.vstack([self.coefficients, self.intercepts]), np.float64
            ),
        }
        return table.replace(
            table.spark.createDataFrame(pa.table(columns)),
            notes={"labels": self.labels},
        )

    @classmethod
    def load(cls, table: StoredTable) -> "BaselineModel":
        if not table.exists():
            raise FileNotFoundError(
                f"There is no saved model at {table.folder.path}. Train one first."
            )
        rows = collect_bounded(table.read(), MAX_VOCABULARY_SIZE + 1, "terms").sort_by(
            "term"
        )
        terms = rows.filter(pc.field("term") != INTERCEPT)
        intercept = rows.filter(pc.field("term") == INTERCEPT)
        weights = to_matrix(pa.concat_tables([terms, intercept])["coefficients"])
        return cls(
            Vocabulary.from_table(terms),
            table.notes()["labels"],
            weights[:-1],
            weights[-1],
        )

    def _vector_probabilities(self, vectors: pa.StructArray) -> np.ndarray:
        rows = zip(to_rows(vectors.field("indices")), to_rows(vectors.field("weights")))
        logits = (
            np.array(
                [weights @ self.coefficients[indices] for indices, weights in rows]
            )
            + self.intercepts
        )
        return np.exp(log_softmax(logits))


def predict_candidates(
    candidates: Mapping[str, BaselineModel], contracts: Contracts | Bags
) -> DataFrame:
    """Predict with each ``candidate`` from one ``fit_candidates`` call, reading and vectorising the contracts once."""
    models = list(candidates.values())
    labels = models[0].labels
    names = typed_literal(list(candidates), "array<string>")
    scores = _score_models(models, contracts).select(
        "*", F.posexplode(names).alias("place", "candidate")
    )
    probs = F.slice("probabilities", F.col("place") * len(labels) + 1, len(labels))
    return scores.withColumn("probabilities", probs).select(
        "candidate", *contracts.keys, *_top_prediction_columns(labels)
    )


def _top_prediction_columns(labels: Sequence[str]) -> list[Column]:
    predicted = decode_label(argmax("probabilities"), labels)
    return [
        predicted.alias("predicted"),
        F.array_max("probabilities").alias("probability"),
    ]


def _score_models(
    models: Sequence[BaselineModel], contracts: Contracts | Bags
) -> DataFrame:
    """Score the contracts with models that share a vocabulary, concatenating their ``probabilities``."""
    has_term_counts = isinstance(contracts, Bags)
    vocabulary = models[0].vocabulary
    vectorise = vocabulary.weigh_bags if has_term_counts else vocabulary.weigh

    def score_vectors(vectors: pa.StructArray) -> pa.Array:
        return from_rows(
            np.hstack([model._vector_probabilities(vectors) for model in models]),
            np.float64,
        )

    def vectorise_and_score(content: pa.Array) -> pa.Array:
        return score_vectors(vectorise(content))

    def score_column(
        df: DataFrame, score_fn: Callable[[pa.Array], pa.Array], column: str
    ) -> DataFrame:
        probabilities = batch_udf(score_fn, "array<double>", TEXTS_PER_CALL)(column)
        return df.select(*contracts.keys, probabilities.alias("probabilities"))

    def score_parts(parts: DataFrame) -> DataFrame:
        term_counts = parts if has_term_counts else Bags.of(contracts).parts
        return score_column(
            term_vectors_from_parts(term_counts, contracts.keys, vocabulary),
            score_vectors,
            "vector",
        )

    return contracts.derive(
        lambda df: score_column(df, vectorise_and_score, contracts.content), score_parts
    )


def fit_candidates(
    bags: Bags,
    c_values: Sequence[float],
    vocabulary_size: int = VOCABULARY_SIZE,
    subtotals: DataFrame | None = None,
) -> list[BaselineModel]:
    """Fit one model per inverse regularisation strength, all on the same features.

    ``bags`` is read several times, so materialize it first. Pass its term ``subtotals``
    too if they have already been computed.
    """
    labels = Labels.fit(bags.names()).for_training()
    if subtotals is None:
        subtotals = term_subtotals(bags)
    vocabulary = Vocabulary.from_subtotals(
        subtotals, sum(labels.sizes), vocabulary_size
    )
    return _fit_fold_models(
        bags.with_key("fold", F.lit(0)), 1, {_NO_FOLD: (labels, vocabulary)}, c_values
    )[_NO_FOLD]


def fit_baseline(
    bags: Bags, c: float = 1.0, subtotals: DataFrame | None = None
) -> BaselineModel:
    return fit_candidates(bags, [c], subtotals=subtotals)[0]


def cross_val_predict(
    bags: Bags, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Predict each ``fold`` with a model whose vocabulary, IDF and class weights are fitted on the other folds.

    Terms are counted once, per fold, and each vocabulary is selected from the sum of the other folds' counts.
    """
    return _cross_validate(bags, folds, seed, range(folds))[1]


def fit_and_cross_validate(
    bags: Bags, folds: int = NUM_FOLDS, seed: int = SEED
) -> tuple[BaselineModel, DataFrame]:
    """Return the results of ``fit_baseline`` and ``cross_val_predict``, sharing the passes over ``bags``."""
    models, predictions = _cross_validate(bags, folds, seed, [_NO_FOLD, *range(folds)])
    return models[_NO_FOLD], predictions


def _cross_validate(
    bags: Bags, folds: int, seed: int, held_out_folds: Sequence[int]
) -> tuple[dict[int, BaselineModel], DataFrame]:
    fold_assignment = stratified_folds(
        bags.names(), ["filename"], "contract_type", folds, seed
    )
    fold_bags = bags.with_key("fold", fold_assignment)
    term_counts = materialize(
        sum_subtotals(term_subtotals(fold_bags, by="fold"), "group")
    )

    def fit_fold_encoders(fold: int) -> tuple[Labels, Vocabulary]:
        labels = Labels.fit(fold_bags.where(f"fold != {fold}").names()).for_training()
        return labels, Vocabulary.from_subtotals(
            term_counts.where(F.col("group") != fold), sum(labels.sizes)
        )

    fold_encoders = run_concurrently(
        bags.spark, *(partial(fit_fold_encoders, fold) for fold in held_out_folds)
    )
    fitted = _fit_fold_models(
        fold_bags, folds, dict(zip(held_out_folds, fold_encoders)), [1.0]
    )
    models = {fold: model for fold, (model,) in fitted.items()}
    predictions = (
        models[fold].predict(fold_bags.where(f"fold = {fold}")) for fold in range(folds)
    )
    return models, reduce(DataFrame.unionByName, predictions)


def _fit_fold_models(
    bags: Bags,
    folds: int,
    fold_encoders: Mapping[int, tuple[Labels, Vocabulary]],
    c_values: Sequence[float],
) -> dict[int, list[BaselineModel]]:
    """Fit one model per held-out ``fold`` and C value, using the labels and vocabulary of the remaining folds.

    The contracts are shuffled and cached once, with the union of all vocabularies. A stratum is a (fold, type) pair.
    """
    label_names = sorted(
        {name for labels, _ in fold_encoders.values() for name in labels.names}
    )
    terms = pa.concat_arrays(
        [vocabulary.terms for _, vocabulary in fold_encoders.values()]
    ).unique()

    def build_training_set(
        held_out_fold: int, labels: Labels, vocabulary: Vocabulary
    ) -> TrainingSet:
        classes = np.zeros((folds, len(label_names)), np.int32)
        weights = np.zeros((folds, len(label_names)))
        label_indices = pc.index_in(labels.names, pa.array(label_names)).to_numpy()
        classes[:, label_indices], weights[:, label_indices] = (
            range(len(label_indices)),
            labels.weights,
        )
        weights[np.arange(folds) == held_out_fold] = 0
        feature_indices = pc.index_in(vocabulary.terms, terms).to_numpy()
        return TrainingSet(
            feature_indices, vocabulary.idf, classes.ravel(), weights.ravel()
        )

    label_index = (
        F.array_position(
            typed_literal(label_names, "array<string>"), F.col("contract_type")
        )
        - 1
    )
    df = log_tf_vectors(bags, terms).withColumn(
        "stratum", F.col("fold") * len(label_names) + label_index
    )
    n_contracts = max(sum(labels.sizes) for labels, _ in fold_encoders.values())
    n_tasks = _num_gradient_tasks(
        n_contracts, bags.spark.sparkContext.defaultParallelism
    )
    train_sets = [
        build_training_set(fold, *encoders) for fold, encoders in fold_encoders.items()
    ]
    solutions = fit_softmax(
        df.repartition(n_tasks, "filename").sortWithinPartitions("filename"),
        train_sets,
        c_values,
    )
    return {
        fold: [
            BaselineModel(vocabulary, labels.names, *solution)
            for solution in fold_solutions
        ]
        for (fold, (labels, vocabulary)), fold_solutions in zip(
            fold_encoders.items(), solutions
        )
    }


def _num_gradient_tasks(n_contracts: int, cores: int) -> int:
    """Use one task per core, within task size limits, because each task returns a full gradient on every pass."""
    lower, upper = (
        math.ceil(n_contracts / size)
        for size in (_MAX_CONTRACTS_PER_TASK, _MIN_CONTRACTS_PER_TASK)
    )
    return max(lower, min(cores, upper))
