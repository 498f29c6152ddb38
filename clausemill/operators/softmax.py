"""L2-regularised multinomial logistic regression on sparse vectors, one Spark pass per step.

MLlib's estimator always rescales features to unit variance. With a penalty on the unscaled
coefficients of rare terms, that makes the problem so ill-conditioned that it takes hundreds of
passes. Here the features are centred instead, and L-BFGS (Nocedal, 1980) is preconditioned with an estimate of
the Hessian's diagonal, so it converges in one or two dozen passes. A large corpus or a weak penalty causes high
curvature along the directions in which terms are correlated, so the preconditioner then also covers the
principal components. None of this changes the solution.

Models trained on the same rows, such as those for different folds or regularisation strengths,
share the cached rows and every pass over them, but are otherwise independent.
"""

from collections import deque
from collections.abc import Callable, Generator, Iterable, Sequence
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clausemill.functions.batches import flatten_lists
from clausemill.functions.sparse import (
    pack_dense_rows,
    multiply,
    pack_sparse_rows,
    unpack_dense_rows,
)
from clausemill.operators.blocks import Blocks

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-7
_LBFGS_HISTORY_SIZE = 10
_ROWS_PER_BLOCK = 2_500
# In a large enough block, a feature present in at least this fraction of rows multiplies faster dense than sparse.
_COMMON_SHARE, _MIN_DENSE_ROWS = 0.08, 512
# Once C times the mean class weight reaches this threshold, principal components save more passes than they cost.
_STEEP_CLASS_WEIGHT = 4_000
_NUM_PCA_COMPONENTS = 128
_PCA_SAMPLE_ROWS = 16_000


class NotConvergedError(RuntimeError):
    """The solver hit its iteration limit, so its coefficients would not minimise the objective."""


class TrainingSet(NamedTuple):
    """A model's view of the cached rows: restricted to ``features``, multiplied by ``scales`` and L2-normalised.

    ``classes`` and ``weights`` are indexed by a row's ``stratum``. Rows with weight 0 are held out.
    """

    features: np.ndarray
    scales: np.ndarray
    classes: np.ndarray
    weights: np.ndarray


class _PassRequest(NamedTuple):
    """An aggregation to compute in one pass over the data.

    With the vectors raised element-wise to ``power``, ``respond(vectors @ matrix, classes, weights)`` returns per-row
    multipliers and summary statistics. The result is the sum of all vectors times their multipliers, and the summed
    statistics. ``penalty * matrix`` is added to the former, so that a gradient keeps its precision as it nears zero.
    Setting ``stride`` requests an approximate result, sampled from every ``stride``-th block of each task.
    """

    matrix: np.ndarray
    respond: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]
    power: int = 1
    penalty: float = 0.0
    stride: int | None = None


class _CovarianceEstimate(NamedTuple):
    """Low-rank covariance: ``variances`` along orthonormal ``directions``, plus per-feature ``other_variance``."""

    total_weight: float
    centres: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    other_variance: np.ndarray


_PassCoroutine = Generator[_PassRequest, tuple[np.ndarray, np.ndarray], Any]


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_softmax(
    examples: DataFrame,
    sets: Sequence[TrainingSet],
    c_values: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Minimise ``c * sum(weight * cross-entropy) + |coefficients|^2 / 2`` over rows of ``stratum`` and ``vector``.

    Returns coefficients (features by classes) and intercepts for each training set and each ``c``. With two classes,
    the first is fixed at zero. Every feature in the vectors must belong to at least one training set.
    """
    n_columns = 1 + max(dataset.features.max(initial=0) for dataset in sets)
    rows = examples.select("stratum", "vector.indices", "vector.weights")
    with Blocks(rows, partial(_pack_block, sets, n_columns), _ROWS_PER_BLOCK) as blocks:
        run = partial(_run_coroutines, partial(_run_pass, blocks, sets, n_columns))
        covariances = run(
            {
                (i,): _estimate_covariance(dataset, max(c_values, default=0))
                for i, dataset in enumerate(sets)
            }
        )
        fits = {
            (set_idx, c_idx): _fit_model(covariance, c, max_iterations)
            for (set_idx,), covariance in covariances.items()
            for c_idx, c in enumerate(c_values)
        }
        solutions = run(fits)
    return [
        [solutions[set_idx, c_idx] for c_idx in range(len(c_values))]
        for set_idx in range(len(sets))
    ]


def _run_coroutines(
    run_pass: Callable[[list], list], askers: dict[tuple, _PassCoroutine]
) -> dict[tuple, Any]:
    """Run the coroutines to completion and return their results. Each key starts with a training set index."""
    pending = {key: next(coroutine) for key, coroutine in askers.items()}
    results = {}
    while pending:
        # Sampled requests have wide matrices, so each runs in its own pass.
        batch_keys = [key for key, request in pending.items() if request.stride][:1]
        if not batch_keys:
            power = max(request.power for request in pending.values())
            batch_keys = [
                key for key, request in pending.items() if request.power == power
            ]
        for key, response in zip(
            batch_keys, run_pass([(key[0], pending.pop(key)) for key in batch_keys])
        ):
            try:
                pending[key] = askers[key].send(response)
            except StopIteration as stop:
                results[key] = stop.value
    return results


def _pack_block(
    sets: Sequence[TrainingSet], n_columns: int, batch: pa.RecordBatch
) -> dict:
    """Pack a batch into a block, with each row's class, weight and inverse norm for every training set.

    Frequent features (``common``) are stored densely in ``full``. The rest are stored sparsely, by row and by feature.
    """
    indices, offsets = flatten_lists(batch["indices"])
    sizes = np.diff(offsets)
    strata = batch["stratum"].to_numpy()
    indices = indices.astype(np.min_scalar_type(n_columns))
    rows = np.repeat(np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes)
    values = flatten_lists(batch["weights"])[0]
    feature_counts = np.bincount(indices, minlength=n_columns)
    is_common = (feature_counts >= _COMMON_SHARE * len(sizes)) & (
        len(sizes) >= _MIN_DENSE_ROWS
    )
    common = np.flatnonzero(is_common)
    dense_cols = np.cumsum(is_common) - 1
    is_dense = is_common.take(indices)
    dense_idx = np.flatnonzero(is_dense)
    sparse_idx = np.flatnonzero(~is_dense)
    dense = pack_dense_rows(
        (len(sizes), len(common)),
        rows[dense_idx],
        dense_cols.take(indices[dense_idx]),
        values[dense_idx],
    )
    order = sparse_idx[np.argsort(indices[sparse_idx], kind="stable")]
    indices = indices[order]
    rows = rows[order]
    values = values[order]
    by_feature = pack_sparse_rows(
        np.bincount(indices, minlength=n_columns), rows, values
    )
    order = np.argsort(rows, kind="stable")
    by_row = pack_sparse_rows(
        np.bincount(rows, minlength=len(sizes)), indices[order], values[order]
    )
    squared_scales = np.zeros((n_columns, len(sets)), np.float32)
    for set_idx, dataset in enumerate(sets):
        squared_scales[dataset.features, set_idx] = dataset.scales**2
    norms = np.sqrt(
        multiply(by_row, squared_scales, power=2)
        + unpack_dense_rows(dense, power=2) @ squared_scales[common]
    )
    return {
        "common": common,
        "full": dense,
        "by_row": by_row,
        "by_feature": by_feature,
        "shrinks": 1 / np.where(norms > 0, norms, 1).T[:, :, None],
        "classes": [dataset.classes[strata] for dataset in sets],
        "weights": [dataset.weights[strata] for dataset in sets],
    }


def _run_pass(
    blocks: Blocks,
    sets: Sequence[TrainingSet],
    n_columns: int,
    requests: Sequence[tuple[int, _PassRequest]],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Evaluate ``(set index, request)`` pairs in one scan of the blocks. All must have the same power and stride."""
    ((power, stride),) = {(request.power, request.stride) for _, request in requests}
    col_ends = np.cumsum([request.matrix.shape[1] for _, request in requests])
    matrices = np.zeros((n_columns, col_ends[-1]), np.float32)
    for (set_idx, request), submatrix in zip(requests, np.hsplit(matrices, col_ends)):
        submatrix[sets[set_idx].features] = (
            request.matrix * sets[set_idx].scales[:, None]
        )
    callbacks = [(set_idx, request.respond) for set_idx, request in requests]
    penalties = [(sets[set_idx], request.penalty) for set_idx, request in requests]

    def aggregate_partition(
        matrices: np.ndarray, partition_blocks: Iterable[dict]
    ) -> list:
        totals = [0] * (2 * len(callbacks))
        for block in islice(partition_blocks, 0, None, stride):
            multipliers, all_stats, common, dense = (
                [],
                [],
                block["common"],
                unpack_dense_rows(block["full"], power),
            )
            scores = (
                multiply(block["by_row"], matrices, power) + dense @ matrices[common]
            )
            for (set_idx, callback), products in zip(
                callbacks, np.hsplit(scores, col_ends)
            ):
                inv_norms = block["shrinks"][set_idx]
                multiplier, stats = callback(
                    products * inv_norms,
                    block["classes"][set_idx],
                    block["weights"][set_idx],
                )
                multipliers.append(multiplier * inv_norms**power)
                all_stats.append(stats)
            stacked = np.hstack(multipliers, dtype=np.float32)
            sums = multiply(block["by_feature"], stacked, power)
            sums[common] = (stacked.T @ dense).T
            request_sums = np.hsplit(
                sums,
                np.cumsum([multiplier.shape[1] for multiplier in multipliers])[:-1],
            )
            for i, subtotal in enumerate([*request_sums, *all_stats]):
                totals[i] += subtotal
        return totals

    def build_responses(matrices: np.ndarray, totals: list) -> list:
        responses = []
        all_stats = totals[len(penalties) :]
        for (dataset, penalty), matrix, sums, stats in zip(
            penalties, np.hsplit(matrices, col_ends), totals, all_stats
        ):
            sums = sums[dataset.features] * dataset.scales[:, None] ** power
            if penalty:
                sums += penalty * (matrix[dataset.features] / dataset.scales[:, None])
            responses.append(
                (*_quantize_gradient(sums), stats)
                if penalty or stride
                else (sums.astype(np.float32), 1.0, stats)
            )
        return responses

    return [
        (sums * scales, stats)
        for sums, scales, stats in blocks.total(
            aggregate_partition, matrices, build_responses
        )
    ]


def _quantize_gradient(gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize to int16 with one scale per class. The error shrinks with the gradient, so the minimum is unchanged."""
    scales = np.abs(gradient).max(axis=0, initial=1e-30) / np.iinfo(np.int16).max
    return np.rint(gradient / scales).astype(np.int16), scales


def _class_membership_terms(
    products: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    memberships = (classes[:, None] == np.arange(products.shape[1])) * weights[:, None]
    return memberships, memberships.sum(axis=0)


def _row_weight_terms(
    products: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return weights[:, None], weights.sum()


def _covariance_terms(
    means: np.ndarray, products: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred products (zero for held-out rows), and their sums followed by the training row count."""
    deviations = (products - means) * (weights > 0)[:, None]
    return deviations, np.append(deviations.sum(axis=0), np.count_nonzero(weights))


def _cross_entropy_terms(
    intercepts: np.ndarray,
    products: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradients with respect to each row's logits, and their sums followed by the loss."""
    log_probs = log_softmax(products + intercepts)
    label_idx = (np.arange(len(classes)), classes)
    errors = np.exp(log_probs)
    errors[label_idx] -= 1
    errors *= weights[:, None]
    return errors, np.append(errors.sum(axis=0), -weights @ log_probs[label_idx])


def _estimate_covariance(rows: TrainingSet, max_c: float) -> _PassCoroutine:
    """Compute the ``_CovarianceEstimate`` shared by a training set's models, yielding a request for each data pass."""
    n_features = len(rows.features)
    n_classes = rows.classes.max() + 1
    sums, class_weights = yield _PassRequest(
        np.zeros((n_features, n_classes)), _class_membership_terms
    )
    sum_squares, total_weight = yield _PassRequest(
        np.zeros((n_features, 1)), _row_weight_terms, power=2
    )
    mean = sums.sum(axis=1) / total_weight
    variance = sum_squares[:, 0] / total_weight - mean**2
    # Centre each class near its decision boundary, about halfway between the class mean and the global mean.
    centres = (sums / class_weights + mean[:, None]) / 2
    directions = np.zeros((n_features, 0), np.float32)
    variances = np.zeros(0)
    if n_features and max_c * total_weight / n_classes >= _STEEP_CLASS_WEIGHT:
        directions, variances = yield from _estimate_principal_components(
            mean, int(total_weight // _PCA_SAMPLE_ROWS) + 1
        )
    return _CovarianceEstimate(
        total_weight,
        centres,
        directions,
        variances,
        np.maximum(variance - directions**2 @ variances, 0),
    )


def _estimate_principal_components(mean: np.ndarray, stride: int) -> _PassCoroutine:
    """Estimate principal components and their variances with two steps of subspace iteration (Halko et al., 2011).

    They are only used for preconditioning, so a sample of the blocks is enough.
    """
    directions = np.random.default_rng(0).standard_normal(
        (len(mean), _NUM_PCA_COMPONENTS)
    )
    for _ in range(2):
        sums, stats = yield _PassRequest(
            directions, partial(_covariance_terms, mean @ directions), stride=stride
        )
        cov_product = (sums - np.outer(mean, stats[:-1])) / max(stats[-1], 1)
        eigenvalues, eigenvectors = np.linalg.eigh(cov_product.T @ cov_product)
        is_significant = eigenvalues > 1e-8 * eigenvalues.max()
        variances = np.sqrt(eigenvalues[is_significant])
        directions = cov_product @ (eigenvectors[:, is_significant] / variances)
        if not is_significant.any():
            break
    return directions.astype(np.float32), variances


def _approximate_inverse_hessian(
    covariance: _CovarianceEstimate, curvature: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an inverse Hessian preconditioner, assuming each class's loss has this ``curvature`` in its logit."""
    diagonal = np.append(1 + curvature * covariance.other_variance, curvature)[:, None]
    eigenvalues = 1 + curvature * covariance.variances[:, None]
    directions = np.pad(covariance.directions, [(0, 1), (0, 0)])

    def precondition(gradient: np.ndarray) -> np.ndarray:
        projection = directions.T @ gradient
        residual = ((gradient - directions @ projection) / diagonal).astype(np.float32)
        return residual + directions @ (
            projection / eigenvalues - directions.T @ residual
        ).astype(np.float32)

    return precondition if len(eigenvalues) else lambda gradient: gradient / diagonal


def _fit_model(
    covariance: _CovarianceEstimate, c: float, max_iterations: int
) -> _PassCoroutine:
    """Fit one model using full passes over the data, and return its coefficients and intercepts."""
    centres, (n_features, n_classes) = covariance.centres, covariance.centres.shape

    def uncentre(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:-1], params[-1] - np.einsum("fc,fc->c", centres, params[:-1])

    def objective(params: np.ndarray) -> _PassCoroutine:
        coefficients, intercepts = uncentre(params)
        coef_gradient, stats = yield _PassRequest(
            coefficients, partial(_cross_entropy_terms, intercepts), penalty=1 / c
        )
        intercept_gradient, loss = stats[:-1], stats[-1]
        gradient = c * np.vstack(
            [coef_gradient - centres * intercept_gradient, intercept_gradient]
        )
        if n_classes == 2:
            gradient[:, 0] = 0
        return c * loss + _dot(coefficients, coefficients) / 2, gradient

    # More total weight makes the fitted model more confident, and confident predictions add no curvature.
    class_weight = c * covariance.total_weight / n_classes
    preconditioner = _approximate_inverse_hessian(
        covariance, min(class_weight, 2 * np.sqrt(class_weight))
    )
    params = yield from _minimise(
        objective, np.zeros((n_features + 1, n_classes)), preconditioner, max_iterations
    )
    return uncentre(params)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("fc,fc->c", left, right).sum(dtype=np.float64))


def _minimise(
    objective: Callable[[np.ndarray], _PassCoroutine],
    params: np.ndarray,
    preconditioner: Callable[[np.ndarray], np.ndarray],
    max_iterations: int,
) -> _PassCoroutine:
    """Run L-BFGS until the expected decrease falls below ``TOLERANCE`` times the objective."""
    value, gradient = yield from objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_iterations):
        step = -step_size * _lbfgs_direction(gradient, history, preconditioner)
        predicted_decrease = -_dot(gradient, step)
        if predicted_decrease / 2 <= TOLERANCE * value:
            return params
        if predicted_decrease > value:
            # The objective cannot fall below zero, so this step must be too large.
            step_size *= 0.9 * value / predicted_decrease
            continue
        new_value, new_gradient = yield from objective(params + step)
        if new_value > value - 1e-4 * predicted_decrease:
            step_size /= 3
            continue
        gradient_diff = new_gradient - gradient
        if (curvature := _dot(step, gradient_diff)) > 0:
            history.append((step, gradient_diff.astype(np.float32), curvature))
        params = params + step
        value = new_value
        gradient = new_gradient
        step_size = 1.0
    raise NotConvergedError(
        f"The classifier had not converged after {max_iterations} iterations. Try a smaller C."
    )


def _lbfgs_direction(
    gradient: np.ndarray,
    history: deque,
    preconditioner: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``preconditioner`` and the recent steps."""
    direction = gradient.astype(np.float32)
    alphas = []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_diff
    direction = preconditioner(direction).astype(np.float32)
    if history:
        _, gradient_diff, curvature = history[-1]
        direction *= curvature / _dot(gradient_diff, preconditioner(gradient_diff))
    for step, gradient_diff, curvature in history:
        direction += (alphas.pop() - _dot(gradient_diff, direction) / curvature) * step
    return direction
