"""Synchronous data-parallel training of a linear head with AdamW (Loshchilov and Hutter, 2019).

Examples are assigned to batches by hash. Each task sums the gradients for its part of the batch, and the partial sums
are combined by tree aggregation. As a result, examples are never shuffled, the task count scales with the data while
the number of passes stays fixed, and the learned weights are independent of partitioning up to floating-point rounding.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import to_matrix
from clausemill.models.interfaces import Batch, Weights
from clausemill.models.networks import LinearHead
from clausemill.operators.blocks import Blocks
from clausemill.operators.softmax import log_softmax
from clausemill.operators.splits import SEED

ROWS_PER_TASK = 16_384

_ROWS_PER_BLOCK = 4_096
_ADAM_BETAS = np.array([0.9, 0.999])


@dataclass(frozen=True)
class TrainingSchedule:
    """Learning rate schedule with linear warmup over the first ``warmup_share`` of training, then linear decay to zero.

    Each epoch reassigns the examples to ``steps_per_epoch`` batches. More rows give larger batches, not more steps.
    """

    epochs: int
    steps_per_epoch: int
    learning_rate: float
    weight_decay: float = 0.01
    warmup_share: float = 0.1
    seed: int = SEED

    def __post_init__(self):
        if min(self.epochs, self.steps_per_epoch) < 1:
            raise ValueError("Epochs and steps per epoch must each be at least 1.")

    def rate(self, epochs_done: float) -> float:
        progress = min(epochs_done / self.epochs, 1)
        if progress < self.warmup_share:
            return self.learning_rate * progress / self.warmup_share
        return self.learning_rate * (1 - progress) / (1 - self.warmup_share)


@dataclass(frozen=True)
class Progress:
    """State needed to resume training. ``moments`` stacks Adam's first and second moment estimates per parameter."""

    weights: Weights
    moments: Weights
    steps: int

    @classmethod
    def start(cls, weights: Weights) -> "Progress":
        return cls(
            weights,
            {name: np.zeros((2, *values.shape)) for name, values in weights.items()},
            0,
        )

    def after(self, gradients: Weights, lr: float, weight_decay: float) -> "Progress":
        weights, moments, steps = {}, {}, self.steps + 1
        for name, gradient in gradients.items():
            betas = _ADAM_BETAS.reshape(2, *[1] * gradient.ndim)
            moments[name] = betas * self.moments[name] + (1 - betas) * np.array(
                [gradient, gradient**2]
            )
            m_hat, v_hat = moments[name] / (1 - betas**steps)
            weights[name] = self.weights[name] * (
                1 - lr * weight_decay
            ) - lr * m_hat / (np.sqrt(v_hat) + 1e-8)
        return Progress(weights, moments, steps)


def pack_examples(
    examples: DataFrame,
    key_cols: Sequence[str],
    n_rows: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> Blocks:
    """Cache the ``n_rows`` examples (``vector``, ``target``) without a shuffle. Only small partitions are coalesced."""
    hashed = examples.select("target", "vector", F.xxhash64(*key_cols).alias("ticket"))
    return Blocks(
        hashed.coalesce(-(-n_rows // rows_per_task)), _pack_batch, _ROWS_PER_BLOCK
    )


def train_epoch(
    examples: Blocks,
    network: LinearHead,
    progress: Progress,
    schedule: TrainingSchedule,
    epoch_no: int,
) -> Progress:
    """Run one optimizer step for each non-empty batch in the epoch."""
    param_names = list(progress.weights)
    steps = schedule.steps_per_epoch
    multiplier = np.random.default_rng([schedule.seed, epoch_no]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)

    def sum_gradients(state: tuple[Weights, int], blocks: Iterable[Batch]) -> list:
        weights, step = state
        n_examples, sums = 0, {
            name: np.zeros(weights[name].shape) for name in param_names
        }
        for block in blocks:
            indices = np.flatnonzero(
                (block["ticket"] * multiplier >> np.uint64(32)) % np.uint64(steps)
                == step
            )
            if len(indices):
                means = network.gradients(
                    weights, {name: values[indices] for name, values in block.items()}
                )
                n_examples, sums = n_examples + len(indices), {
                    name: sums[name] + len(indices) * means[name]
                    for name in param_names
                }
        return [n_examples, *sums.values()]

    for step in range(steps):
        n_examples, *sums = examples.total(sum_gradients, (progress.weights, step))
        if n_examples:
            gradients = {
                name: total / n_examples for name, total in zip(param_names, sums)
            }
            lr = schedule.rate(epoch_no - 1 + (step + 0.5) / steps)
            progress = progress.after(gradients, lr, schedule.weight_decay)
    return progress


def compute_validation_metrics(
    examples: Blocks, network: LinearHead, weights: Weights
) -> dict[str, float]:
    """Compute ``loss``, ``accuracy`` and ``macro_f1`` from per-partition aggregates."""

    def aggregate_partition(model_weights: Weights, blocks: Iterable[Batch]) -> list:
        loss = counts = 0
        for block in blocks:
            log_probs, target = (
                log_softmax(network.logits(model_weights, block)),
                block["target"],
            )
            predicted = log_probs.argmax(axis=-1)
            loss -= float(
                np.take_along_axis(log_probs, target[..., None], axis=-1).sum()
            )
            label_arrays = (target, predicted, target[target == predicted])
            counts += np.array(
                [
                    np.bincount(labels.ravel(), minlength=log_probs.shape[-1])
                    for labels in label_arrays
                ]
            )
        return [loss, counts]

    loss, (support, n_predicted, true_positives) = examples.total(
        aggregate_partition, weights
    )
    is_present = support + n_predicted > 0
    return {
        "loss": float(loss / support.sum()),
        "accuracy": float(true_positives.sum() / support.sum()),
        "macro_f1": float(
            np.mean(
                2 * true_positives[is_present] / (support + n_predicted)[is_present]
            )
        ),
    }


def _pack_batch(batch: pa.RecordBatch) -> Batch:
    vectors = to_matrix(batch["vector"], np.float32)
    key_hashes = batch["ticket"].to_numpy().view(np.uint64)
    return {
        "target": batch["target"].to_numpy(),
        "vector": vectors,
        "ticket": key_hashes,
    }
