"""The only network trained in this project. Transformers are trained externally, on the prepared datasets."""

import numpy as np

from clausemill.models.interfaces import Batch, Weights


class LinearHead:
    """A single linear layer over ``batch["vector"]``, the output of a frozen encoder."""

    def __init__(self, dimensions: int, n_classes: int):
        self.dimensions = dimensions
        self.n_classes = n_classes

    def initial_weights(self) -> Weights:
        shapes = {"output": (self.dimensions, self.n_classes), "bias": self.n_classes}
        return {name: np.zeros(shape) for name, shape in shapes.items()}

    def logits(self, weights: Weights, batch: Batch) -> np.ndarray:
        return batch["vector"] @ weights["output"] + weights["bias"]

    def gradients(self, weights: Weights, batch: Batch) -> Weights:
        """Compute the gradients of the mean cross-entropy between the logits and ``batch["target"]``."""
        logits = self.logits(weights, batch)
        target = batch["target"]
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        logit_grads = (
            probabilities - (np.arange(self.n_classes) == target[:, None])
        ) / len(target)
        return {
            "output": batch["vector"].T @ logit_grads,
            "bias": logit_grads.sum(axis=0),
        }
