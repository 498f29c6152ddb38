"""Single-machine, high-precision reference implementation of the bag-of-words classifier."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np


def _count_terms(text: str) -> Counter:
    tokens = re.findall(r"\b\w\w+\b", text.lower())
    return Counter(tokens + [" ".join(bigram) for bigram in pairwise(tokens)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ExactClassifier:
    def __init__(self, contracts: list[dict], c: float = 1.0):
        term_freq, doc_freq = Counter(), Counter()
        for contract in contracts:
            term_freq.update(term_counts := _count_terms(contract["text"]))
            doc_freq.update(term_counts.keys())
        self.c = c
        self.terms = sorted(
            sorted(term_freq, key=lambda term: (-term_freq[term], term))[:20_000]
        )
        self.idf = np.array(
            [
                1 + np.log((1 + len(contracts)) / (1 + doc_freq[term]))
                for term in self.terms
            ]
        )
        self.labels = sorted({contract["contract_type"] for contract in contracts})
        self.truth = np.array(
            [
                [row["contract_type"] == label for label in self.labels]
                for row in contracts
            ]
        )
        self.row_weights = (
            len(contracts) / len(self.labels) / (self.truth @ self.truth.sum(axis=0))
        )
        self.training = self._features(contracts)
        self.coefficients, self.intercepts = self._minimiser()

    def objective(self, coefficients: np.ndarray, intercepts: np.ndarray) -> float:
        true_class_probs = _softmax(self.training @ coefficients + intercepts)[
            self.truth
        ]
        return (
            -self.c * self.row_weights @ np.log(true_class_probs)
            + (coefficients**2).sum() / 2
        )

    def probabilities(self, contracts: list[dict]) -> list[dict[str, float]]:
        probs = _softmax(
            self._features(contracts) @ self.coefficients + self.intercepts
        )
        return [dict(zip(self.labels, row)) for row in probs]

    def _features(self, contracts: list[dict]) -> np.ndarray:
        columns = {term: i for i, term in enumerate(self.terms)}
        matrix = np.zeros((len(contracts), len(self.terms)))
        for row, contract in zip(matrix, contracts):
            counts = {
                columns[term]: count
                for term, count in _count_terms(contract["text"]).items()
                if term in columns
            }
            row[list(counts)] = 1 + np.log(list(counts.values()))
        matrix *= self.idf
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    def _minimiser(self) -> tuple[np.ndarray, np.ndarray]:
        """Run gradient descent with momentum in the span of the training rows until convergence."""
        eigvals, eigvecs = np.linalg.eigh(self.training @ self.training.T)
        basis = self.training.T @ (
            eigvecs[:, eigvals > 1e-10] / np.sqrt(eigvals[eigvals > 1e-10])
        )
        inputs = np.column_stack([self.training @ basis, np.ones(len(self.training))])
        learning_rate = 1 / (1 + self.c * len(inputs))
        params = velocity = np.zeros((inputs.shape[1], len(self.labels)))
        while True:
            gradient = (
                self.c
                * inputs.T
                @ (self.row_weights[:, None] * (_softmax(inputs @ params) - self.truth))
            )
            gradient[:-1] += params[:-1]
            gradient[:, 0] *= len(self.labels) > 2
            if np.abs(gradient).max() < 1e-7:
                return basis @ params[:-1], params[-1]
            velocity = (
                1 - learning_rate**0.5
            ) ** 2 * velocity - learning_rate * gradient
            params = params + velocity
