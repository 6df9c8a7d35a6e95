"""A small two-layer numpy network for document classifiers, and choice of training rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class TwoLayerNet:
    """Standardised inputs, one hidden ReLU layer, one logit; trained by Adam."""

    def __init__(self, inputs: np.ndarray, hidden: int, seed: int = 0):
        """``inputs``: rows from which the standardisation is taken."""
        draw, width = np.random.default_rng(seed), inputs.shape[1]
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-6
        self.weights = [
            draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden),
            draw.normal(0, hidden**-0.5, hidden), np.zeros(()),
        ]
        self._first = [np.zeros_like(w) for w in self.weights]
        self._second = [np.zeros_like(w) for w in self.weights]
        self._steps = 0

    def _hidden(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.clip((rows - self.mean) / self.scale, -6, 6)
        return rows, np.maximum(rows @ self.weights[0] + self.weights[1], 0)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self._hidden(rows)[1] @ self.weights[2] + self.weights[3]

    def step(self, rows: np.ndarray, slope: np.ndarray, rate: float, decay: float) -> None:
        """One descent step; ``slope`` is the loss's derivative by each row's logit."""
        rows, hidden = self._hidden(rows)
        back = np.outer(slope, self.weights[2]) * (hidden > 0)
        slopes = [
            rows.T @ back + decay * self.weights[0], back.sum(0),
            hidden.T @ slope + decay * self.weights[2], slope.sum(),
        ]
        self._steps += 1
        for i, g in enumerate(slopes):
            self._first[i] = 0.9 * self._first[i] + 0.1 * g
            self._second[i] = 0.999 * self._second[i] + 0.001 * g * g
            first = self._first[i] / (1 - 0.9**self._steps)
            second = self._second[i] / (1 - 0.999**self._steps)
            self.weights[i] = self.weights[i] - rate * first / (np.sqrt(second) + 1e-8)


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose ``key`` has the smallest hash: the same ones in every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)
