"""Weighted logistic models for several targets, updated batch by batch.

Each update starts from the coefficients and the curvature that all earlier batches left, so
old rows are never read again. A step of Newton's method needs the gradient and the curvature
matrix of each target, which are summed in Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vitrine.operators.sums import matrix_sums


@dataclass(frozen=True)
class LogisticModels:
    """``theta`` (target, column) and ``precision`` (target, column, column)."""

    theta: np.ndarray
    precision: np.ndarray

    @classmethod
    def unfitted(cls, targets: int, scales: Sequence[float], held: float = 5.0) -> LogisticModels:
        """Models held at zero, as by ``held`` rows; ``scales`` are the columns' usual sizes."""
        return cls(np.zeros((targets, len(scales))), np.tile(np.diag(held * np.square(scales)), (targets, 1, 1)))

    def updated(self, rows: DataFrame, inputs: Sequence[str], labels: Sequence[str], weight: str, design: Callable[[list[np.ndarray]], np.ndarray], steps: int = 5) -> LogisticModels:
        """The models after ``rows``: ``design`` turns the arrays of the ``inputs`` into the columns."""
        targets, size = self.theta.shape
        theta, bend = self.theta, np.zeros_like(self.precision)
        for _ in range(steps):
            now = theta

            def add(arrays: list[np.ndarray], total: np.ndarray, now: np.ndarray = now) -> None:
                x, w = design(arrays[: len(inputs)]), arrays[-1]
                p = 1 / (1 + np.exp(-np.clip(x @ now.T, -30, 30)))
                for t in range(targets):
                    out = total[t * size : (t + 1) * size]
                    out[:, 0] += x.T @ (w * (p[:, t] - arrays[len(inputs) + t]))
                    out[:, 1:] += (x * (w * p[:, t] * (1 - p[:, t]))[:, None]).T @ x

            sums = matrix_sums(rows, [*inputs, *labels, weight], (targets * size, size + 1), add).reshape(targets, size, size + 1)
            bend = sums[:, :, 1:]
            pull = sums[:, :, 0] + np.einsum("tij,tj->ti", self.precision, theta - self.theta)
            move = np.linalg.solve(self.precision + bend, pull[:, :, None])[:, :, 0]
            theta = theta - move
            if abs(move).max() < 1e-6:
                break
        return LogisticModels(theta, self.precision + bend)

    def to_json(self) -> dict:
        return {"theta": self.theta.tolist(), "precision": self.precision.tolist()}

    @classmethod
    def from_json(cls, stored: dict) -> LogisticModels:
        return cls(np.array(stored["theta"]), np.array(stored["precision"]))
