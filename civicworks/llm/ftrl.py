"""Sparse logistic regression with follow-the-regularised-leader updates."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, passes: int, rate: float, l1: float, l2: float = 1e-3
) -> np.ndarray:
    """Weights after ``passes`` passes over sparse rows of distinct positions and values.

    Each weight has its own step size, which shrinks as its gradients add up, and stays at zero until they outweigh
    ``l1``.
    """
    z, n = np.zeros(size), np.zeros(size)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((1e-3 + np.sqrt(ns)) / rate + l2)

    for _ in range(passes):
        for (at, values), label in zip(rows, labels):
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            gradient = (sigmoid(w @ values) - label) * values
            more = ns + gradient**2
            z[at] = zs + gradient - (np.sqrt(more) - np.sqrt(ns)) / rate * w
            n[at] = more
    return weights(z, n)
