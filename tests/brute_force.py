"""Brute-force NumPy reference implementations of the models and metrics."""

from __future__ import annotations

import numpy as np


def predict_greedy_tree(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its predictions on the training data."""
    best_gain, left_mask = 0.0, None
    for feature in x.T if depth and np.ptp(y) else ():
        order = np.argsort(feature)
        n_left = np.arange(1, len(y))
        gain = (
            np.cumsum(y[order] - y.mean())[:-1] ** 2
            / (n_left * (len(y) - n_left))
            * (np.diff(feature[order]) > 0)
        )
        if gain.max() > best_gain:
            best_gain = gain.max()
            left_mask = feature <= feature[order][gain.argmax()]
    predictions = np.full(len(y), y.mean())
    for mask in () if left_mask is None else (left_mask, ~left_mask):
        predictions[mask] = predict_greedy_tree(x[mask], y[mask], depth - 1)
    return predictions


def predict_least_squares(x_train, y_train, x) -> np.ndarray:
    x_train = np.asarray(x_train, dtype=float)
    x = np.asarray(x, dtype=float)
    mean = x_train.mean(axis=0)
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    weights = np.linalg.lstsq(
        (x_train - mean) / scale, y_train - np.mean(y_train), rcond=1e-9
    )[0]
    return np.mean(y_train) + (x - mean) / scale @ weights


def compute_metrics(y, predictions) -> dict[str, float]:
    y = np.asarray(y)
    errors = np.abs(y - np.asarray(predictions))
    return {
        "r2": 1 - np.mean(errors**2) / y.var(),
        "mae": errors.mean(),
        "rmse": np.sqrt(np.mean(errors**2)),
        "mape": 100 * np.mean(errors / np.abs(y)),
        "mdape": 100 * np.median(errors / np.abs(y)),
    }
