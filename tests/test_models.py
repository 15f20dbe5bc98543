"""Tests for the four regressors on synthetic data with a known signal."""

import math

import numpy as np
import pyarrow as pa
import pytest

from spark_valuation.models import trees
from spark_valuation.models.linear import LeastSquares, fit_columns
from spark_valuation.operators.encoding import assemble_feature_vector
from spark_valuation.storage import materialize
from tests import brute_force


def make_synthetic_data(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate continuous, signed, discrete, sparse binary and constant features, and a noisy target with an interaction."""
    rng = np.random.default_rng(seed)
    columns = [
        rng.random(n) * 4,
        rng.normal(size=n),
        rng.integers(0, 4, n),
        *(rng.random((6, n)) < 0.1),
        np.zeros(n),
    ]
    x = np.column_stack(columns).astype(np.float32)
    return (
        x,
        500
        + 100.0 * x[:, 0] * (x[:, 1] > 0)
        + 30 * x[:, 2]
        + 200 * x[:, 3]
        + rng.normal(size=n) * 10,
    )


@pytest.fixture(scope="module")
def examples(table):
    def build_examples(x: np.ndarray, y: np.ndarray):
        feature_names = [f"x{i}" for i in range(x.shape[1])]
        schema = ", ".join(
            f"{name} double" for name in ("row", "close_price", *feature_names)
        )
        df = table(np.column_stack([np.arange(len(y)), y, x]).tolist(), schema)
        return materialize(assemble_feature_vector(df, feature_names, []))

    return build_examples


def collect_predictions(model, df) -> np.ndarray:
    return np.array(
        [
            value
            for _, value in sorted(
                model.transform(df).select("row", "prediction").collect()
            )
        ]
    )


def to_arrow_lists(x: np.ndarray) -> tuple[pa.Array, pa.Array]:
    return pa.array([np.arange(x.shape[1], dtype=np.int32)] * len(x)), pa.array(list(x))


def get_leaf_indices(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    (matrix,) = trees.iter_ray_matrices(*to_arrow_lists(x), x.shape[1])
    return trees.find_leaves(tree, matrix)


def test_least_squares_is_optimal_with_collinear_features_in_many_partitions(examples):
    x, y = make_synthetic_data(500, 3)
    x = np.column_stack(
        [x, 1 - x[:, 3], 2 * x[:, 2], 1e9 + 1e4 * x[:, 0].astype(float) ** 2]
    )
    df = examples(x, y)
    model = LeastSquares().fit(df.repartition(40))
    assert not model.is_unique
    assert collect_predictions(model, df) == pytest.approx(
        brute_force.predict_least_squares(x, y, x)
    )


@pytest.mark.parametrize(
    ("records", "is_unique"),
    [
        ([(1.0, 1e9, 1.0), (2.0, 3e9, 5.0), (4.0, 2e9, 2.0)], True),
        ([(0.1 * i, 0.3 * i + 7, float(i * i)) for i in range(50)], False),
        ([(0.1, float(i), float(i * i)) for i in range(50)], False),
        ([(1.0, 2.0, 3.0), (2.0, 1.0, 4.0)], False),
        ([], False),
    ],
)
def test_fit_reports_whether_solution_is_unique(table, records, is_unique):
    assert (
        fit_columns(
            table(records, "a double, b double, close_price double"), ["a", "b"]
        ).is_unique
        == is_unique
    )
