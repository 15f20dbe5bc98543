import numpy as np
import pytest
from pyspark.sql.functions import count

from spark_valuation.operators import quantiles
from spark_valuation.operators.quantiles import (
    Quantile,
    median,
    aggregate_with_quantiles,
)

QUANTILE_LEVELS = (0.0, 0.01, 0.25, 0.5, 0.99, 1.0)


@pytest.fixture(params=["buffered", "narrowed"], autouse=True)
def method(request, monkeypatch):
    if request.param == "narrowed":
        monkeypatch.setattr(quantiles, "BUFFER_VALUES", 3)


def test_interpolates_linearly_and_ignores_nulls(table):
    df = table(
        [(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)],
        "x double, nothing double",
    )
    aggregations = {
        "n": count("x"),
        "middle": median("x"),
        "top": Quantile("x", 0.99),
        "none": median("nothing"),
    }
    assert aggregate_with_quantiles(df, [], aggregations).collect() == [
        (4, 2.5, pytest.approx(9.79), None)
    ]


def test_matches_numpy_for_edge_case_distributions(table):
    rng = np.random.default_rng(1)
    groups = {
        "both signs": rng.normal(size=500),
        "all magnitudes": rng.choice([-1, 1], 300)
        * 10.0 ** rng.uniform(-300, 300, 300),
        "last digits apart": 1 + rng.integers(0, 50, 400) * 2.0**-52,
        "a cluster and an outlier": np.append(37 + rng.random(600) * 1e-9, 37.01),
        "mostly one value": np.append(np.full(900, 5.0), rng.random(100) * 10),
        "zeros": np.array([0.0, -0.0, 0.0, 5e-324, -5e-324]),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0]),
    }
    df = table(
        [(name, x) for name, values in groups.items() for x in values.tolist()],
        "name string, x double",
    )
    aggregations = {f"q{i}": Quantile("x", q) for i, q in enumerate(QUANTILE_LEVELS)}
    actual = {
        name: values
        for name, *values in aggregate_with_quantiles(
            df.repartition(5), ["name"], aggregations
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-13, abs=1e-322
        ), name


def test_user_column_names_do_not_collide_with_internal_columns(table):
    df = table([("a", x, -x) for x in range(9)], "q string, value int, low int")
    aggregations = {"size": median("value"), "high": median("low")}
    assert aggregate_with_quantiles(df, ["q"], aggregations).collect() == [
        ("a", 4.0, -4.0)
    ]
