"""Tests that each approximation stays within its documented error bound, using exact values from pandas."""

import math

import numpy as np
import pytest

from spark_valuation.operators.sketches import approx_top_values
from spark_valuation.plans import estimates
from tests import variants


@pytest.fixture(scope="module")
def listings(awkward_dir):
    return variants.read(awkward_dir, "listings").to_pandas()


def is_within_rank_error(
    estimate: float, values, q: float, relative_error: float
) -> bool:
    sorted_values = np.sort(values.dropna())
    n = values.count()
    min_rank, max_rank = np.clip(
        [math.floor((q - relative_error) * n), math.ceil((q + relative_error) * n + 1)],
        1,
        n,
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_quantiles(spark, awkward_dir, listings):
    rows = estimates.approx_quantiles(spark, awkward_dir).collect()
    assert len(rows) == 50
    for name, q, n_values, estimate in rows:
        assert n_values == listings[name].count()
        assert is_within_rank_error(estimate, listings[name], q, 0.001)


def test_quantiles_on_empty_input(spark, empty_dir):
    assert [
        row[2:] for row in estimates.approx_quantiles(spark, empty_dir).collect()
    ] == [(0, None)] * 50


def test_cardinality(spark, awkward_dir, listings):
    rows = estimates.approx_cardinality(spark, awkward_dir).collect()
    assert len(rows) == 6 * (listings.export_month.nunique() + 1)
    for name, scope, n_rows, estimate in rows:
        values = listings[name][(listings.export_month == scope) | (scope == "all")]
        assert n_rows == len(values)
        assert estimate == pytest.approx(values.nunique(dropna=False), rel=0.05, abs=2)


def test_top_categories(spark, awkward_dir, listings):
    max_error = 0.0002 * len(listings)
    result_pdf = (
        estimates.approx_top_categories(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("category_rank")
    )
    assert set(result_pdf.column_name) == set(estimates.WIDE_CATEGORIES)
    for name, top_pdf in result_pdf.groupby("column_name"):
        counts = listings[name].fillna("Unknown").value_counts()
        assert top_pdf.category_rank.tolist() == list(range(1, 201))
        assert top_pdf.estimate.is_monotonic_decreasing
        assert (
            np.abs(counts[top_pdf.category].to_numpy() - top_pdf.estimate).max()
            <= max_error
        )
        assert (
            counts.drop(top_pdf.category).max()
            <= counts[top_pdf.category].min() + 2 * max_error
        )


def test_top_values_when_sketch_capacity_is_exceeded(spark):
    n = 400_000
    df = spark.range(0, n, numPartitions=4).selectExpr(
        "if(id % 2 = 0, concat('common', id % 20), string(id)) AS peaked",
        "if(id < 50000, 'hot', string(id)) AS flat",
    )
    top_values = approx_top_values(df, df.columns, 10, 0.001).collect()
    peaked_counts = {
        row.category: row.estimate for row in top_values if row.column_name == "peaked"
    }
    assert peaked_counts == {
        f"common{i}": pytest.approx(n / 20, abs=0.001 * n) for i in range(0, 20, 2)
    }
    assert sorted(row.estimate for row in top_values if row.column_name == "flat") == [
        1
    ] * 9 + [50_000]


def test_outlier_trim(spark, awkward_dir, listings, output):
    rows = sorted(
        estimates.approx_outlier_trim(spark, awkward_dir, output.root).collect()
    )
    assert len(rows) == 8
    for _, name, bound, rows_in, rows_out in rows:
        assert is_within_rank_error(bound, listings[name], 0.99, 0.001)
        assert rows_in == len(listings)
        listings = listings[listings[name] <= bound]
        assert rows_out == len(listings)
    assert output.read("survivors").count() == len(listings)


def test_median_error(spark, awkward_dir, listings):
    priced_pdf = listings[(listings.close_price > 0) & (listings.list_price > 0)]
    pct_errors = (
        100
        * (priced_pdf.close_price - priced_pdf.list_price).abs()
        / priced_pdf.close_price
    )
    errors_by_city = pct_errors.groupby(priced_pdf.city.fillna("Unknown"))
    rows = estimates.approx_median_error(spark, awkward_dir).collect()
    assert len(rows) == errors_by_city.ngroups
    for city, n_rows, mape, estimate in rows:
        values = errors_by_city.get_group(city)
        assert (n_rows, mape) == (len(values), pytest.approx(values.mean()))
        assert is_within_rank_error(estimate, values, 0.5, 0.005)
