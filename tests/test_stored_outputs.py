"""Tests for the auxiliary tables and reports that jobs write alongside their results."""

import pytest

from spark_valuation import schema
from spark_valuation.operators.encoding import get_feature_names
from spark_valuation.plans import cleaning, estimates, exploration, features, splitting
from tests import variants
from tests.comparing import read_csv_folder


def test_explore_listings_writes_histograms(spark, small_dir, output):
    exploration.explore_listings(spark, small_dir, output.root)
    actual = read_csv_folder(output.path("histograms"))
    expected = sorted(exploration.trimmed_histograms(spark, small_dir).collect())
    assert [(row["column_name"], int(row["n_values"])) for row in actual] == [
        (row[0], row[-1]) for row in expected
    ]


def test_alignment_audit_writes_split_shapes(spark, small_dir, output):
    audit_rows = splitting.split_alignment_audit(
        spark, small_dir, output.root
    ).collect()
    months = variants.read(small_dir, "listings")["export_month"].to_pylist()
    n_latest = months.count(max(months))
    n_holdout = len(variants.read(small_dir, "holdout_listings"))
    split_sizes = {
        "test": n_holdout,
        "train": len(months) - n_latest,
        "validation": n_latest,
    }
    expected = [
        [split, str(n), str(sum(row[f"in_{split}"] for row in audit_rows))]
        for split, n in split_sizes.items()
    ]
    assert [
        list(row.values()) for row in read_csv_folder(output.path("set_shapes"))
    ] == expected


@pytest.mark.parametrize("job", [features.one_hot_categories, features.multi_hot_lists])
def test_stored_feature_vectors_match_indicators(spark, small_dir, output, job):
    n_columns = job(spark, small_dir, output.root).first().n_columns
    stored_df = output.read(job.__name__.rpartition("_")[0])
    feature_names = get_feature_names(stored_df)
    assert len(feature_names) == n_columns
    for row in stored_df.collect():
        nonzero_features = {
            name: value
            for name, value in zip(feature_names, row.features.toArray(), strict=True)
            if value
        }
        assert nonzero_features == dict.fromkeys(row.indicators, 1)


def test_cleaned_tables_preserve_history_column_order(spark, small_dir, output):
    history_cols, holdout_cols = (
        variants.read(small_dir, name).column_names
        for name in ("listings", "holdout_listings")
    )
    retained_cols = [
        name
        for name in history_cols
        if name not in (schema.EXPORT_MONTH, *schema.LEAKAGE_COLUMNS)
    ]
    cleaning.distinct_listings(spark, small_dir, output.root)
    assert output.read("distinct_listings").columns == [*retained_cols, "n_copies"]
    cleaning.conform_holdout_month(spark, small_dir, output.root)
    assert output.read("holdout").columns == [
        name
        for name in retained_cols
        if name in holdout_cols and name not in schema.SPARSE_COLUMNS
    ]


def test_approx_cardinality_returns_zero_totals_for_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in estimates.approx_cardinality(spark, empty_dir).collect()
    ] == [("all", 0, 0)] * 6
