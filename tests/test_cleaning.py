import math

import pytest

from spark_valuation import schema
from spark_valuation.functions.columns import all_positive
from spark_valuation.operators import duplicates, history, shaping
from spark_valuation.operators.metrics import score_predictions
from spark_valuation.operators.outliers import UpperOutlierFilter
from spark_valuation.operators.profiling import (
    cardinality,
    histograms,
    ranked_null_counts,
)
from spark_valuation.plans.cleaning import build_clean_history, screen_listings
from spark_valuation.sources.tables import read_listings
from tests.comparing import read_csv_folder

PAIRS = [(1.0, 10.0), (2.0, 30.0), (3.0, 20.0), (4.0, 40.0), (None, 5.0)]


def test_outlier_bounds_are_fitted_sequentially_on_remaining_rows(table):
    df = table(PAIRS, "a double, b double")
    outlier_filter = UpperOutlierFilter.learn(df, ["a", "b"])
    assert sorted(outlier_filter.apply(df).collect()) == [(1, 10), (3, 20)]
    assert outlier_filter.report(df).collect() == [
        (1, "a", pytest.approx(3.97), 5, 1, 1, 3),
        (2, "b", pytest.approx(29.8), 3, 0, 1, 2),
    ]


def test_outlier_filter_can_keep_nulls(table):
    df = table(PAIRS, "a double, b double")
    outlier_filter = UpperOutlierFilter.learn(df, ["a"], keep_nulls=True)
    assert outlier_filter.report(df).collect() == [
        (1, "a", pytest.approx(3.97), 5, 1, 1, 4)
    ]


def test_all_positive_rejects_zero_negative_null_and_nan(table):
    df = table([(1.0,), (0.0,), (-1.0,), (None,), (math.nan,)], "x double")
    assert df.filter(all_positive(["x"])).collect() == [(1.0,)]


def test_column_is_sparse_with_at_least_95_percent_nulls(table):
    df = table([(1, 1), (None, 1), *[(None, None)] * 18], "`a.b` int, `c d` int")
    assert dict(
        ranked_null_counts(df).select("column_name", "is_sparse").collect()
    ) == {"a.b": True, "c d": False}


def test_cardinality_counts_null_once_and_treats_signed_zeros_as_equal(table):
    df = table(
        [(0.0, "a"), (-0.0, "A"), (None, "a "), (math.nan, "a")],
        "x double, text string",
    )
    assert sorted(cardinality(shaping.nan_to_null(df)).collect()) == [
        ("text", 3, False),
        ("x", 2, True),
    ]


def test_histogram_includes_max_in_last_bin_and_pads_constant_range(table):
    df = table(
        [(0.0, 3.0, None), (5.0, 3.0, None), (10.0, 3.0, None)],
        "x double, constant double, empty double",
    )
    assert sorted(histograms(df, df.columns, n_bins=2).collect()) == [
        ("constant", 0, 2.5, 3.0, 0),
        ("constant", 1, 3.0, 3.5, 3),
        ("x", 0, 0.0, 5.0, 1),
        ("x", 1, 5.0, 10.0, 2),
    ]


def test_deduplication_distinguishes_values_shifted_between_columns(table):
    records = [
        (1, None, "x"),
        (1, "x", None),
        (1, "ab", "c"),
        (1, "a", "bc"),
        (1, "", "x"),
        (1, None, "x"),
    ]
    assert (
        duplicates.project_distinct(
            table(records, "shown int, a string, b string"), "shown"
        ).count()
        == 5
    )


def test_align_columns_fills_missing_and_drops_extra(table):
    aligned_df = shaping.align_columns(
        table([(1, 2)], "b int, extra int"), "a double, b int", fill=0
    )
    assert aligned_df.first().asDict() == {"a": 0.0, "b": 1}


def test_select_by_role_orders_columns_skips_optional_and_reports_missing_required(
    spark, small_dir
):
    listings_df = read_listings(spark, small_dir)
    subset_df = listings_df.select(
        "stories",
        "latitude",
        "view_yn",
        "longitude",
        "city",
        "parking_total",
        "close_price",
    )
    assert history.select_by_role(subset_df).columns == [
        "close_price",
        "city",
        "view_yn",
        *schema.REQUIRED_COLUMNS,
        "stories",
    ]
    with pytest.raises(ValueError, match="close_price, latitude"):
        history.select_by_role(listings_df.drop("latitude", "close_price"))


def test_metrics_match_hand_computed_values(table):
    records = [("doubled", y, 2 * y) for y in (1.0, 2.0, 3.0)]
    records += [("perfect", 0.1, 0.1)] * 3 + [
        ("off", 5.0, 6.0),
        ("zero", 0.0, 1.0),
        ("none", 1.0, None),
    ]
    scores_df = score_predictions(
        table(records, "name string, close_price double, prediction double"), ["name"]
    )
    assert {name: values for name, *values in scores_df.collect()} == {
        "doubled": pytest.approx([3, -6, 2, 2.160247, 100, 100]),
        "perfect": [3, 1, 0, 0, 0, 0],
        "off": [1, 0, 1, 1, 20, 20],
        "zero": [1, 0, 1, 1, None, None],
        "none": [0, None, None, None, None, None],
    }


def test_clean_history_writes_table_and_reports(spark, small_dir, output):
    result = build_clean_history(spark, small_dir, output.root).collect()
    csv_rows = read_csv_folder(output.path("clean_history"))
    assert (len(csv_rows), len(csv_rows[0])) == (len(result), result[0].n_columns)
    dropped_columns = {
        row["column_name"]
        for row in read_csv_folder(output.path("null_shares"))
        if row["dropped"] == "true"
    }
    assert (
        dropped_columns
        and dropped_columns <= set(schema.SPARSE_COLUMNS)
        and not dropped_columns & csv_rows[0].keys()
    )
    assert int(read_csv_folder(output.path("trim"))[-1]["rows_out"]) == len(result)


def test_screening_writes_every_row_as_accepted_or_quarantined(
    spark, small_dir, output
):
    n_rows = screen_listings(spark, small_dir, output.root).count()
    counts = {
        row["verdict"]: int(row["n_rows"])
        for row in read_csv_folder(output.path("verdict_counts"))
    }
    assert sum(counts.values()) == n_rows == read_listings(spark, small_dir).count()
    screened_df = output.read("screened")
    assert screened_df.filter("status = 'accepted'").count() == counts.pop("accepted")
    assert (
        dict(
            screened_df.filter("status = 'quarantined'")
            .groupBy("verdict")
            .count()
            .collect()
        )
        == counts
    )
