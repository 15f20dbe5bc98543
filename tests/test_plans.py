"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest
from spark_valuation.operators.duplicates import drop_rare_duplicates
from spark_valuation.operators.outliers import UpperOutlierFilter
from spark_valuation.operators.splits import stratified_random_split
from spark_valuation.plans import cleaning, exploration, features, splitting
from spark_valuation.storage import scratch_table
from tests.comparing import assert_same_rows, get_physical_plan


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"[- ]Exchange (.*)", plan)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.mask_quantile_band,
        features.bucket_rare_categories,
        features.impute_train_medians,
        features.standardize_numeric,
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, small_dir, job):
    assert not find_shuffles(get_final_plan(job(spark, small_dir)))


def test_time_split_prunes_columns_and_pushes_down_date_filter(spark, small_dir):
    plan = get_final_plan(splitting.time_split(spark, small_dir))
    assert "GreaterThanOrEqual(close_date," in plan
    assert (
        "ReadSchema: struct<listing_key:bigint,close_date:date,close_price:double>"
        in plan
    )


def test_top_categories_scans_once_and_limits_before_ranking(spark, small_dir):
    plan = get_final_plan(exploration.top_categories(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)


def test_duplicate_detection_shuffles_on_fingerprint_instead_of_address(
    spark, small_dir
):
    shuffles = find_shuffles(
        get_final_plan(cleaning.find_double_entries(spark, small_dir))
    )
    assert shuffles and not any("unparsed_address" in exchange for exchange in shuffles)


@pytest.fixture
def pushed(spark):
    """Yield a function that returns the untruncated pushed filters of a DataFrame's first scan."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield lambda df: re.search(r"PushedFilters: \[(.*?)\]", get_physical_plan(df))[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_random_split_of_distinct_rows_does_not_shuffle_or_sort(spark):
    plan = get_final_plan(stratified_random_split(spark.range(1001)))
    assert not find_shuffles(plan) and "Sort" not in plan


def test_only_candidate_duplicates_are_shuffled(spark):
    df = scratch_table(
        spark.range(100).selectExpr("id", "if(id % 2 = 0, 'even', NULL) AS text")
    )
    assert not find_shuffles(get_final_plan(drop_rare_duplicates(df)))
    assert_same_rows(
        drop_rare_duplicates(scratch_table(df.union(df.filter("id < 4")))), df
    )
