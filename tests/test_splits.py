import math
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id, xxhash64

from spark_valuation.operators.ordering import take_first_n, add_row_index
from spark_valuation.operators.splits import (
    TimeWindow,
    stratified_random_split,
    split_by_time,
    split_sizes,
)
from spark_valuation.plans.splitting import random_validation_split, sort_by_close_date
from spark_valuation.sources.tables import read_listings
from tests.comparing import assert_same_rows, sorted_rows


@pytest.mark.parametrize(
    ("latest", "months", "train_start", "test_start"),
    [
        (date(2026, 6, 30), 13, date(2025, 4, 30), date(2026, 5, 30)),
        (date(2026, 5, 31), 13, date(2025, 3, 30), date(2026, 4, 30)),
        (date(2026, 3, 31), 1, date(2026, 1, 28), date(2026, 2, 28)),
        (date(2024, 3, 31), 12, date(2023, 2, 28), date(2024, 2, 29)),
    ],
)
def test_each_month_offset_is_clamped_to_month_end_separately(
    latest, months, train_start, test_start
):
    assert TimeWindow.ending(latest, months) == (train_start, test_start)


def test_time_split_boundaries(table):
    dates = [
        date(2026, 1, 27),
        date(2026, 1, 28),
        date(2026, 2, 27),
        date(2026, 2, 28),
        date(2026, 3, 31),
        None,
    ]
    split_df = split_by_time(
        table([(close_date,) for close_date in dates], "close_date date"),
        training_months=1,
    )
    assert dict(split_df.collect()) == dict(
        zip(dates[1:5], ["train", "train", "test", "test"], strict=True)
    )


def test_sort_assigns_unique_consecutive_row_positions(spark, awkward_dir):
    result_df = sort_by_close_date(spark, awkward_dir)
    rows = sorted(result_df.collect(), key=lambda row: row.row_position)
    assert [row.row_position for row in rows] == list(range(len(rows)))
    dates = [row.close_date or date.max for row in rows]
    assert dates == sorted(dates)
    assert_same_rows(
        result_df.drop("row_position"),
        read_listings(spark, awkward_dir).select(result_df.columns[1:]),
    )


def test_skewed_sort_key_is_spread_across_partitions(spark):
    df = spark.range(0, 1_500_000, numPartitions=8).select(
        lit(1).alias("key"), xxhash64("id").alias("payload")
    )
    indexed_df = add_row_index(df, ["key"], "position")
    partition_sizes = indexed_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 750_000
    assert indexed_df.selectExpr(
        "count(DISTINCT position)", "max(position)"
    ).first() == (1_500_000, 1_499_999)


def test_take_first_n_with_fewer_than_n_rows(table):
    assert take_first_n(
        table([(3,), (1,), (1,)], "x int"), ["x"], 100, "place"
    ).collect() == [(0, 1), (1, 1), (2, 3)]


@pytest.mark.parametrize(
    ("n", "share"), [(0, "1/5"), (1, "1/5"), (10, "1/5"), (101, "1/5"), (101, "3/7")]
)
def test_validation_size_is_exact(spark, n, share):
    sizes = split_sizes(stratified_random_split(spark.range(n), Fraction(share)))
    assert (sizes["validation"], sizes.total()) == (math.ceil(n * Fraction(share)), n)


def test_random_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(300).selectExpr(
        "if(id < 150, id % 100, NULL) AS a", "if(id < 150, NULL, id % 100) AS b"
    )
    baseline = sorted_rows(stratified_random_split(df))
    assert (
        sorted_rows(stratified_random_split(df.orderBy(desc("a")).repartition(7)))
        == baseline
    )
    assert sorted_rows(stratified_random_split(df, seed=43)) != baseline


def test_large_groups_and_duplicate_rows_are_split_proportionally(spark, awkward_dir):
    rows = random_validation_split(spark, awkward_dir).collect()
    city_counts = Counter(row.city for row in rows)
    validation_counts = Counter(
        row.city for row in rows if row["split"] == "validation"
    )
    for city, size in city_counts.most_common(2):
        assert 0.15 < validation_counts[city] / size < 0.25


def test_each_stratum_is_within_one_row_of_target_validation_size(spark):
    df = spark.range(3001).selectExpr(
        "id div 3 AS key", "nullif(int(sqrt(id)), 7) AS city"
    )
    rows = stratified_random_split(df, strata=["city"]).collect()
    validation_counts = Counter(
        row.city for row in rows if row["split"] == "validation"
    )
    assert validation_counts.total() == 601
    assert all(
        abs(validation_counts[city] - size / 5) < 1
        for city, size in Counter(row.city for row in rows).items()
    )
