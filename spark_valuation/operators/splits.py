"""Split sales into training, validation and test sets."""

from __future__ import annotations

import calendar
from collections import Counter
from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from spark_valuation.functions.columns import row_fingerprint
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.operators.ordering import add_row_index
from spark_valuation.schema import CLOSE_DATE
from spark_valuation.storage import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAINING_MONTHS = 13
VALIDATION_FRACTION = Fraction(1, 5)
SEED = 42
# A random split keeps up to this many identical rows together; larger sets are divided proportionally.
_SMALL_DUPLICATE_COUNT = 4


def in_split(*names: str) -> Column:
    return col("split").isin(*names)


def split_sizes(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy("split").count().collect()))


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def get_latest_date(df: DataFrame, date_col: str = CLOSE_DATE) -> date | None:
    return df.agg(F.max(date_col)).first()[0]


class TimeWindow(NamedTuple):
    """Time-based split boundaries: train on [`train_start`, `test_start`) and test from `test_start` onward."""

    train_start: date | None
    test_start: date | None

    @classmethod
    def ending(
        cls, latest_date: date | None, training_months: int = TRAINING_MONTHS
    ) -> TimeWindow:
        """Build a window that tests on the month up to `latest_date`. If that is None, the window matches no rows."""
        if latest_date is None:
            return cls(None, None)
        test_start = subtract_months(latest_date, 1)
        return cls(subtract_months(test_start, training_months), test_start)

    def split_of(self, date_col: str = CLOSE_DATE) -> Column:
        return when(col(date_col) >= self.test_start, TEST).when(
            col(date_col) >= self.train_start, TRAIN
        )

    def apply(self, df: DataFrame, date_col: str = CLOSE_DATE) -> DataFrame:
        """Filter to the window and add `split`. The bound is a literal, which allows predicate pushdown."""
        return df.filter(col(date_col) >= self.train_start).withColumn(
            "split", self.split_of(date_col)
        )


def split_by_time(
    df: DataFrame, training_months: int = TRAINING_MONTHS, date_col: str = CLOSE_DATE
) -> DataFrame:
    return TimeWindow.ending(get_latest_date(df, date_col), training_months).apply(
        df, date_col
    )


def summarize_split_windows(
    df: DataFrame, training_months: Sequence[int], date_col: str = CLOSE_DATE
) -> DataFrame:
    """Compute the train and test date ranges and row counts for each candidate window in a single aggregation."""
    latest_date = get_latest_date(df, date_col)
    summaries = []
    for months in training_months:
        split_label = TimeWindow.ending(latest_date, months).split_of(date_col)
        for split in (TRAIN, TEST):
            date_in_split = when(split_label == split, col(date_col))
            summaries.append(
                struct(
                    lit(months).alias("window_months"),
                    lit(split).alias("split"),
                    F.min(date_in_split).cast("string").alias("first_date"),
                    F.max(date_in_split).cast("string").alias("last_date"),
                    count(date_in_split).alias("n_rows"),
                )
            )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def stratified_random_split(
    df: DataFrame,
    fraction: Fraction = VALIDATION_FRACTION,
    seed: int = SEED,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add `split`: 'validation' for exactly ceil(n * fraction) rows and 'train' for the rest.

    Each large set of duplicates is split at that fraction to within one row, as is the rest of each stratum.
    Rows with the lowest seeded content hashes go to validation, so the result is independent of row order
    and file layout. Cutoffs are computed from hash counts without shuffling the input rows; only duplicates
    that must be divided get a row index. The input is scanned more than once, so it should be materialized.
    """
    fingerprint = row_fingerprint(df.columns, seed)
    # A constant is unsuitable as a join key, so unstratified rows are randomly assigned to two strata.
    stratum = (
        row_fingerprint(strata, seed)["high"]
        if strata
        else fingerprint["low"].bitwiseAND(1)
    )
    hashed_df = df.withColumns({"_stratum": stratum, "_draw": fingerprint["high"]})
    cutoffs_df = materialize(
        _compute_hash_cutoffs(
            materialize(hashed_df.groupBy("_stratum", "_draw").count()), fraction
        )
    )
    n_cutoffs, n_duplicate_cutoffs = cutoffs_df.selectExpr(
        "count(*)", "count_if(_is_repeated OR _chosen > 0)"
    ).first()

    def assign_split(subset_df: DataFrame, validation_condition: str) -> DataFrame:
        return subset_df.select(
            when(expr(validation_condition), VALIDATION)
            .otherwise(TRAIN)
            .alias("split"),
            *df.columns,
        )

    def split_by_cutoff(subset_df: DataFrame) -> DataFrame:
        stratum_cutoffs_df = broadcast_if_small(
            cutoffs_df.filter("NOT _is_repeated").selectExpr(
                "_stratum", "_draw AS _cut"
            ),
            n_cutoffs,
        )
        return assign_split(
            subset_df.join(stratum_cutoffs_df, "_stratum", "left"),
            "_cut IS NULL OR _draw < _cut",
        )

    if not n_duplicate_cutoffs:
        return split_by_cutoff(hashed_df)
    duplicate_cutoffs_df = broadcast_if_small(
        cutoffs_df.filter("_is_repeated OR _chosen > 0"), n_duplicate_cutoffs
    )
    join_keys = ["_stratum", "_draw"]
    indexed_df = add_row_index(
        hashed_df.join(duplicate_cutoffs_df, join_keys), join_keys, "_place"
    )
    return split_by_cutoff(
        hashed_df.join(duplicate_cutoffs_df, join_keys, "anti")
    ).union(assign_split(indexed_df, "_place % _copies < _chosen"))


def _compute_hash_cutoffs(counts_df: DataFrame, fraction: Fraction) -> DataFrame:
    """Find the cutoff hash for each stratum and each large set of duplicates.

    The cutoff is the first `_draw` whose rows do not all go to validation; `_chosen` of its `_copies` do.
    A group's hashes are counted in 4,096 buckets, and only the bucket containing the cutoff is sorted.
    """
    is_repeated = col("count") > _SMALL_DUPLICATE_COUNT
    contains_cutoff = "quota BETWEEN before AND before + count - 1"
    group_key = when(is_repeated, col("_draw")).otherwise(col("_stratum"))
    bucketed_df = counts_df.withColumns(
        {"_is_repeated": is_repeated, "group": group_key, "bucket": _bucket("_draw")}
    )
    bucket_counts_df = _sum_counts(bucketed_df, "group", "bucket")
    cumulative_df = bucket_counts_df.withColumn(
        "before", _exclusive_cumulative_count("bucket", "group")
    ).join(_allocate_validation_quotas(bucket_counts_df, fraction), "group")
    cutoff_buckets_df = materialize(
        cumulative_df.filter(contains_cutoff).selectExpr(
            "group", "bucket", "quota - before AS quota"
        )
    )
    return (
        bucketed_df.join(
            broadcast_if_small(cutoff_buckets_df, cutoff_buckets_df.count()),
            ["group", "bucket"],
        )
        .withColumn("before", _exclusive_cumulative_count("_draw", "group"))
        .filter(contains_cutoff)
        .selectExpr(
            "_stratum",
            "_draw",
            "_is_repeated",
            "count AS _copies",
            "quota - before AS _chosen",
        )
    )


def _allocate_validation_quotas(counts_df: DataFrame, fraction: Fraction) -> DataFrame:
    """Return each group's validation row count. Rounding the running total, not each group, keeps the sum exact."""

    def ceil_quota_sql(count_expr: str) -> str:
        return f"(({count_expr}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"

    group_sizes_df = _sum_counts(counts_df, "group").withColumn(
        "bucket", _bucket("group")
    )
    offsets_df = _sum_counts(group_sizes_df, "bucket").select(
        "bucket", _exclusive_cumulative_count("bucket").alias("offset")
    )
    cumulative_df = group_sizes_df.join(offsets_df, "bucket").withColumn(
        "before", col("offset") + _exclusive_cumulative_count("group", "bucket")
    )
    return cumulative_df.selectExpr(
        "group",
        f"{ceil_quota_sql('before + count')} - {ceil_quota_sql('before')} AS quota",
    )


def _bucket(hash_col: str) -> Column:
    return shiftright(hash_col, 52)


def _sum_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    return counts_df.groupBy(*keys).agg(F.sum("count").alias("count"))


def _exclusive_cumulative_count(order_col: str, *partition_cols: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("count")
