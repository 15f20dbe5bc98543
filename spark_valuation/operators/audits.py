"""Data quality checks on dataset splits before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from spark_valuation.functions.columns import count_true, string_array_literal
from spark_valuation.functions.rules import meets_price_floor
from spark_valuation.operators.bounded import small_table
from spark_valuation.operators.encoding import FEATURES, get_feature_names
from spark_valuation.operators.imputation import fill_unknown
from spark_valuation.operators.shaping import unpivot_columns, pad_groups
from spark_valuation.operators.splits import TEST, TRAIN, VALIDATION, in_split
from spark_valuation.schema import LABEL, PRICE_FLOOR
from spark_valuation.storage import materialize

# A price below this is a nominal amount or a rent, not just a cheap sale.
NOMINAL_PRICE = 10_000


def price_floor_report(sales: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Report the priced row count, minimum price and rows below the price floor per split, including empty splits."""
    prices = pad_groups(sales.select("split", LABEL), "split", splits)
    return prices.groupBy("split").agg(
        count(LABEL).alias("n_rows"),
        F.min(LABEL).alias("min_price"),
        *[
            count_if(col(LABEL) < threshold).alias(f"below_{threshold}")
            for threshold in (PRICE_FLOOR, NOMINAL_PRICE)
        ],
        F.min(when(meets_price_floor(), col(LABEL))).alias("min_kept_price"),
    )


class AlignmentReport(NamedTuple):
    """The splits that contain each one-hot column (`features`) and each split's row and column counts (`shapes`)."""

    features: DataFrame
    shapes: DataFrame


def audit_alignment(df: DataFrame, columns: Sequence[str]) -> AlignmentReport:
    """Compare the columns that the three splits would get if each were one-hot encoded independently.

    The columns are never built: their presence, mean and standard deviation are derived from category counts.
    """
    splits = (TRAIN, VALIDATION, TEST)
    unpivoted = unpivot_columns(
        fill_unknown(df.select("split", *columns)), columns, "category", keep=["split"]
    )
    category_counts = materialize(
        unpivoted.groupBy(
            concat_ws("_", "column_name", "category").alias("feature")
        ).agg(*[count_if(in_split(split)).alias(split) for split in splits])
    )
    present_in = {split: col(split) > 0 for split in splits}
    n_features, *totals = category_counts.agg(
        count("*"),
        *[struct(F.sum(split), count_if(present_in[split])) for split in splits],
    ).first()
    shapes = [
        (split, (n_ones or 0) // len(columns), n)
        for split, (n_ones, n) in zip(splits, totals, strict=True)
    ]

    n_train = shapes[0][1]
    mean = when(present_in[TRAIN] & ~present_in[TEST], col(TRAIN) / n_train)
    first_present_split = coalesce(
        *[when(present, split) for split, present in present_in.items()]
    )
    features = category_counts.select(
        "feature",
        *[present.alias(f"in_{split}") for split, present in present_in.items()],
        when(count_true(present_in.values()) == 1, first_present_split).alias(
            "only_in"
        ),
        mean.alias("train_mean"),
        sqrt(try_divide(mean * (n_train - col(TRAIN)), lit(n_train - 1))).alias(
            "train_std"
        ),
        lit(all(n_columns == n_features for _, _, n_columns in shapes)).alias(
            "all_aligned"
        ),
    )
    return AlignmentReport(
        features,
        small_table(
            df.sparkSession, shapes, "split string, n_rows bigint, n_columns bigint"
        ),
    )


def describe_features(df: DataFrame) -> DataFrame:
    """Compute the non-zero count, mean, sample standard deviation, min and max per split and feature."""
    metric_aliases = {
        "numNonZeros": "n_nonzero",
        **{name: f"{name}_value" for name in ("mean", "std", "min", "max")},
    }
    summary = Summarizer.metrics("count", *metric_aliases).summary(col(FEATURES))
    feature_stats = arrays_zip(
        string_array_literal(get_feature_names(df)).alias("feature"),
        *[
            vector_to_array(col("summary")[metric]).alias(name)
            for metric, name in metric_aliases.items()
        ],
    )
    by_feature = (
        df.groupBy("split")
        .agg(summary.alias("summary"))
        .select("split", "summary.count", inline(feature_stats))
    )
    return by_feature.selectExpr(
        *(
            "split",
            "feature",
            "count AS n_rows",
            "bigint(n_nonzero) AS n_nonzero",
            "mean_value",
        ),
        *("if(count > 1, std_value, NULL) AS std_value", "min_value", "max_value"),
    )
