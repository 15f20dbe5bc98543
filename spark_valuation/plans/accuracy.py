"""Accuracy of the asking price as a predictor of the sale price, the baseline for evaluating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import date_format, row_number

from spark_valuation.functions.columns import all_positive, coalesce_unknown
from spark_valuation.functions.rules import is_single_family
from spark_valuation.operators.metrics import PREDICTION, score_predictions
from spark_valuation.operators.shaping import pad_groups
from spark_valuation.schema import ASKING_PRICES, CLOSE_DATE, LABEL
from spark_valuation.sources.tables import read_listings


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, MAE, RMSE, MAPE and MdAPE for the final and original asking prices."""
    predictions_df = read_listings(spark, data_dir).unpivot(
        [LABEL], list(ASKING_PRICES), "predictor", PREDICTION
    )
    return score_predictions(
        pad_groups(predictions_df, "predictor", ASKING_PRICES), ["predictor"]
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asking price errors for single-family homes by county, city and closing month, ranked by MAE."""
    homes_df = read_listings(spark, data_dir).filter(
        is_single_family() & all_positive([LABEL, "list_price"])
    )
    dimensions = {
        "county": "county_or_parish",
        "city": "city",
        "month": date_format(CLOSE_DATE, "yyyy-MM"),
    }
    with_segments_df = homes_df.select(
        LABEL,
        "list_price",
        *[coalesce_unknown(column).alias(name) for name, column in dimensions.items()],
    )
    unpivoted_df = with_segments_df.unpivot(
        [LABEL, "list_price"], list(dimensions), "dimension", "segment"
    )
    metrics_df = score_predictions(
        unpivoted_df, ["dimension", "segment"], prediction="list_price"
    )
    # The window sorts only one row per county, city or month, regardless of the number of sales.
    rank_window = Window.partitionBy("dimension").orderBy("mae", "segment")
    return metrics_df.withColumn("mae_rank", row_number().over(rank_window))
