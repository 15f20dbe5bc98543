"""Regression metrics per group of predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from spark_valuation.functions.columns import count_true
from spark_valuation.operators.quantiles import (
    Quantile,
    median,
    aggregate_with_quantiles,
)
from spark_valuation.schema import LABEL

PREDICTION = "prediction"
ERROR_METRICS = ("mae", "rmse", "mape", "mdape")
METRICS = ("r2", *ERROR_METRICS)


def percentage_error(label: str = LABEL, prediction: str = PREDICTION) -> Column:
    """Return the absolute percentage error, or null if the label is zero."""
    return try_divide(100 * F.abs(col(label) - col(prediction)), F.abs(label))


def streaming_metrics(
    label: str = LABEL, prediction: str = PREDICTION
) -> dict[str, Column]:
    """Return the metrics that need only fixed-size state per group, and so also work in streaming aggregations.

    Rows with a null label or prediction are ignored. For a constant label, R-squared is 1 if
    there is no error and 0 otherwise.
    """
    error = col(label) - col(prediction)
    actual = when(error.isNotNull(), col(label))
    mae = avg(F.abs(error))
    mse = avg(error * error)
    r2 = 1 - try_divide(mse, var_pop(actual))
    return {
        "n_rows": count(error),
        "r2": when(F.min(actual) < F.max(actual), r2).otherwise(
            (mse == 0).cast("double")
        ),
        "mae": mae,
        # RMSE equals MAE when all errors have the same magnitude; don't let rounding push it below MAE.
        "rmse": greatest(sqrt(mse), mae),
        "mape": avg(percentage_error(label, prediction)),
    }


def score_predictions(
    df: DataFrame,
    keys: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = PREDICTION,
    *,
    group_size: int | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute `n_rows`, `r2`, `mae`, `rmse`, `mape`, `mdape` (exact median percentage error) and `extra_aggs` per group."""
    with_error = df.withColumn("_percentage_error", percentage_error(label, prediction))
    aggs = {
        **streaming_metrics(label, prediction),
        "mdape": median("_percentage_error"),
        **extra_aggs,
    }
    return aggregate_with_quantiles(with_error, keys, aggs, group_size=group_size)


def score_by_price_band(df: DataFrame, n_bands: int = 5) -> DataFrame:
    """Compute the metrics and `bias` (mean of prediction minus label) per equal-frequency price band, numbered from 1.

    Band boundaries are exact price quantiles; a price on a boundary belongs to the lower band.
    """
    bounds = aggregate_with_quantiles(
        df, [], {f"cut{i}": Quantile(LABEL, i / n_bands) for i in range(1, n_bands + 1)}
    ).first()
    banded = df.withColumn(
        "price_band", 1 + count_true(col(LABEL) > bound for bound in bounds)
    )
    band_aggs = {
        "min_price": F.min(LABEL),
        "max_price": F.max(LABEL),
        "bias": avg(col(PREDICTION) - col(LABEL)),
    }
    return score_predictions(banded, ["price_band"], **band_aggs)
