"""Diagnostics for the training sets and the selected model's errors."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from spark_valuation.models.boosting import BoostedTrees
from spark_valuation.models.catalog import BOOSTED, REGRESSORS, Regressor
from spark_valuation.models.importance import permutation_importance
from spark_valuation.operators.audits import describe_features
from spark_valuation.operators.bounded import small_table
from spark_valuation.operators.metrics import PREDICTION, score_by_price_band
from spark_valuation.operators.ordering import report_rank
from spark_valuation.operators.splits import TEST, TRAIN
from spark_valuation.plans.training_data import prepare_training_sets
from spark_valuation.schema import LABEL
from spark_valuation.storage import OutputFolder, materialize


def describe_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each encoded feature per split, to detect drift and features that never occur in the test set.

    Writes `model_table` and `training_sets`.
    """
    return describe_features(
        prepare_training_sets(data_dir, OutputFolder(spark, output_dir)).rows
    )


def model_errors_by_price_band(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressor: Regressor = REGRESSORS[BOOSTED],
) -> DataFrame:
    """Evaluate the selected model on the latest month by price quintile, lowest first.

    Overall metrics hide that cheap homes dominate percentage errors while expensive homes dominate
    dollar errors. Writes `model_table` and `training_sets`.
    """
    training_sets = prepare_training_sets(data_dir, OutputFolder(spark, output_dir))
    if training_sets.size(TRAIN):
        predictions_df = regressor.fit(training_sets.examples(TRAIN)).transform(
            training_sets.examples(TEST)
        )
    else:
        predictions_df = training_sets.examples(TEST).withColumn(
            PREDICTION, lit(None).cast("double")
        )
    return score_by_price_band(materialize(predictions_df.select(LABEL, PREDICTION)))


def rank_price_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: BoostedTrees = REGRESSORS[BOOSTED],
) -> DataFrame:
    """Rank source columns by permutation importance, measured as the increase in the selected model's test MAE.

    All features derived from a column are permuted together. Writes `model_table` and `training_sets`.
    """
    training_sets = prepare_training_sets(data_dir, OutputFolder(spark, output_dir))
    feature_sources, importances = training_sets.preprocessing.feature_sources, []
    if training_sets.size(TRAIN) and training_sets.size(TEST):
        importances = sorted(
            permutation_importance(
                learner.fit(training_sets.examples(TRAIN)),
                training_sets.examples(TEST),
                feature_sources,
            ).collect()
        )
    base_mae = importances[0].base_mae if importances else None
    errors_by_column = {
        name: (base_mae + mae_increase, mae_increase)
        for name, _, mae_increase in importances
    }
    report_df = small_table(
        spark,
        [
            (
                name,
                n,
                training_sets.size(TEST),
                base_mae,
                *errors_by_column.get(name, (None, None)),
            )
            for name, n in Counter(feature_sources).items()
        ],
        "source_column string, n_features int, test_rows bigint, "
        "base_mae double, permuted_mae double, mae_increase double",
    )
    return report_df.withColumn(
        "driver_rank", report_rank(desc_nulls_last("mae_increase"), "source_column")
    )
