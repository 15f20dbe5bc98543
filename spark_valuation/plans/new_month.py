"""Jobs that evaluate and retrain the selected model when a new month of data arrives."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spark_valuation.functions.rules import is_plausible
from spark_valuation.models.boosting import BoostedTrees
from spark_valuation.models.catalog import BOOSTED, REGRESSORS, PriceModel, Regressor
from spark_valuation.models.evaluation import fit_once, model_folder
from spark_valuation.operators.bounded import small_table, ensure_min_partitions
from spark_valuation.operators.datasets import Datasets
from spark_valuation.operators.districts import index_unified_districts
from spark_valuation.operators.history import clean_history
from spark_valuation.operators.metrics import METRICS, PREDICTION, score_predictions
from spark_valuation.operators.shaping import (
    align_columns,
    require_columns,
    select_existing_columns,
)
from spark_valuation.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    TimeWindow,
    in_split,
    get_latest_date,
)
from spark_valuation.plans.experiments import refit, refit_folder
from spark_valuation.plans.ingestion import store_sales
from spark_valuation.plans.training_data import (
    bind_output_to_inputs,
    encode_for_tuning,
    write_model_table,
    write_training_sets,
)
from spark_valuation.plans.valuation import NEEDED, lay_out_files
from spark_valuation.schema import CLOSE_DATE, EXPORT_MONTH, HISTORY_TYPES, LABEL
from spark_valuation.session import run_concurrently
from spark_valuation.sources.boundaries import read_boundary_files, store_boundaries
from spark_valuation.sources.csv_files import write_report
from spark_valuation.sources.exports import export_paths
from spark_valuation.sources.tables import read_districts, read_holdout, read_listings
from spark_valuation.storage import OutputFolder, compute_files_digest, materialize

HISTORY_MONTHS = (
    *(f"2025{month:02}" for month in range(5, 13)),
    *(f"2026{month:02}" for month in range(1, 6)),
)
HOLDOUT_MONTH = "202606"
CURRENT, RETRAINED = "current", "retrained"
_SHOWN = (CLOSE_DATE, "unified_district")
_PREDICTIONS_SCHEMA = "origin string, listing_key bigint, close_date date, close_price double, unified_district string, prediction double"
_VERSIONS_SCHEMA = (
    "model_version string, train_start date, test_start date, train_rows bigint, n_features int, test_rows bigint, "
    "test_r2 double, mae double, rmse double, mape double, mdape double, selected boolean"
)


def build_tables_from_files(
    exports_dir: str,
    boundaries_path: str,
    output: OutputFolder,
    history_months: Sequence[str],
    holdout_month: str,
) -> str:
    """Ingest the given months and the boundaries into `tables` and return its path, usable as any job's `data_dir`."""
    spark = output.spark
    if holdout_month in history_months:
        raise ValueError(f"the holdout month {holdout_month} is also listed as history")
    input_paths = export_paths(spark, exports_dir, [*history_months, holdout_month])
    output.bind(
        holdout_month=holdout_month,
        exports=compute_files_digest(spark, *input_paths),
        boundaries=compute_files_digest(spark, boundaries_path),
    )
    if output.has("tables"):
        return output.path("tables")
    tables_dir = output.next_path("tables")

    def write_sales(table_name: str, months: Sequence[str]) -> None:
        sales = store_sales(exports_dir, output.subfolder(table_name), months)
        require_columns(sales, NEEDED)
        select_existing_columns(
            sales, dict.fromkeys([EXPORT_MONTH, *HISTORY_TYPES])
        ).write.parquet(f"{tables_dir}/{table_name}.parquet")

    def write_districts() -> None:
        store_boundaries(read_boundary_files(spark, boundaries_path), output)
        output.read("districts").write.parquet(f"{tables_dir}/districts.parquet")

    months_by_table = {"listings": history_months, "holdout_listings": [holdout_month]}
    run_concurrently(
        spark,
        [
            write_districts,
            *(partial(write_sales, *args) for args in months_by_table.items()),
        ],
    )
    output.mark_finished(tables_dir)
    return tables_dir


def score_holdout_file(
    spark: SparkSession,
    exports_dir: str,
    boundaries_path: str,
    output_dir: str,
    history_months: Sequence[str],
    holdout_month: str,
    learner: BoostedTrees = REGRESSORS[BOOSTED],
) -> DataFrame:
    """Train on the history months, evaluate on the untrimmed holdout month, and return predictions for both.

    Writes `tables`, `tuning_sets`, the model under `refit`, `predictions` and the `holdout_metrics` report.
    A rerun on the same files resumes from the completed steps.
    """
    output = OutputFolder(spark, output_dir)
    data_dir = build_tables_from_files(
        exports_dir, boundaries_path, output, history_months, holdout_month
    )
    tuning_folder = output.subfolder("tuning_sets")
    if (datasets := Datasets.load(tuning_folder)) is None:
        encoded, preprocessor = encode_for_tuning(spark, data_dir, _SHOWN)
        datasets = Datasets.store(
            tuning_folder.write("sales", encoded).drop(*_SHOWN),
            preprocessor,
            tuning_folder,
        )
    write_report(output, "holdout_metrics", refit(datasets, learner, output))

    sales = tuning_folder.read("sales").withColumn(
        "origin", when(in_split(TEST), "holdout").otherwise("history")
    )
    if datasets.size(TRAIN, VALIDATION):
        price_model = PriceModel.load(
            model_folder(refit_folder(output, learner), BOOSTED)
        )
        sales = price_model.model.transform(
            datasets.preprocessing.assemble(ensure_min_partitions(sales))
        )
    return output.write("predictions", align_columns(sales, _PREDICTIONS_SCHEMA))


def score_holdout_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    history_months: Sequence[str] = HISTORY_MONTHS,
    holdout_month: str = HOLDOUT_MONTH,
    learner: BoostedTrees = REGRESSORS[BOOSTED],
) -> DataFrame:
    """Stage the exports and boundaries as files, train on the history months and evaluate on the holdout month."""
    output = OutputFolder(spark, output_dir)
    paths = lay_out_files(data_dir, output)
    return score_holdout_file(
        spark, *paths, output.root, history_months, holdout_month, learner
    )


class _ModelVersion(NamedTuple):
    sales: DataFrame
    window: TimeWindow
    sets: Datasets
    model: PriceModel | None


def retrain_on_new_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressor: Regressor = REGRESSORS[BOOSTED],
) -> DataFrame:
    """Retrain the selected model with the new month and activate the version with the higher R2 on the latest sales.

    Writes the versions to `current/model` and `retrained/model`, their metrics to `comparison`, and the
    selected version's name to `in_use`; `load_active_model` loads that version. A tie keeps the current
    version. A rerun on the same tables reuses both fitted models.
    """
    output = bind_output_to_inputs(OutputFolder(spark, output_dir), data_dir)
    listings = read_listings(spark, data_dir)
    new_listings = read_holdout(spark, data_dir)
    new_months = [
        month for (month,) in new_listings.select(EXPORT_MONTH).distinct().collect()
    ]
    updated_listings = listings.filter(~col(EXPORT_MONTH).isin(new_months)).union(
        align_columns(new_listings, listings.schema)
    )
    district_index = index_unified_districts(read_districts(spark, data_dir))

    def train_version(name: str, df: DataFrame) -> _ModelVersion:
        folder = output.subfolder(name)
        if not folder.has("model_table"):
            write_model_table(clean_history(df).rows, district_index, folder)
        sales = folder.read("model_table")
        datasets = Datasets.load(
            folder.subfolder("training_sets")
        ) or write_training_sets(sales, folder)
        model = (
            fit_once(BOOSTED, regressor, datasets, folder.subfolder("model"))
            if datasets.size(TRAIN)
            else None
        )
        return _ModelVersion(
            sales, TimeWindow.ending(get_latest_date(sales)), datasets, model
        )

    current, retrained = run_concurrently(
        spark,
        [
            partial(train_version, CURRENT, listings),
            partial(train_version, RETRAINED, updated_listings),
        ],
    )
    test_df = retrained.window.apply(retrained.sales).filter(
        in_split(TEST) & is_plausible()
    )
    n_test_rows = test_df.count()

    def evaluate_version(version: _ModelVersion) -> Sequence[float | None]:
        if version.model is None:
            return [None] * len(METRICS)
        predictions = materialize(
            version.model.predict(test_df).select(LABEL, PREDICTION)
        )
        return (
            score_predictions(predictions, group_size=n_test_rows)
            .select(*METRICS)
            .first()
        )

    versions = {CURRENT: current, RETRAINED: retrained}
    version_metrics = run_concurrently(
        spark, [partial(evaluate_version, version) for version in versions.values()]
    )
    current_r2, retrained_r2 = (metrics[0] for metrics in version_metrics)
    selected = (
        RETRAINED
        if None not in (current_r2, retrained_r2) and retrained_r2 > current_r2
        else CURRENT
    )
    records = [
        (
            name,
            *version.window,
            version.sets.size(TRAIN),
            version.sets.n_features,
            n_test_rows,
            *metrics,
            name == selected,
        )
        for (name, version), metrics in zip(
            versions.items(), version_metrics, strict=True
        )
    ]
    comparison = output.write(
        "comparison", small_table(spark, records, _VERSIONS_SCHEMA).coalesce(1)
    )
    output.write_settings("in_use", {"model_version": selected})
    return comparison


def load_active_model(output: OutputFolder) -> PriceModel:
    """Load the model version selected by `retrain_on_new_month`."""
    return PriceModel.load(
        output.subfolder(f"{output.read_settings('in_use')['model_version']}/model")
    )
