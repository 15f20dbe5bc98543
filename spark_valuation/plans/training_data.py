"""Jobs that build the model table and the encoded datasets for training, tuning and testing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spark_valuation.functions.columns import join_sorted_names
from spark_valuation.functions.rules import meets_price_floor
from spark_valuation.operators.audits import price_floor_report
from spark_valuation.operators.datasets import (
    ENGINEERED_CONFIG,
    TUNING_CONFIG,
    Datasets,
    encode_splits,
)
from spark_valuation.operators.districts import (
    index_unified_districts,
    summarize_unmatched,
)
from spark_valuation.operators.duplicates import drop_rare_duplicates
from spark_valuation.operators.encoding import INDICATORS
from spark_valuation.operators.history import (
    clean_history,
    conform_month,
    get_template_columns,
    model_table,
)
from spark_valuation.operators.preprocessing import Preprocessing
from spark_valuation.operators.shaping import (
    align_columns,
    select_existing_columns,
    union_by_name,
)
from spark_valuation.operators.spatial import PolygonIndex
from spark_valuation.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    stratified_random_split,
    split_by_time,
)
from spark_valuation.schema import KEY, LABEL
from spark_valuation.session import run_concurrently
from spark_valuation.sources.csv_files import write_report
from spark_valuation.sources.tables import (
    read_districts,
    read_holdout,
    read_listings,
    compute_table_digests,
)
from spark_valuation.storage import OutputFolder, scratch_table


def history_and_districts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PolygonIndex]:
    """Return the cleaned history and the spatial index of unified districts, built concurrently."""
    history, district_index = run_concurrently(
        spark,
        [
            lambda: clean_history(read_listings(spark, data_dir)).rows,
            lambda: index_unified_districts(read_districts(spark, data_dir)),
        ],
    )
    return history, district_index


def write_model_table(
    history: DataFrame, district_index: PolygonIndex, output: OutputFolder
) -> DataFrame:
    """Write `model_table` and the `district_coverage` report."""
    # Deduplicate again: rows that differed only in a sparse column became duplicates when it was dropped.
    model_df = output.write(
        "model_table", model_table(drop_rare_duplicates(history), district_index)
    )
    write_report(output, "district_coverage", summarize_unmatched(model_df))
    return model_df


def write_training_sets(model_df: DataFrame, output: OutputFolder) -> Datasets:
    """Write `training_sets`, using the model table's latest month for testing and the preceding 13 for training."""
    return Datasets.build(
        split_by_time(model_df), ENGINEERED_CONFIG, output.subfolder("training_sets")
    )


def prepare_training_sets(data_dir: str, output: OutputFolder) -> Datasets:
    """Build and write the training sets end to end from the raw listings."""
    return write_training_sets(
        write_model_table(*history_and_districts(output.spark, data_dir), output),
        output,
    )


def bind_output_to_inputs(output: OutputFolder, data_dir: str) -> OutputFolder:
    """Return `output` after checking that its contents come from the same listings, holdout and district tables."""
    return output.bind(
        **compute_table_digests(
            output.spark, data_dir, "listings", "holdout_listings", "districts"
        )
    )


def encode_for_tuning(
    spark: SparkSession, data_dir: str, shown: Sequence[str] = ()
) -> tuple[DataFrame, Preprocessing]:
    """Encode the history as a random train/validation split and the untrimmed holdout month as the test set."""
    history, district_index = history_and_districts(spark, data_dir)
    holdout = conform_month(
        read_holdout(spark, data_dir),
        get_template_columns(read_listings(spark, data_dir)),
    )
    tables = (
        model_table(sales, district_index).distinct() for sales in (history, holdout)
    )
    history_table, holdout_table = run_concurrently(
        spark, [partial(scratch_table, table) for table in tables]
    )
    test_df = select_existing_columns(holdout_table, history_table.columns).withColumn(
        "split", lit(TEST)
    )
    sales = union_by_name([stratified_random_split(history_table), test_df]).filter(
        meets_price_floor()
    )
    # The split hashes every column, so materialize it with only the columns that the fitting passes read.
    input_columns = dict.fromkeys(
        ["split", KEY, LABEL, *shown, *TUNING_CONFIG.input_types]
    )
    return encode_splits(
        scratch_table(select_existing_columns(sales, input_columns)),
        TUNING_CONFIG,
        flag_any_split=True,
        shown=shown,
    )


def build_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned in-state sales enriched with their unified school district and the derived features.

    Writes `model_table`, with columns ordered by role, and the `district_coverage` report.
    """
    return align_columns(
        write_model_table(
            *history_and_districts(spark, data_dir), OutputFolder(spark, output_dir)
        ),
        "listing_key bigint, close_date date, close_price double, longitude double, latitude double, "
        "unified_district string, lot_living_ratio double, bathroom_bedroom_ratio double, "
        "total_amenity_count int, flooring_count int",
    )


def build_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the model table by time and encode both splits with a preprocessor fitted on the training split.

    Writes `model_table`, and `training_sets` with the feature vectors and the fitted preprocessor.
    """
    datasets = prepare_training_sets(data_dir, OutputFolder(spark, output_dir))
    return align_columns(
        datasets.rows.withColumns(_get_display_columns(datasets.preprocessing)),
        "split string, listing_key bigint, close_price double, living_area_z double, lot_size_square_feet_z double, "
        "lot_living_ratio double, bathroom_bedroom_ratio double, flooring_count double, "
        "indicators string, n_features int",
    )


def build_tuning_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the training, validation and holdout test sets with one preprocessor; return them before deduplication.

    Writes the deduplicated sets to `tuning_sets`, and their row counts and minimum prices to the `set_audit` report.
    """
    output = bind_output_to_inputs(OutputFolder(spark, output_dir), data_dir)
    encoded, preprocessor = encode_for_tuning(spark, data_dir)
    datasets = Datasets.store(encoded, preprocessor, output.subfolder("tuning_sets"))
    write_report(
        output,
        "set_audit",
        price_floor_report(datasets.rows, [TRAIN, VALIDATION, TEST]),
        ["split"],
    )
    origin = when(in_split(TEST), "holdout").otherwise("history")
    return encoded.withColumns(
        {"origin": origin, **_get_display_columns(preprocessor)}
    ).select(
        *("origin", "split", "listing_key", "close_price"),
        *(
            "living_area_z",
            "lot_size_square_feet_z",
            "days_on_market_z",
            INDICATORS,
            "n_features",
        ),
    )


def _get_display_columns(preprocessor: Preprocessing) -> dict[str, Column]:
    return {
        **{f"{name}_z": col(name) for name in preprocessor.scales},
        INDICATORS: join_sorted_names(INDICATORS),
        "n_features": lit(len(preprocessor.feature_names)),
    }
