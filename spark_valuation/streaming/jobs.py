"""Incremental jobs. `files_per_batch` limits the work reprocessed after a failure and does not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, when

from spark_valuation.functions import rules
from spark_valuation.functions.columns import all_positive, count_true, coalesce_unknown
from spark_valuation.functions.features import close_month
from spark_valuation.models.linear import LinearModel, fit_columns
from spark_valuation.operators.districts import (
    index_unified_districts,
    with_unified_district,
)
from spark_valuation.operators.history import drop_leakage_columns
from spark_valuation.operators.imputation import fill_values, compute_medians
from spark_valuation.operators.metrics import PREDICTION, streaming_metrics
from spark_valuation.operators.shaping import require_columns
from spark_valuation.plans.price_models import SIZE_AND_ROOMS
from spark_valuation.schema import CLOSE_DATE, KEY, LABEL, SEGMENT_COLUMNS
from spark_valuation.sources.records import ExportHeaders
from spark_valuation.sources.tables import (
    read_districts,
    read_listings,
    read_table,
    stream_table,
)
from spark_valuation.storage import OutputFolder
from spark_valuation.streaming.sinks import (
    append_deduplicated,
    append_rows,
    overwrite_each_batch,
)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest export records exactly once as they arrive, and maintain running statistics per file.

    `records` is partitioned by outcome: accepted single-family homes, quarantined records and
    other segments. `tally` is aggregated by a second stream that reads that table, so it counts
    exactly what was written.
    """
    output = OutputFolder(spark, output_dir)
    headers = ExportHeaders(read_table(spark, data_dir, "export_files"))
    parsed_df = headers.parse(
        stream_table(spark, data_dir, "export_records", files_per_batch)
    )
    require_columns(parsed_df, [*SEGMENT_COLUMNS, LABEL, CLOSE_DATE])
    records_df = append_rows(
        parsed_df.withColumn("outcome", rules.ingestion_outcome()),
        output,
        "records",
        "outcome",
    )

    is_kept = col("outcome") == rules.KEPT
    price = when(is_kept, col(LABEL))
    close_date = when(is_kept, col(CLOSE_DATE))
    read_schema = records_df.select("file_name", LABEL, CLOSE_DATE, "outcome").schema
    file_stats_df = (
        spark.readStream.schema(read_schema)
        .parquet(output.location("records"))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_records"),
            count_if(col("outcome") == rules.REJECTED).alias("n_rejected"),
            count_if(is_kept).alias("n_kept"),
            count(price).alias("n_priced"),
            F.sum(price).alias("total_price"),
            F.min(close_date).alias("first_close"),
            F.max(close_date).alias("last_close"),
        )
    )
    return overwrite_each_batch(file_stats_df, output, "tally")


def stream_distinct_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated sales to `first_appearances`, dropping duplicates no matter how late they arrive."""
    sales_df = drop_leakage_columns(
        stream_table(spark, data_dir, "listings", files_per_batch)
    )
    deduplicated_df = append_deduplicated(
        sales_df, OutputFolder(spark, output_dir), "first_appearances"
    )
    return deduplicated_df.select(KEY, CLOSE_DATE, LABEL, "living_area", "city")


def _stream_sales_with_close_month(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    listings_df = stream_table(spark, data_dir, "listings", files_per_batch)
    sales_df = listings_df.filter(
        rules.is_single_family() & isnotnull(CLOSE_DATE) & all_positive([LABEL])
    )
    return sales_df.withColumn("close_month", close_month())


def stream_district_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `district_activity` with single-family sale counts and prices per unified district and closing month."""
    district_index = index_unified_districts(read_districts(spark, data_dir))
    enriched_df = with_unified_district(
        _stream_sales_with_close_month(spark, data_dir, files_per_batch), district_index
    )
    activity_df = enriched_df.groupBy(
        coalesce_unknown("unified_district").alias("unified_district"), "close_month"
    ).agg(
        count("*").alias("n_sales"),
        avg(LABEL).alias("mean_price"),
        F.max(LABEL).alias("max_price"),
    )
    return overwrite_each_batch(
        activity_df, OutputFolder(spark, output_dir), "district_activity"
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `monthly_errors` with error metrics per closing month for list price as a predictor of single-family prices."""
    sales_df = _stream_sales_with_close_month(spark, data_dir, files_per_batch).filter(
        all_positive(["list_price"])
    )
    metrics = [
        metric.alias(name)
        for name, metric in streaming_metrics(prediction="list_price").items()
    ]
    return overwrite_each_batch(
        sales_df.groupBy("close_month").agg(*metrics),
        OutputFolder(spark, output_dir),
        "monthly_errors",
    )


def stream_price_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score holdout listings as they arrive, appending each prediction exactly once to `streamed_predictions`.

    The first run fits a linear regression on the sales history's size and room features and saves it, along with
    the imputation medians, in `scoring_model`. Every run scores with that saved model.
    """
    output = OutputFolder(spark, output_dir)
    model_folder = output.subfolder("scoring_model")
    if not model_folder.has("medians"):
        train_df = read_listings(
            spark, data_dir, rules.is_in_market() & rules.meets_price_floor()
        )
        medians = compute_medians(train_df, SIZE_AND_ROOMS)
        fit_columns(
            fill_values(train_df, medians).dropna(subset=SIZE_AND_ROOMS), SIZE_AND_ROOMS
        ).save(model_folder)
        model_folder.write_settings("medians", medians)

    holdout_df = stream_table(
        spark, data_dir, "holdout_listings", files_per_batch
    ).filter(rules.is_in_market())
    features_df = holdout_df.withColumn(
        "n_filled", count_true(isnull(name) for name in SIZE_AND_ROOMS)
    )
    prediction = (
        LinearModel.load(model_folder)
        .unique_prediction(SIZE_AND_ROOMS)
        .alias(PREDICTION)
    )
    scored_df = fill_values(features_df, model_folder.read_settings("medians")).select(
        KEY, LABEL, prediction, "n_filled"
    )
    return append_rows(scored_df, output, "streamed_predictions")
