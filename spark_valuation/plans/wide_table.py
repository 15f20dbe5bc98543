"""Export the full cleaned history as one wide, fully numeric table for analysis in other tools.

Preprocessing is fitted on all rows, so evaluating a model on later months of this table would
leak test data. Use the training sets for evaluation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat

from spark_valuation import schema
from spark_valuation.functions.columns import (
    all_positive,
    all_not_null,
    join_sorted_names,
    collect_matching_names,
)
from spark_valuation.functions.features import fee_frequency_code
from spark_valuation.operators import encoding, imputation, profiling, scaling
from spark_valuation.operators.encoding import INDICATORS
from spark_valuation.operators.history import clean_history
from spark_valuation.operators.ordering import take_first_n
from spark_valuation.operators.shaping import (
    align_columns,
    columns_of_type,
    require_columns,
    select_existing_columns,
)
from spark_valuation.operators.splits import summarize_split_windows
from spark_valuation.plans.ingestion import EXTRACT_ROWS
from spark_valuation.plans.splitting import SUMMARY_WINDOWS
from spark_valuation.session import run_concurrently
from spark_valuation.sources.csv_files import write_csv, write_report
from spark_valuation.sources.tables import read_listings
from spark_valuation.storage import OutputFolder

_NEEDED = ("postal_code", *schema.REQUIRED_COLUMNS)
_SHOWN = (
    "listing_key bigint, close_date date, close_price double, year_built double, street_number_numeric double, "
    "garage_spaces double, fee_frequency_code int, living_area_z double, lot_size_square_feet_z double, "
    "association_fee_z double, days_on_market_z double, indicators string"
)


def encode_whole_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, impute, encode and scale the full sales history using statistics from all rows, keeping identifiers.

    Writes the CSV folder `wide_table`, with one column per indicator, its first 100 rows as
    `wide_extract`, and the `nulls_left`, `one_hot_cardinality` and `windows` reports.
    """
    output = OutputFolder(spark, output_dir)
    imputed, flag_names = _impute_and_filter(
        clean_history(read_listings(spark, data_dir)).rows
    )
    encoded, category_names = _encode(imputed)
    indicator_names = [*flag_names, *category_names]
    sort_keys = [
        asc_nulls_last(name) for name in (schema.KEY, schema.CLOSE_DATE, schema.LABEL)
    ]
    extract = take_first_n(encoded, sort_keys, EXTRACT_ROWS, "_position").drop(
        "_position"
    )
    null_counts = profiling.ranked_null_counts(imputed.drop(INDICATORS))
    cardinality = profiling.cardinality(
        select_existing_columns(imputed, schema.ONE_HOT_COLUMNS)
    )
    window_summary = summarize_split_windows(imputed, SUMMARY_WINDOWS)
    run_concurrently(
        spark,
        [
            lambda: write_csv(
                output,
                "wide_table",
                encoding.expand_indicators(encoded, indicator_names),
            ),
            lambda: write_csv(
                output,
                "wide_extract",
                encoding.expand_indicators(extract, indicator_names).coalesce(1),
            ),
            lambda: write_report(output, "nulls_left", null_counts, ["null_rank"]),
            lambda: write_report(
                output, "one_hot_cardinality", cardinality, ["column_name"]
            ),
            lambda: write_report(
                output, "windows", window_summary, ["window_months", "split"]
            ),
        ],
    )
    return align_columns(
        encoded.withColumn(INDICATORS, join_sorted_names(INDICATORS)), _SHOWN
    )


def _impute_and_filter(history: DataFrame) -> tuple[DataFrame, list[str]]:
    """Impute nulls before dropping invalid sales. Booleans and missing-value flags are packed into `indicators`."""
    require_columns(history, _NEEDED)
    filtered = history.filter(all_not_null(_NEEDED))
    boolean_columns = columns_of_type(filtered, "boolean")
    columns_with_nulls, medians = run_concurrently(
        history.sparkSession,
        [
            lambda: imputation.find_columns_with_nulls(
                filtered, columns_of_type(filtered, "double", "boolean")
            ),
            lambda: imputation.compute_medians(
                filtered, select_existing_columns(filtered, ["year_built"]).columns
            ),
        ],
    )
    conditions = {
        **{name: col(name) for name in boolean_columns},
        **imputation.missing_flags(columns_with_nulls),
    }
    with_indicators = filtered.withColumn(
        INDICATORS, collect_matching_names(conditions)
    ).drop(*boolean_columns)
    imputed = imputation.fill_values(
        imputation.fill_unknown(with_indicators), {**schema.FILL_DEFAULTS, **medians}
    )
    return imputed.filter(all_positive(schema.POSITIVE_COLUMNS)), list(conditions)


def _encode(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Encode the list, categorical and fee frequency columns, and standardize the continuous columns."""
    list_columns, categorical_columns, continuous_columns = (
        select_existing_columns(df, names).columns
        for names in (
            schema.LIST_COLUMNS,
            schema.ONE_HOT_COLUMNS,
            schema.SCALED_COLUMNS,
        )
    )
    tokens, categories, scalers = run_concurrently(
        df.sparkSession,
        [
            lambda: encoding.fit_tokens(df, list_columns),
            lambda: encoding.fit_categories(df, categorical_columns),
            lambda: scaling.fit_scalers(df, continuous_columns),
        ],
    )
    encoded_columns = {
        INDICATORS: concat(INDICATORS, encoding.indicators({}, [*tokens, *categories])),
        **scaling.standardize_columns(scalers, suffix="_z"),
    }
    if "association_fee_frequency" in df.columns:
        encoded_columns["fee_frequency_code"] = fee_frequency_code()
    encoded = df.withColumns(encoded_columns).drop(
        *list_columns,
        *categorical_columns,
        *continuous_columns,
        "association_fee_frequency",
    )
    return encoded, encoding.indicator_names([*tokens, *categories])
