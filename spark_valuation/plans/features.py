"""Feature engineering jobs: the individual preprocessing steps and the full pipeline.

Each step is fitted on the history (train split) only and applied unchanged to the holdout month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    size,
)

from spark_valuation import schema
from spark_valuation.functions.columns import (
    join_sorted_names,
    collect_matching_names,
    coalesce_unknown,
)
from spark_valuation.functions.features import (
    derived_features,
    fee_frequency_code,
    bool_to_int,
)
from spark_valuation.functions.rules import is_plausible
from spark_valuation.operators import encoding, imputation, scaling
from spark_valuation.operators.datasets import ALL_SEGMENTS_CONFIG
from spark_valuation.operators.encoding import FEATURES, INDICATORS
from spark_valuation.operators.preprocessing import Preprocessing
from spark_valuation.operators.splits import TEST, TRAIN, in_split
from spark_valuation.schema import KEY
from spark_valuation.sources.tables import (
    read_holdout,
    read_listings,
    read_train_and_test,
)
from spark_valuation.storage import OutputFolder


def _read_combined_and_train(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the given columns for both splits combined, and for the train split alone."""
    combined_df = read_train_and_test(spark, data_dir).select("split", KEY, *columns)
    return combined_df, combined_df.filter(in_split(TRAIN))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the building-to-lot ratio, bathrooms per bedroom, amenity count and flooring count."""
    listings_df = read_listings(spark, data_dir)
    return listings_df.withColumns(derived_features(listings_df.columns)).select(
        KEY, *schema.DERIVED_COLUMNS
    )


def fill_and_code_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stateless transforms: fill nulls with defaults, cast flags to 0/1 and encode the fee frequency."""
    return imputation.fill_values(
        read_listings(spark, data_dir), schema.FILL_DEFAULTS
    ).select(
        KEY,
        *[coalesce_unknown(name).alias(name) for name in ("city", "subdivision_name")],
        *schema.FILL_DEFAULTS,
        *[bool_to_int(name).alias(name) for name in schema.HOME_FLAGS],
        fee_frequency_code().alias("fee_frequency_code"),
    )


def flag_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag missing values under two strategies: columns with nulls in the train split, or in either split.

    Writes `missing_flags`, with a 0/1 column for every flag selected by either strategy.
    """
    candidate_columns = (*schema.MEASURES, *schema.HOME_FLAGS)
    combined_df, train_df = _read_combined_and_train(spark, data_dir, candidate_columns)
    train_null_columns = imputation.find_columns_with_nulls(train_df, candidate_columns)
    test_null_columns = imputation.find_columns_with_nulls(
        combined_df.filter(in_split(TEST)), candidate_columns
    )
    flags = imputation.missing_flags(
        name
        for name in candidate_columns
        if name in train_null_columns or name in test_null_columns
    )
    flags_df = combined_df.select(
        "split", KEY, *[flag.cast("int").alias(name) for name, flag in flags.items()]
    )
    written_df = OutputFolder(spark, output_dir).write("missing_flags", flags_df)

    flags_by_strategy = {
        "train_flags": [
            imputation.missing_flag_name(name) for name in train_null_columns
        ],
        "any_split_flags": list(flags),
    }
    return written_df.select(
        "split",
        KEY,
        *[
            join_sorted_names(
                collect_matching_names({n: col(n) == 1 for n in names})
            ).alias(strategy)
            for strategy, names in flags_by_strategy.items()
        ],
        *[
            lit(len(names)).alias(f"n_{strategy}")
            for strategy, names in flags_by_strategy.items()
        ],
    )


def impute_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures and `year_built` in both splits with the exact medians of the train split."""
    columns = (*schema.MEASURES, "year_built")
    combined_df, train_df = _read_combined_and_train(spark, data_dir, columns)
    return imputation.fill_values(
        combined_df, imputation.compute_medians(train_df, columns)
    )


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize continuous columns in both splits with the train split's mean and population standard deviation."""
    combined_df, train_df = _read_combined_and_train(
        spark, data_dir, schema.SCALED_COLUMNS
    )
    z_scores = scaling.standardize_columns(
        scaling.fit_scalers(train_df, schema.SCALED_COLUMNS), suffix="_z"
    )
    return combined_df.withColumns(z_scores).drop(*schema.SCALED_COLUMNS)


def bucket_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace values outside a column's top 200 in the train split, including unseen values, with 'Other'."""
    columns = ("city", "county_or_parish", "subdivision_name")
    combined_df, train_df = _read_combined_and_train(spark, data_dir, columns)
    return combined_df.withColumns(
        {
            vocab.column: vocab.bucketed()
            for vocab in encoding.fit_categories(train_df, columns)
        }
    )


def multi_hot_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode the comma-separated flooring and levels columns. Writes named vectors to `multi_hot`."""
    combined_df, train_df = _read_combined_and_train(
        spark, data_dir, schema.LIST_COLUMNS
    )
    vocabularies = encoding.fit_tokens(train_df, schema.LIST_COLUMNS)
    return _write_indicators(
        combined_df, vocabularies, OutputFolder(spark, output_dir), "multi_hot"
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode both splits with the train split's capped vocabulary. Writes named vectors to `one_hot`."""
    combined_df, train_df = _read_combined_and_train(
        spark, data_dir, schema.ONE_HOT_COLUMNS
    )
    vocabularies = encoding.fit_categories(train_df, schema.ONE_HOT_COLUMNS)
    return _write_indicators(
        combined_df, vocabularies, OutputFolder(spark, output_dir), "one_hot"
    )


def _write_indicators(
    df: DataFrame,
    vocabularies: Sequence[encoding.CategoryVocabulary | encoding.TokenVocabulary],
    output: OutputFolder,
    table_name: str,
) -> DataFrame:
    indicator_names = encoding.indicator_names(vocabularies)
    encoded_df = df.select(
        "split", KEY, encoding.indicators({}, vocabularies).alias(INDICATORS)
    )
    written_df = output.write(
        table_name,
        (
            encoding.assemble_feature_vector(encoded_df, [], indicator_names)
            if indicator_names
            else encoded_df
        ),
    )
    return written_df.select(
        "split",
        KEY,
        join_sorted_names(INDICATORS).alias(INDICATORS),
        lit(len(indicator_names)).alias("n_columns"),
    )


def _fit_and_save_preprocessing(data_dir: str, state_folder: OutputFolder) -> None:
    ALL_SEGMENTS_CONFIG.fit(
        read_listings(state_folder.spark, data_dir).filter(is_plausible())
    ).save(state_folder)


def fit_preprocessing_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit medians, missing-value flags, vocabularies and scalers on the history, and save them to `preprocessing`."""
    state_folder = OutputFolder(spark, output_dir).subfolder("preprocessing")
    _fit_and_save_preprocessing(data_dir, state_folder)
    return Preprocessing.load(state_folder).facts(spark)


def encode_new_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the holdout month with the preprocessor saved in `preprocessing`, fitting it first if there is none.

    Writes one feature vector per row to `encoded_month`, and returns each row's numeric features
    and active indicators in long format.
    """
    output = OutputFolder(spark, output_dir)
    state_folder = output.subfolder("preprocessing")
    if not Preprocessing.is_saved(state_folder):
        _fit_and_save_preprocessing(data_dir, state_folder)
    preprocessor = Preprocessing.load(state_folder)
    numeric_columns = preprocessor.number_names
    encoded_df = preprocessor.transform(
        read_holdout(spark, data_dir).filter(is_plausible())
    )
    written_df = output.write(
        "encoded_month", encoded_df.select(KEY, *numeric_columns, INDICATORS, FEATURES)
    )

    feature_names = concat(lit(numeric_columns), INDICATORS).alias("feature")
    feature_values = concat(
        array(*numeric_columns), array_repeat(lit(1.0), size(INDICATORS))
    ).alias("feature_value")
    return written_df.select(KEY, inline(arrays_zip(feature_names, feature_values)))
