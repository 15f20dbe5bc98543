"""Encoded training, validation and test sets, with all preprocessing fitted on the training split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from spark_valuation import schema
from spark_valuation.functions.rules import is_plausible
from spark_valuation.operators.encoding import FEATURES, INDICATORS, get_feature_names
from spark_valuation.operators.preprocessing import Preprocessing, FeatureConfig
from spark_valuation.operators.shaping import require_columns, select_existing_columns
from spark_valuation.operators.splits import TRAIN, in_split
from spark_valuation.storage import OutputFolder, scratch_table

# Features of the selected model. Days on market is excluded because it is known only after the sale.
# State and property type are constant in the model table, so they are not encoded.
ENGINEERED_CONFIG = FeatureConfig(
    unchanged=schema.REQUIRED_COLUMNS,
    imputed=(*schema.MEASURES, *schema.DERIVED_COLUMNS),
    booleans=schema.HOME_FLAGS,
    lists=schema.LIST_COLUMNS,
    nominal=("county_or_parish", "city", "unified_district"),
    scaled=("living_area", "lot_size_square_feet", "days_on_market"),
    withheld=("days_on_market",),
)
# Excludes districts and derived features, for sales in any state.
BASE_CONFIG = replace(
    ENGINEERED_CONFIG,
    imputed=schema.MEASURES,
    nominal=("county_or_parish", "state_or_province", "city"),
)
# The linear baseline also uses the listing status and days on market.
BASELINE_CONFIG = replace(
    BASE_CONFIG, nominal=(*BASE_CONFIG.nominal, "mls_status"), withheld=()
)
# Hyperparameter tuning for boosting also uses days on market.
TUNING_CONFIG = replace(ENGINEERED_CONFIG, withheld=())
# For listings of every property type, as exported.
ALL_SEGMENTS_CONFIG = replace(BASE_CONFIG, nominal=schema.NOMINAL_COLUMNS)


def encode_splits(
    sales: DataFrame,
    config: FeatureConfig,
    *,
    flag_any_split: bool = False,
    shown: Sequence[str] = (),
) -> tuple[DataFrame, Preprocessing]:
    """Filter to plausible sales, fit the preprocessor on the training split, and encode all splits with it.

    Fitting takes several passes over a few columns each, so `sales` should be materialized. The columns
    in `shown` are passed through unchanged, like the split, key and label.
    """
    require_columns(sales, [*schema.REQUIRED_COLUMNS, *schema.POSITIVE_COLUMNS])
    config = config.limited_to(sales.columns)
    passthrough_columns = ["split", schema.KEY, schema.LABEL, *shown]
    valid_sales = select_existing_columns(
        sales.filter(is_plausible()),
        dict.fromkeys([*passthrough_columns, *config.input_types]),
    )
    preprocessor = config.fit(
        valid_sales.filter(in_split(TRAIN)), valid_sales if flag_any_split else None
    )
    return (
        select_existing_columns(
            preprocessor.encode(valid_sales),
            [*passthrough_columns, *config.numbers, INDICATORS],
        ),
        preprocessor,
    )


def deduplicate_encoded_rows(encoded: DataFrame) -> DataFrame:
    """Deduplicate sales within each split that are identical apart from the key, keeping the lowest key."""
    if schema.KEY not in encoded.columns:
        return encoded.distinct()
    return encoded.groupBy(*encoded.drop(schema.KEY).columns).agg(
        F.min(schema.KEY).alias(schema.KEY)
    )


@dataclass(frozen=True)
class Datasets:
    """Materialized rows with `split`, the label and the `features` vector, plus the preprocessor that encoded them."""

    rows: DataFrame
    preprocessing: Preprocessing
    sizes: Mapping[str, int]

    @classmethod
    def build(
        cls, sales: DataFrame, config: FeatureConfig, folder: OutputFolder | None = None
    ) -> Datasets:
        """Encode and store sales that have a `split` column. Without a folder, they last until the application ends."""
        return cls.store(*encode_splits(sales, config), folder)

    @classmethod
    def store(
        cls,
        encoded: DataFrame,
        preprocessor: Preprocessing,
        folder: OutputFolder | None,
    ) -> Datasets:
        df = preprocessor.assemble(deduplicate_encoded_rows(encoded))
        if folder is None:
            return cls._checked(scratch_table(df), preprocessor)
        preprocessor.save(folder.subfolder("preprocessing"))
        return cls._checked(folder.write("rows", df), preprocessor)

    @classmethod
    def load(cls, folder: OutputFolder) -> Datasets | None:
        """Load the datasets written by an earlier run, or return None if they are missing or incomplete."""
        if not folder.has("rows"):
            return None
        return cls._checked(
            folder.read("rows"), Preprocessing.load(folder.subfolder("preprocessing"))
        )

    @classmethod
    def _checked(cls, df: DataFrame, preprocessor: Preprocessing) -> Datasets:
        """Count the rows per split and validate that the fitted features are present, in order and non-null."""
        if get_feature_names(df) != preprocessor.feature_names:
            raise ValueError(
                "the stored feature vectors do not match the stored preprocessing"
            )
        numeric_columns = preprocessor.number_names
        null_counts = [count_if(isnull(name)).alias(name) for name in numeric_columns]
        split_stats = (
            df.groupBy("split").agg(count("*").alias("_rows"), *null_counts).collect()
        )
        sizes = {row["split"]: row["_rows"] for row in split_stats}
        columns_with_nulls = [
            name for name in numeric_columns if any(row[name] for row in split_stats)
        ]
        if columns_with_nulls and TRAIN in sizes:
            raise ValueError(
                f"features are null because they have no training value: {', '.join(columns_with_nulls)}"
            )
        return cls(df, preprocessor, sizes)

    @property
    def n_features(self) -> int:
        return len(self.preprocessing.feature_names)

    def size(self, *splits: str) -> int:
        return sum(self.sizes.get(split, 0) for split in splits)

    def examples(self, *splits: str) -> DataFrame:
        """Return the features and labels of the given splits."""
        return self.rows.filter(in_split(*splits)).select(
            "split", FEATURES, schema.LABEL
        )
