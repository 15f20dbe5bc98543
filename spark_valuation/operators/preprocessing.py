"""Fit preprocessing once on the training set, save it, and apply it unchanged to any other data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spark_valuation.operators import encoding
from spark_valuation.operators.bounded import small_table
from spark_valuation.operators.encoding import (
    INDICATORS,
    CategoryVocabulary,
    TokenVocabulary,
)
from spark_valuation.operators.imputation import (
    find_columns_with_nulls,
    fill_values,
    missing_flag_name,
    compute_medians,
    missing_flags,
)
from spark_valuation.operators.scaling import (
    ScalerStats,
    fit_scalers,
    standardize_columns,
)
from spark_valuation.session import run_concurrently
from spark_valuation.storage import OutputFolder

FACTS_SCHEMA = "kind string, column_name string, item string, amount double"


@dataclass(frozen=True)
class FeatureConfig:
    """The feature columns, grouped by how they are preprocessed.

    Attributes:
        unchanged: non-null numeric columns that are passed through as is.
        imputed: numeric columns whose nulls are flagged and then imputed with the training median.
        booleans: boolean columns whose nulls are flagged and treated as false.
        lists: comma-separated list columns, multi-hot encoded.
        nominal: categorical columns, one-hot encoded.
        scaled: the subset of `imputed` that is standardized after imputation.
        withheld: numeric columns that are encoded, and so distinguish rows, but are excluded from the model.
    """

    unchanged: tuple[str, ...] = ()
    imputed: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    lists: tuple[str, ...] = ()
    nominal: tuple[str, ...] = ()
    scaled: tuple[str, ...] = ()
    withheld: tuple[str, ...] = ()

    @property
    def numbers(self) -> list[str]:
        return [*self.unchanged, *self.imputed]

    @property
    def input_types(self) -> dict[str, str]:
        return {
            **dict.fromkeys(self.numbers, "double"),
            **dict.fromkeys(self.booleans, "boolean"),
            **dict.fromkeys((*self.lists, *self.nominal), "string"),
        }

    def limited_to(self, available: Collection[str]) -> FeatureConfig:
        """Return a copy of the config restricted to the available columns."""
        return FeatureConfig(
            **{
                role: tuple(c for c in columns if c in available)
                for role, columns in asdict(self).items()
            }
        )

    def fit(
        self, train_df: DataFrame, null_check_df: DataFrame | None = None
    ) -> Preprocessing:
        """Fit on `train_df`. Missing flags cover the columns with nulls in `null_check_df` (default: `train_df`)."""

        def fit_medians_and_scalers() -> (
            tuple[dict[str, float | None], dict[str, ScalerStats]]
        ):
            medians = compute_medians(train_df, self.imputed)
            return medians, fit_scalers(fill_values(train_df, medians), self.scaled)

        (medians, scalers), null_counts, tokens, categories = run_concurrently(
            train_df.sparkSession,
            [
                fit_medians_and_scalers,
                lambda: find_columns_with_nulls(
                    train_df if null_check_df is None else null_check_df,
                    [*self.imputed, *self.booleans],
                ),
                lambda: encoding.fit_tokens(train_df, self.lists),
                lambda: encoding.fit_categories(train_df, self.nominal),
            ],
        )
        return Preprocessing(self, medians, null_counts, scalers, tokens, categories)


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing state fitted on the training set. Applying it is a projection, for both batch and streaming."""

    recipe: FeatureConfig
    medians: Mapping[str, float | None]
    flagged: Mapping[str, int]
    scales: Mapping[str, ScalerStats]
    tokens: Sequence[TokenVocabulary]
    categories: Sequence[CategoryVocabulary]

    @property
    def number_names(self) -> list[str]:
        return [
            name for name in self.recipe.numbers if name not in self.recipe.withheld
        ]

    @property
    def indicator_names(self) -> list[str]:
        flags = [missing_flag_name(name) for name in sorted(self.flagged)]
        return [
            *self.recipe.booleans,
            *flags,
            *encoding.indicator_names([*self.tokens, *self.categories]),
        ]

    @property
    def feature_names(self) -> list[str]:
        return [*self.number_names, *self.indicator_names]

    @property
    def feature_sources(self) -> list[str]:
        """The source column for each entry in `feature_names`."""
        encoded_sources = [
            vocab.column
            for vocab in (*self.tokens, *self.categories)
            for _ in vocab.indicator_names
        ]
        return [
            *self.number_names,
            *self.recipe.booleans,
            *sorted(self.flagged),
            *encoded_sources,
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `indicators`, then impute and scale numeric columns in place. Missing input columns are treated as null."""
        missing_columns = {
            name: data_type
            for name, data_type in self.recipe.input_types.items()
            if name not in df.columns
        }
        df = df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in missing_columns.items()
            }
        )
        conditions = {
            **{name: col(name) for name in self.recipe.booleans},
            **missing_flags(self.flagged),
        }
        with_indicators_df = df.withColumns(
            {
                INDICATORS: encoding.indicators(
                    conditions, [*self.tokens, *self.categories]
                ),
                **{name: col(name).cast("double") for name in self.recipe.numbers},
            }
        )
        return fill_values(with_indicators_df, self.medians).withColumns(
            standardize_columns(self.scales)
        )

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `features` vector to an encoded DataFrame, in the order of `feature_names`."""
        return encoding.assemble_feature_vector(
            encoded_df, self.number_names, self.indicator_names
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.assemble(self.encode(df))

    def facts(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state with one row per median, missing flag, mean, standard deviation, token and category."""
        records = [("median", name, "", value) for name, value in self.medians.items()]
        records += [
            ("flag", name, "", n_nulls) for name, n_nulls in self.flagged.items()
        ]
        for name, stats in self.scales.items():
            records += [("mean", name, "", stats.mean), ("std", name, "", stats.std)]
        for kind, vocabularies in (
            ("token", self.tokens),
            ("category", self.categories),
        ):
            records += [
                (kind, vocab.column, item, n)
                for vocab in vocabularies
                for item, n in vocab.counts.items()
            ]
        return small_table(spark, records, FACTS_SCHEMA)

    def save(self, folder: OutputFolder) -> None:
        folder.write_settings("recipe", asdict(self.recipe))
        folder.write("facts", self.facts(folder.spark).coalesce(1))

    @staticmethod
    def is_saved(folder: OutputFolder) -> bool:
        return folder.has("facts")

    @classmethod
    def load(cls, folder: OutputFolder) -> Preprocessing:
        config = FeatureConfig(
            **{
                role: tuple(columns)
                for role, columns in folder.read_settings("recipe").items()
            }
        )
        state: dict[tuple[str, str], dict[str, float | None]] = defaultdict(dict)
        for kind, name, item, amount in folder.read("facts", FACTS_SCHEMA).collect():
            state[kind, name][item] = amount

        def get_counts(kind: str, name: str) -> dict[str, int]:
            return {item: int(amount) for item, amount in state[kind, name].items()}

        return cls(
            config,
            medians={name: state["median", name][""] for name in config.imputed},
            flagged={
                name: int(items[""])
                for (kind, name), items in state.items()
                if kind == "flag"
            },
            scales={
                name: ScalerStats(state["mean", name][""], state["std", name][""])
                for name in config.scaled
            },
            tokens=[
                TokenVocabulary(name, get_counts("token", name))
                for name in config.lists
            ],
            categories=[
                CategoryVocabulary(name, get_counts("category", name))
                for name in config.nominal
            ],
        )
