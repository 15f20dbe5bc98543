"""One-hot and multi-hot encoding with vocabularies fitted on training rows.

An encoded row stores the names of its active 0/1 columns in the `indicators` array, which keeps shuffles
small. `assemble_feature_vector` and `expand_indicators` expand it only for model input or file output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    concat,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

from spark_valuation.functions.columns import (
    is_in_sql,
    collect_matching_names,
    quoted,
    string_array_literal,
)
from spark_valuation.operators.bounded import collect_bounded
from spark_valuation.operators.frequencies import (
    top_k_counts,
    value_counts,
    with_column_totals,
)
from spark_valuation.operators.imputation import fill_unknown
from spark_valuation.operators.shaping import unpivot_columns
from spark_valuation.schema import OTHER, UNKNOWN

INDICATORS = "indicators"
FEATURES = "features"
MAX_CATEGORIES = 200
# Every token becomes a column. More tokens than this indicates free text, so fitting raises an error.
MAX_TOKENS = 50_000


@dataclass(frozen=True)
class CategoryVocabulary:
    """A nominal column's training categories and their row counts, with rare categories grouped as 'Other'."""

    column: str
    counts: Mapping[str, int]

    @property
    def indicator_names(self) -> list[str]:
        """The one-hot column names. The first category in code-point order is dropped as the baseline."""
        return [f"{self.column}_{category}" for category in sorted(self.counts)[1:]]

    def bucketed(self) -> Column:
        value_sql = _coalesce_unknown_sql(self.column)
        return expr(f"if({is_in_sql(value_sql, self.counts)}, {value_sql}, '{OTHER}')")

    def indicator(self) -> Column:
        """Return the name of the row's one-hot column, or null if its category has none."""
        dropped_categories = sorted(self.counts)[:1] + (
            [] if OTHER in self.counts else [OTHER]
        )
        category = self.bucketed()
        return when(
            ~category.isin(dropped_categories), concat(lit(f"{self.column}_"), category)
        )


@dataclass(frozen=True)
class TokenVocabulary:
    """A comma-separated column's training tokens and the number of rows that contain each."""

    column: str
    counts: Mapping[str, int]

    @property
    def indicator_names(self) -> list[str]:
        return [f"{self.column}_{token}" for token in sorted(self.counts)]

    def indicators(self) -> Column:
        known_tokens = expr(
            f"filter({_tokens(self.column)}, token -> {is_in_sql('token', self.counts)})"
        )
        return transform(
            known_tokens, lambda token: concat(lit(f"{self.column}_"), token)
        )


def _coalesce_unknown_sql(column: str) -> str:
    return f"coalesce({quoted(column)}, '{UNKNOWN}')"


def _tokens(column: str) -> str:
    return f"array_distinct(split({_coalesce_unknown_sql(column)}, ','))"


def fit_categories(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_CATEGORIES
) -> list[CategoryVocabulary]:
    """Fit vocabularies of each column's `limit` most frequent values in one pass, treating null as 'Unknown'."""
    if not columns:
        return []
    counts = value_counts(fill_unknown(df.select(*columns)), columns)
    category_counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    rare_counts: dict[str, int] = {}
    for row in with_column_totals(top_k_counts(counts, limit), counts).collect():
        category_counts[row.column_name][row.category] = row.n_rows
        rare_counts[row.column_name] = (
            rare_counts.get(row.column_name, row.column_total) - row.n_rows
        )
    for name, n_rare in rare_counts.items():
        if n_rare:
            category_counts[name][OTHER] = category_counts[name].get(OTHER, 0) + n_rare
    return [CategoryVocabulary(name, category_counts[name]) for name in columns]


def fit_tokens(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_TOKENS
) -> list[TokenVocabulary]:
    """Fit vocabularies of every token in each column in one pass, treating null as 'Unknown'."""
    if not columns:
        return []
    tokens = unpivot_columns(df, columns, "items").select(
        "column_name", expr(f"explode({_tokens('items')}) AS token")
    )
    counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    token_rows = collect_bounded(
        tokens.groupBy("column_name", "token").count(),
        limit,
        f"tokens in {', '.join(columns)}",
    )
    for name, token, n_rows in token_rows:
        counts[name][token] = n_rows
    return [TokenVocabulary(name, counts[name]) for name in columns]


def indicators(
    conditions: dict[str, Column],
    vocabularies: Sequence[CategoryVocabulary | TokenVocabulary],
) -> Column:
    """Return a sorted array of the indicator names for the row's true conditions, categories and tokens."""
    categories = [
        vocab.indicator()
        for vocab in vocabularies
        if isinstance(vocab, CategoryVocabulary)
    ]
    tokens = [
        vocab.indicators()
        for vocab in vocabularies
        if isinstance(vocab, TokenVocabulary)
    ]
    return sort_array(concat(collect_matching_names(conditions, *categories), *tokens))


def indicator_names(
    vocabularies: Iterable[CategoryVocabulary | TokenVocabulary],
) -> list[str]:
    return [name for vocab in vocabularies for name in vocab.indicator_names]


def assemble_feature_vector(
    df: DataFrame, numeric_columns: Sequence[str], indicator_columns: Sequence[str]
) -> DataFrame:
    """Add `features`, a sparse MLlib vector of the numeric columns then the indicators, with names in its metadata."""
    input_columns = list(numeric_columns)
    if indicator_columns:
        df = CountVectorizerModel.from_vocabulary(
            list(indicator_columns), INDICATORS, "_indicators", binary=True
        ).transform(df)
        input_columns.append("_indicators")
    if numeric_columns:
        assembled = VectorAssembler(
            inputCols=input_columns, outputCol=FEATURES, handleInvalid="keep"
        ).transform(df)
    else:
        assembled = df.withColumnRenamed("_indicators", FEATURES)
    attrs = [
        {"idx": i, "name": name}
        for i, name in enumerate([*numeric_columns, *indicator_columns])
    ]
    metadata = {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
    return assembled.drop("_indicators").withMetadata(FEATURES, metadata)


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature names from the `features` column metadata, which survives a Parquet round trip."""
    return [
        attr["name"]
        for attr in df.schema[FEATURES].metadata["ml_attr"]["attrs"]["numeric"]
    ]


def expand_indicators(df: DataFrame, indicator_columns: Sequence[str]) -> DataFrame:
    """Replace the `indicators` array with one 0/1 column per indicator.

    Column names may differ only by case. They can be written to CSV as is, but selecting one by name requires
    `spark.sql.caseSensitive`.
    """
    other_columns = df.drop(INDICATORS).columns
    vocabulary = string_array_literal(indicator_columns)
    indexed = df.withColumn(
        "_places", transform(INDICATORS, lambda name: array_position(vocabulary, name))
    )
    indicator_exprs = [
        f"int(array_contains(_places, {position}L))"
        for position in range(1, len(indicator_columns) + 1)
    ]
    return indexed.selectExpr(*map(quoted, other_columns), *indicator_exprs).toDF(
        *other_columns, *indicator_columns
    )
