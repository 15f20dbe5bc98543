"""Permutation importance: the increase in model error when a column's values are permuted across rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, concat, explode, lit, xxhash64

from spark_valuation.functions.columns import string_array_literal
from spark_valuation.models.batches import sparse_features
from spark_valuation.models.boosting import BoostedModel
from spark_valuation.operators.bounded import ensure_min_partitions
from spark_valuation.operators.ordering import add_row_index
from spark_valuation.operators.splits import SEED
from spark_valuation.schema import LABEL
from spark_valuation.storage import materialize


def permutation_importance(
    model: BoostedModel,
    examples_df: DataFrame,
    source_columns: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Compute `base_mae` and `mae_increase` for each `source_column`.

    `source_columns` gives the source column of each feature. The permutation is a cyclic shift: rows are
    ordered by a seeded hash, and each takes a column's features from the next row. A single self-join
    covers all columns, and the permuted rows are built and scored without another shuffle.
    """
    indices, values = sparse_features()
    entries = arrays_zip(indices, values).alias("entries")
    abs_error = F.abs(
        col(LABEL) - model.prediction(col("entries.indices"), col("entries.values"))
    )
    scored_df = materialize(
        examples_df.select(LABEL, entries).withColumn("base_error", abs_error)
    )
    indexed_df = add_row_index(
        scored_df,
        [xxhash64(lit(seed), LABEL, "entries.indices", _to_float32("entries.values"))],
        "place",
    )
    shifted_df = indexed_df.selectExpr(
        f"pmod(place - 1, {scored_df.count()}) AS place", "entries AS donated"
    )

    def is_permuted(entry: Column) -> Column:
        return string_array_literal(source_columns)[entry["indices"]] == col(
            "source_column"
        )

    permuted_entries = concat(
        F.filter("entries", lambda entry: ~is_permuted(entry)),
        F.filter("donated", is_permuted),
    )
    return (
        ensure_min_partitions(materialize(indexed_df.join(shifted_df, "place")))
        .withColumn(
            "source_column", explode(string_array_literal(sorted(set(source_columns))))
        )
        .withColumn("entries", permuted_entries)
        .withColumn("increase", abs_error - col("base_error"))
        .groupBy("source_column")
        .agg(avg("base_error").alias("base_mae"), avg("increase").alias("mae_increase"))
    )


def _to_float32(column_name: str) -> Column:
    """Cast an array to single precision, dropping low-order digits of scaled features that may vary between runs."""
    return col(column_name).cast("array<float>")
