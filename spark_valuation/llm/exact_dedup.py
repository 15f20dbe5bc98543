"""Sort-based exact deduplication, using only built-in Spark functions.

1. Spark samples range boundaries and partitions the rows by a key made of the normalised text's prefix
   and length. Equal texts share a partition key, and the key stays small regardless of text length.
2. An external sort on the full normalised text makes duplicates adjacent, with the row to keep first.
3. Each text is compared in full with the previous one.

Skewed keys are salted into slices by id and input partition, so a text that makes up a third of the
corpus is sorted by many tasks, even if all its rows share one id. The first rows of the slices are then
merged, again by comparing their full content.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lag,
    left,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spark_valuation.functions.columns import quoted
from spark_valuation.llm.frames import prepare_lookup, ascii_lower, coalesce_empty
from spark_valuation.storage import scratch_table

KeepStrategy = Literal["smallest", "largest"]

SLICE_ROWS = 500
_PARTITION_KEY_CHARS = 64
_MERGE_COLUMNS = ("doc_id", "slice", "text_sha256", "to_merge")
_KEEP_STRATEGIES = {
    "smallest": (asc_nulls_last, F.min),
    "largest": (desc_nulls_last, F.max),
}


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each row.

    Texts are duplicates if they are byte-identical after ASCII lower-casing; null counts as empty. Exactly one
    row per group is kept, even among identical rows: the one with the smallest or largest id, per `keep`. A row
    with a null id is kept only if all ids in its group are null. Texts are compared in full, regardless of
    length. Other columns are ignored, and empty input produces no rows.
    """
    ranked = _rank_within_slices(docs.select("doc_id", "text"), keep, slice_rows)
    ranked = scratch_table(
        ranked.select("is_first", "keep_id", "group_size", *_MERGE_COLUMNS)
    )
    merged = _merge_slices(ranked, keep, F.sum("group_size").alias("merged_size"))
    return merged.select(
        "doc_id",
        coalesce("winner.doc_id", "keep_id").alias("keep_id"),
        coalesce("merged_size", "group_size").alias("group_size"),
        (col("is_first") & _is_winning_slice()).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, carrying all their columns through a single sort."""
    first_rows = (
        _rank_within_slices(docs, keep, slice_rows)
        .filter("is_first")
        .select("row", *_MERGE_COLUMNS)
    )
    return (
        _merge_slices(scratch_table(first_rows), keep)
        .filter(_is_winning_slice())
        .select("row.*")
    )


def _rank_within_slices(
    docs: DataFrame, keep: KeepStrategy, slice_rows: int
) -> DataFrame:
    """Group duplicate texts within each slice and flag the first `row` of each group."""
    if keep not in _KEEP_STRATEGIES:
        raise ValueError("keep must be 'smallest' or 'largest'")
    text, (sort_order, _) = coalesce_empty("row.text"), _KEEP_STRATEGIES[keep]
    keyed_docs = (
        docs.select(struct(*map(quoted, docs.columns)).alias("row"), "doc_id")
        .withColumns(
            {
                "head": ascii_lower(left(text, lit(_PARTITION_KEY_CHARS))),
                "n_bytes": octet_length(text),
            }
        )
        .withColumn("route", xxhash64("head", "n_bytes"))
    )
    skewed_keys = (
        keyed_docs.groupBy("route")
        .agg(ceil(count("*") / slice_rows).alias("n_slices"))
        .filter("n_slices > 1")
    )

    partition_cols = ("head", "n_bytes", "slice")
    sort_window = Window.partitionBy(*partition_cols).orderBy(
        "content", sort_order("doc_id")
    )
    group_window = Window.partitionBy(*partition_cols, "run")
    return (
        keyed_docs.withColumn("salt", xxhash64("doc_id", spark_partition_id()))
        .join(prepare_lookup(skewed_keys), "route", "left")
        .withColumn("slice", pmod("salt", "n_slices"))
        .repartitionByRange(*partition_cols)
        .withColumn("content", ascii_lower(text))
        .withColumn(
            "is_first", ~col("content").eqNullSafe(lag("content").over(sort_window))
        )
        .withColumns(
            {
                "run": count_if("is_first").over(
                    sort_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "text_sha256": sha2("content", 256),
                "to_merge": when(
                    col("is_first") & col("slice").isNotNull(), col("content")
                ),
            }
        )
        .withColumns(
            {
                "keep_id": F.max(when(col("is_first"), col("doc_id"))).over(
                    group_window
                ),
                "group_size": count("*").over(group_window),
            }
        )
    )


def _merge_slices(
    ranked: DataFrame, keep: KeepStrategy, *extra_aggs: Column
) -> DataFrame:
    """Join the `winner` (id and slice of the row to keep) and any cross-slice aggregates onto the salted rows."""
    _, agg_func = _KEEP_STRATEGIES[keep]
    by_content = ranked.filter("to_merge IS NOT NULL").groupBy(
        "text_sha256", "to_merge"
    )
    candidate = struct("doc_id", "slice")
    winner = coalesce(
        agg_func(when(isnotnull("doc_id"), candidate)), agg_func(candidate)
    )
    merged = by_content.agg(winner.alias("winner"), *extra_aggs).drop("to_merge")
    return ranked.join(prepare_lookup(merged), "text_sha256", "left")


def _is_winning_slice() -> Column:
    return col("winner.slice").eqNullSafe(col("slice"))
