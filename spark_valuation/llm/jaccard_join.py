"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A A^T contains all pairwise overlaps. Only the blocks that
can reach the minimum overlap implied by the set sizes are computed:

1. Documents with identical shingle sets are deduplicated into one weighted row.
2. `jaccard_blocks` assigns rows to blocks so that every similar pair shares a block.
3. `jaccard_tiles` multiplies the blocks and discards pairs below the minimum overlap.
4. `components` computes the connected components of the resulting edges.

Neighbor counts, posting lists and block sizes are not capped. Shingles are compared by 64-bit hash, so for two
texts of ten thousand words the probability that a collision overcounts their overlap by one is below 10^-11.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from spark_valuation.functions.columns import quoted
from spark_valuation.llm import arrays
from spark_valuation.llm.components import connected_components
from spark_valuation.llm.frames import prepare_lookup
from spark_valuation.llm.jaccard_blocks import (
    assign_blocks,
    fingerprint_sets,
    profile_shingle_sets,
)
from spark_valuation.llm.jaccard_tiles import (
    PANEL_ROWS,
    find_similarity_edges,
    panel_fraction,
)
from spark_valuation.llm.shingles import build_shingle_sets
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import materialize, materialize_with_counts, scratch_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per id: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component),
    `n_links` (the number of direct neighbors) and `n_rows` (the number of input rows with that id).

    The full text is compared, with A-Z lowercased. A text shorter than `width` words is a single shingle; a
    null text or one without words has no shingles and no links. If several rows share an id, the one with the
    largest shingle set represents the document. Rows with a null id are dropped. The threshold is inclusive.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    profiles = scratch_table(profile_shingle_sets(texts, width))
    by_id = profiles.groupBy("doc_id").agg(
        F.max(struct("size", "identity")).alias("set"), count("*").alias("n_rows")
    )
    sets, _, n_duplicate_ids = materialize_with_counts(
        by_id.select("doc_id", "n_rows", "set.*"), col("n_rows") > 1
    )
    by_fingerprint = sets.filter("size > 0").groupBy("identity", "size")
    weighted_sets = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("weight")
    )
    distinct_sets, _, n_duplicate_sets = materialize_with_counts(
        weighted_sets, col("weight") > 1
    )

    members, n_members = materialize_with_counts(
        assign_blocks(texts, profiles, distinct_sets, width, exact_threshold)
    )
    matrix = _build_matrix_rows(texts, members, n_members, width, panel_rows)
    matrix = scratch_table(
        matrix.dropDuplicates(["doc_id"]) if n_duplicate_ids else matrix
    )
    edges, n_edges = materialize_with_counts(
        find_similarity_edges(matrix, n_members, exact_threshold, panel_rows)
    )
    components = connected_components(
        edges.selectExpr("doc_id AS node", "root AS other")
    )
    linked_sets = (
        distinct_sets.join(
            edges.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "identity",
            "coalesce(component, doc_id) component",
            "weight - 1 + coalesce(n_links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    return sets.join(
        prepare_lookup(linked_sets, n_duplicate_sets + n_edges), "identity", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "n_rows",
    )


def _build_matrix_rows(
    texts: DataFrame, members: DataFrame, n_members: int, width: int, panel_rows: int
) -> DataFrame:
    """Recompute shingles for the rows that share a block with another row, to avoid storing them for all rows."""
    load = F.sum(panel_fraction(col("size"), panel_rows)).alias("load")
    blocks = (
        members.groupBy("block")
        .agg(load, count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    candidates = materialize(
        members.join(prepare_lookup(blocks, n_members), "block")
        .groupBy("doc_id", "identity", "weight")
        .agg(
            collect_list("block").alias("blocks"),
            expr("max(if(load > 1, (load, block), NULL)).block AS crowded"),
        )
    )

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            result = batch.drop_columns("text").append_column(
                "shingles", arrays.list_array(shingles.view("i8"), offsets)
            )
            yield result.append_column("found", fingerprint_sets(shingles, offsets))

    candidate_texts = texts.join(broadcast_if_small(candidates, n_members), "doc_id")
    schema = f"{candidate_texts.drop('text').schema.toNullable().toDDL()}, shingles array<long>, found binary"
    # The join matches every row of a duplicated id, so keep only those with the expected fingerprint.
    return (
        candidate_texts.mapInArrow(add_shingles, schema)
        .filter("found = identity")
        .drop("identity", "found")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    If several rows share that id, the one with the longest text is kept. Rows with a null id are always kept,
    and documents without words are never treated as near-duplicates.
    """
    components = jaccard_join(docs, width, threshold)
    duplicates = components.filter("component_id != doc_id OR n_rows > 1").select(
        "doc_id", "component_id"
    )
    duplicates, n_duplicates, n_repeated = materialize_with_counts(
        duplicates, expr("component_id = doc_id")
    )
    rows = docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))
    longest_first = Window.partitionBy("doc_id").orderBy(
        length("row.text").desc(), xxhash64(to_json("row"))
    )
    repeated = rows.join(
        broadcast_if_small(duplicates.filter("component_id = doc_id"), n_repeated),
        "doc_id",
        "semi",
    )
    deduplicated = repeated.withColumn(
        "place", row_number().over(longest_first)
    ).filter("place = 1")
    unaffected = rows.join(
        broadcast_if_small(duplicates, n_duplicates), "doc_id", "anti"
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))
