"""Multiply each row block of the document-by-shingle matrix by its transpose, one bounded-size tile at a time.

A block is split into panels of about a thousand rows or a million entries, and a tile is a pair of panels.
Matching pairs are never shuffled: each tile emits only one edge and one count per row.

The cost of a block is quadratic in its number of panels. Rows in an oversized (`crowded`) block are therefore
first compared with the block's consensus, the shingles present in a majority of them. Rows close enough to the
consensus are provably pairwise similar, so they form a clique whose links are counted without multiplication.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from spark_valuation.llm import arrays
from spark_valuation.llm.frames import prepare_lookup
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import materialize_with_counts

PANEL_ROWS = 1024
_ROW_ENTRIES = 1024
_DENSE_CELLS = 1 << 22
# A column is rare if it occurs in at most 1 / _RARE of the rows.
_RARE = 128


def panel_fraction(size: Column, panel_rows: int) -> Column:
    """Return the fraction of a panel that a row occupies. A long row counts as multiple rows."""
    return greatest(size, lit(_ROW_ENTRIES)) / (_ROW_ENTRIES * panel_rows)


def find_similarity_edges(
    rows: DataFrame, n_members: int, threshold: Fraction, panel_rows: int
) -> DataFrame:
    """Return edges from `doc_id` to a connected `root`. Per id, `n_links` sums to the total weight of its neighbors.

    Args:
        rows: `doc_id`, `shingles`, `weight` (document count), `blocks` and `crowded` (largest oversized block, if any).
        n_members: upper bound on the total number of rows across all blocks.
    """
    cliques, n_clique_rows = materialize_with_counts(
        _find_cliques(rows, n_members, threshold)
    )
    totals = cliques.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("weight").alias("total")
    )
    with_totals = cliques.join(prepare_lookup(totals, n_clique_rows), "clique")
    clique_edges = with_totals.selectExpr("doc_id", "root", "total - weight AS n_links")

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return find_tile_edges(tile, threshold)

    with_cliques = rows.join(
        broadcast_if_small(cliques.select("doc_id", "clique"), n_clique_rows),
        "doc_id",
        "left",
    )
    tiles = _deal_to_tiles(with_cliques, n_members, panel_rows).groupBy(
        "block", "low_panel", "high_panel"
    )
    return tiles.applyInArrow(
        multiply_tile, "doc_id long, root long, n_links long"
    ).unionByName(clique_edges)


def _find_cliques(rows: DataFrame, n_members: int, threshold: Fraction) -> DataFrame:
    """Return `doc_id`, `weight` and `clique` for the rows close to the consensus C of their oversized block.

    Two sets containing a and b shingles of C overlap in at least a + b - |C|. They are therefore similar if
    each satisfies (1 + threshold) * (a - |C| / 2) >= threshold * its size.
    """
    candidates = rows.filter("crowded IS NOT NULL")
    block_sizes = prepare_lookup(
        candidates.groupBy("crowded").agg(count("*").alias("n_rows")), n_members
    )
    frequencies = (
        candidates.select("crowded", explode("shingles").alias("shingle"))
        .groupBy("crowded", "shingle")
        .count()
    )
    # The consensus is bounded: it has fewer than twice as many shingles as the average row.
    majority_shingles = frequencies.join(block_sizes, "crowded").filter(
        "2 * count > n_rows"
    )
    consensus = majority_shingles.groupBy("crowded").agg(
        collect_list("shingle").alias("consensus")
    )
    consensus, _, n_shingles = materialize_with_counts(consensus, F.size("consensus"))

    margin = 2 * F.size(array_intersect("shingles", "consensus")).cast("long") - F.size(
        "consensus"
    )
    lower_bound = 2 * threshold.numerator * F.size("shingles").cast("long")
    with_consensus = candidates.join(
        broadcast_if_small(consensus, n_shingles), "crowded"
    )
    clique_rows = with_consensus.filter(
        (threshold.numerator + threshold.denominator) * margin >= lower_bound
    )
    return clique_rows.select("doc_id", "weight", col("crowded").alias("clique"))


def _deal_to_tiles(rows: DataFrame, n_members: int, panel_rows: int) -> DataFrame:
    """Replicate each row to every tile that includes its panel, in each of its blocks.

    A clique that fills at least one panel gets dedicated panels, which are not paired with each other.
    """
    members = rows.withColumns({"block": explode("blocks"), "party": struct("clique")})
    is_dedicated = col("party.clique").isNotNull() & (col("load") >= 1)
    dedicated_panels = when(is_dedicated, ceil("load")).otherwise(0)
    block_window = Window.partitionBy("block")
    shared_panels = ceil(
        F.sum(when(is_dedicated, 0).otherwise(col("load"))).over(block_window)
    )
    dedicated_start = (
        shared_panels
        + F.sum(dedicated_panels).over(block_window.orderBy("party"))
        - dedicated_panels
    )
    loads = members.groupBy("block", "party").agg(
        F.sum(panel_fraction(F.size("shingles"), panel_rows)).alias("load")
    )
    layout = loads.select(
        "block",
        "party",
        when(is_dedicated, dedicated_start).otherwise(0).alias("first"),
        when(is_dedicated, dedicated_panels).otherwise(shared_panels).alias("n_panels"),
        dedicated_panels.alias("n_skipped"),
        (
            shared_panels
            + F.sum(dedicated_panels).over(block_window)
            - dedicated_panels
        ).alias("n_partners"),
    )
    other_panel = "if(turn < first, turn, turn + n_skipped)"
    return (
        members.join(
            prepare_lookup(layout.filter("n_partners > 0"), n_members),
            ["block", "party"],
        )
        .selectExpr("*", "first + pmod(xxhash64(doc_id), n_panels) AS panel")
        .selectExpr("*", "explode(sequence(0, n_partners - 1)) AS turn")
        .selectExpr(
            *(
                "block",
                f"least(panel, {other_panel}) AS low_panel",
                f"greatest(panel, {other_panel}) AS high_panel",
                "panel",
            ),
            *(
                "doc_id",
                "weight",
                "clique",
                "shingles",
                "filter(blocks, other -> other < block) AS earlier_blocks",
            ),
        )
    )


def overlap_counts(sets: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Multiply the incidence matrix of `sets` by its transpose. The diagonal of the result is not meaningful.

    Columns with a single entry are dropped, and pairs in rare columns are counted directly. The remaining columns are
    processed in batches: each is densified over only the rows it touches, and its product is added to the counts.
    """
    values, offsets = arrays.flatten_lists(sets)
    column_ids = pa.array(values).dictionary_encode().indices.to_numpy()
    row_ids = arrays.offsets_to_segment_ids(offsets)
    frequencies = np.bincount(column_ids)
    is_frequent = frequencies > max(1, len(sets) // _RARE)
    frequent_entries = np.flatnonzero(is_frequent[column_ids])
    batch_width = max(1, _DENSE_CELLS // len(sets))
    batch_ids, columns = np.divmod(
        (np.cumsum(is_frequent) - 1)[column_ids[frequent_entries]], batch_width
    )
    order = np.argsort(batch_ids, kind="stable")
    rows = row_ids[frequent_entries]

    counts = np.zeros((len(sets), len(sets)), dtype=np.int32)
    rare_entries = np.flatnonzero((~is_frequent & (frequencies > 1))[column_ids])
    _count_cooccurrences(counts, row_ids[rare_entries], column_ids[rare_entries])
    for start, end in itertools.pairwise(arrays.find_run_offsets(batch_ids[order])):
        batch_rows = rows[order[start:end]]
        batch_columns = columns[order[start:end]]
        run_offsets = arrays.find_run_offsets(batch_rows)
        active_rows = batch_rows[run_offsets[:-1]]
        dense = np.zeros((len(active_rows), batch_columns.max() + 1), dtype=np.float32)
        dense[arrays.offsets_to_segment_ids(run_offsets), batch_columns] = 1
        counts[
            np.ix_(active_rows, active_rows) if len(active_rows) < len(sets) else ...
        ] += (dense @ dense.T).astype(np.int32)
    return counts


def _count_cooccurrences(
    counts: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> None:
    """Increment `counts` in place for each pair of entries in a column, pairing them at increasing distances."""
    order = np.argsort(columns)
    rows = rows[order]
    columns = np.append(columns[order], -1)
    indices = np.arange(len(order))
    for distance in itertools.count(1):
        indices = indices[columns[indices] == columns[indices + distance]]
        if not len(indices):
            return
        left = rows[indices]
        right = rows[indices + distance]
        np.add.at(
            counts.ravel(),
            np.concatenate([left * len(counts) + right, right * len(counts) + left]),
            np.int32(1),
        )


def _assigned_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of this tile's pairs: those between its two panels not covered by a clique or earlier block."""
    mask = overlap_counts(tile["earlier_blocks"]) == 0
    panels = tile["panel"].to_numpy()
    np.fill_diagonal(mask, False)
    if tile["low_panel"][0] != tile["high_panel"][0]:
        mask &= panels[:, None] != panels
    if tile["clique"].null_count < len(tile):
        cliques = tile["clique"].fill_null(0).to_numpy()
        has_no_clique = tile["clique"].is_null().to_numpy()
        mask &= (cliques[:, None] != cliques) | has_no_clique[:, None] | has_no_clique
    return mask


def find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find similarity edges among the pairs assigned to this tile.

    Near-duplicates co-occur in many blocks, most of which have no assigned pairs and skip the shingle product.
    """
    tile = tile.sort_by("doc_id").combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    weights = tile["weight"].to_numpy()
    adjacency = _assigned_pair_mask(tile)
    if adjacency.any():
        # overlap / union >= threshold, solved for the overlap.
        scaled_sizes = threshold.numerator * tile["shingles"].chunk(
            0
        ).value_lengths().to_numpy().astype(np.int64)
        margin = overlap_counts(tile["shingles"]) * np.int64(
            threshold.numerator + threshold.denominator
        )
        margin -= scaled_sizes
        adjacency &= margin >= scaled_sizes[:, None]

    n_links = np.einsum("ij,j->i", adjacency, weights)
    edges = pa.table(
        {
            "doc_id": doc_ids,
            "root": doc_ids[_label_components(adjacency)],
            "n_links": n_links,
        }
    )
    return edges.filter(n_links > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
