"""Assign rows of the document-by-shingle matrix to blocks so that every similar pair shares a block.

Each column has a frequency and a leader (the smallest id among its documents). Columns are ordered by
(frequency, leader), rarest first. Blocking uses prefix filtering (Chaudhuri, Ganti and Kaushik 2006):
similar sets overlap in at least `threshold * size` columns, so each has at least that many remaining
from their first common column onward. A row is therefore assigned to the leader's block for every column
in its prefix. Most prefixes contain only columns unique to the row, which yield no blocks, and
boilerplate is frequent enough to sort after the prefix.

The matrix is transposed twice, to columns and back to rows, using packed arrays instead of one row per entry.
Columns are identified by a 32-bit key within their partition. The few resulting collisions can only add
rows to blocks and never cause a missed pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, inline, log2

from spark_valuation.llm import arrays
from spark_valuation.llm.shingles import build_shingle_sets
from spark_valuation.storage import materialize_with_counts

_PART_ENTRIES = 1 << 21
# A column is reported as hot if it has at least this many entries in one text slice (a few megabytes).
_HOT_IN_SLICE = 8
# Maximum number of hot columns to broadcast, at 20 bytes each. The rest are counted like ordinary columns.
_HOT_COLUMNS = 1 << 19
_AFTER_ORDINARY = 1 << 40
# Ids are taken modulo this prime before partitioning, since patterns in their low digits could cause skew.
_DEALING_PRIME = 1_000_003


def profile_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size`, 128-bit fingerprint (`identity`) and `hot` columns.

    Within a slice, each hot column is reported only by the first row that contains it.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                fingerprint_sets(shingles, offsets),
                _detect_hot_columns(shingles, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "size", "identity", "hot"])

    return docs.mapInArrow(
        profile_batches,
        "doc_id long, size long, identity binary, hot array<struct<key: int, n: long>>",
    )


def fingerprint_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    hashes = arrays.splitmix64(shingles)
    sums = np.column_stack(
        [
            arrays.segment_sums(hashes, offsets),
            arrays.segment_sums(arrays.splitmix64(hashes), offsets),
        ]
    )
    return arrays.binary_array(
        sums.ravel().view(np.uint8), 16 * np.arange(len(offsets))
    )


def _shingle_keys(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 32).astype(np.int32)


def _sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit (key, value) pairs by packing them into 64 bits, which is several times faster than `argsort`."""
    packed = np.sort(keys.astype(np.int64) << 32 | values)
    return (packed >> 32).astype(np.int32), packed & 0xFFFFFFFF


def _detect_hot_columns(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    keys, row_ids = _sort_pairs(
        _shingle_keys(shingles), arrays.offsets_to_segment_ids(offsets)
    )
    run_offsets = arrays.find_run_offsets(keys)
    hot_runs = np.flatnonzero(np.diff(run_offsets) >= _HOT_IN_SLICE)
    first_rows, hot_runs = _sort_pairs(row_ids[run_offsets[hot_runs]], hot_runs)
    key_counts = pa.StructArray.from_arrays(
        [keys[run_offsets[hot_runs]], np.diff(run_offsets)[hot_runs]], ["key", "n"]
    )
    return arrays.list_array(
        key_counts, np.searchsorted(first_rows, np.arange(len(offsets)))
    )


def _broadcast_hot_columns(profiles: DataFrame) -> Broadcast:
    """Broadcast the sorted keys of the hot columns, along with their frequencies and leaders."""
    key_counts = profiles.select("doc_id", inline("hot"))
    totals = key_counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("leader")
    )
    hot_df, n_hot = materialize_with_counts(totals)
    if n_hot > _HOT_COLUMNS:
        # Keep the highest frequency buckets that fit in full. A sort with a limit would send all columns to one task.
        frequency_bucket = floor(4 * log2("n"))
        histogram = sorted(
            hot_df.groupBy(frequency_bucket).count().collect(), reverse=True
        )
        n_buckets = np.searchsorted(
            np.cumsum([size for _, size in histogram]), _HOT_COLUMNS, side="right"
        )
        hot_df = hot_df.filter(
            frequency_bucket.isin([bucket for bucket, _ in histogram[:n_buckets]])
        )
    keys, counts, leaders = hot_df.toArrow().sort_by("key").columns
    hot_columns = (
        keys.to_numpy(),
        _AFTER_ORDINARY + counts.to_numpy(),
        leaders.to_numpy(),
    )
    return profiles.sparkSession.sparkContext.broadcast(hot_columns)


def _lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys`, and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys[:-1], keys)
    matches = (
        np.flatnonzero(sorted_keys[positions] == keys)
        if len(sorted_keys)
        else positions[:0]
    )
    return matches, positions[matches]


def _pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per partition (`part`), with its entries packed into list columns."""
    partition_ids, order = _sort_pairs(partition_ids, np.arange(len(partition_ids)))
    offsets = arrays.find_run_offsets(partition_ids)
    list_columns = {
        name: arrays.list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"part": partition_ids[offsets[:-1]], **list_columns})


def _unpack_columns(group: pa.Table, *names: str) -> list[np.ndarray]:
    return [arrays.flatten_lists(group[name])[0] for name in names]


def assign_blocks(
    docs: DataFrame,
    profiles: DataFrame,
    rows: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each of `rows` once per assigned `block`. `rows` must have `doc_id` and the shingle set `size`."""
    spark = docs.sparkSession
    hot_columns = _broadcast_hot_columns(profiles)
    n_entries = profiles.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_entries / _PART_ENTRIES)
    )

    def transpose_to_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            keys = _shingle_keys(shingles)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            # Hot columns need no counting, so salt their entries by id, and also by partition since ids may repeat.
            hot_indices, _ = _lookup_sorted(keys, hot_columns.value[0])
            shingles[hot_indices] = arrays.splitmix64(
                doc_ids[hot_indices] ^ TaskContext.get().partitionId() << 32
            )
            yield _pack_by_partition(
                shingles.astype(np.uint32) % n_partitions, keys=keys, doc_ids=doc_ids
            )

    def transpose_to_rows(group: pa.Table) -> pa.Table:
        column_counts = _count_shared_columns(
            *_unpack_columns(group, "keys", "doc_ids"), *hot_columns.value
        )
        return pa.table(
            _pack_by_partition(
                column_counts["doc_ids"] % _DEALING_PRIME % n_partitions,
                **column_counts,
            )
        )

    def select_blocks(column_counts: pa.Table, sizes: pa.Table) -> pa.Table:
        return _select_prefix_leaders(
            column_counts, sizes.drop_columns("part").sort_by("doc_id"), threshold
        )

    def group_by_partition(df: DataFrame):
        return df.repartitionById(n_partitions, "part").groupBy("part")

    entries = docs.mapInArrow(
        transpose_to_columns, "part int, keys array<int>, doc_ids array<long>"
    )
    array_fields = ", ".join(
        f"{name} array<long>"
        for name in ("doc_ids", "frequencies", "leaders", "counts")
    )
    column_counts = group_by_partition(entries).applyInArrow(
        transpose_to_rows, f"part int, {array_fields}"
    )
    sizes = rows.selectExpr(
        f"int(pmod(doc_id, {_DEALING_PRIME}) % {n_partitions}) AS part", "*"
    )
    schema = f"{rows.schema.toNullable().toDDL()}, block long"
    return (
        group_by_partition(column_counts)
        .cogroup(group_by_partition(sizes))
        .applyInArrow(select_blocks, schema)
    )


def _count_shared_columns(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    hot_keys: np.ndarray,
    hot_frequencies: np.ndarray,
    hot_leaders: np.ndarray,
) -> dict[str, np.ndarray]:
    """Count each document's columns by frequency and leader, excluding columns unique to that document."""
    keys, order = _sort_pairs(keys, np.arange(len(keys)))
    doc_ids = doc_ids[order]
    run_offsets = arrays.find_run_offsets(keys)
    starts = run_offsets[:-1]
    lengths = np.diff(run_offsets)
    frequencies = lengths.copy()
    leaders = np.minimum.reduceat(doc_ids, starts)
    hot_indices, positions = _lookup_sorted(keys[starts], hot_keys)
    frequencies[hot_indices], leaders[hot_indices] = (
        hot_frequencies[positions],
        hot_leaders[positions],
    )

    shared = np.flatnonzero(frequencies > 1)
    entries = {
        "doc_ids": doc_ids[arrays.concat_ranges(starts[shared], lengths[shared])],
        "frequencies": np.repeat(frequencies[shared], lengths[shared]),
        "leaders": np.repeat(leaders[shared], lengths[shared]),
    }
    counts = (
        pa.table(entries)
        .group_by(list(entries), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return {
        **{name: counts[name].to_numpy() for name in entries},
        "counts": counts["count_all"].to_numpy(),
    }


def _select_prefix_leaders(
    column_counts: pa.Table, sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Select the leaders of each document's prefix: the columns where enough remain to reach the threshold."""
    doc_ids, frequencies, leaders, counts = _unpack_columns(
        column_counts, "doc_ids", "frequencies", "leaders", "counts"
    )
    matches, row_ids = _lookup_sorted(doc_ids, sizes["doc_id"].to_numpy())
    order = np.lexsort((leaders[matches], frequencies[matches], row_ids))
    matches, row_ids = matches[order], row_ids[order]
    cumulative_counts = arrays.lengths_to_offsets(counts[matches])
    run_offsets = arrays.find_run_offsets(row_ids)
    remaining = (
        np.repeat(cumulative_counts[run_offsets[1:]], np.diff(run_offsets))
        - cumulative_counts[:-1]
    )
    in_prefix = (
        threshold.denominator * remaining
        >= threshold.numerator * sizes["size"].to_numpy()[row_ids]
    )
    assignments = pa.table(
        {"row": row_ids[in_prefix], "block": leaders[matches[in_prefix]]}
    )
    assignments = assignments.group_by(["row", "block"], use_threads=False).aggregate(
        []
    )
    return sizes.take(assignments["row"]).append_column("block", assignments["block"])
