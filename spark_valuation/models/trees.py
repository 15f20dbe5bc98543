"""Array representation of fitted regression trees, and tree traversal for sparse rows.

Trees split on sign-separated features called rays: ray 2f holds the positive values of feature f, and ray
2f + 1 the magnitudes of its negative values. Zeros belong to no ray and always go left, so every step can skip them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64

from spark_valuation.models.batches import flatten_sparse_rows

# A tree is an array of nodes with the root first. A row moves to `child` if its magnitude on `ray`
# is at most `threshold`, and to `child + 1` otherwise. A leaf's `child` is its own index.
NODE_DTYPE = np.dtype(
    [("ray", "<i4"), ("threshold", "<f4"), ("child", "<i4"), ("value", "<f8")]
)
_FLOAT32_MAX = float(np.finfo(np.float32).max)
_DENSE_CELLS = 1 << 24


def from_bytes(buffer: bytes) -> np.ndarray:
    return np.frombuffer(buffer, dtype=NODE_DTYPE)


def is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["child"] == np.arange(len(tree))


def make_leaf_nodes(values: np.ndarray, offset: int = 0) -> np.ndarray:
    """Create one leaf per value, with node indices starting at `offset`."""
    nodes = np.zeros(len(values), dtype=NODE_DTYPE)
    nodes["value"], nodes["threshold"], nodes["child"] = (
        values,
        np.inf,
        offset + np.arange(len(values)),
    )
    return nodes


def fixed_point_unit(max_sum: float) -> float:
    """Return a power of two whose integer multiples sum exactly up to `max_sum`, regardless of summation order."""
    return 2.0 ** (math.frexp(max_sum or 1.0)[1] - 50)


def explode_rays(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `indices` and `values` into one row per non-zero entry, with its `ray` and float32 `magnitude`."""
    return (
        df.selectExpr(
            *passthrough_columns, "inline(arrays_zip(indices, values)) AS (feature, x)"
        )
        .selectExpr(
            *passthrough_columns,
            "2 * feature + int(x < 0) AS ray",
            f"float(least(abs(nanvl(x, 0)), {_FLOAT32_MAX}D)) magnitude",
        )
        .filter("magnitude > 0")
    )


def sample_magnitudes(
    examples: DataFrame, samples_per_ray: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash-based sample of each ray's magnitudes, plus its min and max, in `sort_keys` order."""
    entries = explode_rays(
        examples.withColumn("draw", xxhash64(lit(seed), *examples.columns)), "draw"
    )
    buckets = entries.groupBy("ray", pmod("draw", lit(samples_per_ray))).agg(
        *map(
            expr,
            (
                "min_by(magnitude, draw) AS drawn",
                "min(magnitude) AS low",
                "max(magnitude) AS high",
            ),
        )
    )
    by_ray = buckets.groupBy("ray").agg(
        expr("array_union(collect_set(drawn), array(min(low), max(high))) AS drawn")
    )
    samples = by_ray.select("ray", explode("drawn").alias("magnitude")).toArrow()
    rays, magnitudes = samples.sort_by(
        [("ray", "ascending"), ("magnitude", "descending")]
    ).columns
    return rays.to_numpy(), magnitudes.to_numpy()


def sort_keys(rays: np.ndarray, magnitudes: np.ndarray) -> np.ndarray:
    """Return int64 keys that sort by ray ascending, then by magnitude descending."""
    return rays.astype(np.int64) << 32 | ~magnitudes.view(np.uint32)


def ray_entries(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, ray and magnitude of each non-zero entry; the NumPy equivalent of `explode_rays`."""
    lengths, features, x = flatten_sparse_rows(indices, values)
    magnitudes = np.minimum(np.abs(x), _FLOAT32_MAX).astype(np.float32)
    is_nonzero = magnitudes > 0
    return (
        np.repeat(np.arange(len(lengths)), lengths)[is_nonzero],
        (2 * features + (x < 0))[is_nonzero],
        magnitudes[is_nonzero],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    positions = (starts + lengths - lengths.cumsum()).repeat(lengths)
    positions += np.arange(len(positions))
    return positions


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)), order="C")


def encode_uint8(magnitudes: np.ndarray) -> np.ndarray:
    """Encode flags and small counts as uint8. Any other magnitude becomes 0 and must be stored separately."""
    encoded = np.minimum(magnitudes, 255).astype(np.uint8)
    return encoded * (encoded == magnitudes)


def decode_uint8(encoded: np.ndarray, unencoded_values: np.ndarray) -> np.ndarray:
    magnitudes = encoded.astype(np.float32)
    magnitudes[np.flatnonzero(encoded == 0)] = unencoded_values
    return magnitudes


def iter_ray_matrices(
    indices: pa.Array, values: pa.Array, n_features: int
) -> Iterator[np.ndarray]:
    """Yield batches of rows as dense column-major matrices, bounded in size regardless of the feature count."""
    batch_size = max(1, _DENSE_CELLS // (2 * n_features))
    for start in range(0, max(len(indices), 1), batch_size):
        row_indices, rays, magnitudes = ray_entries(
            indices[start : start + batch_size], values[start : start + batch_size]
        )
        matrix = np.zeros(
            (min(batch_size, len(indices) - start), 2 * n_features),
            dtype=np.float32,
            order="F",
        )
        matrix[row_indices, rays] = magnitudes
        yield matrix


def find_leaves(
    tree: np.ndarray, matrix: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index for each row of a ray matrix, or only for `row_indices` if given."""
    row_indices = np.arange(len(matrix)) if row_indices is None else row_indices
    flat_matrix = matrix.ravel(order="F")
    # Use views rather than copies, since a tree may have far more nodes than the rows will visit.
    words = tree.view(np.int32)
    words_per_node = NODE_DTYPE.itemsize // 4
    n_rows = len(matrix)
    ray = words
    threshold = words[1:].view(np.float32)
    child = words[2:]
    leaves = np.zeros(len(row_indices), dtype=np.intp)
    positions = np.arange(len(row_indices))
    nodes = leaves.copy()
    while len(row_indices):
        offsets = nodes * words_per_node
        magnitudes = flat_matrix.take(
            ray.take(offsets).astype(np.intp) * n_rows + row_indices
        )
        next_nodes = (
            child.take(offsets) + (magnitudes > threshold.take(offsets))
        ).astype(np.intp)
        is_active, nodes = next_nodes != nodes, next_nodes
        # Compacting the arrays has a cost, so wait until over a quarter of the rows have reached a leaf.
        if 4 * np.count_nonzero(is_active) < 3 * len(row_indices):
            leaves[positions], active_indices = nodes, np.flatnonzero(is_active)
            positions = positions.take(active_indices)
            row_indices = row_indices.take(active_indices)
            nodes = nodes.take(active_indices)
    return leaves
