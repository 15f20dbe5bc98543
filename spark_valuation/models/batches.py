"""Convert feature vectors from Spark columns to NumPy arrays on the executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sequence,
    size,
    unwrap_udt,
    xxhash64,
)

from spark_valuation.operators.encoding import FEATURES


def feature_count(df: DataFrame) -> int:
    metadata_count = df.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs")
    return metadata_count or df.select(FEATURES).first()[0].size


def sparse_features() -> tuple[Column, Column]:
    """Return the dense or sparse `features` vector as `indices` and `values` array columns."""
    vector = unwrap_udt(FEATURES)
    indices = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    return indices.alias("indices"), vector["values"].alias("values")


def build_weighted_examples(df: DataFrame, label: str, seed: int) -> DataFrame:
    """Deduplicate training examples, adding the occurrence count as `weight` and a seeded content hash as `key`.

    All randomness derives from that key, so results are deterministic across task retries and row
    orderings. Duplicate rows are stored only once.
    """
    indices, values = sparse_features()
    examples_df = df.select(
        indices, values.cast("array<float>"), col(label).cast("double").alias("label")
    )
    weighted_df = examples_df.groupBy(*examples_df.columns).agg(
        count("*").cast("double").alias("weight")
    )
    return weighted_df.withColumn("key", xxhash64(lit(seed), *examples_df.columns))


def flatten_sparse_rows(
    indices: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
) -> list[np.ndarray]:
    """Return the entry count of each row, and the flattened indices and values of all rows."""
    lengths = pc.list_value_length(indices)
    return [
        np.asarray(array)
        for array in (lengths, pc.list_flatten(indices), pc.list_flatten(values))
    ]


def pack_blocks(
    df: DataFrame, block_rows: int, build_block: Callable[[pa.Table], object]
) -> DataFrame:
    """Pack each partition into pickled `block` values of up to `block_rows` rows, without per-row Python objects."""

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            while len(table) >= block_rows:
                yield table[:block_rows]
                table = table[block_rows:]
            buffered = table.to_batches()
        if any(map(len, buffered)):
            yield pa.Table.from_batches(buffered)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [pickle.dumps(build_block(table))]})
            for table in rebatch(batches)
        )

    return df.mapInArrow(pack_partition, "block binary")
