"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé 1998; Srinivasan 2001).

A source's target gives each of its documents a fractional number of copies. Independent Bernoulli draws
would miss the target by a sampling error. Instead, pairs of undecided documents exchange probability mass,
preserving their expected word counts, until one has probability 0 or 1 of an extra copy. Groups of documents
are rounded in parallel; each passes one undecided document to the next level of a reduction tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from spark_valuation.functions.columns import row_fingerprint, quoted
from spark_valuation.llm.frames import prepare_lookup, split_words
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.operators.shaping import union_by_name
from spark_valuation.storage import materialize_with_counts, scratch_table

_NODE_SCHEMA = (
    "origin struct<source: string>, node long, n_nodes long, key struct<high: long, low: long>, words long, "
    "mass double, extra boolean"
)


@dataclass(frozen=True)
class Mixture:
    """Resample documents so that each source's share of the words matches its weight.

    Documents have `doc_id`, `source` and `text`; their size is their word count. Weights have `source` and
    `weight`. A null source is treated as a regular source. Sources without a positive weight are excluded,
    as are null texts and texts with no words. Duplicate rows are rounded together and get the same number
    of copies; ids may be null. The result depends only on the rows and the seed. Documents are never split
    or truncated. Other columns are ignored, and empty input produces empty output.

    Attributes:
        scale: the output size, as a multiple of the total input size.
        max_copies: the maximum copies per document. A capped source's shortfall is redistributed by weight.
        fan_in: the approximate number of undecided documents per node of the reduction tree.
    """

    scale: float = 1.0
    max_copies: int = 3
    fan_in: int = 1024
    seed: int = 42

    def __post_init__(self):
        if self.scale < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "scale must be at least 0, max_copies at least 1 and fan_in at least 2"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are `doc_id`, `size`, `source_size`, the source's `target`, `taken` (sampled words), `source`
        and `copies`. A source deviates from its target by at most half the size of the last document rounded.
        """
        return self._plan(docs, weights).drop("key")

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Replicate each row as many times as `plan` specifies, with all its columns. Copies keep their `doc_id`."""
        copy_counts = prepare_lookup(
            self._plan(docs, weights)
            .filter("copies > 0")
            .select("key", "copies")
            .distinct()
        )
        rows = docs.select(self._key(), struct(*map(quoted, docs.columns)).alias("row"))
        return (
            rows.join(copy_counts, "key")
            .select("row", explode(sequence(lit(1), "copies")))
            .select("row.*")
        )

    def _key(self) -> Column:
        return row_fingerprint(["doc_id", "source", "text"], self.seed).alias("key")

    def _plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        size = F.size(split_words("text")).cast("long").alias("size")
        doc_sizes = scratch_table(
            docs.select(self._key(), "doc_id", _source_join_key(), size)
        )
        doc_rates = doc_sizes.join(self._targets(doc_sizes, weights), "origin")
        extras = self._round(doc_rates.filter("size > 0 AND rate > floor(rate)"))
        copies = expr("int(if(size > 0, floor(rate), 0)) + int(extra IS NOT NULL)")
        return (
            doc_rates.join(extras, "key", "left")
            .withColumn("copies", copies)
            .withColumn("taken", col("size") * col("copies"))
            .select(
                "key",
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "origin.source",
                "copies",
            )
        )

    def _targets(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target size and sampling rate by water-filling.

        The words per unit of weight increase until the uncapped sources cover the shortfall of the capped ones.
        """
        positive = (
            weights.filter("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        sources, n_sources = materialize_with_counts(
            sources.join(positive, "origin", "left").fillna({"weight": 0.0})
        )
        capacity = self.max_copies * col("source_size")
        words_per_weight = 0.0
        prev_n_capped = None
        while True:
            is_capped = words_per_weight * col("weight") >= capacity
            total_size, n_capped, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            if n_capped == prev_n_capped or not uncapped_weight:
                break
            words_per_weight = max(
                words_per_weight,
                (self.scale * total_size - capped_size) / uncapped_weight,
            )
            prev_n_capped = n_capped
        target = least(words_per_weight * col("weight"), capacity.cast("double"))
        targets = sources.withColumns(
            {"target": target, "rate": target / greatest("source_size", lit(1))}
        )
        return broadcast_if_small(targets, n_sources)

    def _round(self, doc_rates: DataFrame) -> DataFrame:
        """Return the `key` of every document whose sampling rate is rounded up to an extra copy."""
        n_nodes = ceil(col("n_docs") / self.fan_in)
        undecided = (
            doc_rates.groupBy("origin", "rate", "n_docs", "key")
            .agg(F.sum("size").alias("words"))
            .withColumns({"node": pmod("key.low", n_nodes), "n_nodes": n_nodes})
            .selectExpr(
                "origin",
                "node",
                "n_nodes",
                "key",
                "words",
                "words * (rate - floor(rate)) AS mass",
            )
        )
        levels, n_extras = [], 0
        while True:
            nodes = undecided.groupBy(to_json("origin"), "node")
            sampled = nodes.applyInArrow(
                _make_node_sampler(len(levels)), _NODE_SCHEMA
            ).filter("extra IS NOT FALSE")
            level, n_rows, n_undecided = materialize_with_counts(
                sampled, isnull("extra")
            )
            levels.append(level)
            n_extras += n_rows - n_undecided
            if not n_undecided:
                return broadcast_if_small(
                    union_by_name(levels).filter("extra").select("key", "extra"),
                    n_extras,
                )
            parents = {
                "node": expr(f"node div {self.fan_in}"),
                "n_nodes": ceil(col("n_nodes") / self.fan_in),
            }
            undecided = level.filter("extra IS NULL").drop("extra").withColumns(parents)


def _source_join_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _make_node_sampler(level: int):
    def sample_node(node: pa.Table) -> pa.Table:
        """Set `extra` for all but one document of a node. At a source's root, round that one to the nearest copy."""
        high, low = (part.to_numpy() for part in node["key"].flatten())
        # Sort longest first so that the remaining undecided document tends to be short.
        node = node.take(np.lexsort((low, high, -node["words"].to_numpy())))
        word_counts = node["words"].to_pylist()
        masses = node["mass"].to_pylist()
        pivot = pivotal_sample(
            word_counts,
            masses,
            np.random.default_rng([level, int(high.min()) % (1 << 64)]),
        )
        is_undecided = (np.arange(len(node)) == pivot) & (
            node["n_nodes"][0].as_py() > 1
        )
        extra = pa.array(2 * np.array(masses) >= word_counts, mask=is_undecided)
        sampled = node.drop_columns("mass").append_column(
            "mass", pa.array(masses, pa.float64())
        )
        return sampled.append_column("extra", extra)

    return sample_node


def pivotal_sample(
    word_counts: list[int], masses: list[float], rng: np.random.Generator
) -> int:
    """Round `masses` in place to 0 or the full word count for all documents but one, and return that one's index.

    A document's mass is its word count times its inclusion probability. In each pair, one document receives
    their combined mass, up to its word count, and the other gets the remainder. The recipient is drawn with
    probabilities that preserve both expected values.
    """
    pivot = 0
    for candidate, draw in enumerate(
        rng.random(len(word_counts) - 1).tolist(), start=1
    ):
        pair_mass = masses[pivot] + masses[candidate]
        upper = min(pair_mass, word_counts[pivot])
        lower = max(pair_mass - word_counts[candidate], 0)
        recipient, donor = (
            (pivot, candidate)
            if draw * (upper - lower) < masses[pivot] - lower
            else (candidate, pivot)
        )
        masses[recipient] = min(pair_mass, word_counts[recipient])
        masses[donor] = pair_mass - masses[recipient]
        pivot = donor if pair_mass >= word_counts[recipient] else recipient
    return pivot
