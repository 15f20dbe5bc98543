"""Store a corpus as a single stream of token ids, in shards that can be queried without decoding them.

A folder contains the shard files (see `wavelet`) and the Parquet table `manifest`, which records each
file's offset in the stream. The manifest is written last; a folder without one is incomplete.
"""

from __future__ import annotations

import itertools
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spark_valuation.llm import arrays, files
from spark_valuation.llm.frames import prepare_lookup
from spark_valuation.llm.wavelet import Shard, WaveletMatrix
from spark_valuation.llm.word_cache import ID_LISTS, EncodeFn, WordCache
from spark_valuation.storage import materialize, create_empty_folder, qualify_path

SHARD_TOKENS = 1 << 22
_TEXTS_PER_CALL = 16
_SHARDS_PER_TASK = 16
# Positions are joined to shards, and distributed across tasks, in chunks of this many tokens.
_CHUNK_TOKENS = 1 << 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize every text, append `end_id`, and write the ids to a new folder in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Duplicate rows are all written, ties on `doc_id` are broken
    by a hash of the text, and null ids sort last. Special token strings within a text are encoded as ordinary
    text. A shard is flushed after the document that brings it to `shard_tokens`, so documents are never
    split across shards. Other columns are ignored, and empty input produces no shards.
    """
    spark, folder = docs.sparkSession, create_empty_folder(docs.sparkSession, folder)
    encoder = arrays.WorkerSingleton(
        spark, _load_encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoded = (
            _encode(batch, encoder.get(), end_id)
            for batch in arrays.iter_text_slices(batches)
        )
        for shard_index, rows in enumerate(_batch_into_shards(encoded, shard_tokens)):
            tokens, doc_offsets = arrays.flatten_lists(rows["ids"])
            name = f"shard-{partition_id:06}-{shard_index:04}.wavelet"
            shard = Shard(
                rows["doc_id"].combine_chunks(), doc_offsets, WaveletMatrix.of(tokens)
            )
            size = files.write_atomically(folder, name, [shard.to_bytes()])
            entry = dict(
                file=name,
                part=partition_id,
                start=offset,
                n_docs=len(rows),
                n_tokens=len(tokens),
                n_bytes=size,
            )
            yield pa.RecordBatch.from_pylist([entry])
            offset += len(tokens)

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    # Use the input partition id as a tiebreaker so that duplicates of one row can span range partitions.
    rows = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    sorted_df = (
        rows.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_df.mapInArrow(
        write_partition,
        "file string, part long, start long, n_docs long, n_tokens long, n_bytes long",
    )
    _add_global_offsets(materialize(manifest)).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _load_encoder(definition: str) -> EncodeFn:
    # Each task has one core, so stop the library from starting a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        batches = itertools.batched(np.asarray(texts), _TEXTS_PER_CALL)
        encodings = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in itertools.chain.from_iterable(encodings)],
            ID_LISTS,
        )

    if not _supports_word_cache(json.loads(definition)):
        return encode
    # A byte-level vocabulary represents each byte as one character, so a token's length is its size in bytes.
    return WordCache(
        encode,
        {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()},
    )


def _supports_word_cache(definition: dict) -> bool:
    """Check that the tokenizer uses the standard split regex, preserves every byte, and encodes words independently."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )


def _encode(batch: pa.RecordBatch, encode: EncodeFn, end_id: int) -> pa.RecordBatch:
    ids, offsets = arrays.flatten_lists(encode(batch["text"].fill_null("")))
    terminated_ids = arrays.list_array(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
    return pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _batch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths())
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_tokens)) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - end_offsets[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _add_global_offsets(manifest: DataFrame) -> DataFrame:
    """Convert partition-local start offsets to global ones. The cumulative sum covers only one row per partition."""
    sizes = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("shift"),
    )
    shifted = manifest.join(broadcast(offsets), "part").withColumn(
        "start", col("start") + col("shift")
    )
    return shifted.drop("part", "shift").hint("rebalance")


def _read_shard(folder: str, name: str) -> Shard:
    with files.open_file(f"{folder}/{name}") as file:
        return Shard.from_bytes(file.read())


class TokenShards:
    """Query interface for a folder of token shards. Positions are token offsets from the start of the whole stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._folder = qualify_path(spark, folder)

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's `start`, `n_tokens`, CRC-32 of its ids as little-endian uint32, and optionally `ids`."""

        def decode_documents(shard: Shard, start: int) -> Iterator[list]:
            tokens = shard.matrix.tokens()
            offsets = shard.bounds
            checksums = [
                zlib.crc32(tokens[doc_start:doc_end])
                for doc_start, doc_end in itertools.pairwise(offsets)
            ]
            ids = (
                [arrays.list_array(tokens.view(np.int32), offsets)] if with_ids else []
            )
            yield [
                shard.doc_ids,
                start + offsets[:-1],
                np.diff(offsets),
                checksums,
                *ids,
            ]

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return self._ask_shards(
            decode_documents, f"{schema}, ids array<int>" if with_ids else schema
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the occurrences of each given token, returning `token` and `n`."""
        query_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> Iterator[list]:
            yield [query_tokens, [shard.matrix.count(token) for token in query_tokens]]

        return (
            self._ask_shards(count_tokens, "token int, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return every occurrence of the given tokens: `token`, `position`, `doc_id` and `offset` in the document."""
        query_tokens = sorted(set(tokens))

        def find_occurrences(shard: Shard, start: int) -> Iterator[list]:
            for token in query_tokens:
                local_positions = shard.matrix.occurrences(token)
                doc_indices = (
                    np.searchsorted(shard.bounds, local_positions, side="right") - 1
                )
                offsets = local_positions - shard.bounds[doc_indices]
                yield [
                    np.full(len(local_positions), token),
                    start + local_positions,
                    shard.doc_ids.take(doc_indices),
                    offsets,
                ]

        return self._ask_shards(
            find_occurrences, "token int, position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token` at each distinct `position`. Out-of-range positions are dropped."""
        folder = self._folder

        def lookup_tokens(group: pa.Table) -> pa.Table:
            local_positions = group["position"].to_numpy() - group["start"][0].as_py()
            tokens = _read_shard(folder, group["file"][0].as_py()).matrix.access(
                local_positions
            )
            return pa.table(
                {"position": group["position"], "token": tokens.astype(np.int32)}
            )

        chunk_expr = f"explode(sequence(start div {_CHUNK_TOKENS}, (start + n_tokens - 1) div {_CHUNK_TOKENS})) AS stretch"
        return (
            positions.selectExpr(
                "bigint(position) AS position",
                f"position div {_CHUNK_TOKENS} AS stretch",
            )
            .distinct()
            .join(
                prepare_lookup(
                    self.manifest.selectExpr("file", "start", "n_tokens", chunk_expr)
                ),
                "stretch",
            )
            .where("position >= start AND position < start + n_tokens")
            .groupBy("stretch", "file")
            .applyInArrow(lookup_tokens, "position long, token int")
        )

    def _ask_shards(
        self, query_fn: Callable[[Shard, int], Iterator[list]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the columns that `query_fn` yields for each shard and its start offset.

        Each task loads one shard at a time.
        """
        folder = self._folder
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                for columns in query_fn(
                    _read_shard(folder, entry["file"]), entry["start"]
                ):
                    yield pa.record_batch(columns, schema=arrow_schema)

        parallelism = self.manifest.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, self.manifest.count() // _SHARDS_PER_TASK)
        return (
            self.manifest.select("file", "start")
            .repartition(n_tasks)
            .mapInArrow(query_partition, schema)
        )
