"""Tests for WARC round trips and record recovery from deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from spark_valuation.llm import files, warc_salvage
from spark_valuation.llm.warc import (
    filter_valid_records,
    filter_corrupt_ranges,
    read_archives,
    write_archives,
)
from spark_valuation.llm.warc_salvage import (
    CorruptRange,
    WarcRecord,
    TolerantWarcReader,
)
from tests.llm.samples import collect_row_counts

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_blocks_and_gaps(
    content: bytes, **options
) -> tuple[list[bytes], list[CorruptRange]]:
    """Return a file's record blocks and corrupt ranges, asserting that their spans cover each byte exactly once."""
    entries = list(TolerantWarcReader(pa.BufferReader(content), **options))
    spans = sorted({(entry.offset, entry.length) for entry in entries})
    assert [offset for offset, _ in spans] + [len(content)] == [
        0,
        *itertools.accumulate(n for _, n in spans),
    ]
    return [entry.block for entry in entries if isinstance(entry, WarcRecord)], [
        entry for entry in entries if isinstance(entry, CorruptRange)
    ]


def test_edge_case_pages_round_trip_with_revisits_for_large_duplicates(
    spark, table, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    responses = [
        (9, "https://a.example/9", large_html),
        (9, "https://a.example/9", large_html),
        (4, None, None),
        (5, "https://a.example/\r\nWARC-Type: revisit", ""),
        (6, "u", small_html),
        (7, "u", small_html),
        (8, "u", "\r\n\r\n" + record(b"inner").decode()),
        (None, "u", "no id"),
        (10, "u", "<p>long</p>" * 1_000_000),
    ]
    revisits = [(n, f"https://a.example/{n}", large_html) for n in (None, -3, 1, 2)]
    pages_df = (
        table(responses + revisits, PAGES_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS payload", "2 AS size", "3 original")
    )
    write_archives(pages_df, str(tmp_path))

    entries_df = read_archives(spark, str(tmp_path))
    expected = Counter()
    for (page_id, _, html), is_revisit in [
        (page, page in revisits) for page in responses + revisits
    ]:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        expected[
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
                None,
            )
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "problem",
    )
    assert collect_row_counts(entries_df, *columns) == expected
    referenced_ids = collect_row_counts(
        entries_df.filter("refers_to = 9"), "refers_to_record"
    )
    assert set(referenced_ids) == set(
        collect_row_counts(entries_df.filter("page_id = 9"), "record_id")
    )
    for archive in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_empty_input_produces_no_records(spark, table, tmp_path):
    assert write_archives(table([], PAGES_SCHEMA), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_quarantines_corrupt_gzip_member_and_ignores_partial_write(
    spark, table, tmp_path
):
    write_archives(
        table([(n, "u", f"page {n}") for n in range(5)], PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
    )
    target = read_archives(spark, str(tmp_path)).filter("page_id = 2").first()
    (archive,) = tmp_path.iterdir()
    content = bytearray(archive.read_bytes())
    content[target.offset + target.length // 2] ^= 0xFF
    archive.write_bytes(content)

    def yield_chunk_then_fail():
        yield gzip.compress(record(b"half a file"))
        raise ConnectionError

    with pytest.raises(ConnectionError):
        files.write_atomically(
            f"file:{tmp_path}", "pages-000001.warc.gz", yield_chunk_then_fail()
        )
    entries_df = read_archives(spark, str(tmp_path))
    assert sorted(collect_row_counts(filter_valid_records(entries_df), "page_id")) == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert list(
        collect_row_counts(filter_corrupt_ranges(entries_df), "offset", "length")
    ) == [(target.offset, target.length)]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_recovers_all_intact_records_after_random_corruption(pack, monkeypatch):
    monkeypatch.setattr(warc_salvage, "_WINDOW_BYTES", 300)
    monkeypatch.setattr(warc_salvage, "_STEP_BYTES", 37)
    rng = random.Random(4)
    for _ in range(300):
        blocks = [rng.randbytes(rng.randrange(1, 200)).hex().encode() for _ in range(6)]
        chunks, corrupt_indices = [pack(record(block)) for block in blocks], rng.sample(
            range(6), 2
        )
        for index in corrupt_indices:
            chunk = chunks[index]
            offset = rng.randrange(1, len(chunks[index]) - 1)
            noise = rng.choice(
                [rng.randbytes(9), b"\x1f\x8b\x08", b"WARC/1.1\r\n", bytes(500)]
            )
            chunks[index] = rng.choice(
                [
                    chunk[:offset],
                    chunk[offset:],
                    chunk[:offset] + noise + chunk[offset:],
                    noise,
                ]
            )
        recovered, _ = read_blocks_and_gaps(b"".join(chunks))
        assert set(recovered) <= set(blocks)
        assert set(recovered) >= {
            block for index, block in enumerate(blocks) if index not in corrupt_indices
        }


def test_ignores_record_nested_in_corrupt_payload():
    outer = record(b"before " + record(b"inner")).replace(b"before", b"BEFORE")
    assert read_blocks_and_gaps(outer + record(b"next")) == (
        [b"next"],
        [CorruptRange(0, len(outer), "block digest differs")],
    )


def test_recovers_records_within_single_gzip_member():
    member = gzip.compress(record(b"one") + b"noise" + record(b"two"))
    assert read_blocks_and_gaps(member) == (
        [b"one", b"two"],
        [CorruptRange(0, len(member), "no record starts here")],
    )


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_single_member_gzip_yields_each_complete_record_once(level):
    blocks = [random.Random(n).randbytes(1000) for n in range(10)]
    compressed = gzip.compress(b"".join(map(record, blocks)), level)
    recovered, corrupt_ranges = read_blocks_and_gaps(
        compressed[: len(compressed) * 3 // 4]
    )
    assert (
        recovered == blocks[:7]
        and corrupt_ranges[0].problem == "gzip member is cut off"
    )


def test_reports_gzip_member_exceeding_decompressed_size_limit():
    gzip_bomb = gzip.compress(record(bytes(100_000)))
    result = read_blocks_and_gaps(
        gzip_bomb + gzip.compress(record(b"next")), max_record_bytes=1000
    )
    assert result == (
        [b"next"],
        [CorruptRange(0, len(gzip_bomb), "gzip member is too large")],
    )
