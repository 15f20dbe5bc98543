"""Read and write web pages as WARC 1.1 archives, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spark_valuation.llm import arrays, files
from spark_valuation.llm.frames import prepare_lookup, coalesce_empty
from spark_valuation.llm.warc_salvage import (
    BLANK_LINE,
    MAX_RECORD_BYTES,
    CorruptRange,
    WarcRecord,
    TolerantWarcReader,
)
from spark_valuation.storage import materialize, create_empty_folder

MIN_REVISIT_BYTES = 1000
# WARC requires a capture date. A fixed placeholder marks it as unknown and keeps the output deterministic.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_LEVEL = 4
_BATCH_ROWS = 256
_ENTRY_SCHEMA = (
    "file string, offset long, length long, problem string, record_type string, record_id string, date string, "
    "url string, page_id long, refers_to long, refers_to_record string, payload_bytes long, payload_digest string, "
    "payload binary"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder and return the files written.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written
    as a response, and its duplicates as revisit records that reference it and have no payload. Rows
    tied for the largest id are all responses, and null ids sort lowest. Null html is written as empty,
    a null url as `about:blank`, and characters not allowed in a URI are percent-encoded. Payloads are
    never truncated. Other columns are ignored, and an empty DataFrame produces no files.
    """
    folder = create_empty_folder(pages_df.sparkSession, folder)
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    payloads_df = payloads_df.withColumns(
        {"size": length("payload"), "content": unhex(sha2("payload", 256))}
    )
    originals_df = (
        payloads_df.where(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    records_df = payloads_df.join(
        prepare_lookup(originals_df), "content", "left"
    ).select(
        "page_id",
        "url",
        "size",
        unhex(F.sha1("payload")).alias("digest"),
        when(is_revisit, col("original")).alias("original"),
        when(~is_revisit, col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        records = (
            _record(page, date) for chunk in chunks for page in chunk.to_pylist()
        )
        members = (zlib.compress(record, _GZIP_LEVEL, wbits=31) for record in records)
        if first_member := next(members, None):
            file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
            file_size = files.write_atomically(
                folder, file_name, itertools.chain([first_member], members)
            )
            yield pa.record_batch(
                {"file": [f"{folder}/{file_name}"], "n_bytes": [file_size]}
            )

    return materialize(
        records_df.mapInArrow(write_partition, "file string, n_bytes long")
    )


def _record(page: dict, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + BLANK_LINE + (page["payload"] or b"")
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _format_sha1_digest(page["digest"]),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _record_id(page: dict, digest: bytes) -> str:
    name = f"{page['url']} {page['page_id']} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read plain or gzipped WARC archives into one row per valid record or corrupt byte range.

    `file`, `offset` and `length` give each row's location. For a corrupt range, the only other non-null
    column is `problem`; use `filter_valid_records` and `filter_corrupt_ranges` to separate the two.
    Payload size and hex SHA-1 are computed from the bytes read, except for revisit records, where they
    come from the headers. Files are assigned to tasks by size and streamed, so task memory does not
    grow with file size.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_entries(uri: str) -> Iterator[dict]:
        with files.open_file(uri) as file:
            for item in TolerantWarcReader(file, max_record_bytes):
                yield {
                    "file": uri,
                    **(
                        item._asdict()
                        if isinstance(item, CorruptRange)
                        else _record_to_entry(item, with_payloads)
                    ),
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for rows in _batch_by_size(read_entries(uri)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, _ENTRY_SCHEMA)
    )


def filter_valid_records(entries_df: DataFrame) -> DataFrame:
    return entries_df.where("problem IS NULL").drop("problem")


def filter_corrupt_ranges(entries_df: DataFrame) -> DataFrame:
    return entries_df.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )


def _batch_by_size(entries: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += len(entry.get("payload") or b"")
        if batch_bytes >= arrays.SLICE_BYTES or len(batch) >= 16 * _BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _record_to_entry(record: WarcRecord, with_payload: bool) -> dict:
    get_header = record.headers.get
    http_header, payload = b"", record.block
    if get_header("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if get_header("warc-type") == "revisit":
        length_match = re.search(
            rb"(?im)^content-length: *([0-9]{1,18})\r?$", http_header
        )
        payload = None
        size = length_match and int(length_match[1])
        digest = _parse_sha1_digest(get_header("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_page_id(get_header("page-id", "")),
        "refers_to": _parse_page_id(get_header("refers-to-page-id", "")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    match = re.fullmatch(
        "sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest.lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
