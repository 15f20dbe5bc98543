"""Tests for CSV and GeoJSON I/O against Python's standard library parsers. All malformed input is synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from spark_valuation.sources.csv_files import read_csv, write_csv
from tests.comparing import read_csv_folder

FILES_SCHEMA = "file_id bigint, file_name string, header_text string"
RECORDS_SCHEMA = "record_id bigint, file_id bigint, record_text string"
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "\u00e9",
    "e\u0301",
    "🏠",
    "lane",
    "'",
]


def generate_edge_case_texts(n: int, max_fragments: int = 6) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, max_fragments)))
        for _ in range(n)
    ]


def to_csv_record(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def test_csv_round_trip(spark, table, output):
    texts = [
        *TEXT_FRAGMENTS,
        *generate_edge_case_texts(2000),
        '"x,' * 30_000,
        "NA",
        "null",
        "text",
    ]
    df = table(
        [(i, text, 0.1 * i**7, text) for i, text in enumerate(texts)],
        "i int, a string, x double, z string",
    )
    path = write_csv(output, "rows", df.repartition(3))
    assert sorted(read_csv(spark, path, df.schema).collect()) == sorted(df.collect())
    assert {int(row["i"]): row["z"] for row in read_csv_folder(path)} == dict(
        enumerate(texts)
    )


def test_rewriting_csv_folder_preserves_previous_version_and_sibling_files(
    table, output
):
    previous_path = write_csv(output, "rows", table([(1,), (2,)], "x int"))
    Path(output.root, "notes.txt").write_text("kept")
    write_csv(output, "rows", table([(3,)], "x int"))
    assert read_csv_folder(output.path("rows")) == [{"x": "3"}]
    assert len(read_csv_folder(previous_path)) == 2
    assert Path(output.root, "notes.txt").read_text() == "kept"


def make_feature_collection(*geometries, crs: str | None = None) -> str:
    features = [
        {"type": "Feature", "properties": {"DistrictName": "A"}, "geometry": geometry}
        for geometry in geometries
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"type": "FeatureCollection", **crs_member, "features": features}, indent=1
    )
