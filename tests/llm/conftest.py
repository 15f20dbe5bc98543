"""Fixtures for tokenizer vocabulary files and document DataFrames."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a multi-partition DataFrame from (doc_id, text) records and extra column names."""

    def build_documents(records, *extra_columns: str):
        df = table(records, "doc_id long, text string").repartition(3)
        return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_columns])

    return build_documents
