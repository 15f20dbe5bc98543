"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from spark_valuation.operators.bounded import BROADCAST_ROWS, broadcast_if_small
from spark_valuation.storage import materialize_with_counts

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce_empty(text), lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII input uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def prepare_lookup(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize and count the lookup side of a join, so it is broadcast if small and shuffled otherwise.

    If `max_rows`, a known upper bound on the row count, is within the broadcast limit, materialization is skipped.
    """
    if max_rows is None or max_rows > BROADCAST_ROWS:
        df, max_rows = materialize_with_counts(df)
    return broadcast_if_small(df, max_rows)
