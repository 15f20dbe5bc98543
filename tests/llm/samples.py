"""Synthetic texts and shared test helpers."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "It's 9 o'clock; they've   left.\n\n  We'll see    \nthem",
    "naïve Ünïcödé à \x85 İSTANBUL ΣΊΣΥΦΟΣ 東京は晴れ。 👩‍👩‍👧 ١٢٣",
    "nul \x00 and \x1c separators \x1f",
    "<|endoftext|> is only text",
    "a" * 5000,
    "!?" * 700 + " " * 300,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta vi ro pe da"
) -> str:
    """Generate sentences of random pseudo-words built from the given syllables."""
    pseudo_words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(pseudo_words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
