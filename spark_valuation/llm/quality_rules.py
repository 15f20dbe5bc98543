"""Rule-based text cleaning: remove non-prose lines, then evaluate each document by how much was removed.

Implemented as a projection of built-in functions, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    rtrim,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from spark_valuation.llm.frames import WORD, bind_once, coalesce_empty, split_words

# Lowercase phrases found in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Lowercase link labels that count as navigation when they make up a whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "previous",
    "next",
    "read more",
    "back to top",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
)
RULES = ("boilerplate", "navigation", "punctuation")
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NOISE_PATTERN = "[#*$%&<>]+|[!?]{2,}"
_MENU_SEPARATOR_PATTERN = r" [|»›>·•](?= |$)"
_SENTENCE_END_PATTERN = "[.!?…。！？؟।]"


@dataclass(frozen=True)
class QualityRules:
    """
    Attributes:
        min_words, max_repeat_percent: a document with fewer words, or with a higher percentage of its words
            in repeated 5-grams, is rejected regardless of the line rules.
        notice_chars: longer lines are exempt from the boilerplate rule.
        menu_item_chars: the maximum average item length for a line of three or more delimited items to be a menu.
        max_noise: the maximum fraction of a line that may be symbols or runs of `!` and `?`.
        max_loss: the maximum fraction of line characters that may be removed from a kept document.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_PHRASES
    notice_chars: int = 200
    menu_item_chars: int = 30
    max_noise: float = 0.1
    max_loss: float = 0.4


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail the quality rules, and flag whether each document is `kept`.

    Text is split on `\\n`. Lines with no words are left unchanged; others fail on the first matching rule:

    - boilerplate: the line is short and contains a boilerplate phrase.
    - navigation: the line is a menu of short items, or a link label.
    - punctuation: the line is noisy, or has no sentence terminator in its second half.

    Returns one row per input row, including duplicates and rows with a null id: `doc_id`; the original
    text's metrics `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; `base_failed`
    and `kept`; `n_RULE_lines` for each rule, `lost_share` and `clean_text`. A null text is treated as empty,
    so it fails the length check. Thresholds are inclusive. Runs in O(n log n) for a text of n words.
    Other columns are ignored, and empty input produces empty output.
    """
    text = col("text")
    # Generators prevent Spark from inlining these expensive expressions into every filter and column that uses them.
    word_stats = inline(transform(array(split_words(text)), _word_stats))
    line_results = transform(
        split(text, "\n"), lambda line: _evaluate_line(line, rules)
    )
    line_stats = inline(transform(array(line_results), _line_stats))
    stats_df = (
        docs.select("doc_id", coalesce_empty("text").alias("text"))
        .select("*", word_stats)
        .select("*", line_stats)
    )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return stats_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("lost_share") <= rules.max_loss)).alias("kept"),
        *[f"n_{rule}_lines" for rule in RULES],
        "lost_share",
        "clean_text",
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    length = F.length(line)
    has_word = line.rlike(WORD)
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
    is_boilerplate = (length <= rules.notice_chars) & lower(line).rlike(
        boilerplate_pattern
    )
    is_label = (length <= rules.menu_item_chars) & lower(
        btrim(line, lit(" \t\r.…"))
    ).isin(*rules.navigation)
    n_items = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = n_items >= greatest(lit(3), length / rules.menu_item_chars)
    is_noisy = (
        length - F.length(regexp_replace(line, _NOISE_PATTERN, ""))
        > rules.max_noise * length
    )
    is_unterminated = ~substring(
        line, shiftright(F.length(rtrim(line)), 1) + 1, length
    ).rlike(_SENTENCE_END_PATTERN)
    failed_rule = (
        when(~has_word, None)
        .when(is_boilerplate, "boilerplate")
        .when(is_label | is_menu, "navigation")
        .when(is_unterminated | is_noisy, "punctuation")
    )
    return struct(
        line.alias("line"),
        when(has_word, length).otherwise(0).alias("chars"),
        failed_rule.alias("failed"),
    )


def _line_stats(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return size(
            F.filter(lines["failed"], lambda failed_rule: failed_rule == rule)
        ).cast("long")

    content_lines = F.filter(lines, lambda line: line["chars"] > 0)["line"]
    removed_chars = _array_sum(
        F.filter(lines, lambda line: line["failed"].isNotNull())["chars"]
    )
    return struct(
        (size(content_lines) - size(array_distinct(content_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        *[count_failures(rule).alias(f"n_{rule}_lines") for rule in RULES],
        (removed_chars / greatest(_array_sum(lines["chars"]), lit(1))).alias(
            "lost_share"
        ),
        array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def _word_stats(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    windows = transform(
        first_words,
        lambda word, i: concat_ws(
            " ", word, *[words[i + n] for n in range(1, REPEAT_WINDOW)]
        ),
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        bind_once(windows, _count_repeated_window_words).alias("n_repeat_words"),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by repeated n-gram windows.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        window_size = lit(REPEAT_WINDOW)
        return _array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, window_size)
            )
        )

    sorted_windows = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        bind_once(
            bind_once(sorted_windows, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
