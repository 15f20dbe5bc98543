"""Convert conversations to training examples: one per assistant reply, with all earlier turns as context.

A turn is formatted as `<|im_start|>ROLE\\nTEXT<|im_end|>\\n`. Within a text, `<|` and any `<\\...\\|` are
escaped by inserting a backslash after the `<`. The escaping is reversible and prevents text from being
parsed as a turn delimiter. Roles are URL-encoded. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from spark_valuation.llm.frames import coalesce_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"
EXAMPLES_PER_CHUNK = 32
_TURN_PATTERN = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def build_chat_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    An example has `conv_id`, `n_turns`, the formatted `text` up to and including its reply, and the loss
    mask: `loss_chars` code points from the zero-based `loss_start`, covering only that reply's text.
    `is_whole` flags an example that contains the full conversation. With `keep_unanswered`, a conversation
    that does not end with a reply also emits a full example with an empty mask, so no turn is dropped.
    `is_spread` flags examples from long conversations, which are repartitioned across tasks.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text; duplicate rows are separate turns.
    A null role or text counts as empty, and rows with a null `conv_id` form one conversation. Nothing is
    truncated, so a conversation must fit in one row, and output size is quadratic in its length. Other
    columns are ignored, and empty input produces no examples.
    """
    role = coalesce_empty("role")
    text = coalesce_empty("text")
    header = concat(lit(TURN_START), url_encode(role), lit("\n"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    rendered_turns = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumns(
            {
                "n_turns": row_number().over(turn_window),
                "is_whole": lead("role").over(turn_window).isNull(),
            }
        )
        .withColumns(
            {
                "opening": length(header),
                "rendered": concat(header, escape(text), lit(TURN_END)),
            }
        )
        .withColumn(
            "end",
            F.sum(length("rendered")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    is_reply = col("role") == ASSISTANT
    text_chars = length("rendered") - col("opening") - len(TURN_END)
    example_span = struct(
        "n_turns",
        "is_whole",
        col("end").cast("int").alias("end"),
        (col("end") - len(TURN_END) - text_chars).cast("int").alias("loss_start"),
        when(is_reply, text_chars).otherwise(0).alias("loss_chars"),
    )
    ends_example = is_reply | (col("is_whole") & lit(keep_unanswered))
    conversations = rendered_turns.groupBy("conv_id").agg(
        _concat_in_turn_order(col("rendered")).alias("transcript"),
        sort_array(collect_list(when(ends_example, example_span))).alias("cuts"),
    )
    return (
        _repartition_long_conversations(conversations)
        .select("conv_id", "transcript", "is_spread", inline("cuts"))
        .withColumn("text", left("transcript", "end"))
        .select(
            "conv_id",
            "n_turns",
            "is_whole",
            "text",
            "loss_start",
            "loss_chars",
            "is_spread",
        )
    )


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    """Repartition long conversations in chunks of examples, before the example texts are materialized.

    Each chunk carries only the transcript prefix that its last example needs.
    """
    is_long = size("cuts") > EXAMPLES_PER_CHUNK
    chunks = (
        conversations.filter(is_long)
        .withColumn(
            "first", explode(sequence(lit(1), size("cuts"), lit(EXAMPLES_PER_CHUNK)))
        )
        .withColumn("cuts", F.slice("cuts", "first", EXAMPLES_PER_CHUNK))
        .withColumn("transcript", left("transcript", array_max("cuts.end")))
        .repartition("conv_id", "first")
        .withColumn("is_spread", lit(True))
    )
    return (
        conversations.filter(~is_long)
        .withColumn("is_spread", lit(False))
        .unionByName(chunks.drop("first"))
    )


def _concat_in_turn_order(text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct("n_turns", text.alias("text"))))["text"], ""
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of `role` and `text` structs."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples, for reconciliation with the source.

    `turns_sha256` hashes `ROLE\\nTEXT\\n` for each turn of the `is_whole` example, and `loss_sha256` hashes the
    unescaped text covered by the loss masks, in order. `formatted_chars` is the total length of all examples.
    """
    # Examples that were not repartitioned are still co-located by `conv_id`; aggregate them separately to avoid a shuffle.
    return _aggregate_audit_stats(examples.filter("NOT is_spread")).unionByName(
        _aggregate_audit_stats(examples.filter("is_spread"))
    )


def _aggregate_audit_stats(examples: DataFrame) -> DataFrame:
    parsed = examples.select(
        "conv_id",
        "n_turns",
        length("text").alias("chars"),
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
        unescape(substring("text", col("loss_start") + 1, col("loss_chars"))).alias(
            "trained"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        sha2(_concat_in_turn_order(col("trained")), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
