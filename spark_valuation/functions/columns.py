"""General-purpose column expressions.

Projections over every column of a wide table are built as SQL strings, which reach the JVM in one
call instead of one call per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    expr,
    from_json,
    lit,
    sort_array,
    when,
)

from spark_valuation.schema import UNKNOWN


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def coalesce_unknown(column: Column | str) -> Column:
    return coalesce(column, lit(UNKNOWN))


def all_not_null(names: Iterable[str]) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def all_positive(names: Iterable[str]) -> Column:
    """Check that every column is positive. NaN fails, even though Spark orders it above all numbers."""
    return expr(
        " AND ".join(f"{name} > 0 AND NOT isnan({name})" for name in map(quoted, names))
        or "true"
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum(
        (coalesce(condition.cast("int"), lit(0)) for condition in conditions), lit(0)
    )


def is_in_sql(expression: str, values: Iterable[str]) -> str:
    """Build a SQL `IN` predicate over string values, which are hex-encoded to prevent SQL injection."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def collect_matching_names(
    conditions: Mapping[str, Column], *extra_names: Column
) -> Column:
    """Return an array of the names whose condition is true, followed by the non-null `extra_names`."""
    names = [
        *(when(condition, name) for name, condition in conditions.items()),
        *extra_names,
    ]
    # Avoid `array_compact`, which makes Spark interpret all the conditions instead of using codegen.
    return array_remove(
        array(*[concat_ws("", name) for name in names]).cast("array<string>"), ""
    )


def join_sorted_names(names: Column | str) -> Column:
    """Sort an array of names by code point and join them with '|'."""
    return array_join(sort_array(names), "|")


def row_fingerprint(names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 128-bit row hash, to shuffle in place of columns that are only used in comparisons.

    Spark's hash skips nulls, so each column's null flag is hashed too. Across 10^12 rows, the
    probability of any collision is below 10^-10.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in sorted(names)
    )
    return expr(
        f"struct(xxhash64({seed}L, 1, {hash_inputs}) AS high, xxhash64({seed}L, 2, {hash_inputs}) AS low)"
    )
