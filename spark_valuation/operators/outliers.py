"""Quantile-based outlier handling."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from spark_valuation.functions.columns import count_true, quoted
from spark_valuation.operators.bounded import cap_partitions
from spark_valuation.operators.profiling import aggregate_per_column
from spark_valuation.operators.quantiles import Quantile, aggregate_with_quantiles
from spark_valuation.operators.shaping import nan_to_null
from spark_valuation.operators.sketches import approx_quantile

LOWER_QUANTILE = 0.01
UPPER_QUANTILE = 0.99


def mask_outliers(
    df: DataFrame,
    columns: Sequence[str],
    lower: float = LOWER_QUANTILE,
    upper: float = UPPER_QUANTILE,
) -> DataFrame:
    """Set values outside each column's inclusive quantile range to null, and count them per row in `n_masked`."""
    bounds = aggregate_per_column(
        df, columns, {"low": Quantile("value", lower), "high": Quantile("value", upper)}
    ).collect()
    range_checks = {name: col(name).between(low, high) for name, low, high in bounds}
    masked = {
        name: when(in_range, col(name)) for name, in_range in range_checks.items()
    }
    return df.withColumns(
        {
            "n_masked": count_true(~in_range for in_range in range_checks.values()),
            **masked,
        }
    )


@dataclass(frozen=True)
class UpperOutlierFilter:
    """Sequential upper bounds on several columns, each fitted on the rows that pass the previous bounds.

    Rows with a null or NaN in any of the columns are also removed, unless `keep_nulls` is set.
    """

    bounds: Mapping[str, float | None]
    keep_nulls: bool = False

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        quantile: float = UPPER_QUANTILE,
        *,
        keep_nulls: bool = False,
        rank_error: float | None = None,
    ) -> UpperOutlierFilter:
        """Fit the bounds using exact quantiles, or quantile sketches if `rank_error` is given.

        Each bound depends on the previous ones, so it needs a separate pass. That pass reads only the
        current and previous columns, filtered by the previous bounds.
        """
        n_rows = df.count() if rank_error is None else None
        bounds = {}
        for name in columns:
            bound_agg = (
                Quantile(name, quantile)
                if rank_error is None
                else approx_quantile(name, quantile, rank_error)
            )
            filtered_df = cap_partitions(
                nan_to_null(cls(bounds, keep_nulls).apply(df).select(quoted(name)))
            )
            ((bounds[name],),) = aggregate_with_quantiles(
                filtered_df, [], {name: bound_agg}, group_size=n_rows
            ).collect()
        return cls(bounds, keep_nulls)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self._survives(len(self.bounds)))

    def report(self, df: DataFrame) -> DataFrame:
        """Count the input, null, above-bound and output rows for each bound, in a single pass."""
        step_stats = [
            struct(
                lit(step + 1).alias("round_no"),
                lit(name).alias("column_name"),
                lit(bound).cast("double").alias("upper_bound"),
                expr(f"count_if(_passed >= {step}) AS rows_in"),
                expr(
                    f"count_if(_passed >= {step} AND {quoted(name)} IS NULL) AS rows_null"
                ),
                expr(
                    f"count_if(_passed = {step} AND {quoted(name)} IS NOT NULL) AS rows_above"
                ),
                expr(f"count_if(_passed >= {step + 1}) AS rows_out"),
            )
            for step, (name, bound) in enumerate(self.bounds.items())
        ]
        n_passed = count_true(
            expr(self._survives(step + 1)) for step in range(len(step_stats))
        )
        with_pass_count = nan_to_null(df).withColumn("_passed", n_passed)
        return with_pass_count.agg(array(*step_stats).alias("steps")).select(
            inline("steps")
        )

    def _survives(self, n_steps: int) -> str:
        """Return a SQL predicate for rows that pass the first `n_steps` bounds."""
        predicates = ["true"]
        for name, bound in itertools.islice(self.bounds.items(), n_steps):
            within_bound = (
                "false" if bound is None else f"{quoted(name)} <= double('{bound!r}')"
            )
            predicates.append(
                f"({within_bound} OR nanvl({quoted(name)}, NULL) IS NULL)"
                if self.keep_nulls
                else within_bound
            )
        return " AND ".join(predicates)
