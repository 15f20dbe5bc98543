"""Ordinary least squares from sufficient statistics computed in a single pass.

Spark aggregates the means and scatter matrix of the features and label, whose size depends only on the
number of features. Solving by eigendecomposition gives the exact optimum for collinear features and
reports whether it is unique, whereas MLlib would silently fall back to an iterative solver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, col, expr, lit, zip_with

from spark_valuation.functions.columns import quoted
from spark_valuation.models import batches
from spark_valuation.operators.bounded import cap_partitions
from spark_valuation.operators.metrics import PREDICTION
from spark_valuation.schema import LABEL
from spark_valuation.storage import OutputFolder

# Relative tolerances below which a feature's standard deviation, or a correlation eigenvalue, is treated as zero.
_CONSTANT_TOLERANCE = 1e-13
_RANK_TOLERANCE = 1e-11
_MAX_COLLECTED_CELLS = 8_000_000
_FAN_IN = 8
_MOMENTS_SCHEMA = "part bigint, n bigint, mean array<double>, scatter array<double>"


class Moments(NamedTuple):
    """Row count, means and scatter matrix (centred cross-product sums) of the features, with the label last."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_features: int) -> Moments:
        return cls(
            0, np.zeros(n_features + 1), np.zeros((n_features + 1, n_features + 1))
        )

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build moments from the result of the `column_moments` aggregate."""
        moments = cls.empty(len(row.mean) - 1)
        if not row.n:
            return moments
        upper_indices = np.triu_indices(len(row.mean))
        moments.scatter[upper_indices] = moments.scatter.T[upper_indices] = (
            row.n * np.array(row.covariance)
        )
        return cls(row.n, np.array(row.mean), moments.scatter)

    def plus(self, others: Iterable[Sequence]) -> Moments:
        """Merge these moments with `others` using the pairwise update of Chan, Golub and LeVeque (1979)."""
        n, mean, scatter = self
        for other_n, other_mean, other_scatter in others:
            if other_n:
                delta = other_mean - mean
                total_n = n + int(other_n)
                scatter = (
                    scatter
                    + other_scatter
                    + np.outer(delta, delta) * (n * int(other_n) / total_n)
                )
                n = total_n
                mean = mean + delta * (int(other_n) / total_n)
        return Moments(n, mean, scatter)


def column_moments(features: Sequence[str], label: str = LABEL) -> Column:
    """Return an aggregate expression that computes the moments of a few non-null columns in the JVM."""
    names = [quoted(name) for name in (*features, label)]
    means = ", ".join(f"avg({name})" for name in names)
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for i, a in enumerate(names) for b in names[i:]
    )
    return expr(
        f"struct(count(*) AS n, array({means}) AS mean, array({covariances}) AS covariance)"
    )


@dataclass(frozen=True)
class LinearModel:
    """A least-squares fit. If the solution is not unique, this is the one with minimum-norm standardized coefficients."""

    intercept: float
    coefficients: list[float]
    is_unique: bool

    @classmethod
    def solve(cls, moments: Moments) -> LinearModel:
        n, mean, scatter = moments
        scale = np.sqrt(scatter.diagonal()[:-1])
        non_constant = np.flatnonzero(
            scale > _CONSTANT_TOLERANCE * np.sqrt(n) * np.abs(mean[:-1])
        )
        scale = scale[non_constant]
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter[np.ix_(non_constant, non_constant)] / np.outer(scale, scale)
        )
        above_tolerance = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
        eigenvalues = eigenvalues[above_tolerance]
        eigenvectors = eigenvectors[:, above_tolerance]

        coefficients = np.zeros(len(mean) - 1)
        coefficients[non_constant] = (
            eigenvectors
            @ (eigenvectors.T @ (scatter[non_constant, -1] / scale) / eigenvalues)
            / scale
        )
        intercept = float(mean[-1] - coefficients @ mean[:-1])
        return cls(
            intercept,
            coefficients.tolist(),
            is_unique=len(eigenvalues) == len(coefficients),
        )

    def unique_prediction(self, features: Sequence[str]) -> Column:
        """Return the prediction from the named feature columns, or null if the solution is not unique."""
        if not self.is_unique:
            return lit(None).cast("double")
        terms = (
            col(name) * weight
            for name, weight in zip(features, self.coefficients, strict=True)
        )
        return sum(terms, lit(self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        coefficients = lit(self.coefficients)
        terms = zip_with(
            *batches.sparse_features(), lambda index, value: coefficients[index] * value
        )
        return df.withColumn(
            PREDICTION,
            aggregate(terms, lit(self.intercept), lambda acc, term: acc + term),
        )

    def save(self, folder: OutputFolder) -> None:
        folder.write_settings("line", asdict(self))

    @classmethod
    def load(cls, folder: OutputFolder) -> LinearModel:
        return cls(**folder.read_settings("line"))


def fit_columns(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> LinearModel:
    """Fit least squares on a few named, non-null columns."""
    return LinearModel.solve(
        Moments.from_row(df.agg(column_moments(features, label)).first()[0])
    )


@dataclass(frozen=True)
class LeastSquares:
    """Least squares with an intercept on a feature vector. Each partition is reduced to one scatter matrix.

    The matrix takes 8 bytes per pair of features, so `fit` fails fast if there are more than `max_features`.
    """

    label: str = LABEL
    max_features: int = 4096

    def fit(self, df: DataFrame) -> LinearModel:
        n_features = batches.feature_count(df)
        if n_features > self.max_features:
            raise ValueError(
                f"{n_features} features are more than max_features, which is {self.max_features}"
            )

        def compute_moments(batch: pa.RecordBatch) -> Moments:
            lengths, indices, values = batches.flatten_sparse_rows(
                batch["indices"], batch["values"]
            )
            matrix = np.zeros((len(batch), n_features + 1), order="F")
            (
                matrix[np.repeat(np.arange(len(batch)), lengths), indices],
                matrix[:, -1],
            ) = (values, batch["label"])
            mean = matrix.mean(axis=0)
            matrix -= mean
            return Moments(len(matrix), mean, matrix.T @ matrix)

        def merge_partials(partials: pa.Table) -> Moments:
            """Merge partial moments in partition order, so the floating-point sums are deterministic."""
            _, *columns = (
                partials.select(["part", *Moments._fields]).sort_by("part").columns
            )
            return Moments.empty(n_features).plus(
                (
                    n.as_py(),
                    mean.values.to_numpy(),
                    scatter.values.to_numpy().reshape(n_features + 1, -1),
                )
                for n, mean, scatter in zip(*columns, strict=True)
            )

        def aggregate_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _moments_to_batch(
                TaskContext.get().partitionId(),
                Moments.empty(n_features).plus(map(compute_moments, record_batches)),
            )

        def merge_group(partials: pa.Table) -> pa.Table:
            return pa.table(
                _moments_to_batch(
                    partials["part"][0].as_py() // _FAN_IN, merge_partials(partials)
                )
            )

        examples_df = cap_partitions(df).select(
            *batches.sparse_features(), col(self.label).alias("label")
        )
        partials_df = examples_df.mapInArrow(aggregate_partition, _MOMENTS_SCHEMA)
        n_partials = examples_df.rdd.getNumPartitions()
        while n_partials > max(1, _MAX_COLLECTED_CELLS // (n_features + 1) ** 2):
            partials_df = partials_df.groupBy(expr(f"part div {_FAN_IN}")).applyInArrow(
                merge_group, _MOMENTS_SCHEMA
            )
            n_partials = math.ceil(n_partials / _FAN_IN)
        return LinearModel.solve(merge_partials(partials_df.toArrow()))


def _moments_to_batch(partition_id: int, moments: Moments) -> pa.RecordBatch:
    n, mean, scatter = moments
    return pa.record_batch(
        {"part": [partition_id], "n": [n], "mean": [mean], "scatter": [scatter.ravel()]}
    )
