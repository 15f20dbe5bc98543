"""A document quality classifier that combines a text model with site-level priors.

1. A logistic regression on `text_signals` predicts the probability that each text is high quality.
2. The probabilities of all documents are aggregated by path, by host and over the corpus.
3. The variance between hosts, and between paths within a host, is estimated by the method of moments.
   This sets the strength of two beta priors: a host is shrunk toward the corpus, a path toward its host.
4. The path's posterior replaces the corpus-wide prior in the document's odds.

Small sites therefore have little influence, and if sites do not differ, the score depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_parse_url,
)

from spark_valuation.functions.columns import row_fingerprint, quoted
from spark_valuation.llm.frames import prepare_lookup, coalesce_empty
from spark_valuation.llm.text_signals import text_signals
from spark_valuation.storage import materialize_with_counts, scratch_table

# Prior standard deviation of a coefficient: a signal present in every word may shift the log odds by this much.
_WEIGHT_SCALE = 20.0
# Prior strength is a pseudo-count of documents; the upper bound represents zero variance between sites.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e15
_MAX_PRIOR = 0.999


@dataclass(frozen=True)
class QualityClassifier:
    """
    Attributes:
        host, path: the columns holding a document's site and its section of that site; see `parse_site`.
        max_examples: the maximum number of labelled rows, sampled by hash, used to train the text model.
        min_score: the minimum posterior probability required to keep a document.
    """

    host: str = "host"
    path: str = "path"
    max_examples: int = 50_000
    min_score: float = 0.5

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_score`, `host_prior`, `path_prior`, the posterior `score` and `kept` for each row.

        `labels` provides `quality` (1 or 0) for a subset of `doc_id`s. Labels are only used to train the text
        model, and null labels are ignored. Unless both classes are present, every score is 0.5. A null text,
        host or path is treated as empty. Duplicate rows and rows with a null id are scored and counted normally.
        Texts are never truncated, and the `min_score` threshold is inclusive. Other columns are ignored, and
        empty input produces empty output.
        """
        return self._score(docs, labels).drop("key")

    def keep(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that `score` marks as `kept`, with all their columns."""
        rejected = prepare_lookup(
            self._score(docs, labels).filter("NOT kept").select("key").distinct()
        )
        rows = docs.select(self._key(), struct(*map(quoted, docs.columns)).alias("row"))
        return rows.join(rejected, "key", "anti").select("row.*")

    def _key(self) -> Column:
        return row_fingerprint(["doc_id", "text", self.host, self.path]).alias("key")

    def _score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        host, path = (
            coalesce_empty(col(quoted(name)).cast("string"))
            for name in (self.host, self.path)
        )
        signals = text_signals("text").alias("signals")
        doc_signals = scratch_table(
            docs.select(
                self._key(), "doc_id", host.alias("host"), path.alias("path"), signals
            )
        )
        text_scores = doc_signals.withColumn(
            "log_odds", _fit_log_odds(doc_signals, labels, self.max_examples)
        )
        text_scores = text_scores.withColumn("text_score", _sigmoid(col("log_odds")))
        score = _sigmoid(
            col("log_odds") + _logit(col("path_prior")) - _logit(col("corpus_prior"))
        )
        return (
            add_site_priors(text_scores)
            # Round to mask floating-point differences from Spark's nondeterministic summation order.
            .withColumn("score", F.round(score, 9))
            .withColumns(
                {
                    name: F.round(name, 9)
                    for name in ("text_score", "host_prior", "path_prior")
                }
            )
            .select("key", "doc_id", "text_score", "host_prior", "path_prior", "score")
            .withColumn("kept", col("score") >= self.min_score)
        )


def parse_site(url: Column | str) -> dict[str, Column]:
    """Parse a URL into `host` (without `www.`) and `path` (its first directory). Both are null for an invalid URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return {
        "host": regexp_replace(lower(host), r"^www\.", ""),
        "path": regexp_extract(path, "^/([^/]*)/", 1),
    }


def _fit_log_odds(
    doc_signals: DataFrame, labels: DataFrame, max_examples: int
) -> Column:
    """Fit the text model and return its log odds as an expression over `signals`."""
    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).filter("label IN (0, 1)")
    examples, n_labelled = materialize_with_counts(
        doc_signals.join(valid_labels, "doc_id").select("signals", "label", "key")
    )
    draw = shiftrightunsigned("key.low", 11) / float(1 << 53)
    sampled = (
        examples.filter(draw * n_labelled < max_examples)
        .orderBy("key", "label")
        .limit(max_examples)
    )
    features = array_to_vector("signals").alias("features")
    train_df, n_examples, n_positive = materialize_with_counts(
        sampled.select(features, "label"), col("label")
    )
    if not 0 < n_positive < n_examples:
        return lit(0.0)
    l2_penalty = 1 / (n_examples * _WEIGHT_SCALE**2)
    model = LogisticRegression(
        regParam=l2_penalty, standardization=False, tol=1e-5
    ).fit(train_df)
    terms = (
        col("signals")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


def add_site_priors(text_scores: DataFrame) -> DataFrame:
    """Add `corpus_prior`, `host_prior` and `path_prior` to a DataFrame with `host`, `path` and `text_score`.

    Both posteriors are leave-one-out estimates, so a document's own text is not counted twice. A path's
    effective sample size in its host's estimate is bounded by the strength of the path prior.
    """
    aggs = (
        "double(count(*)) AS n",
        "sum(text_score) AS good",
        "sum(text_score * text_score) AS squares",
    )
    paths, n_paths = materialize_with_counts(
        text_scores.groupBy("host", "path").agg(*map(expr, aggs))
    )
    hosts = paths.groupBy("host").agg(
        *map(expr, ("sum(n) host_n", "sum(good) host_good", "count(*) host_paths"))
    )
    corpus_prior, host_strength, path_strength = _estimate_priors(
        paths.join(prepare_lookup(hosts, n_paths), "host")
    )

    def downweight(value: Column, path_size: Column) -> Column:
        return value * path_strength / (path_size + path_strength)

    n, score_sum = col("n"), col("good")
    pooled = paths.groupBy("host").agg(
        F.sum(downweight(n, n)).alias("all_n"),
        F.sum(downweight(score_sum, n)).alias("all_good"),
    )
    loo_n = n - 1
    loo_score_sum = score_sum - col("text_score")
    host_n = col("all_n") - downweight(n, n) + downweight(loo_n, loo_n)
    host_score_sum = (
        col("all_good") - downweight(score_sum, n) + downweight(loo_score_sum, loo_n)
    )
    host_prior = (host_score_sum + host_strength * corpus_prior) / (
        host_n + host_strength
    )
    site_stats = paths.join(prepare_lookup(pooled, n_paths), "host")
    return text_scores.join(
        prepare_lookup(site_stats, n_paths), ["host", "path"]
    ).select(
        *text_scores.columns,
        lit(corpus_prior).alias("corpus_prior"),
        host_prior.alias("host_prior"),
        ((loo_score_sum + path_strength * host_prior) / (loo_n + path_strength)).alias(
            "path_prior"
        ),
    )


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the strengths of the host and path priors with a nested ANOVA."""
    totals = site_stats.selectExpr(
        "sum(n) AS n",
        "sum(good) AS good",
        "count(*) AS n_paths",
        "round(sum(1 / host_paths)) AS n_hosts",
        "sum(squares) AS by_document",
        "sum(good * good / n) AS by_path",
        "sum(good * host_good / host_n) AS by_host",
        "sum(n * n / host_n) AS paths_in_hosts",
        "sum(n * n) AS path_squares",
        "sum(n * host_n) AS host_squares",
    ).first()
    if not totals.n_paths:
        return 0.5, _MAX_STRENGTH, _MAX_STRENGTH
    mean = totals.good / totals.n

    def estimate_variance(excess_ss: float, weight: float) -> float:
        return max(excess_ss, 0.0) / weight if weight > 0.5 else 0.0

    def prior_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
            if between_var > 1e-12
            else _MAX_STRENGTH
        )

    within_var = mean * (1 - mean)
    if totals.n > totals.n_paths:
        within_var = estimate_variance(
            totals.by_document - totals.by_path, totals.n - totals.n_paths
        )
    path_excess_ss = (
        totals.by_path - totals.by_host - (totals.n_paths - totals.n_hosts) * within_var
    )
    between_path_var = estimate_variance(
        path_excess_ss, totals.n - totals.paths_in_hosts
    )
    host_excess_ss = (
        totals.by_host - mean * totals.good - (totals.n_hosts - 1) * within_var
    )
    host_excess_ss -= (
        totals.paths_in_hosts - totals.path_squares / totals.n
    ) * between_path_var
    between_host_var = estimate_variance(
        host_excess_ss, totals.n - totals.host_squares / totals.n
    )
    return mean, prior_strength(between_host_var), prior_strength(between_path_var)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    return log(clipped / (1 - clipped))
