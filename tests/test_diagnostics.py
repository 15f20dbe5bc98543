import numpy as np
import pytest
from spark_valuation.operators.datasets import Datasets
from spark_valuation.operators.encoding import assemble_feature_vector
from spark_valuation.operators.metrics import score_by_price_band
from spark_valuation.plans import diagnostics
from tests import brute_force


def test_feature_statistics_match_stored_vectors(spark, small_dir, output):
    result_df = diagnostics.describe_training_features(spark, small_dir, output.root)
    feature_stats = {row[:2]: row[2:] for row in result_df.collect()}
    datasets = Datasets.load(output.subfolder("training_sets"))
    assert len(feature_stats) == 2 * datasets.n_features
    for split in datasets.sizes:
        matrix = np.array(
            [row.features.toArray() for row in datasets.examples(split).collect()]
        )
        for name, x in zip(datasets.preprocessing.feature_names, matrix.T, strict=True):
            expected = (
                len(x),
                np.count_nonzero(x),
                x.mean(),
                x.std(ddof=1),
                x.min(),
                x.max(),
            )
            assert feature_stats[split, name] == pytest.approx(expected)


def test_tied_prices_fall_in_same_price_band(table):
    prices = np.array([1.0, 2, 2, 2, 2, 3, 4, 9])
    predictions = prices + np.arange(8)
    df = table(
        zip(prices.tolist(), predictions.tolist(), strict=True),
        "close_price double, prediction double",
    )
    low_band, high_band = sorted(score_by_price_band(df, n_bands=2).collect())
    assert low_band == pytest.approx(
        (
            1,
            5,
            *brute_force.compute_metrics(prices[:5], predictions[:5]).values(),
            1,
            2,
            2,
        )
    )
    assert high_band == pytest.approx(
        (
            2,
            3,
            *brute_force.compute_metrics(prices[5:], predictions[5:]).values(),
            3,
            9,
            6,
        )
    )
