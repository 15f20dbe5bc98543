"""Tests for holdout-month evaluation and retraining on a new month of data, using small ensembles."""

import pytest
from spark_valuation.plans import new_month


def test_retraining_on_empty_input_keeps_current_version(spark, empty_dir):
    rows = sorted(new_month.retrain_on_new_month(spark, empty_dir).collect())
    assert [(row.train_rows, row.test_r2, row.selected) for row in rows] == [
        (0, None, True),
        (0, None, False),
    ]
