"""End-to-end tests of the modelling workflows with small ensembles; `test_price_models` covers full-size ones."""

import csv
import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from spark_valuation.models.catalog import LINEAR, REGRESSORS
from spark_valuation.operators.datasets import Datasets
from spark_valuation.operators.history import clean_history
from spark_valuation.plans import training_data
from spark_valuation.storage import OutputFolder
from tests import variants
from tests.comparing import assert_same_rows, read_csv_folder

LINEAR_ONLY = {LINEAR: REGRESSORS[LINEAR]}


def stop(*_):
    """Simulate an interrupted run."""
    raise InterruptedError


def collect_split_arrays(
    datasets: Datasets, split: str
) -> tuple[np.ndarray, np.ndarray]:
    rows = datasets.examples(split).collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.close_price for row in rows]
    )


def get_success_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("_SUCCESS")}


@pytest.fixture(scope="module")
def tuning(spark, data_dir, tmp_path_factory):
    """Return an output folder with saved tuning datasets, and their rows before deduplication."""
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("tuning")))
    return (
        output,
        training_data.build_tuning_sets(spark, data_dir, output.root).toArrow(),
    )


def test_tuning_sets(spark, data_dir, tuning, tmp_path):
    output, result = tuning
    pdf = result.to_pandas()
    scaled_pdf = pdf.query("split == 'train'").filter(like="_z")
    assert [*scaled_pdf.mean(), *scaled_pdf.std(ddof=0)] == pytest.approx(
        [0, 0, 0, 1, 1, 1], abs=1e-9
    )
    assert (
        pdf.query("origin == 'history'").split == "validation"
    ).mean() == pytest.approx(0.2, abs=0.01)
    assert set(pdf.query("origin == 'holdout'").split) == {"test"}
    assert pdf.close_price.min() >= 100_000
    missing_stories_pdf = pdf[pdf.indicators.str.contains("stories_was_missing")]
    assert set(missing_stories_pdf.split) == {"test"}
    assert [
        row["below_100000"] for row in read_csv_folder(output.path("set_audit"))
    ] == ["0"] * 3

    reversed_dir = variants.write_copy(
        data_dir, tmp_path, listings=lambda table: table[::-1]
    )
    assert_same_rows(training_data.build_tuning_sets(spark, reversed_dir), result)


def test_excludes_optional_columns_that_are_all_null_in_history(
    spark, small_dir, output, tmp_path
):
    def nullify_optional_columns(listings: pa.Table) -> pa.Table:
        for name in ("flooring", "view_yn", "county_or_parish"):
            listings = variants.with_column(
                listings, name, pa.nulls(len(listings), listings[name].type)
            )
        return listings

    sparse_dir = variants.write_copy(
        small_dir, tmp_path / "data", listings=nullify_optional_columns
    )
    assert training_data.build_tuning_sets(spark, sparse_dir, output.root).count() > 0
    feature_names = Datasets.load(
        output.subfolder("tuning_sets")
    ).preprocessing.feature_names
    assert not [
        name
        for name in feature_names
        if name.startswith(("flooring", "view_yn", "county_or_parish"))
    ]
