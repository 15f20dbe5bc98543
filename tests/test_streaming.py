"""Test that streaming jobs match batch results regardless of arrival order, micro-batch size or restarts."""

import numpy as np
import pytest

from spark_valuation.streaming import jobs, jobs_sql
from tests import variants
from tests.comparing import assert_same_rows, run_sql


def delete_last_commits(output_dir) -> None:
    """Delete each stream's latest commit log entry to simulate a crash between the sink write and the commit."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (jobs.stream_export_ingest, "export_records"),
        (jobs.stream_distinct_listings, "listings"),
        (jobs.stream_district_activity, "listings"),
        (jobs.stream_error_monitor, "listings"),
        (jobs.stream_price_scoring, "holdout_listings"),
    ],
)
def test_result_is_unaffected_by_late_files_small_batches_and_crash(
    spark, small_dir, tmp_path, job, streamed
):
    rows = variants.read(small_dir, streamed)
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    early_rows = rows.slice(0, len(rows) // 2)
    late_rows = rows.slice(len(rows) // 2)
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    job(
        spark,
        variants.write_copy(small_dir, input_dir, **{streamed: lambda _: early_rows}),
        output_dir,
        files_per_batch=2,
    )
    delete_last_commits(output_dir)
    variants.add_file(input_dir, streamed, 9, late_rows)
    result_df = job(spark, str(input_dir), output_dir, files_per_batch=2)

    reference_sql = getattr(jobs_sql, job.__name__.upper(), None)
    assert_same_rows(
        result_df,
        run_sql(reference_sql, small_dir) if reference_sql else job(spark, small_dir),
    )
    assert not spark.streams.active
