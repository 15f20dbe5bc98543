from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull, spark_partition_id

from spark_valuation.operators.bounded import collect_bounded
from spark_valuation.sources.deliveries import (
    CURRENT,
    WITHOUT_KEY,
    upsert_listings,
    read_current_listings,
    read_months,
    overwrite_months,
)
from spark_valuation.sources.tables import read_with_min_parallelism
from spark_valuation.storage import (
    materialize_with_counts,
    scratch_table,
    get_app_checkpoint_dir,
)
from tests.comparing import assert_same_rows, get_physical_plan, sorted_rows

LISTINGS_SCHEMA = "listing_key bigint, export_month string, close_price double, living_area double, close_date date"


def inject_failure(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.repartition(2).filter(
        isnull(assert_true(spark_partition_id() < 0, "stopped on purpose"))
    )


def test_scratch_table_is_written_to_configured_checkpoint_dir(spark):
    (file,) = scratch_table(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert get_app_checkpoint_dir(spark).removeprefix("file:") in file
    assert spark.conf.get("spark.checkpoint.dir", "") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_stage_is_reused_only_after_successful_write(spark, output):
    with pytest.raises(Exception, match="stopped on purpose"):
        output.stage("numbers", lambda: inject_failure(spark.range(9)))
    assert output.stage("numbers", lambda: spark.range(3)).count() == 3
    assert output.stage("numbers", lambda: spark.range(5)).count() == 3


def test_failed_overwrite_leaves_table_unchanged(spark, output):
    original_df = output.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        output.write("numbers", inject_failure(spark.range(9)))
    assert output.read("numbers").count() == 3
    output.write("numbers", original_df.union(original_df))
    assert (output.read("numbers").count(), original_df.count()) == (6, 3)


def test_overwrite_months_replaces_only_partitions_in_batch(table, output):
    history_df = table(
        [("202501", 1), ("202501", 1), ("202502", 2)], "export_month string, a int"
    )
    batch_df = table([("x", "202502")], "b string, export_month string")
    overwrite_months(output, history_df)
    january_files = sorted(
        Path(output.location("months")).glob("*/export_month=202501/*")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        overwrite_months(output, inject_failure(batch_df))
    assert read_months(output).count() == 3
    for _ in range(2):
        overwrite_months(output, batch_df)
        stored_df = read_months(output).select("export_month", "a", "b")
        assert sorted_rows(stored_df) == [
            ("202501", 1, None),
            ("202501", 1, None),
            ("202502", None, "x"),
        ]
    assert (
        january_files
        and sorted(Path(output.location("months")).glob("*/export_month=202501/*"))
        == january_files
    )


def test_upsert_is_order_independent_idempotent_and_retry_safe(table, output):
    older = [
        (1, "202501", 900.0, 10.0, None),
        (2, "202502", 5.0, 10.0, None),
        (None, "202501", 1.0, 1.0, None),
    ]
    newer = [
        (1, "202502", 100.0, None, None),
        (2, "202502", None, 99.0, None),
        (3, "202502", 7.0, 7.0, None),
    ]
    older = table(older, LISTINGS_SCHEMA)
    newer = table(newer, LISTINGS_SCHEMA)
    forward_dir = output.subfolder("forwards")
    reverse_dir = output.subfolder("backwards")

    upsert_listings(forward_dir, older)
    with pytest.raises(Exception, match="stopped on purpose"):
        upsert_listings(forward_dir, inject_failure(newer))
    assert read_current_listings(forward_dir).count() == 2
    current_df = upsert_listings(forward_dir, newer)
    expected = [(1, "202502", 100, None), (2, "202502", 5, 10), (3, "202502", 7, 7)]
    assert [row[:4] for row in sorted_rows(current_df)] == expected

    for batch_df in (newer, older, older):
        upsert_listings(reverse_dir, batch_df)
    assert_same_rows(read_current_listings(reverse_dir), current_df)
    assert [
        folder.read(CURRENT, LISTINGS_SCHEMA).count()
        for folder in (forward_dir, reverse_dir)
    ] == [2, 0]
    assert reverse_dir.read(WITHOUT_KEY).count() == 1


def test_upsert_keeps_null_key_rows_from_same_month_batches_in_any_order(table, output):
    low_price = (None, "202501", 1.0, 1.0, None)
    high_price = (None, "202501", 2.0, 1.0, None)
    batches = [
        table([low_price, low_price], LISTINGS_SCHEMA),
        table([low_price, high_price], LISTINGS_SCHEMA),
    ]
    for name, ordered_batches in {
        "forwards": batches,
        "backwards": batches[::-1],
    }.items():
        for batch_df in ordered_batches:
            upsert_listings(output.subfolder(name), batch_df)
        assert sorted_rows(output.subfolder(name).read(WITHOUT_KEY)) == [
            low_price,
            low_price,
            high_price,
        ]


def test_upsert_allows_missing_columns_and_replaces_entire_row(table, output):
    upsert_listings(output, table([(1, "202501", 900.0, 10.0, None)], LISTINGS_SCHEMA))
    current_df = upsert_listings(
        output,
        table(
            [("202502", 1, "x")], "export_month string, listing_key bigint, b string"
        ),
    )
    assert sorted_rows(current_df) == [(1, "202502", None, None, None, "x")]


@pytest.mark.parametrize("n_rows", [0, 100])
def test_materialize_with_counts_returns_rows_and_totals(spark, n_rows):
    df = (
        spark.range(200)
        .distinct()
        .join(spark.range(200).filter(col("id") < n_rows), "id")
    )
    materialized_df, *totals = materialize_with_counts(
        df, col("id"), col("id") % 2 == 0
    )
    assert totals == [n_rows, sum(range(n_rows)), n_rows // 2]
    assert sorted_rows(materialized_df) == [(n,) for n in range(n_rows)]
    assert materialize_with_counts(df.limit(0))[1] == 0


@pytest.mark.parametrize("is_split", [False, True])
def test_read_repartitions_only_when_fewer_partitions_than_cores(
    spark, tmp_path, is_split
):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=cores if is_split else 1).write.parquet(
        str(tmp_path / "numbers.parquet")
    )
    df = read_with_min_parallelism(spark, str(tmp_path), "numbers")
    assert ("Exchange" in get_physical_plan(df)) == (cores > 1 and not is_split)
    assert df.count() == 1000
