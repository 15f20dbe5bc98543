"""Tests for bucketed tables: upserts that avoid shuffling stored rows, schema evolution and compaction."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.sources import buckets
from spark_valuation.sources.buckets import BucketedTable
from spark_valuation.sources.deliveries import (
    compact_listings,
    upsert_listings,
    read_current_listings,
)
from spark_valuation.streaming.sinks import append_deduplicated
from tests.comparing import get_physical_plan, sorted_rows


def shuffles_bucketed_scan(plan: str) -> bool:
    """Return whether a bucketed scan has an Exchange ancestor. The plan must contain a bucketed scan."""
    assert "Bucketed: true" in plan
    ancestors = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            (node_depth, node) for node_depth, node in ancestors if node_depth < depth
        ] + [(depth, line)]
        if "Bucketed: " in line and any("Exchange" in node for _, node in ancestors):
            return True
    return False


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each append, with the broadcast limit set to zero."""
    plans = []
    original_append = BucketedTable.append
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def capture_plan_and_append(table, df):
        plans.append(get_physical_plan(table.align(df)))
        original_append(table, df)

    monkeypatch.setattr(
        buckets, "broadcast_if_small", partial(broadcast_if_small, limit=0)
    )
    monkeypatch.setattr(BucketedTable, "append", capture_plan_and_append)
    yield plans
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_large_upsert_does_not_shuffle_stored_rows(spark, table, output, written_plans):
    schema = "listing_key bigint, export_month string"
    upsert_listings(output, table([(key, "202501") for key in range(100)], schema))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    current_df = upsert_listings(
        output, table([(key, "202502") for key in range(50, 150)], schema)
    )
    assert not shuffles_bucketed_scan(written_plans[-1]) and not shuffles_bucketed_scan(
        get_physical_plan(current_df)
    )
    assert [row[:2] for row in sorted_rows(current_df)] == [
        (key, f"20250{1 + (key >= 50)}") for key in range(150)
    ]


def test_deduplicating_large_micro_batch_does_not_shuffle_stored_rows(
    spark, output, written_plans
):
    for start in (0, 50):
        spark.range(start, start + 100, numPartitions=1).write.mode("append").parquet(
            output.location("arrived")
        )
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(output.location("arrived"))
    )
    assert sorted_rows(append_deduplicated(stream_df, output, "firsts")) == [
        (n,) for n in range(150)
    ]
    assert not shuffles_bucketed_scan(written_plans[-1])


def test_table_merges_schemas_across_appends_and_needs_no_catalog_entry(
    spark, table, output
):
    folder = output.subfolder("it's 100% odd")
    for records, schema in (
        ([], "k long, a string"),
        ([(1, "x")], "k int, a string"),
        ([(2.5, 2)], "b double, k long"),
    ):
        BucketedTable(folder, "rows", "k").append(table(records, schema))
    bucketed_table = BucketedTable(folder, "rows", "k")
    assert sorted_rows(bucketed_table.read()) == [(1, "x", None), (2, None, 2.5)]
    assert sorted_rows(
        bucketed_table.matching(table([(1,), (1,), (None,)], "k long"))
    ) == [(1, "x", None)]
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_compacted_listings_have_one_file_per_bucket_and_accept_upserts(table, output):
    def upsert_batch(keys: range, month: str) -> list[tuple]:
        batch_df = table(
            [(key, month) for key in keys], "listing_key bigint, export_month string"
        )
        return sorted_rows(upsert_listings(output, batch_df))

    upsert_batch(range(100), "202501")
    before = upsert_batch(range(50, 150), "202503")
    compact_listings(output)
    compacted_df = BucketedTable(output, "current_listings", "listing_key").read()
    assert sorted_rows(read_current_listings(output)) == before
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (150, 8)

    after = upsert_batch(range(25, 75), "202502")
    assert [row[:2] for row in after] == [
        (key, f"20250{1 + (key >= 25) + (key >= 50)}") for key in range(150)
    ]
    assert not shuffles_bucketed_scan(get_physical_plan(read_current_listings(output)))


def test_compaction_preserves_rows_on_failure_rerun_and_concurrent_append(
    table, output
):
    bucketed_table = BucketedTable(output, "rows", "k")
    bucketed_table.append(table([(1,), (1,)], "k long"))
    with pytest.raises(PySparkException, match="stopped"):
        bucketed_table.compact(
            lambda df: df.selectExpr("if(k = 1, raise_error('stopped'), k) AS k")
        )
    assert sorted_rows(bucketed_table.read()) == [(1,), (1,)]

    def append_during_compaction(df):
        bucketed_table.append(table([(2,)], "k long"))
        return df

    bucketed_table.compact()
    bucketed_table.compact(append_during_compaction)
    assert sorted_rows(bucketed_table.read()) == [(1,), (1,), (2,)]
    bucketed_table.compact()
    assert sorted_rows(bucketed_table.read()) == [(1,), (1,), (2,)]
