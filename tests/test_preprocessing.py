from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from spark_valuation.functions.features import (
    amenity_count,
    derived_features,
    list_length,
)
from spark_valuation.operators import encoding
from spark_valuation.operators.datasets import BASE_CONFIG, Datasets
from spark_valuation.operators.preprocessing import Preprocessing, FeatureConfig
from spark_valuation.operators.scaling import fit_scalers
from spark_valuation.operators.splits import split_by_time
from spark_valuation.plans.features import encode_new_month, fit_preprocessing_state
from spark_valuation.plans.wide_table import encode_whole_table
from spark_valuation.sources.csv_files import write_csv
from spark_valuation.sources.tables import read_listings
from tests import variants
from tests.comparing import assert_same_rows, list_csv_parts, read_csv_folder

HOMES_SCHEMA = "area double, days double, pool boolean, floors string, city string"
TRAIN_ROWS = [
    (1.0, 1.0, True, "Tile,Wood,Tile", "A"),
    (2.0, 2.0, None, None, "B"),
    (None, 3.0, False, "Wood,", "C"),
]
RECIPE = FeatureConfig(
    (),
    ("area", "days"),
    ("pool",),
    ("floors",),
    ("city",),
    scaled=("area",),
    withheld=("days",),
)


@pytest.fixture(scope="module")
def learned(table) -> Preprocessing:
    return RECIPE.fit(table(TRAIN_ROWS, HOMES_SCHEMA))


def test_feature_order(learned):
    assert learned.feature_names == [
        *("area", "pool", "area_was_missing", "pool_was_missing"),
        *(
            "floors_",
            "floors_Tile",
            "floors_Unknown",
            "floors_Wood",
            "city_B",
            "city_C",
        ),
    ]


def test_unseen_data_is_encoded_with_training_features(table, learned):
    unseen_df = table(
        [(None, None, True, "Wood,Cork", "B"), (1.5, 9.0, None, "wood", "Elsewhere")],
        HOMES_SCHEMA,
    )
    encoded_df = learned.transform(unseen_df)
    assert encoding.get_feature_names(encoded_df) == learned.feature_names
    assert [(row.days, list(row.features)) for row in encoded_df.collect()] == [
        (2.0, [0, 1, 1, 0, 0, 0, 0, 1, 1, 0]),
        (9.0, [0, 0, 0, 1, 0, 0, 0, 0, 0, 0]),
    ]


def test_absent_column_is_encoded_as_missing(table, learned):
    encoded_df = learned.encode(table([(1.0,)], "area double"))
    assert encoded_df.first().indicators == ["floors_Unknown", "pool_was_missing"]


def test_preprocessor_save_load_round_trip(learned, output):
    assert not Preprocessing.is_saved(output)
    learned.save(output)
    assert Preprocessing.load(output) == learned


def test_rare_categories_merge_with_literal_other_and_ties_break_by_code_point(table):
    train_df = table(
        [(value,) for value in ("c", "c", "Other", "Other", "b", "a", "Z", None)],
        "v string",
    )
    (categories,) = encoding.fit_categories(train_df, ["v"], limit=3)
    assert categories.counts == {"c": 2, "Unknown": 1, "Other": 5}
    bucketed_df = table([("c",), ("b",), ("new",), (None,)], "v string").select(
        categories.bucketed()
    )
    assert [value for (value,) in bucketed_df.collect()] == [
        "c",
        "Other",
        "Other",
        "Unknown",
    ]


def test_exceeding_token_limit_raises_instead_of_truncating(table):
    with pytest.raises(ValueError, match="more than 2 tokens in floors"):
        encoding.fit_tokens(table(TRAIN_ROWS, HOMES_SCHEMA), ["floors"], limit=2)


def test_indicator_column_names_support_special_characters(table, output):
    names = ["city_St. Mary's", "city_ST. MARY'S", "city_a`b", 'city_"x", y']
    df = table([(1, names[1:3])], "key int, indicators array<string>")
    (csv_row,) = read_csv_folder(
        write_csv(output, "wide", encoding.expand_indicators(df, names))
    )
    assert csv_row == {"key": "1", **dict(zip(names, "0110", strict=True))}


def test_scalers_use_population_standard_deviation(table):
    df = table(
        [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0)],
        "x double, constant double, empty double",
    )
    scalers = fit_scalers(df, df.columns)
    assert scalers == {
        "x": pytest.approx((4, 3.535534)),
        "constant": (0.1, 1),
        "empty": (None, None),
    }


def test_row_features(table):
    df = table(
        [("Tile,", True, None, True)],
        "flooring string, a boolean, b boolean, c boolean",
    )
    counts_df = df.select(
        list_length("flooring"),
        amenity_count("abc"),
        amenity_count("abc", propagate_nulls=True),
    )
    assert counts_df.first() == (2, 2, None)
    assert list(derived_features(["living_area", "flooring"])) == [
        "total_amenity_count",
        "flooring_count",
    ]


def test_datasets_avoid_test_leakage_and_deduplicate_rekeyed_sales(
    spark, small_dir, output
):
    sales_df = split_by_time(read_listings(spark, small_dir))
    datasets = Datasets.build(sales_df, BASE_CONFIG, output)
    rekeyed_df = sales_df.filter("split = 'test'").withColumn(
        "listing_key", lit(-1).cast("bigint")
    )
    outliers_df = rekeyed_df.withColumns(
        {"city": lit("Nowhere"), "living_area": col("living_area") * 1000}
    )
    augmented = Datasets.build(
        sales_df.unionByName(rekeyed_df).unionByName(outliers_df), BASE_CONFIG
    )
    assert augmented.preprocessing.feature_names == datasets.preprocessing.feature_names
    assert_same_rows(
        augmented.preprocessing.facts(spark), datasets.preprocessing.facts(spark)
    )
    assert augmented.sizes == {
        "train": datasets.size("train"),
        "test": 2 * datasets.size("test"),
    }
    assert Datasets.load(output).sizes == datasets.sizes


def test_all_null_training_feature_raises_with_column_name(spark, small_dir):
    sales_df = split_by_time(read_listings(spark, small_dir)).withColumn(
        "stories", lit(None).cast("double")
    )
    with pytest.raises(ValueError, match="stories"):
        Datasets.build(sales_df, replace(BASE_CONFIG, nominal=(), lists=()))


def test_new_month_is_encoded_from_saved_state_without_history(
    spark, small_dir, output, tmp_path
):
    fit_preprocessing_state(spark, small_dir, output.root)
    no_history_dir = variants.write_copy(
        small_dir, tmp_path / "data", listings=lambda table: table.slice(0, 0)
    )
    assert_same_rows(
        encode_new_month(spark, no_history_dir, output.root),
        encode_new_month(spark, small_dir),
    )


def test_wide_table_has_one_column_per_indicator(spark, small_dir, output):
    result = encode_whole_table(spark, small_dir, output.root).collect()
    csv_rows = read_csv_folder(output.path("wide_table"))
    names = sorted({name for row in result for name in row.indicators.split("|")})
    active_indicators = [
        "|".join(name for name in names if row[name] == "1") for row in csv_rows
    ]
    assert sorted(active_indicators) == sorted(row.indicators for row in result)
    assert len(list_csv_parts(output.path("wide_extract"))) == 1
    expected_counts = {"wide_extract": 100, "windows": 6, "one_hot_cardinality": 6}
    assert {
        name: len(read_csv_folder(output.path(name))) for name in expected_counts
    } == expected_counts
    columns_with_nulls = [
        row
        for row in read_csv_folder(output.path("nulls_left"))
        if row["num_null"] != "0"
    ]
    assert {row["data_type"] for row in columns_with_nulls} <= {"bigint", "date"}
