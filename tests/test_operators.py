"""Tests comparing the skew-aware operators with their built-in Spark equivalents."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    rank,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
)
from trophylake.operators.components import with_connected_component
from trophylake.operators.copies import deduplicate_within_batches
from trophylake.operators.latest import get_max_row_per_key, get_rows_to_upsert
from trophylake.operators.ordered import (
    lead_value,
    group_size,
    last_non_null,
    apply_ordered_scans,
    position,
    lag_value,
    running_sum,
    scan_in_order,
    with_rank,
)
from trophylake.operators.skew import (
    BROADCAST_ROWS_SETTING,
    fits_broadcast,
    detect_hot_keys,
    is_hot_key,
    salted_join,
    broadcast_or_salted_join,
    skew_aware_sort,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 900
HOT_KEY = -1


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, a few null keys, and about five rows per other key."""
    row_id = col("id")
    return spark.range(0, NUM_ROWS, 1, 6).select(
        when(row_id % 2 == 0, HOT_KEY).when(row_id % 97 != 0, row_id % 97).alias("key"),
        (row_id * 7 % NUM_ROWS).alias("at"),
        (row_id % 5).alias("value"),
        when(row_id % 250 == 0, row_id).alias("sparse"),
    )


def apply_all_scans(df, scan_fn, partition_by):
    value = col("value")
    scans = {
        "place": position(),
        "size": group_size(),
        "total": running_sum(value),
        "before": lag_value(value),
        "after": lead_value(value),
        "known": last_non_null(col("sparse")),
    }
    return scan_fn(df, partition_by, ["at"], **scans)


def apply_reference_windows(df, partition_by):
    window = Window.partitionBy(*partition_by).orderBy("at")
    return df.withColumns(
        {
            "place": count("*").over(window),
            "size": count("*").over(Window.partitionBy(*partition_by)),
            "total": F.sum("value").over(window),
            "before": lag("value").over(window),
            "after": lead("value").over(window),
            "known": last("sparse", ignorenulls=True).over(window),
        }
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_block_scans_match_window_functions_without_partition_skew(skewed, by):
    result_df = apply_all_scans(skewed, scan_in_order, by)
    assert_same_rows(result_df, apply_reference_windows(skewed, by))
    assert max_partition_fraction(result_df) < 0.25


def test_scans_match_window_functions_for_hot_and_regular_keys(skewed):
    result_df = apply_ordered_scans(
        skewed, ["key"], lambda df, scan_fn: apply_all_scans(df, scan_fn, ["key"])
    )
    assert_same_rows(result_df, apply_reference_windows(skewed, ["key"]))


def test_duplicates_are_numbered_consecutively_across_partitions(spark):
    numbered_df = scan_in_order(
        spark.range(0, NUM_ROWS, 1, 8).select(lit(1).alias("same")),
        [],
        ["same"],
        place=position(),
    )
    assert collect_sorted_rows(numbered_df) == [
        (1, row_number) for row_number in range(1, NUM_ROWS + 1)
    ]
    assert max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("routed", [False, True])
def test_ties_share_a_rank(skewed, routed):
    df = skewed.select("key", "value", "at").dropna()
    ranked_df = with_rank(
        df,
        "rank",
        ["key"],
        "value",
        descending=True,
        hot=detect_hot_keys(df, ["key"]) if routed else None,
    )
    expected = (
        rank().over(Window.partitionBy("key").orderBy(desc("value"))).cast("bigint")
    )
    assert_same_rows(ranked_df, df.withColumn("rank", expected))


def test_hot_key_is_detected_in_highly_compressed_data_with_default_settings(
    spark, tmp_path
):
    session = spark.newSession()
    session.range(0, 2_000_000, 1, 1).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "same")
    )
    assert (
        len(detect_hot_keys(session.read.parquet(str(tmp_path / "same")), ["key"])) == 1
    )


def test_duplicates_in_one_partition_are_redistributed_before_fan_out(spark):
    duplicates_df = spark.range(0, NUM_ROWS, 1, 1).select((col("id") * 0).alias("key"))
    joined_df = salted_join(
        duplicates_df, spark.range(1).toDF("key"), ["key"], fan_out=4
    )
    assert joined_df.count() == NUM_ROWS and max_partition_fraction(joined_df) < 0.3


def test_only_high_frequency_keys_are_hot(skewed):
    hot_keys = detect_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.filter(is_hot_key(["key"], hot_keys)).select("key").distinct()
    ) == [(HOT_KEY,)]


def test_more_frequent_key_gets_more_salt_buckets(spark):
    df = spark.range(0, 100, 1, 4).select((col("id") < 20).alias("key"))
    min_buckets, max_buckets = sorted(detect_hot_keys(df, ["key"]).values())
    assert 1 < min_buckets < max_buckets
    assert salted_join(df, df.distinct(), ["key"]).count() == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(HOT_KEY, 50).select(
        col("id").alias("key"), (col("id") * 2).alias("extra")
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions_in_joins_and_sorts(spark, skewed):
    lookup_df = spark.range(HOT_KEY, 100).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key")) >= 0.5
    assert max_partition_fraction(salted_join(skewed, lookup_df, ["key"])) < 0.35
    assert max_partition_fraction(skew_aware_sort(skewed, "key")) < 0.35


def test_join_side_is_broadcast_only_if_known_to_be_small(spark, skewed):
    lookup_df = spark.range(20).toDF("key")
    assert "Broadcast" not in get_query_plan(
        broadcast_or_salted_join(skewed, lookup_df, ["key"])
    )
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "20"}):
        assert "BroadcastHashJoin" in get_query_plan(
            broadcast_or_salted_join(skewed, lookup_df, ["key"])
        )
        assert not fits_broadcast(lookup_df.withColumn("text_of_any_length", lit("")))


def test_max_row_per_key_takes_all_columns_from_one_row(spark):
    df = spark.createDataFrame(
        pa.table(
            {"key": [1, 1, 1], "at": [1, 2, 2], "a": [9, None, 0], "b": [9, 5, None]}
        )
    )
    assert collect_sorted_rows(
        get_max_row_per_key(df, ["key"], ["at"], count("*"))
    ) == [(1, 2, 0, None, 3)]


def test_upsert_updates_only_when_source_row_is_strictly_newer(spark):
    target_df = spark.createDataFrame(
        pa.table({"key": [1, 2, 3], "at": [5, 5, 5], "origin": ["a"] * 3})
    )
    source_df = spark.createDataFrame(
        pa.table({"key": [1, 2, 3, 4], "at": [4, 5, 6, 1], "origin": ["b"] * 4})
    )
    expected = [(3, 6, "b", "updated"), (4, 1, "b", "inserted")]
    assert (
        collect_sorted_rows(get_rows_to_upsert(target_df, source_df, "key", "at"))
        == expected
    )


def test_batch_deduplication_keeps_distinct_rows_per_partition_including_null_keys(
    skewed,
):
    pairs_df = skewed.select("key", "value")
    expected_df = (
        pairs_df.withColumn("task", spark_partition_id()).distinct().drop("task")
    )
    assert_same_rows(
        deduplicate_within_batches(pairs_df, pairs_df.columns), expected_df
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = Random(0).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    isolated_nodes = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        (isolated_nodes[0], None),
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", map(list, zip(*edges))))))
    labelled_df = with_connected_component(
        spark.createDataFrame(pa.table({"node": nodes})), "node", edges_df, "component"
    )
    components = [chain, star, *[[node] for node in isolated_nodes]]
    assert dict(collect_sorted_rows(labelled_df)) == {
        node: min(component) for component in components for node in component
    }
