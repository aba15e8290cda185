import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthbook.operators.compose import row_count, run_concurrently, collect_counts
from hearthbook.operators.forest import HierarchyColumns, resolve_hierarchy
from hearthbook.operators.lookup import lookup_join
from hearthbook.operators.ranges import build_range_filter
from hearthbook.operators.running import with_running_total
from hearthbook.sources.scratch import materialize
from tests.support import assert_same_rows, index_by_key, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows have key 7, a sixth have a null key, and the rest span many keys."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 3 > 0, F.col("id") % 4_999)
    return spark.range(NUM_ROWS, numPartitions=4).withColumn("key", key)


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(3_000).selectExpr("int(id) AS key", "id * 2 AS value")
    salted_df = lookup_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, as_if_huge):
    lookup_df = spark.range(3_000).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(
            lookup_join(skewed, lookup_df, ["key"], spread_by="id", how="left")
        )
        < 0.2
    )


def test_lookup_join_avoids_skew_when_fact_table_is_smaller(spark, skewed, settings):
    lookup_df = spark.range(2_000_000, numPartitions=8).toDF("key")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.5
        assert (
            largest_partition_share(
                lookup_join(skewed, lookup_df, ["key"], spread_by="id")
            )
            < 0.2
        )


def test_small_in_memory_lookup_does_not_force_shuffle(spark, skewed):
    joined_df = lookup_join(
        skewed, spark.range(62).toDF("key"), ["key"], spread_by="id"
    )
    assert "SortMergeJoin" not in get_physical_plan(joined_df)


def test_derived_table_is_not_broadcast_based_on_input_file_size(spark, skewed):
    materialized_df = materialize(spark.range(5_000).toDF("key"), "numbers with spaces")
    derived_df = materialized_df.join(
        spark.range(10**7).selectExpr("id % 5000 AS key", "id AS other"), "key"
    )
    joined_df = lookup_join(skewed, derived_df, ["key"], spread_by="id", how="left")
    assert (
        "BroadcastHashJoin"
        not in get_physical_plan(joined_df).partition("LeftOuter")[0]
    )


def test_range_filter_tightly_covers_batch_ids(spark):
    batch_df = spark.createDataFrame(
        [(-9_000,), (3,), (4,), (90_000,), (None,)], "id long"
    )
    filtered_df = spark.range(-10_000, 100_000).filter(
        build_range_filter(batch_df, "id")
    )
    assert sorted(filtered_df.collect()) == batch_df.dropna().collect()
    assert build_range_filter(batch_df.limit(0), "id") is None


def test_running_total_matches_window_sum_and_splits_hot_key(skewed, no_broadcast):
    df = skewed.dropna().withColumn("value", F.col("id") % 11 - 5)
    totals_df = with_running_total(
        df, ["key"], ["id"], "value", "total", rows_per_task=200
    )
    windowed_df = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(totals_df, windowed_df)
    assert largest_partition_share(windowed_df.dropna()) > 0.5
    assert largest_partition_share(totals_df.dropna()) < 0.2


@pytest.mark.parametrize("rows_per_task", [10_000, 100])
def test_resolve_hierarchy_finds_root_of_long_chain_and_terminates_on_cycle(
    spark, rows_per_task
):
    chain_df = spark.range(1_000).selectExpr(
        "'chain' AS tree", "id", "nullif(id - 1, -1) AS parent"
    )
    cycle_df = spark.range(512).selectExpr(
        "'ring' AS tree", "id", "(id + 1) % 512 AS parent"
    )
    nodes_df = chain_df.union(chain_df).union(cycle_df)
    resolved = index_by_key(
        resolve_hierarchy(
            nodes_df, HierarchyColumns("tree", "id", "parent"), ["id"], rows_per_task
        ),
        "tree",
        "id",
    )
    assert len(resolved) == 1_512
    for (tree, node_id), row in resolved.items():
        assert (row["depth"], row["top_id"]) == (
            (node_id, 0) if tree == "chain" else (None, None)
        )
        assert row["child_count"] == (0 if node_id == 999 else 1)


def test_collect_counts_sums_each_dataframe(spark):
    numbers_df = spark.range(5)
    count_dfs = {
        "sum": numbers_df,
        "rows": row_count(numbers_df),
        "none": numbers_df.filter("id > 9"),
    }
    assert collect_counts(count_dfs) == {"sum": 10, "rows": 5, "none": 0}


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(results) == [3, 6]
