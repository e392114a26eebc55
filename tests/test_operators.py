"""Tests that the skew-resistant operators match native windows and joins and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    ntile,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tests.support import assert_same_rows, collect_rows, session_settings
from tillwatch.operators import slices
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.ranking import with_ntiles, with_running_sums
from tillwatch.operators.skew import (
    SAMPLES_PER_PORTION,
    HotKeys,
    balance_sample,
    salted_join,
)
from tillwatch.operators.slices import (
    PRECEDING_FRAME,
    SLICE_COLUMN,
    RUNNING_FRAME,
    SlicedTable,
)

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 holds a third of the rows, half of which share one timestamp."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "if(id % 3 = 0, 0, 1 + pmod(hash(id), 2000)) AS key",
        "if(id % 6 = 0, 500, pmod(hash(id, 1), 1000)) AS instant",
        "if(id % 5 = 0 OR id BETWEEN 6000 AND 15000, NULL, pmod(hash(id, 2), 100)) AS value",
    )


def test_sliced_aggregates_match_native_windows(skewed):
    value = col("value")
    sort_key_if_present = when(value.isNotNull(), struct("instant", "id"))
    actual_df = SlicedTable.cut(skewed, "key", ["instant", "id"]).measure(
        total=slices.running_sum(value),
        previous=slices.preceding_max(sort_key_if_present),
        least=slices.overall_min(col("id")),
        most=slices.overall_max(col("id")),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("instant", "id")
    expected_df = skewed.withColumns(
        {
            "total": F.sum(value).over(ordered_window.rowsBetween(*RUNNING_FRAME)),
            "previous": last(sort_key_if_present, ignorenulls=True).over(
                ordered_window.rowsBetween(*PRECEDING_FRAME)
            ),
            "least": F.min("id").over(key_window),
            "most": F.max("id").over(key_window),
        }
    )
    assert (
        actual_df.select(expected_df.columns).orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )


def test_slice_size_is_bounded_with_tied_timestamps(skewed):
    sliced = SlicedTable.cut(skewed, "key", ["instant", "id"])
    max_slice_size = (
        sliced.rows.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert sliced.rows.filter(sliced.is_cut).select("key").distinct().collect() == [
        (0,)
    ]
    assert max_slice_size < ROW_COUNT / 25


def test_results_are_correct_with_boundaries_sampled_from_other_data(
    skewed, monkeypatch
):
    subset_df = skewed.filter("id % 999 = 0")
    monkeypatch.setattr(
        slices, "balance_sample", lambda df, *args: balance_sample(skewed, *args)
    )
    actual_df = SlicedTable.cut(subset_df, "key", ["instant", "id"]).measure(
        place=slices.running_sum(lit(1))
    )
    expected_df = subset_df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("instant", "id"))
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_slicing_scales_to_thousands_of_shuffle_partitions(spark, skewed):
    df = skewed.withColumn("part", explode(sequence(lit(1), lit(8)))).filter("key = 0")
    order_cols = ["instant", "id", "part"]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        sliced = SlicedTable.cut(df, "key", order_cols)
    slice_ids = [
        row[SLICE_COLUMN]
        for row in sliced.rows.orderBy(*order_cols).select(SLICE_COLUMN).collect()
    ]
    assert slice_ids == [index // SAMPLES_PER_PORTION for index in range(80_000)]


@pytest.mark.parametrize(
    ("copied", "copies", "merged_first"),
    [("id % 50 = 0", 2, False), ("id = 6", 15_000, True)],
)
def test_slicing_deduplicates_and_preaggregates_heavily_duplicated_rows(
    skewed, plan, copied, copies, merged_first
):
    duplicated_df = skewed.withColumn(
        "copy", expr(f"explode(sequence(1, if({copied}, {copies}, 1)))")
    ).drop("copy")
    sliced = SlicedTable.cut(duplicated_df, "key", ["instant", "id"], distinct=True)
    assert (
        sliced.rows.drop(SLICE_COLUMN).orderBy("id").collect()
        == skewed.orderBy("id").collect()
    )
    assert ("HashAggregate" in plan(sliced.rows)) == merged_first


@pytest.mark.parametrize("size", [0, 1, 3, 5, 7, 4003])
def test_ntiles_match_native_window_function(skewed, size):
    df = skewed.filter(col("id") < size)
    rankings = {"by_value": col("value"), "all_tied": col("id") * 0}
    expected_df = df.withColumns(
        {
            name: ntile(5).over(Window.orderBy(value.desc_nulls_last(), "id"))
            for name, value in rankings.items()
        }
    )
    assert_same_rows(
        collect_rows(with_ntiles(df, 5, "id", rankings)), collect_rows(expected_df)
    )


def test_running_sums_match_unpartitioned_window(skewed):
    actual_df = with_running_sums(
        skewed, [-col("instant"), col("id")], total=col("value")
    )
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.orderBy(desc("instant"), "id"))
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    df = skewed.withColumn("key", when(col("id") % 7 > 0, col("key")))
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "int(id) AS key", "string(id) AS name"
    )
    actual_df = salted_join(df, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(df.join(lookup_df, "key", how))
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    df = skewed.withColumn("key", when(col("id") % 3 != 1, col("key")))
    assert set(HotKeys.find(df, "key").portions) == {0}
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, no_broadcast_or_aqe):
        joined_df = salted_join(
            df,
            spark.range(3000).selectExpr("int(id) AS key", "id AS name"),
            "key",
            spread_by="id",
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("name"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < ROW_COUNT / 4


def test_latest_per_key(spark):
    versions_df = spark.sql(
        "VALUES (1, 1, 'old'), (1, 3, NULL), (1, 2, 'newer'), (2, 1, 'only') AS t(key, seq, text)"
    )
    assert sorted(latest_per_key(versions_df, "key", by="seq").collect()) == [
        (1, 3, None),
        (2, 1, "only"),
    ]
