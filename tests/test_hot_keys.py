"""Skew-handling operators match a plain window's results without sending a whole hot key to one task."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slatewise.operators.features.players import rate_lineups
from slatewise.operators.ordered import CHUNK_COL, OrderedGroups, add_row_index
from slatewise.operators.profiling import histograms
from tests.support import assert_same_rows, get_executed_plan, settings


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows share a hot key and a third have a null key. Times include ties and nulls."""
    return spark.range(1_500, numPartitions=4).selectExpr(
        "id",
        "case id % 3 when 0 then 'hot' when 1 then null else string(id % 50) end as key",
        "nullif(pmod(hash(id), 20), 0) as time",
        "pmod(hash(id, 1), 100) as amount",
    )


def test_hot_keys_are_split_into_small_chunks(skewed, as_if_large):
    groups = OrderedGroups(skewed, ["key"], ["time", "id"])
    chunks = groups.rows.groupBy(*groups.partition).count().collect()
    assert max(chunk["count"] for chunk in chunks) < 100
    assert {chunk.key for chunk in chunks if chunk[CHUNK_COL] is not None} == {
        "hot",
        None,
    }


def test_chunked_window_matches_plain_window(skewed, as_if_large):
    def build_window_columns(window):
        return {
            "near": F.sum("amount").over(window.rowsBetween(-40, 3)),
            "earlier": F.lag("id", 7).over(window),
        }

    groups = OrderedGroups(skewed, ["key"], ["time", "id"], before=40, after=3)
    result_df = groups.slide(
        lambda df: df.withColumns(build_window_columns(groups.window))
    )
    result_df = groups.with_totals(
        groups.with_running_sums(result_df, {"so_far": F.col("amount")}),
        {"mean": F.avg("amount")},
    )

    plain_window = Window.partitionBy("key").orderBy("time", "id")
    aggregates = {
        "so_far": F.sum("amount").over(plain_window),
        "mean": F.avg("amount").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        result_df.drop(CHUNK_COL),
        skewed.withColumns(build_window_columns(plain_window) | aggregates),
    )


def test_row_index_is_global_without_partition_keys(skewed, as_if_large):
    indexed_df = add_row_index(skewed.repartition(5), [], ["id"], "position")
    assert_same_rows(
        indexed_df.select("id", "position"), [(n, n) for n in range(1_500)]
    )


def test_row_index_is_stable_after_shuffle_output_loss(spark, skewed, as_if_large):
    indexed_df = add_row_index(skewed, ["key"], ["time", "id"], "position")
    original_rows = indexed_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(indexed_df.collect(), original_rows)


def test_only_hot_key_rows_are_materialized(spark, skewed, as_if_large):
    groups = OrderedGroups(skewed, ["key"], ["time", "id"])
    materialized_dfs = [
        spark.read.parquet(path) for path in groups.hot_rows.inputFiles()
    ]
    assert (
        sum(df.count() for df in materialized_dfs if df.columns == skewed.columns)
        == 1_000
    )
    assert not OrderedGroups(
        skewed.where("id % 3 = 2"), ["key"], ["time", "id"]
    ).rows.inputFiles()


def test_rate_lineups_uses_one_shuffle_join_without_broadcast(spark, as_if_large):
    players_df = spark.range(3_000).selectExpr(
        "id as player_id", "id as salary", "double(1) as fantasy_points"
    )
    lineup_expr = "to_json(array_append(sequence(id + 1, id + 7), 0L)) as lineup"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rated_df = rate_lineups(
            spark.range(2_000).selectExpr("id as entry_id", lineup_expr), players_df
        )
        assert (
            len(
                re.findall(
                    "SortMergeJoin|ShuffledHashJoin", get_executed_plan(rated_df)
                )
            )
            == 1
        )
    assert_same_rows(
        [row[:4] for row in rated_df.collect()],
        [(n, "rated", 7 * n + 28, 8.0) for n in range(2_000)],
    )


def test_histograms_do_not_shuffle_by_value(skewed):
    assert not re.search(
        r"hashpartitioning\([^)]*value",
        get_executed_plan(histograms({"skewed": skewed})),
    )
