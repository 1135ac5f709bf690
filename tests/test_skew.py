"""Test correctness and partition balance when one hot key holds a third of all rows."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.ordering import write_key_ordered
from tableferry.operators.running import after, before, compute_running_totals
from tableferry.operators.skew import fits_broadcast, lookup_join, measure_skew
from tableferry.settings import GROUP_ROWS
from tableferry.workspace import save
from tests.workbench import get_query_plan, collect_sorted_rows

N_ROWS = 6_000


@pytest.fixture
def skewed(spark, configure, as_if_huge) -> DataFrame:
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(GROUP_ROWS.name, 500)
    group_expr = (
        "CASE WHEN id % 3 = 0 THEN 17 WHEN id % 100 > 0 THEN id % 997 END AS grp"
    )
    return spark.range(N_ROWS, numPartitions=12).selectExpr("id", group_expr)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    All columns are collected so that the optimizer cannot prune any step of the plan.
    """
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_measure_skew_flags_only_hot_key(skewed):
    is_heavy = measure_skew(skewed, ["grp"]).is_heavy
    assert collect_sorted_rows(skewed.where(is_heavy).select("grp").distinct()) == [
        (17,)
    ]
    assert measure_skew(skewed, ["id"]).is_heavy is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(1, 997, 2).selectExpr("id AS grp", "-id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["grp"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "grp", how)
    )
    assert get_max_partition_share(joined_df) < 0.3
    assert "Broadcast" not in get_query_plan(joined_df)


def test_lookup_join_broadcasts_only_when_measured_size_is_small(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10kb")
    large_df = spark.range(100_000)
    small_df = large_df.selectExpr("id % 5 AS id").distinct()
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(large_df, small_df, ["id"], "inner")
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(large_df, large_df.distinct(), ["id"], "inner")
    )


def test_small_file_with_many_rows_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10kb")
    compressed_df = save(spark.range(100_000).selectExpr("id div 1000 AS id")).rows
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in compressed_df.inputFiles()
        )
        < 10_000
    )
    assert not fits_broadcast(compressed_df) and fits_broadcast(
        compressed_df.distinct()
    )


@pytest.mark.parametrize("by", [["grp"], []], ids=["grouped", "global"])
def test_running_totals_match_window_functions_and_split_hot_key(skewed, by):
    totals_df = compute_running_totals(
        skewed,
        by=by,
        order="id",
        total=before("sum", "id"),
        following=after("min", "id"),
    )
    window = Window.partitionBy(*by).orderBy("id")
    expected_df = skewed.select(
        "*", F.sum("id").over(window) - F.col("id"), F.lead("id").over(window)
    )
    assert collect_sorted_rows(
        totals_df, "id", "grp", "total", "following"
    ) == collect_sorted_rows(expected_df)
    assert get_max_partition_share(totals_df) < 0.3


def test_hot_key_rows_are_deduplicated_before_shuffle(skewed):
    duplicates_df = skewed.selectExpr("grp", "IF(grp = 17, 0, id) AS id")
    totals_df = compute_running_totals(
        duplicates_df, by=["grp"], order="id", place=before("sum", "1")
    )
    assert collect_sorted_rows(totals_df.where("grp = 17"), "id", "place") == [(0, 0)]
    assert "REPARTITION" not in get_query_plan(totals_df)


def test_ordered_write_splits_hot_key_across_files(skewed, tmp_path):
    write_key_ordered(skewed.dropna(), "grp", tmp_path / "ordered")
    paths = sorted((tmp_path / "ordered").glob("part-*"))
    keys_per_file = [pq.read_table(path)["grp"].to_pylist() for path in paths]
    written_keys = [key for keys in keys_per_file for key in keys]
    assert (
        written_keys == sorted(written_keys)
        and len(written_keys) == skewed.dropna().count()
    )
    assert max(map(len, keys_per_file)) < 0.3 * N_ROWS
    for prev_keys, next_keys in pairwise(filter(None, keys_per_file)):
        assert prev_keys[-1] < next_keys[0] or len({*prev_keys, *next_keys}) == 1


def test_ordered_write_puts_hot_null_key_in_separate_files(skewed, tmp_path):
    write_key_ordered(
        skewed.selectExpr("nullif(grp, 17) AS grp"), "grp", tmp_path / "ordered"
    )
    paths = sorted((tmp_path / "ordered").glob("part-*"))
    key_sets = [set(pq.read_table(path)["grp"].to_pylist()) for path in paths]
    assert key_sets[0] == key_sets[1] == {None} and all(
        keys == {None} for keys in key_sets if None in keys
    )
