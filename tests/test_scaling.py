"""Tests for the operators that distribute large and skewed inputs across tasks."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc,
    expr,
    ntile,
    rank,
    row_number,
    spark_partition_id,
)

from airlytics.cli import get_named_queries
from airlytics.operators.components import connected_components
from airlytics.operators.joins import Lookup
from airlytics.operators.ranking import (
    equal_count_group,
    with_row_number,
    with_descending_rank,
)
from airlytics.plans import reports
from airlytics.session import session_settings
from airlytics.storage.scratch import ensure_checkpoint_root
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    group_by_key,
    rows,
)

REPORTS = [
    name
    for name, query in get_named_queries().items()
    if query.__module__ == reports.__name__
]


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 1000) END")
    return spark.range(0, 12_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def labels(spark):
    return spark.range(800).selectExpr("string(id) AS key", "repeat('x', 100) AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_plain_join(as_if_large, skewed, labels, how):
    joined_df = Lookup(labels, ["key"]).join(skewed, how)
    assert_same_rows(rows(joined_df), rows(skewed.join(labels, "key", how)))


def test_lookup_matches_int_and_long_join_keys(spark, as_if_large):
    int_keys_df = spark.range(100).selectExpr("int(id % 20) AS id")
    assert Lookup(spark.range(20), ["id"]).join(int_keys_df, "inner").count() == 100


def test_hot_and_null_keys_are_spread_across_partitions(as_if_large, skewed, labels):
    sizes_df = (
        Lookup(labels, ["key"]).join(skewed).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in rows(sizes_df)) <= 12_000 / 8


@pytest.mark.parametrize(("threshold", "shuffles"), [("1MB", False), ("64k", True)])
def test_broadcast_depends_on_measured_lookup_size(
    spark, skewed, labels, plan_of, threshold, shuffles
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "SortMergeJoin" in plan_of(Lookup(labels, ["key"]).join(skewed))
        ) == shuffles


@pytest.mark.parametrize("by", [[], ["year"]])
def test_distributed_ranking_matches_window_functions(spark, as_if_large, by):
    rng = random.Random(3)
    values = [rng.choice([None, 5.0, rng.randrange(40) / 2]) for _ in range(500)]
    data = [(n, 2020 + n % 3, value) for n, value in enumerate(values)] + [
        (-1, 2030, 1.0)
    ]
    input_df = make_df(spark, "id long, year int, value double", data)
    order_cols = ["value", "id"]
    window = Window.partitionBy(*by)
    ranked_df = with_descending_rank(
        with_row_number(input_df, order_cols, by), "value", by
    )
    expected_df = input_df.select(
        "id",
        row_number().over(window.orderBy(*order_cols)),
        rank().over(window.orderBy(desc("value"))),
        *(
            ntile(buckets).over(window.orderBy(*order_cols))
            for buckets in (1, 4, 7, 600)
        ),
    )
    actual_df = ranked_df.select(
        "id", "position", "rank", *map(equal_count_group, (1, 4, 7, 600))
    )
    assert_same_rows(rows(actual_df), rows(expected_df))


@pytest.mark.parametrize("edges_per_task", [200, 10_000])
def test_connected_components_span_partitions_for_any_topology(
    spark, as_if_large, edges_per_task
):
    chain_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(-1, -n) for n in range(2, 700)]
    edges = [*chain_edges, *star_edges, (5000, 5001), (5001, 5000), (6000, 6000)]
    random.Random(5).shuffle(edges)
    edges_df = make_df(spark, "a long, b long", edges).repartition(8)
    components_df = connected_components(edges_df, edges_per_task)
    members = group_by_key((component, node) for node, component in rows(components_df))
    expected = [list(range(-699, 0)), list(range(1501)), [5000, 5001], [6000]]
    assert sorted(map(sorted, members.values())) == expected


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(
    spark, small_dir, plan_of, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    plan = plan_of(getattr(reports, name)(spark, small_dir)) + "".join(plans)
    assert "city_day.parquet" in plan
    assert not re.search(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )


def test_city_lookup_pushes_down_filter_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(reports.city_lookup(spark, small_dir, "Ashby"))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "EqualTo(city,Ashby)" in line for line in pushed_filters
    )
    assert not re.search(r"ReadSchema: .*(pm25|pm10|no2)", plan)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
