"""Tests for the utilities that keep query plans scalable."""

import json
import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from crawlweave import configure
from crawlweave.operators.graph.traversal import supporters
from crawlweave.operators.search.index import build_postings
from crawlweave.plans import lineage, propagation, skew
from crawlweave.plans.concurrency import run_concurrently
from crawlweave.plans.ordering import top_k_per_group, with_running_aggregates
from crawlweave.plans.skew import lookup_join
from crawlweave.queries import batches, scheduling
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def large_scale(spark):
    """Return a session configured to produce cluster-scale plans on kilobytes of data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return configure(session)


@pytest.fixture
def hot_rows(large_scale):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return large_scale.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_applies_between_aggregations_on_join_key(large_scale, hot_rows, how):
    lookup_df = (
        large_scale.range(0, 60_000, 2).groupBy(F.col("id").alias("key")).count()
    )
    joined_df = lookup_join(hot_rows, lookup_df, "key", how)
    aggregated_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_top_k_applies_group_limit_before_shuffle(hot_rows):
    plan = get_physical_plan(top_k_per_group(hot_rows, ["key"], ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_top_k_applies_large_limit_to_subgroups_first(hot_rows):
    top_k_df = top_k_per_group(hot_rows, ["key"], ["id"], 5000)
    assert re.search(
        r"Exchange hashpartitioning\(key#\w+, _part", get_physical_plan(top_k_df)
    )
    hot_key_rows = top_k_df.filter("key = 0")["id", "position"].collect()
    assert sorted(hot_key_rows) == [(3 * i, i + 1) for i in range(5000)]


def test_many_to_many_join_distributes_hot_key_across_partitions(hot_rows, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 32)
    left_df = hot_rows.filter("id < 3000")
    right_df = hot_rows.filter("id < 900").toDF("other", "key")
    joined_df = skew.many_to_many_join(left_df, right_df, "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 1000 * 300 + 600
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_running_aggregates_carry_across_partitions(large_scale):
    rng = random.Random(5)
    group_sizes = {"hot": 300, "small": 7, "single": 1, "warm": 60}
    values = {
        key: [rng.choice([None, *range(99)]) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [
        (key, position, value)
        for key in group_sizes
        for position, value in enumerate(values[key])
    ]
    df = large_scale.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, v int"
    )
    actual_df = with_running_aggregates(
        df, ["key"], ["place"], total=("sum", "v"), low=("min", "v"), high=("max", "v")
    )

    def build_expected_row(key, position, value):
        preceding = [v for v in values[key][:position] if v is not None]
        return (
            key,
            position,
            value,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )

    assert len(actual_df.inputFiles()) > len(group_sizes)
    assert_same_rows(actual_df.collect(), [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("hub_degree, shuffles, caches", [(1000, 1, 1), (14, 2, 3)])
def test_superstep_shuffles_only_messages_and_hub_values(
    spark, monkeypatch, hub_degree, shuffles, caches
):
    monkeypatch.setattr(propagation, "HUB_DEGREE", hub_degree)
    edges_df = spark.range(100).selectExpr("id % 7 AS source", "id AS destination")
    with propagation.prepared_graph(edges_df) as graph:
        nodes_df = lineage.checkpoint(graph.nodes())
        nodes_df = lineage.checkpoint(graph.exchange(nodes_df, "count(*) AS first"))
        superstep_df = graph.exchange(nodes_df, "count(*) AS second")
        operators = json.loads(
            superstep_df._jdf.queryExecution().executedPlan().toJSON()
        )
    op_counts = Counter(operator["class"].rpartition(".")[2] for operator in operators)
    assert (op_counts["ShuffleExchangeExec"], op_counts["InMemoryTableScanExec"]) == (
        shuffles,
        caches,
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert not graph.edges.is_cached


def test_graph_iteration_does_not_modify_caller_session(spark):
    edges_df = spark.range(9).selectExpr("id AS source", "id + 1 AS destination")
    original_conf = spark.conf.getAll
    with propagation.prepared_graph(edges_df):
        assert spark.conf.getAll == original_conf
    assert supporters(edges_df).sparkSession is spark


def test_hub_edges_are_distributed_across_partitions(hot_rows, monkeypatch):
    monkeypatch.setattr(propagation, "HUB_DEGREE", 200)
    monkeypatch.setattr(propagation, "MAX_PARTITION_ROWS", 4_000)
    with propagation.prepared_graph(hot_rows.toDF("destination", "source")) as graph:
        partition_sizes = [
            row["count"]
            for edges_df in (graph.edges, graph.hub_edges)
            for row in edges_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) <= 4_000


def test_batch_validation_uses_single_shuffle(spark, awkward):
    assert (
        get_physical_plan(batches.accepted_records(spark, awkward.path)).count(
            "Exchange"
        )
        == 1
    )


def test_build_postings_does_not_shuffle(spark):
    text_exprs = (
        f"string(id) AS {field}" for field in ("title", "description", "content")
    )
    assert "Exchange" not in get_physical_plan(
        build_postings(spark.range(9).selectExpr("id AS url_id", *text_exprs))
    )


def test_reports_do_not_read_page_content(spark, awkward):
    assert "content" not in get_physical_plan(
        scheduling.host_crawl_summary(spark, awkward.path)
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = lineage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_table():
        return lineage.materialize(spark.range(1, numPartitions=1))

    unscoped_df = create_table()
    with lineage.scratch_scope(spark):
        scoped_files = [
            df.inputFiles()[0]
            for df in run_concurrently(spark, [create_table, create_table])
        ]
    assert not any(Path(urlparse(file).path).exists() for file in scoped_files)
    assert unscoped_df.count() == 1


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_configure_preserves_user_settings(large_scale):
    threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    assert large_scale.conf.get(threshold_key) == "8k"


def test_tables_are_written_with_zstd_compression(spark):
    (file,) = lineage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.endswith(".zstd.parquet")
