"""Tests for skew handling correctness and query plan scalability."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkloom.operators import history, rank_state, ranking, snapshots
from linkloom.plans import lineage, skew
from linkloom.plans.ordered import OrderedGroups
from linkloom.plans.routing import routed
from linkloom.queries import reports
from linkloom.session import session_settings, get_shared_dir
from linkloom.sources import dump
from linkloom.sources.folders import exists
from linkloom.sources.state_files import read_rank_state
from linkloom.sources.tables import EDGES, read_table
from tests.compare import assert_same_rows
from tests.made_up import CUTOFF

ITEMS_SCHEMA = "key string, step bigint, value bigint"


def explain_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def skewed_items(count: int) -> list[tuple]:
    rng = random.Random(0)
    keys = [
        "hot" if rng.random() < 0.5 else f"key {rng.randrange(count // 3)}"
        for _ in range(count)
    ]
    return [
        (key, step, rng.choice([None] * 5 + [step])) for step, key in enumerate(keys)
    ]


@pytest.mark.parametrize("copies", [0, 1, 200])
def test_split_windows_match_unsplit_windows(frame, as_if_huge, copies):
    items = skewed_items(300)
    groups = OrderedGroups(
        frame(items + items[7:8] * copies, ITEMS_SCHEMA), ["key"], ["step"]
    )
    annotated_df = groups.annotate(
        position=True, previous=["value"], following=["value"], last_known=["value"]
    )
    window = Window.partitionBy("key").orderBy("step")
    functions = [
        F.row_number(),
        F.lag("value"),
        F.lead("value"),
        F.last("value", ignorenulls=True),
    ]
    assert groups.is_split
    expected_df = frame(items, ITEMS_SCHEMA).select(
        "*", *(function.over(window) for function in functions)
    )
    assert_same_rows(annotated_df.collect(), expected_df.collect())


def test_run_size_is_bounded_for_hot_keys_and_duplicates(frame, as_if_huge):
    items = skewed_items(3000)
    runs_df = OrderedGroups(
        frame(items + items[:1] * 1500, ITEMS_SCHEMA), ["key"], ["step"]
    ).in_runs()
    assert max(Counter(runs_df.select("key", "run").collect()).values()) < 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(frame, as_if_huge, how):
    facts_df = frame([*skewed_items(300), (None, -1, 0)], ITEMS_SCHEMA)
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("key 3", 3), ("unused", 4), (None, 5)],
        "key string, found bigint",
    )
    assert_same_rows(
        skew.balanced_join(facts_df, lookup_df, "key", how).collect(),
        facts_df.join(lookup_df, "key", how).collect(),
    )


def test_hot_join_key_is_spread_across_partitions(spark, frame, as_if_huge):
    facts_df = frame(skewed_items(3000), ITEMS_SCHEMA)
    lookup_df = frame([("hot", 1)], "key string, found bigint")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for join in (skew.balanced_join, skew.pairing_join):
            partition_sizes = Counter(
                join(facts_df, lookup_df, "key")
                .select(F.spark_partition_id())
                .collect()
            )
            assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_fact_table_is_evaluated_once_and_uniform_keys_are_not_salted(
    spark, frame, as_if_huge
):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda step: udf_calls.add(1) or step, "bigint")
    facts_df = frame(skewed_items(300), ITEMS_SCHEMA).withColumn(
        "step", counting_udf("step")
    )
    lookup_df = frame([("hot", 1)], "key string, found bigint")
    assert (
        len(skew.balanced_join(facts_df, lookup_df, "key", "left").collect())
        == udf_calls.value
        == 300
    )
    uniform_join_df = skew.balanced_join(
        spark.range(100).selectExpr("string(id) AS key"), lookup_df, "key"
    )
    assert (
        "_salt" not in explain_plan(uniform_join_df)
        and explain_plan(uniform_join_df).count("Exchange") == 2
    )


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    persistent_df = lineage.store(spark.range(3))
    with lineage.temporary_tables(spark):
        temp_df = lineage.store(persistent_df)
        result_df = lineage.cut(temp_df)
    assert (
        not any(exists(spark, file) for file in temp_df.inputFiles())
        and result_df.count() == persistent_df.count() == 3
    )


@pytest.mark.parametrize(
    "query",
    [reports.category_top_pages, reports.external_host_scores, reports.item_usage],
)
def test_reports_prune_unused_links_column(spark, odd_dir, as_if_huge, query):
    assert "main:array" not in explain_plan(query(spark, odd_dir), "formatted")


def test_single_iteration_scans_and_shuffles_state_once(spark, tmp_path, as_if_huge):
    (tmp_path / "state").write_text("A\t1 B")
    plan = explain_plan(
        rank_state.run_rank_iteration(read_rank_state(spark, str(tmp_path)))
    )
    assert plan.count("FileScan text") == plan.count("Exchange") == 1


def test_hot_source_is_spread_across_partitions_and_shares_sum_to_one(
    frame, as_if_huge
):
    edges_df = frame(
        [(key, f"page {step}") for key, step, _ in skewed_items(3000)], EDGES
    )
    with routed(edges_df.withColumn("weight", F.lit(1.0))) as graph:
        hot_edges = (
            graph.edges.filter("src = 'hot'")
            .select("share", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert sum(row.share for row in hot_edges) == pytest.approx(1)
    assert max(Counter(row.task for row in hot_edges).values()) < len(hot_edges) / 4


def test_skewed_graph_reuses_cached_edges_in_every_iteration(frame, as_if_huge):
    edges_df = frame(
        [(key, f"page {step}") for key, step, _ in skewed_items(3000)], EDGES
    )
    with routed(ranking.build_graph_with_self_loops(edges_df)) as graph:
        plan = explain_plan(
            lineage.chain(
                lineage.cut(ranking.initialize_source_scores(graph)),
                ranking.iteration(graph),
                3,
            )
        )
    assert graph.hot_sources is not None
    assert plan.count("InMemoryTableScan") == 3


def test_iteration_shuffles_only_partial_sums(spark, frame):
    conf_before = spark.conf.getAll
    with routed(
        ranking.build_graph_with_self_loops(frame(["AB", "BC", "CA"], EDGES))
    ) as graph:
        step = ranking.iteration(graph)
        scores_df = lineage.iterate(ranking.initialize_source_scores(graph), step, 7)
        plan = explain_plan(lineage.chain(scores_df, step, 3))
    assert (
        plan.count("ENSURE_REQUIREMENTS")
        == plan.count("partial_sum")
        == plan.count("InMemoryTableScan")
        == 3
    )
    assert "Broadcast" not in plan and "Join" not in explain_plan(scores_df)
    assert spark.conf.getAll == conf_before and not graph.edges.storageLevel.useMemory


def test_ranking_recovers_from_loss_of_cached_blocks_and_shuffle_files(spark, frame):
    edges_df = frame(["AB", "AC", "BC", "CA", "DC"], EDGES)
    original_checkpoint = lineage.cut

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return checkpointed_df

    with mock.patch.object(lineage, "cut", checkpoint_and_simulate_executor_loss):
        recovered_df = ranking.rank_all_pages(edges_df, 7)
    assert_same_rows(
        recovered_df.collect(), ranking.rank_all_pages(edges_df, 7).collect()
    )


def test_snapshot_prunes_scan_and_reduces_before_single_shuffle(spark, odd_dir):
    snapshot_df = snapshots.get_snapshot_as_of(
        read_table(spark, odd_dir, "revisions"), CUTOFF
    ).select("title", "main")
    formatted_plan = explain_plan(snapshot_df, "formatted")
    assert "LessThan(ts," in formatted_plan
    assert (
        "ReadSchema: struct<rev_id:bigint,title:string,ts:timestamp,main:array<string>>"
        in formatted_plan
    )
    assert explain_plan(snapshot_df).count(
        "Exchange"
    ) == 1 and "row_number(), 1, Partial" in explain_plan(snapshot_df)


def test_unskewed_history_is_shuffled_and_sorted_once(spark, odd_dir):
    plan = explain_plan(
        history.count_link_changes(read_table(spark, odd_dir, "revisions"))
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_only_required_record_lines_are_tokenised(spark, odd_dir):
    plan = explain_plan(
        dump.extract_outlinks(
            dump.split_chunks_into_records(read_table(spark, odd_dir, "dump_chunks"))
        )
    )
    assert (
        plan.count("regexp_extract_all") == 2
        and "Exchange" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session)
