"""Individual stages of the ranking pipelines, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.text import join_with_spaces
from linkloom.operators import edges, ranking, snapshots
from linkloom.queries.common import CUTOFF, read_current_pages
from linkloom.sources import dump
from linkloom.sources.tables import read_table


def extract_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article links from each valid dump record, preserving order and duplicates."""
    links = dump.extract_outlinks(
        dump.split_chunks_into_records(read_table(spark, data_dir, "dump_chunks"))
    )
    return links.select("rev_id", "title", join_with_spaces("main").alias("outlinks"))


def revisions_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions with a timestamp before the cutoff."""
    return snapshots.filter_revisions_before(
        read_table(spark, data_dir, "revisions"), CUTOFF
    ).select("rev_id", "title", "ts")


def pages_with_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have outlinks as of the cutoff and can therefore contribute score."""
    snapshot = snapshots.get_snapshot_as_of(
        read_table(spark, data_dir, "revisions"), CUTOFF
    )
    return snapshots.filter_pages_with_outlinks(snapshot).select(
        "title", "rev_id", join_with_spaces("main").alias("outlinks")
    )


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per link in the latest revisions, including duplicates and self-loops."""
    return edges.link_edges(read_current_pages(spark, data_dir))


def first_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges from each article's first link to its other links, as of the cutoff."""
    return edges.first_link_edges(
        snapshots.get_snapshot_as_of(read_table(spark, data_dir, "revisions"), CUTOFF)
    )


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove self-loops from the edge list, keeping duplicate edges."""
    return edges.drop_self_loops(read_table(spark, data_dir, "edge_list"))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid edges in the edge list, keeping self-loops."""
    return edges.deduplicate_edges(
        edges.valid_edges(read_table(spark, data_dir, "edge_list"))
    )


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each current page that has outlinks."""
    return edges.compute_out_degree(link_edges(spark, data_dir))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial score of every page in the edge list."""
    return ranking.initialize_ranks(
        edges.valid_edges(read_table(spark, data_dir, "edge_list"))
    )
