"""Link graph structure queries: degrees, adjacency lists, components, paths and page similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import chains, cocitation, cohesion, components, paths, similarity
from linkloom.operators import edges
from linkloom.queries.common import read_current_pages
from linkloom.session import new_scratch_path
from linkloom.sources.tables import read_table, write_table


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted adjacency list for each source page."""
    return edges.build_adjacency_lists(read_table(spark, data_dir, "edge_list"))


def adjacency_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted adjacency lists in slices of 500 targets to keep row size bounded."""
    return edges.build_adjacency_slices(read_table(spark, data_dir, "edge_list"))


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's out-degree and in-degree, with and without duplicate edges."""
    return edges.compute_page_degrees(read_table(spark, data_dir, "edge_list"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions, which show the skew caused by hubs."""
    return edges.compute_degree_distribution(read_table(spark, data_dir, "edge_list"))


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlink ("what links here") index in slices of 500 source pages."""
    return write_table(
        edges.build_backlink_index(read_table(spark, data_dir, "edge_list")),
        new_scratch_path(spark, "backlinks"),
    )


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages most frequently co-cited with each page."""
    return cocitation.cocited_pages(read_table(spark, data_dir, "edge_list"))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return cohesion.triangle_counts(read_table(spark, data_dir, "edge_list"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number in the k-core decomposition."""
    return cohesion.core_numbers(read_table(spark, data_dir, "edge_list"))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page communities using label propagation."""
    return cohesion.communities(read_table(spark, data_dir, "edge_list"))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weak_components(read_table(spark, data_dir, "edge_list"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strong_components(read_table(spark, data_dir, "edge_list"))


def clicks_to_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance and next hop to the page with the highest in-degree."""
    return paths.shortest_paths_to_page(read_table(spark, data_dir, "edge_list"))


def first_link_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the chain of first links from each article and return where it ends."""
    return chains.first_link_chains(read_current_pages(spark, data_dir))


def similar_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with near-duplicate link sets, such as bulk-created stubs that boost the same targets."""
    return similarity.similar_link_sets(read_current_pages(spark, data_dir))


def equal_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with identical link sets, each with its group's minimum title and page count."""
    return similarity.equal_link_groups(read_current_pages(spark, data_dir))
