"""Approximate queries and ML models. They have no exact expected output, so tests check their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import betweenness, paths, walks
from linkloom.jobs import models
from linkloom.learning import embeddings, link_farms
from linkloom.operators import sketches
from linkloom.queries.common import CUTOFF
from linkloom.session import new_scratch_path
from linkloom.sources.tables import read_table, write_table


def approx_distinct_linkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages that have ever linked to each page."""
    return sketches.estimate_distinct_linkers(read_table(spark, data_dir, "revisions"))


def approx_heavy_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pages that receive a large share of all links in the revision history."""
    return sketches.find_frequent_link_targets(read_table(spark, data_dir, "revisions"))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's percentile rank among the saved scores."""
    return sketches.add_score_percentiles(read_table(spark, data_dir, "saved_scores"))


def approx_personalized_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, return the top other pages by approximate personalized PageRank."""
    return walks.personalized_rank(read_table(spark, data_dir, "edge_list"))


def approx_inbound_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages that can reach each page within three hops."""
    return paths.inbound_reach(read_table(spark, data_dir, "edge_list"))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's betweenness centrality."""
    return betweenness.betweenness(read_table(spark, data_dir, "edge_list"))


def minor_edit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each edit since the cutoff is minor, training on earlier minor-edit flags."""
    return models.classify_edits(
        spark,
        f"{data_dir}/revisions.parquet",
        new_scratch_path(spark, "minor-edits"),
        CUTOFF,
    )


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five links that each page is likely to gain after the cutoff."""
    return models.suggest_links(
        spark,
        f"{data_dir}/revisions.parquet",
        new_scratch_path(spark, "new-links"),
        CUTOFF,
    )


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each page created since the cutoff."""
    return models.suggest_categories(
        spark,
        f"{data_dir}/revisions.parquet",
        new_scratch_path(spark, "categories"),
        CUTOFF,
    )


def page_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write low-dimensional page embeddings in which linked pages are close together."""
    vectors = embeddings.page_embeddings(read_table(spark, data_dir, "edge_list"))
    return write_table(vectors, new_scratch_path(spark, "embeddings"))


def link_farm_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of pages that one editor linked to the same target, and score each as a potential link farm."""
    return link_farms.detect_link_farms(read_table(spark, data_dir, "revisions"))


def farm_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page of the patrolled wiki is in a link farm, training on page reviews."""
    log_path = f"{data_dir}/patrolled_revisions.parquet"
    reviews_path = f"{data_dir}/page_reviews.parquet"
    return models.find_farm_pages(
        spark, log_path, reviews_path, new_scratch_path(spark, "farm-pages")
    )
