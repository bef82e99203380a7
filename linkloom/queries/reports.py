"""Reports on the current wiki snapshot and on score attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import aliases, reports
from linkloom.queries.common import read_current_pages
from linkloom.queries.rankings import rank_contributions
from linkloom.sources.tables import read_table


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three inbound links that contribute the most to each page's score."""
    return reports.get_top_contributors(rank_contributions(spark, data_dir))


def category_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring pages per category, with the category's total score."""
    return reports.get_top_pages_by_category(
        read_current_pages(spark, data_dir), read_table(spark, data_dir, "saved_scores")
    )


def external_host_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each external host by summing the scores of the pages that link to it."""
    return reports.score_external_hosts(
        read_current_pages(spark, data_dir), read_table(spark, data_dir, "saved_scores")
    )


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets that don't exist, with the count and total score of the pages linking to them."""
    return reports.find_wanted_pages(
        read_current_pages(spark, data_dir), read_table(spark, data_dir, "saved_scores")
    )


def orphan_and_dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with no inbound links or no outbound links, ignoring self-loops."""
    return reports.find_orphans_and_dead_ends(read_current_pages(spark, data_dir))


def redirect_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular, broken and chained redirects, which trap or leak score."""
    return aliases.redirect_defects(read_current_pages(spark, data_dir))


def item_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references to each category, image, template, external URL and page in another namespace."""
    return reports.count_item_usage(read_current_pages(spark, data_dir))
