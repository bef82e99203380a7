"""Build link graphs in which page aliases (redirects and former titles) resolve to the canonical page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.graph.chains import resolve_chains
from linkloom.operators.revision_ranking import get_snapshot_edges
from linkloom.plans.lineage import store
from linkloom.plans.skew import balanced_join, first_per_group

MAX_REDIRECT_WORDS = 5


def is_redirect() -> Column:
    """Return a predicate matching redirects: pages with exactly one link and at most `MAX_REDIRECT_WORDS` words."""
    return F.expr(f"size(main) = 1 AND (word_count <= {MAX_REDIRECT_WORDS}) IS TRUE")


def resolve_redirects(snapshot: DataFrame) -> DataFrame:
    """Return (title, final_title, hops, is_circular) per redirect; `final_title` and `hops` are null if circular."""
    redirects = snapshot.filter(is_redirect()).selectExpr("title", "main[0] AS target")
    return resolve_chains(redirects).selectExpr(
        "title",
        "if(arrived, target, NULL) AS final_title",
        "if(arrived, hops, NULL) AS hops",
        "NOT arrived AS is_circular",
    )


def redirect_defects(snapshot: DataFrame) -> DataFrame:
    """Return (title, defect, final_title, hops) for circular, broken or multi-hop redirects."""
    # Join circular redirects on their own title, since null join keys would skew a single partition.
    redirects = resolve_redirects(snapshot).withColumn(
        "page", F.coalesce("final_title", "title")
    )
    joined = balanced_join(
        redirects,
        snapshot.selectExpr("title AS page", "true AS has_article"),
        "page",
        "left",
    )
    return joined.selectExpr(
        "title",
        """CASE WHEN is_circular THEN 'circular'
                WHEN has_article IS NULL THEN 'broken'
                WHEN hops > 1 THEN 'chained' END AS defect""",
        "final_title",
        "hops",
    ).filter("defect IS NOT NULL")


def graph_without_redirects(snapshot: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return article links (src, dst, weight), replacing the resolved `redirects` with their final targets.

    A link into a redirect cycle gets a null `dst`, so its source stays in the graph but the link is not counted.
    """
    articles = snapshot.filter(~is_redirect())
    return _resolve_link_aliases(
        articles, redirects.selectExpr("title AS dst", "final_title AS leads_to")
    )


def graph_with_renames_merged(revisions: DataFrame) -> DataFrame:
    """Return the links (src, dst, weight) between the articles' current titles.

    Each title maps to the article that used it most recently. If several articles share a current
    title, the links come from the most recently edited one.
    """
    latest_first = [F.desc("rev_id")]
    latest = store(
        first_per_group(
            revisions.select("article_id", "rev_id", "title", "main"),
            ["article_id"],
            latest_first,
        )
    )
    owners = revisions.groupBy(F.col("title").alias("dst")).agg(
        F.max_by("article_id", "rev_id").alias("article_id")
    )
    title_mapping = balanced_join(
        owners, latest.selectExpr("article_id", "title AS leads_to"), "article_id"
    )
    former_titles = store(
        title_mapping.filter("dst <> leads_to").select("dst", "leads_to")
    )
    return _resolve_link_aliases(
        first_per_group(latest, ["title"], latest_first), former_titles
    )


def _resolve_link_aliases(snapshot: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each link target that matches a `dst` in `aliases` with its `leads_to` value."""
    # Join articles without links on their own title, since null join keys would skew a single partition.
    links = (
        get_snapshot_edges(snapshot)
        .groupBy("src", F.coalesce("dst", "src").alias("link"))
        .agg(F.count("dst").alias("weight"))
        .withColumnRenamed("link", "dst")
    )
    return balanced_join(
        links, aliases.withColumn("is_alias", F.lit(True)), "dst", "left"
    ).selectExpr(
        "src",
        "CASE WHEN weight = 0 THEN NULL WHEN is_alias THEN leads_to ELSE dst END AS dst",
        "weight",
    )
