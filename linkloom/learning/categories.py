"""Category suggestions for new pages, based on the categories of existing pages with shared mentions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.times import cutoff_literal
from linkloom.plans.lineage import checkpoint_with_metrics, store
from linkloom.plans.skew import balanced_join, first_per_group

log = logging.getLogger(__name__)

# Minimum smoothed fraction of mentioning pages that must be in a category for a mention to count as evidence.
MIN_EVIDENCE = 0.15


@dataclass(frozen=True)
class HitRates:
    """Hit rates on categorised new pages, for the model and the most-frequent-category baseline."""

    model: float | None
    baseline: float | None


def fit_category_evidence(old_pages: DataFrame) -> DataFrame:
    """Return (mention, category, evidence), where evidence is a smoothed estimate of P(category | mention).

    A page's mentions are its link targets and its own title. One table therefore covers the categories
    of the page itself, of the pages that link to it, and so of pages with shared link targets.
    """
    mentions = _explode_mentions(old_pages.filter(F.size("category") > 0))
    totals = store(mentions.groupBy("mention").agg(F.count("*").alias("total")))
    mention_categories = mentions.selectExpr(
        "mention", "explode(array_distinct(category)) AS category"
    )
    return (
        balanced_join(
            mention_categories.groupBy("mention", "category").count(), totals, "mention"
        )
        .selectExpr("mention", "category", "count / (total + 1) AS evidence")
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )


def predict_categories(pages: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return (title, suggested) with each page's top-scoring category. Pages without evidence are omitted."""
    votes = balanced_join(
        _explode_mentions(pages.select("title", "main")), evidence, "mention"
    )
    # Decimal sums are exact, so ties don't depend on the order of addition.
    totals = votes.groupBy("title", "category").agg(
        F.expr("sum(CAST(evidence AS decimal(7, 6))) AS total")
    )
    top_categories = first_per_group(totals, ["title"], [F.desc("total"), "category"])
    return top_categories.selectExpr("title", "category AS suggested")


def suggest_categories(
    revisions: DataFrame, cutoff: str | datetime
) -> tuple[DataFrame, HitRates]:
    """Return (title, suggested, hit) for pages created at or after the cutoff, along with the hit rates.

    A new page's own categories are used only for evaluation. Pages without evidence fall back to the
    most frequent category among the old pages.
    """
    is_old = (F.min("ts") < cutoff_literal(cutoff)).alias("is_old")
    latest_revision = F.max_by(F.struct("main", "category"), "rev_id").alias("newest")
    pages = store(
        revisions.groupBy("title")
        .agg(is_old, latest_revision)
        .select("title", "is_old", "newest.*")
    )
    old_pages = pages.filter("is_old")
    new_pages = pages.filter("NOT is_old")
    category_counts = (
        old_pages.selectExpr("explode(array_distinct(category)) AS category")
        .groupBy("category")
        .count()
    )
    most_frequent = category_counts.orderBy(F.desc("count"), "category").first()
    fallback = F.lit(most_frequent.category if most_frequent else None).cast("string")

    suggested = F.coalesce("suggested", fallback)
    has_categories = F.size("category") > 0
    evaluated = new_pages.join(
        predict_categories(new_pages, store(fit_category_evidence(old_pages))),
        "title",
        "left",
    ).select(
        "title",
        suggested.alias("suggested"),
        F.when(has_categories, F.array_contains("category", suggested)).alias("hit"),
        F.when(has_categories, F.array_contains("category", fallback)).alias(
            "baseline_hit"
        ),
    )
    evaluated, hit_rates = checkpoint_with_metrics(
        evaluated,
        model=F.expr("avg(int(hit))"),
        baseline=F.expr("avg(int(baseline_hit))"),
    )
    log.info(
        "category suggestions: hit share %(model)s, baseline %(baseline)s", hit_rates
    )
    return evaluated.drop("baseline_hit"), HitRates(**hit_rates)


def _explode_mentions(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "mention", F.expr("explode(array_union(main, array(title)))")
    ).drop("main")
