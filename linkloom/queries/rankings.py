"""Ranking queries over the revision log and the precomputed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import maintenance
from linkloom.operators import (
    agreement,
    aliases,
    rank_variants,
    ranking,
    revision_ranking,
)
from linkloom.operators.edges import to_simple_graph, valid_edges
from linkloom.operators.history import compute_link_ages
from linkloom.plans.lineage import store
from linkloom.queries.common import (
    AFTER_ALL_REVISIONS,
    AS_OF_ITERATIONS,
    CUTOFF,
    FULL_ITERATIONS,
    HISTORY_YEARS,
    WARM_ITERATIONS,
    read_current_pages,
    prepare_state_dir,
)
from linkloom.session import new_scratch_path
from linkloom.sources.state_files import read_rank_state
from linkloom.sources.tables import read_table, write_table


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's PageRank contribution from its source's saved score."""
    edges = to_simple_graph(read_table(spark, data_dir, "edge_list"))
    return ranking.compute_contributions(
        edges, read_table(spark, data_dir, "saved_scores")
    )


def damped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one damped update to the saved scores, returning only pages that receive contributions."""
    return ranking.compute_damped_scores(rank_contributions(spark, data_dir))


def rank_all_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every page in the edge list or saved scores, keeping duplicate edges and self-links."""
    edges = valid_edges(read_table(spark, data_dir, "edge_list"))
    return ranking.rank_all_pages(
        edges, FULL_ITERATIONS, pages=read_table(spark, data_dir, "saved_scores")
    )


def rank_inbound_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the edge list, keeping only pages that receive contributions in each iteration."""
    return ranking.rank_inbound_only(
        to_simple_graph(read_table(spark, data_dir, "edge_list")), AS_OF_ITERATIONS
    )


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the edge list until no score changes by more than 0.001."""
    return rank_variants.rank_until_converged(
        to_simple_graph(read_table(spark, data_dir, "edge_list"))
    )


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the edge list with scores normalized to probabilities, so they are comparable across graph sizes."""
    return rank_variants.rank_normalized(
        to_simple_graph(read_table(spark, data_dir, "edge_list")), FULL_ITERATIONS
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page in the edge list."""
    return rank_variants.hubs_and_authorities(
        read_table(spark, data_dir, "edge_list"), iterations=10
    )


def rank_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every page in the graph built from the latest revisions."""
    return revision_ranking.rank_latest(
        read_table(spark, data_dir, "revisions"), FULL_ITERATIONS
    )


def rank_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ranking from the revision log as of the cutoff."""
    return revision_ranking.rank_as_of(
        read_table(spark, data_dir, "revisions"), AS_OF_ITERATIONS, CUTOFF
    )


def rank_as_of_first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ranking as of the cutoff, using each article's first link as the edge source."""
    return revision_ranking.rank_as_of_first_link(
        read_table(spark, data_dir, "revisions"), AS_OF_ITERATIONS, CUTOFF
    )


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pages by saved score."""
    return ranking.get_top_pages(read_table(spark, data_dir, "saved_scores"))


def top_pages_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pages by score as of the cutoff."""
    return ranking.get_top_pages(rank_as_of(spark, data_dir))


def rank_history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with one ranking for the start of each year."""
    history_path = new_scratch_path(spark, "score-history")
    maintenance.backfill_years(
        read_table(spark, data_dir, "revisions"),
        history_path,
        HISTORY_YEARS,
        AS_OF_ITERATIONS,
    )
    return maintenance.read_score_history(spark, history_path)


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank agreement between the saved scores and the saved state, overall and for the top pages."""
    state = read_rank_state(spark, prepare_state_dir(spark, data_dir))
    max_scores = state.groupBy("title").max("score").toDF("title", "score")
    return agreement.rank_agreement(
        read_table(spark, data_dir, "saved_scores"), max_scores
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that moved up, moved down, entered or left the ranking between the cutoff and the end of the log."""
    revisions = read_table(spark, data_dir, "revisions")
    return revision_ranking.find_rank_movers(
        revisions, AS_OF_ITERATIONS, CUTOFF, AFTER_ALL_REVISIONS
    )


def rank_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores from the three ranking variants to show the effect of switching between them."""
    revisions = read_table(spark, data_dir, "revisions")
    return revision_ranking.compare_variants(
        revisions, AS_OF_ITERATIONS, AFTER_ALL_REVISIONS
    )


def rank_iteration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total score, dangling-node loss and score change per iteration, to help tune the iteration count."""
    edges = revision_ranking.get_snapshot_edges(read_current_pages(spark, data_dir))
    return rank_variants.audit_iterations(edges, FULL_ITERATIONS)


def rank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a score table with a few iterations on the current graph, warm-started from the saved scores."""
    table = maintenance.score_table(spark, new_scratch_path(spark, "scores"))
    saved_scores = table.replace(read_table(spark, data_dir, "saved_scores"))
    refreshed_scores = maintenance.refresh_scores(
        table, read_table(spark, data_dir, "revisions"), WARM_ITERATIONS
    )
    return refreshed_scores.join(
        saved_scores.withColumnRenamed("score", "saved_score"), "title", "left"
    )


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank over the current pages for each of the three largest categories."""
    return rank_variants.rank_by_topic(
        read_current_pages(spark, data_dir), iterations=10
    )


def rank_weighted_by_link_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank with links weighted by how long they existed before the cutoff, to downweight short-lived links."""
    return ranking.rank_all_pages(
        compute_link_ages(read_table(spark, data_dir, "revisions"), CUTOFF),
        AS_OF_ITERATIONS,
    )


def rank_with_renames_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles rather than titles, attributing links to a former title to the renamed article."""
    edges = aliases.graph_with_renames_merged(read_table(spark, data_dir, "revisions"))
    return ranking.rank_all_pages(edges, FULL_ITERATIONS)


def rank_with_redirects_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the resolved redirects, then rank with links to a redirect fully attributed to its target."""
    snapshot = store(
        read_current_pages(spark, data_dir).select("title", "main", "word_count")
    )
    redirects = write_table(
        aliases.resolve_redirects(snapshot), new_scratch_path(spark, "redirects")
    )
    return ranking.rank_all_pages(
        aliases.graph_without_redirects(snapshot, redirects), FULL_ITERATIONS
    )
