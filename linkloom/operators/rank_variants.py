"""Rankings that watch their own progress or spread score by another rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import build_bidirectional_edges
from linkloom.operators.ranking import (
    BASE_SCORE,
    DAMPING,
    validate_iterations,
    apply_damping,
    build_graph_with_self_loops,
    sum_contributions,
    initialize_source_scores,
)
from linkloom.plans.lineage import (
    STEPS_PER_CUT,
    chain,
    cut,
    checkpoint_with_metrics,
    iterate,
)
from linkloom.plans.routing import PartitionedEdges, routed

# The only edge of a page without links is its own, which then has no share.
IS_DEAD_END = "bool_or(share IS NULL) AS dead_end"


def rank_until_converged(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rank all pages until no score moves by more than `tolerance` times its previous value.

    Returns (title, score, rounds) for exactly the first such iteration, although several are run
    and tested per job.
    """
    if tolerance < 1e-12:
        raise ValueError(f"a tolerance of {tolerance} is lost in rounding errors")
    steps = range(1, STEPS_PER_CUT + 1)
    moved = {
        f"moved_{k}": F.expr(
            f"count_if(abs(score_{k} - score_{k - 1}) > {tolerance!r}D * score_{k - 1})"
        )
        for k in steps
    }
    with routed(build_graph_with_self_loops(edges)) as graph:
        scores, done = initialize_source_scores(graph), 0
        while True:
            trail, measured = checkpoint_with_metrics(
                _build_score_history(graph, scores, len(steps)), **moved
            )
            for k in steps:
                if not measured[f"moved_{k}"]:
                    return trail.selectExpr(
                        "title", f"score_{k} AS score", f"{done + k} AS rounds"
                    )
            scores, done = trail.selectExpr(
                "title", f"score_{steps[-1]} AS score"
            ), done + len(steps)


def audit_iterations(edges: DataFrame, iterations: int) -> DataFrame:
    """Rank all pages and report, per iteration, the total score, the part at dead ends and the movement."""
    validate_iterations(iterations)
    reports = []
    with routed(build_graph_with_self_loops(edges)) as graph:
        scores = initialize_source_scores(graph)
        for done in range(0, iterations, STEPS_PER_CUT):
            steps = min(STEPS_PER_CUT, iterations - done)
            trail = cut(_build_score_history(graph, scores, steps))
            pairs = ", ".join(
                f"{done + k}, score_{k - 1}, score_{k}" for k in range(1, steps + 1)
            )
            reports.append(
                trail.selectExpr(
                    "dead_end", f"stack({steps}, {pairs}) AS (round_no, before, score)"
                )
            )
            scores = trail.selectExpr("title", f"score_{steps} AS score")
    # An empty row for each iteration keeps its line in the report when the graph has no pages.
    reports.append(
        edges.sparkSession.range(1, iterations + 1, 1, 1).selectExpr(
            "NULL", "int(id)", "NULL", "NULL"
        )
    )
    return (
        reduce(DataFrame.union, reports)
        .groupBy("round_no")
        .agg(
            F.count("score").alias("pages"),
            F.expr("coalesce(sum(score), 0D) AS total_score"),
            F.expr("sum(if(dead_end, score, 0D)) AS dead_end_score"),
            F.max("score").alias("max_score"),
            F.expr("coalesce(sum(abs(score - before)), 0D) AS total_change"),
        )
    )


def rank_normalized(edges: DataFrame, iterations: int) -> DataFrame:
    """Rank all pages as probabilities that add up to 1: the score of dead ends is shared by everyone."""
    validate_iterations(iterations)
    target = F.col("dst").alias("title")
    stranded = F.expr("sum(if(dead_end, score, 0D))")
    totals = [sum_contributions().alias("total"), F.expr(IS_DEAD_END)]
    with routed(build_graph_with_self_loops(edges)) as graph:
        # The loop works on N times the probabilities, which start at 1 like all other scores.
        scores = graph.edges.filter("src = dst").selectExpr(
            "src AS title", "1D AS score", "share IS NULL AS dead_end"
        )
        scores, measured = checkpoint_with_metrics(
            scores, stranded=stranded, pages=F.count("*")
        )
        pages = measured["pages"] or 1
        for _ in range(iterations):
            score = apply_damping(
                F.col("total") + (measured["stranded"] or 0.0) / pages
            ).alias("score")
            moved = (
                graph.send(scores)
                .groupBy(target)
                .agg(*totals)
                .select("title", score, "dead_end")
            )
            scores, measured = checkpoint_with_metrics(moved, stranded=stranded)
    return scores.select("title", (F.col("score") / pages).alias("score"))


def rank_by_topic(
    snapshot: DataFrame, iterations: int, topic_count: int = 3
) -> DataFrame:
    """Rank from the viewpoint of each of the largest categories: only its members get the base score.

    The topics are columns of one loop, so they share each pass over the edges.
    """
    validate_iterations(iterations)
    snapshot = cut(snapshot.select("title", "main", "category"))
    sizes = (
        snapshot.selectExpr("explode(array_distinct(category)) AS topic")
        .groupBy("topic")
        .count()
    )
    largest = sizes.orderBy(F.desc("count"), "topic").take(topic_count)
    topics = {f"topic_{number}": row.topic for number, row in enumerate(largest)}
    if not topics:
        return snapshot.selectExpr("title AS topic", "title", "0D AS score").filter(
            F.lit(False)
        )

    # Membership rides on the weightless edge from each article to itself.
    edges = (
        snapshot.withColumns(
            {
                name: F.array_contains("category", topic)
                for name, topic in topics.items()
            }
        )
        .selectExpr(
            "title AS src", "explode(array_union(main, array(title))) AS dst", *topics
        )
        .selectExpr(
            "src",
            "dst",
            "double(src <> dst) AS weight",
            *(f"src = dst AND {n} AS in_{n}" for n in topics),
        )
    )
    target = F.col("dst").alias("title")
    next_scores = [
        (
            BASE_SCORE * F.max(f"in_{n}").cast("double")
            + DAMPING * sum_contributions(n)
        ).alias(n)
        for n in topics
    ]
    with routed(edges) as graph:
        scores = graph.edges.filter("src = dst").selectExpr(
            "src AS title", *(f"double(in_{n}) AS {n}" for n in topics)
        )
        scores = iterate(
            scores,
            lambda last: graph.send(last).groupBy(target).agg(*next_scores),
            iterations,
        )
    per_topic = [
        F.struct(F.lit(topic).alias("topic"), "title", F.col(n).alias("score"))
        for n, topic in topics.items()
    ]
    return scores.select(F.inline(F.array(*per_topic))).filter("score > 0")


def hubs_and_authorities(edges: DataFrame, iterations: int) -> DataFrame:
    """Score pages as authorities that good hubs link to, and as hubs that link to good authorities.

    Both are scaled so that the best is 1. Scaling commutes with the sums, so it is done only at the
    lineage cuts, which is often enough to prevent overflow. Each half of an iteration sends along the
    links in one direction only; a page without inbound links comes back as a hub of its targets.
    """
    validate_iterations(iterations)
    target = F.col("dst").alias("title")
    iterations_per_cut = 3
    authority = F.sum("hub").alias("authority")
    hub = [
        F.expr("sum(if(src = dst, authority, 0D)) AS authority"),
        F.expr("sum(if(backward, authority, 0D)) AS hub"),
    ]
    with routed(build_bidirectional_edges(edges)) as graph:

        def both_halves(values: DataFrame) -> DataFrame:
            authorities = (
                graph.send(values).filter("forward").groupBy(target).agg(authority)
            )
            return (
                graph.send(authorities)
                .filter("backward OR src = dst")
                .groupBy(target)
                .agg(*hub)
            )

        values = graph.sources().withColumn("hub", F.lit(1.0))
        for done in range(0, iterations, iterations_per_cut):
            values = chain(
                values, both_halves, min(iterations_per_cut, iterations - done)
            )
            values, best = checkpoint_with_metrics(
                values, authority=F.max("authority"), hub=F.max("hub")
            )
            values = values.withColumns(
                {name: F.col(name) / F.lit(value) for name, value in best.items()}
            )
    return values


def _build_score_history(
    graph: PartitionedEdges, scores: DataFrame, steps: int
) -> DataFrame:
    """Plan some iterations and keep every page's scores before and after each, in score_0 .. score_<steps>."""
    trail = scores.withColumnRenamed("score", "score_0")
    target = F.col("dst").alias("title")
    earlier = [F.expr(IS_DEAD_END)]
    for k in range(steps):
        earlier.append(F.expr(f"max(if(src = dst, score_{k}, NULL)) AS score_{k}"))
        trail = (
            graph.send(trail)
            .groupBy(target)
            .agg(
                *earlier,
                apply_damping(sum_contributions(f"score_{k}")).alias(f"score_{k + 1}"),
            )
        )
    return trail
