"""A classifier for link farm pages, trained on patrollers' reviews.

Features cover a page's history and links, plus averages over its neighbours, since a farm is easier to
detect in a neighbourhood than in a single page. Legitimate stub series are also created quickly by few
editors, and legitimate topics are also densely linked, so a random forest learns the feature interactions.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import simple_link_edges, build_bidirectional_edges
from linkloom.plans.lineage import store
from linkloom.plans.skew import balanced_join

# Aggregates over a page's revisions.
HISTORY_FEATURES = {
    "edits": "count(*)",
    "editors": "count(DISTINCT username)",
    "lifetime": "max(unix_seconds(ts)) - min(unix_seconds(ts))",
    "words": "max_by(word_count, rev_id)",
}
# Aggregates over a page's neighbours. The struct `other` holds the neighbour's profile.
NEIGHBOUR_FEATURES = {
    "mutual_links": "avg(int(forward AND backward))",
    "same_creator": "avg(int(coalesce(creator = other.creator, false)))",
    "birth_gap": "avg(log1p(abs(born - other.born)))",
    "neighbour_inlinks": "avg(log1p(other.inlinks))",
    "largest_neighbour": "max(other.inlinks)",
    "neighbour_editors": "avg(log1p(other.editors))",
    "neighbour_words": "avg(log1p(other.words))",
}
# About one in this many labelled pages is held out for evaluation.
HOLDOUT_MODULUS = 5


def page_features(revisions: DataFrame) -> DataFrame:
    """Return (title, features) for every article. Missing values, e.g. for pages without neighbours, are set to -1."""
    edits = revisions.select(
        "title", "rev_id", "ts", "username", "word_count"
    ).distinct()
    creation_exprs = (
        "min_by(username, struct(ts, rev_id)) AS creator",
        "min(unix_seconds(ts)) AS born",
    )
    histories = edits.groupBy("title").agg(
        *map(F.expr, creation_exprs), *_alias_aggregates(HISTORY_FEATURES)
    )
    latest_revisions = revisions.groupBy("title").agg(
        F.max_by("main", "rev_id").alias("main")
    )
    links = store(
        build_bidirectional_edges(simple_link_edges(latest_revisions))
        .filter("src <> dst")
        .withColumnRenamed("src", "title")
    )
    degrees = links.groupBy("title").agg(
        *_alias_aggregates(
            {"outlinks": "count_if(forward)", "inlinks": "count_if(backward)"}
        )
    )
    profiles = store(histories.join(degrees, "title", "full"))

    pairs = balanced_join(
        links, profiles.selectExpr("title AS dst", "struct(*) AS other"), "dst"
    )
    pairs = balanced_join(pairs, profiles.select("title", "creator", "born"), "title")
    one_hop = store(pairs.groupBy("title").agg(*_alias_aggregates(NEIGHBOUR_FEATURES)))
    two_hop_exprs = {f"wider_{name}": f"avg({name})" for name in NEIGHBOUR_FEATURES}
    two_hop = (
        balanced_join(links, one_hop.withColumnRenamed("title", "dst"), "dst")
        .groupBy("title")
        .agg(*_alias_aggregates(two_hop_exprs))
    )

    features = (
        profiles.filter("edits > 0")
        .join(one_hop, "title", "left")
        .join(two_hop, "title", "left")
    )
    feature_names = [
        *HISTORY_FEATURES,
        "outlinks",
        "inlinks",
        *NEIGHBOUR_FEATURES,
        *two_hop_exprs,
    ]
    values = F.array(
        *(
            F.coalesce(F.round(F.col(name).cast("double"), 6), F.lit(-1.0))
            for name in feature_names
        )
    )
    return features.select("title", array_to_vector(values).alias("features"))


def classify_pages(
    revisions: DataFrame, reviews: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Return (title, reviewed_as_farm, held_out, probability) for every article, and the holdout ROC AUC.

    A page's label is the majority vote of its 'farm' and 'clean' reviews, or null on a tie. The model is
    saved, then reloaded for scoring. If the training set lacks either class, no model is trained and all
    pages get the smoothed farm rate. The AUC is None unless the holdout set contains both classes.
    """
    vote_margin = F.expr(
        "count_if(verdict = 'farm') - count_if(verdict = 'clean') AS lead"
    )
    labels = reviews.distinct().groupBy("title").agg(vote_margin).filter("lead <> 0")
    labels = labels.selectExpr("title", "double(lead > 0) AS label")
    held_out = F.expr(
        f"label IS NOT NULL AND pmod(xxhash64(title), {HOLDOUT_MODULUS}) = 0"
    )
    pages = store(
        page_features(revisions)
        .join(labels, "title", "left")
        .withColumn("held_out", held_out)
    )

    training = pages.filter("label IS NOT NULL AND NOT held_out")
    num_farms, num_examples = training.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if 0 < num_farms < num_examples:
        RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=0
        ).fit(training).save(model_path)
        model = RandomForestClassificationModel.load(model_path)
        scored = model.transform(pages).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = pages.withColumn(
            "probability", F.lit((num_farms + 1) / (num_examples + 2))
        )
    scored = store(scored.select("title", "label", "held_out", "probability"))

    holdout = scored.filter("held_out")
    has_both_classes = holdout.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(holdout)
        if has_both_classes
        else None
    )
    return (
        scored.selectExpr(
            "title", "label = 1 AS reviewed_as_farm", "held_out", "probability"
        ),
        auc,
    )


def _alias_aggregates(aggregates: dict[str, str]) -> list[Column]:
    return [F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
