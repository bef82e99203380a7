"""A logistic regression classifier for minor edits, using the editors' own flags as labels."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.times import cutoff_literal
from linkloom.operators.history import timeline
from linkloom.plans.lineage import checkpoint_with_metrics, store

log = logging.getLogger(__name__)

# Expressions over a revision and its predecessor. Nulls are replaced with 0 so that no row is dropped.
FEATURES = {
    "is_first": "prev_main IS NULL",
    "is_anonymous": "startswith(username, 'ip:')",
    "has_comment": "edit_comment IS NOT NULL",
    "keeps_links": "main = prev_main",
    "links_changed": "log1p(array_size(array_except(main, prev_main)) + array_size(array_except(prev_main, main)))",
    "words_changed": "log1p(abs(double(word_count) - prev_word_count))",
    "few_words_changed": "abs(double(word_count) - prev_word_count) <= 5",
}
COMMENT_BUCKETS = 2**12


def edit_features(revisions: DataFrame) -> DataFrame:
    """Extract comment tokens and page change features for each distinct revision."""
    return timeline(
        revisions,
        "username",
        "main",
        "edit_comment",
        "minor",
        "word_count",
        previous=["main", "word_count"],
    ).selectExpr(
        "rev_id",
        "ts",
        "minor",
        r"regexp_extract_all(lower(coalesce(edit_comment, '')), r'\p{L}+', 0) AS words",
        *(
            f"coalesce(double({expression}), 0D) AS {name}"
            for name, expression in FEATURES.items()
        ),
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the model to the labelled rows of `edit_features`."""
    # One all-zero example per class acts as a prior, which keeps the fit defined if a class is missing.
    prior = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", "array()", *["0D"] * len(FEATURES)
    )
    examples = features.filter("minor IS NOT NULL").selectExpr(
        "double(minor) AS label", "words", *FEATURES
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="comment",
            numFeatures=COMMENT_BUCKETS,
            binary=True,
        ),
        VectorAssembler(inputCols=[*FEATURES, "comment"], outputCol="features"),
        LogisticRegression(regParam=0.02, elasticNetParam=0.5, maxIter=30, tol=1e-3),
    ]
    return Pipeline(stages=stages).fit(examples.union(prior))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return (rev_id, minor, probability). The `minor` label is passed through and not used for scoring."""
    return model.transform(features).select(
        "rev_id", "minor", vector_to_array("probability")[1].alias("probability")
    )


def classify_new_edits(
    revisions: DataFrame, cutoff: str | datetime, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on the revisions before the cutoff, then save and reload the model to score the rest.

    Also returns the ROC AUC of the scored rows, or None unless they contain both classes.
    """
    is_before_cutoff = F.col("ts") < cutoff_literal(cutoff)
    features = store(edit_features(revisions))
    train(features.filter(is_before_cutoff)).save(model_path)
    scored = predict(PipelineModel.load(model_path), features.filter(~is_before_cutoff))
    scored, metrics = checkpoint_with_metrics(
        scored, has_both=F.min("minor") < F.max("minor")
    )
    auc = None
    if metrics["has_both"]:
        labelled = scored.filter("minor IS NOT NULL").selectExpr(
            "probability", "double(minor) AS label"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
    log.info("minor edits: area under the ROC curve %s", auc)
    return scored, auc
