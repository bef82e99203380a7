"""Jobs that train and apply ML models on a Parquet revision log.

Each job writes a `predictions` table under its output path, followed by a single-row `metrics` table
with the evaluation results on held-out data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.learning import categories, farm_pages, link_suggestions, minor_edits
from linkloom.sources.folders import require_absent
from linkloom.sources.tables import REVISIONS, SCHEMAS, write_table


def classify_edits(
    spark: SparkSession, log_path: str, output_path: str, cutoff: str | datetime
) -> DataFrame:
    """Predict the probability that each edit since the cutoff is minor, and report the ROC AUC."""
    predictions, auc = minor_edits.classify_new_edits(
        _read_revision_log(spark, log_path, output_path), cutoff, f"{output_path}/model"
    )
    return _write_predictions_and_metrics(
        predictions, output_path, "double", area_under_roc=auc
    )


def suggest_links(
    spark: SparkSession, log_path: str, output_path: str, cutoff: str | datetime
) -> DataFrame:
    """Suggest five links per page, and report hit counts for the model and a most-linked-pages baseline."""
    suggestions, hits = link_suggestions.suggest_links(
        _read_revision_log(spark, log_path, output_path), cutoff
    )
    return _write_predictions_and_metrics(
        suggestions,
        output_path,
        "bigint",
        model_hits=hits.model,
        baseline_hits=hits.baseline,
    )


def suggest_categories(
    spark: SparkSession, log_path: str, output_path: str, cutoff: str | datetime
) -> DataFrame:
    """Suggest a category per new page, and report hit rates for the model and a majority-class baseline."""
    suggestions, hit_rates = categories.suggest_categories(
        _read_revision_log(spark, log_path, output_path), cutoff
    )
    return _write_predictions_and_metrics(
        suggestions,
        output_path,
        "double",
        model_share=hit_rates.model,
        baseline_share=hit_rates.baseline,
    )


def find_farm_pages(
    spark: SparkSession, log_path: str, reviews_path: str, output_path: str
) -> DataFrame:
    """Predict the probability that each page is in a link farm, and report the ROC AUC on held-out reviews."""
    reviews = spark.read.schema(SCHEMAS["page_reviews"]).parquet(reviews_path)
    predictions, auc = farm_pages.classify_pages(
        _read_revision_log(spark, log_path, output_path),
        reviews,
        f"{output_path}/model",
    )
    return _write_predictions_and_metrics(
        predictions, output_path, "double", area_under_roc=auc
    )


def _read_revision_log(
    spark: SparkSession, log_path: str, output_path: str
) -> DataFrame:
    require_absent(spark, output_path)
    return spark.read.schema(REVISIONS).parquet(log_path)


def _write_predictions_and_metrics(
    predictions: DataFrame, output_path: str, metric_type: str, **metrics: float | None
) -> DataFrame:
    saved_predictions = write_table(predictions, f"{output_path}/predictions")
    metric_cols = [
        F.lit(value).cast(metric_type).alias(name) for name, value in metrics.items()
    ]
    predictions.sparkSession.range(1, numPartitions=1).select(
        *metric_cols
    ).write.parquet(f"{output_path}/metrics")
    return saved_predictions
