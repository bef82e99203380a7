"""Classify document quality by perplexity under a model of trusted text, with per-language thresholds.

Perplexity varies more across languages than between good and bad text, so each document is compared
with the quartiles of its own language. The threshold is an upper Tukey fence rather than a fixed
percentile, so a clean corpus loses almost no documents. Each duplicate cluster counts once towards
the quartiles, and is excluded if any of its documents is in the training set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.copies import select_representatives
from linkloom.llm.kneser_ney import compute_perplexities, train_kneser_ney
from linkloom.plans.lineage import cut, store, temporary_tables
from linkloom.plans.skew import balanced_join

# Quantiles are computed from a histogram of log10 perplexity, rounded to this many decimal places.
HISTOGRAM_DECIMALS = 3


@dataclass(frozen=True)
class PerplexityFilterSettings:
    """The model is trained on at most `max_trusted_documents`, sampled by id hash; None uses all of them.

    In log space, the threshold is `fence` times the interquartile range above the upper quartile.
    It is always at least `min_headroom` times the upper-quartile perplexity.
    """

    order: int = 3
    max_trusted_documents: int | None = 2000
    fence: float = 3.0
    min_headroom: float = 3.0


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    settings: PerplexityFilterSettings = PerplexityFilterSettings(),
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, in_training, limit, bucket, kept) for all documents.

    `trusted` lists the `doc_id` of known high-quality documents. If there are none, all documents are kept.
    A null language forms its own group, and null or empty text is scored on its end token alone. Rows with
    a null id are dropped, rows are deduplicated by id, and empty input produces an empty result.
    """
    with temporary_tables(docs.sparkSession):
        train_ids = (
            trusted.select("doc_id")
            .distinct()
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        if settings.max_trusted_documents is not None:
            train_ids = train_ids.orderBy(F.xxhash64("doc_id")).limit(
                settings.max_trusted_documents
            )
        train_ids = store(train_ids)
        model = train_kneser_ney(
            docs.select("doc_id", "text").join(train_ids, "doc_id", "left_semi"),
            settings.order,
        )
        scored = compute_perplexities(docs, model, "lang").join(
            train_ids.withColumn("in_training", F.lit(True)), "doc_id", "left"
        )
        representatives = store(select_representatives(docs, train_ids)).withColumn(
            "is_copy", F.lit(False)
        )
        scored = scored.join(representatives, "doc_id", "left").fillna(
            {"in_training": False, "is_copy": True}
        )
        return cut(apply_limits(store(scored), settings))


def apply_limits(
    scored: DataFrame, settings: PerplexityFilterSettings = PerplexityFilterSettings()
) -> DataFrame:
    """Add the `limit`, `kept` and `bucket` columns; `bucket` is head or tail outside the quartiles, else middle.

    Quartiles are computed per language, excluding `in_training` documents, which the model has
    memorised, and those flagged by the optional `is_copy` column. A language with no remaining documents
    has no threshold. A document whose perplexity equals the threshold is kept.
    """
    is_copy = F.col("is_copy") if "is_copy" in scored.columns else F.lit(False)
    log_perplexity = F.round(F.log10("perplexity"), HISTOGRAM_DECIMALS)
    scored = scored.withColumns({"language": F.struct("lang"), "level": log_perplexity})
    histogram = (
        scored.filter(~F.col("in_training") & ~is_copy)
        .groupBy("language", "level")
        .count()
    )
    quartiles = histogram.groupBy("language").agg(
        F.percentile("level", 0.25, F.col("count")).alias("lower"),
        F.percentile("level", 0.75, F.col("count")).alias("upper"),
    )
    headroom = F.greatest(
        settings.fence * (F.col("upper") - F.col("lower")),
        F.lit(math.log10(settings.min_headroom)),
    )
    log_threshold = F.col("upper") + headroom
    return balanced_join(scored, store(quartiles), "language", "left").select(
        *("doc_id", "lang", "n_tokens", "perplexity", "in_training"),
        F.pow(10, log_threshold).alias("limit"),
        F.expr(
            "CASE WHEN level < lower THEN 'head' WHEN level > upper THEN 'tail' ELSE 'middle' END AS bucket"
        ),
        F.coalesce(F.col("level") <= log_threshold, F.lit(True)).alias("kept"),
    )
