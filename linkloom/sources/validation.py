"""Count accepted and rejected input rows in the same pass that reads them."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkloom.session import session_settings

log = logging.getLogger(__name__)

# AQE prunes completed stages that produced no rows, which also discards their observed metrics.
KEEP_EMPTY_STAGES = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


@dataclass
class InputCounts:
    """Counts of accepted records or lines, and of rejected ones by reason."""

    accepted: int = 0
    rejected: dict[str, int] = field(default_factory=dict)

    @property
    def dropped(self) -> int:
        return sum(self.rejected.values())


def with_rejection_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Add a `reason` column with each row's rejection reason, or null if the row is valid.

    Exploding a single-element array blocks predicate pushdown. Otherwise Spark would push downstream
    filters on `reason` below the parsing step and re-parse each row for every predicate.
    """
    return df.withColumn("reason", F.explode(F.array(reason)))


@contextmanager
def counted(
    checked: DataFrame, reasons: Sequence[str], what: str
) -> Iterator[tuple[DataFrame, InputCounts]]:
    """Count the rows of `checked` by `reason` without an extra pass, and log the result.

    The `with` block must run an action on the yielded DataFrame. The counts are populated on exit.
    """
    observation, counts = Observation(), InputCounts()
    count_exprs = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in reasons
    ]
    with session_settings(checked.sparkSession, KEEP_EMPTY_STAGES):
        yield checked.observe(
            observation, F.count_if(F.isnull("reason")).alias("accepted"), *count_exprs
        ), counts
    metrics = observation.get
    counts.accepted = metrics["accepted"]
    counts.rejected = {reason: metrics[reason] for reason in reasons if metrics[reason]}
    level = logging.WARNING if counts.dropped else logging.INFO
    log.log(
        level,
        "%s: %d accepted, %d rejected %s",
        what,
        counts.accepted,
        counts.dropped,
        counts.rejected,
    )
