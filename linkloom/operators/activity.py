"""Editing activity analysis: sessionize edits and detect repairs of blanked pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.times import HOUR, MINUTE, micros_between, time_bucket
from linkloom.plans.ordered import OrderedGroups
from linkloom.plans.skew import balanced_join

SESSION_GAP = 30 * MINUTE
REPAIR_WINDOW = HOUR


def editing_sessions(edits: DataFrame) -> DataFrame:
    """Sessionize (username, title, ts, rev_id) per editor, starting a new session after a gap of over 30 minutes.

    Edits in the same 30-minute bucket always share a session. Sessions are therefore computed over
    buckets, at most 48 per day even for a bot, and then joined back to the edits for aggregation.
    """
    user_edits = edits.filter("username IS NOT NULL").select(
        "username", "title", "ts", "rev_id"
    )
    bucketed = user_edits.withColumn("slot", time_bucket("ts", SESSION_GAP))
    editor_window = Window.partitionBy("username").orderBy("slot")
    is_same_session = (
        micros_between(F.lag("closed").over(editor_window), "opened") <= SESSION_GAP
    )
    sessions = (
        bucketed.groupBy("username", "slot")
        .agg(F.min("ts").alias("opened"), F.max("ts").alias("closed"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("opened")))
        .select(
            "username", "slot", F.max("start").over(editor_window).alias("first_ts")
        )
    )
    return (
        balanced_join(bucketed.distinct(), sessions, ["username", "slot"])
        .groupBy("username", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("edits"),
            F.count_distinct("title").alias("pages"),
        )
    )


def blanking_repairs(edits: DataFrame) -> DataFrame:
    """Match each blank revision in (title, ts, rev_id, is_blank) to the page's next non-blank one within an hour."""
    # In reverse chronological order, a forward fill gives the next non-blank revision.
    reversed_edits = edits.select("title", "ts", "rev_id", "is_blank").selectExpr(
        "*",
        "~unix_micros(ts) AS back_ts",
        "~rev_id AS back_id",
        "if(is_blank, NULL, struct(rev_id, ts)) AS filled",
    )
    matched = OrderedGroups(reversed_edits, ["title"], ["back_ts", "back_id"]).annotate(
        last_known=["filled"]
    )
    repair = F.when(
        micros_between("ts", "known_filled.ts") <= REPAIR_WINDOW, F.col("known_filled")
    )
    return matched.filter("is_blank").select(
        "rev_id",
        "title",
        "ts",
        repair["rev_id"].alias("repair_rev_id"),
        repair["ts"].alias("repair_ts"),
    )
