"""Choosing one revision per page. A page is its title, so a renamed article is several pages.

Records of a dump can share an id and differ in their links. The greater list then wins, so that
results never depend on the order of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.links import count_difference
from linkloom.functions.times import cutoff_literal
from linkloom.plans.skew import first_per_group


def filter_revisions_before(revisions: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Keep the revisions saved strictly before the cutoff."""
    return revisions.filter(F.col("ts") < cutoff_literal(cutoff))


def get_latest_revisions_by_id(
    revisions: DataFrame, ids_identify: bool = False
) -> DataFrame:
    """Keep each page's revision with the highest id, whatever its time.

    Set `ids_identify` for a stored log, where rows with one id are copies. No tie is then left for
    the links to break, and they are not read unless they are used.
    """
    order = ["rev_id"] if ids_identify else ["rev_id", "main"]
    return first_per_group(revisions, ["title"], [F.desc(name) for name in order])


def get_latest_revisions_by_time(revisions: DataFrame) -> DataFrame:
    """Keep each page's revision with the latest time, ties going to the higher id."""
    return _get_latest_by_time(revisions, ["title"])


def get_snapshot_as_of(revisions: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Keep each page's revision in force at the cutoff. One saved at that very instant is not yet."""
    return get_latest_revisions_by_time(filter_revisions_before(revisions, cutoff))


def get_snapshots_at_cutoffs(
    revisions: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return (cutoff_no, title, main) for several ascending cutoffs, numbered from 0, in one scan.

    The history is first reduced to one revision per page between two cutoffs, so the window that
    extends it over later cutoffs sees no more rows per page than there are cutoffs.
    """
    if not cutoffs or list(cutoffs) != sorted(set(cutoffs)):
        raise ValueError("cutoffs must be distinct, ascending and at least one")
    passed = (
        F.array_position(
            F.array(*(F.col("ts") < cutoff_literal(cutoff) for cutoff in cutoffs)), True
        )
        - 1
    )
    periods = filter_revisions_before(revisions, cutoffs[-1]).withColumn(
        "first_no", passed.cast("int")
    )
    replaced_no = F.lead("first_no", 1, len(cutoffs)).over(
        Window.partitionBy("title").orderBy("first_no")
    )
    return (
        _get_latest_by_time(periods, ["title", "first_no"])
        .withColumn("last_no", replaced_no - 1)
        .select(
            F.explode(F.sequence("first_no", "last_no")).alias("cutoff_no"),
            "title",
            "main",
        )
    )


def filter_pages_with_outlinks(snapshot: DataFrame) -> DataFrame:
    """Drop blanked pages. Apply it after choosing revisions, or such a page falls back to older links."""
    return snapshot.filter(F.size("main") > 0)


def get_revisions_to_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each page's newest `incoming` revision if the page is new or the stored id is lower.

    The stored row that it replaces comes along as the struct `replaced`, null for a new page.
    """
    replaced = stored.select("title", F.struct(*stored.columns).alias("replaced"))
    candidates = get_latest_revisions_by_id(incoming).join(replaced, "title", "left")
    return candidates.filter("replaced.rev_id IS NULL OR rev_id > replaced.rev_id")


def find_latest_revision_conflicts(revisions: DataFrame) -> DataFrame:
    """Find pages whose newest revision by id is not their newest by time, and how their links differ."""
    newest = revisions.groupBy("title").agg(
        F.max(F.struct("rev_id", "main")).alias("id"),
        F.max(F.struct("ts", "rev_id", "main")).alias("time"),
    )
    return newest.filter("id.rev_id <> time.rev_id").select(
        "title",
        F.col("id.rev_id").alias("by_id"),
        F.col("time.rev_id").alias("by_time"),
        count_difference("id.main", "time.main").alias("links_only_by_id"),
        count_difference("time.main", "id.main").alias("links_only_by_time"),
    )


def sample_histories(revisions: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Keep the whole history of a share of the pages. Only the title and seed decide a page's fate."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "title"), 2)
    return revisions.filter(draw < int(fraction * 2**62)).distinct()


def _get_latest_by_time(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_group(
        revisions, keys, [F.desc("ts"), F.desc("rev_id"), F.desc("main")]
    )
