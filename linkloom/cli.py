"""Command-line interface for the batch and streaming jobs: `python -m linkloom <command> --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.times import parse_cutoff
from linkloom.jobs import (
    loading,
    maintenance,
    models,
    numbering,
    ranking,
    requests,
    resumable,
)
from linkloom.operators import agreement, link_history
from linkloom.session import build_session
from linkloom.sources.dump import stream_records
from linkloom.sources.score_files import read_scores
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming import activity, current, ingest
from linkloom.streaming.base import read_feed

FEED_JOBS = {
    "snapshot": current.CurrentSnapshot,
    "late-routing": ingest.LateRouting,
    "hourly-activity": activity.HourlyActivity,
    "editor-sessions": activity.EditorSessions,
    "blanking-repairs": activity.BlankingRepairs,
}


def serve_requests(
    spark: SparkSession, requests_path: str, log_path: str, output_path: str
) -> None:
    """Rank a revision log for every valid row of a table of (request_id, iterations, cutoff)."""
    raw_requests = _read(spark, "run_requests", requests_path)
    revisions = _read(spark, "revisions", log_path)
    requests.serve_requests(raw_requests, revisions, output_path)


def backfill_years(
    spark: SparkSession,
    log_path: str,
    history_path: str,
    iterations: int,
    years: list[int],
) -> None:
    """Rank a revision log as of the start of each year, overwriting only those years in the score history."""
    maintenance.backfill_years(
        _read(spark, "revisions", log_path), history_path, years, iterations
    )


def refresh_scores(
    spark: SparkSession, log_path: str, table_path: str, iterations: int
) -> None:
    """Rank a revision log, warm-starting from a table's current scores, and publish a new table version."""
    table = maintenance.score_table(spark, table_path)
    maintenance.refresh_scores(table, _read(spark, "revisions", log_path), iterations)


def compact_log(spark: SparkSession, log_path: str, output_path: str) -> None:
    """Write a compacted log containing only the revisions that its rankings depend on."""
    link_history.compact_history(_read(spark, "revisions", log_path)).write.parquet(
        output_path
    )


def stale_cutoffs(
    spark: SparkSession, log_path: str, feed_path: str, output_path: str
) -> None:
    """Write the cutoff ranges in which newly delivered revisions change a page's links."""
    revisions = _read(spark, "revisions", log_path)
    feed = _read(spark, "revision_feed", feed_path)
    link_history.stale_cutoffs(revisions, feed).write.parquet(output_path)


def number_graph(
    spark: SparkSession, log_path: str, graph_path: str, number: int
) -> None:
    """Load revisions into a link graph with stable integer vertex ids, under the given load number."""
    numbering.IndexedGraph(spark, graph_path).load(
        _read(spark, "revisions", log_path), number
    )


def compare_scores(spark: SparkSession, first_path: str, second_path: str) -> None:
    """Print rank agreement metrics for two directories of score files."""
    agreement.rank_agreement(
        read_scores(spark, first_path), read_scores(spark, second_path)
    ).show(vertical=True)


def follow_dump(
    spark: SparkSession, input_path: str, job_path: str, every: str | None
) -> None:
    """Append revisions from dump files to a table as the files land in a directory."""
    ingest.DumpIngest(spark, job_path).start(
        stream_records(spark, input_path), every
    ).awaitTermination()


def follow_feed(
    spark: SparkSession, job: str, feed_path: str, job_path: str, every: str | None
) -> None:
    """Keep a table up to date using only the revision feed."""
    FEED_JOBS[job](spark, job_path).start(
        read_feed(spark, feed_path), every
    ).awaitTermination()


def follow_inlinks(
    spark: SparkSession, log_path: str, feed_path: str, job_path: str, every: str | None
) -> None:
    """Keep the inbound link counts of a revision log up to date from the feed."""
    job = current.InlinkCounts(spark, job_path, _read(spark, "revisions", log_path))
    job.start(read_feed(spark, feed_path), every).awaitTermination()


def follow_scores(
    spark: SparkSession,
    log_path: str,
    feed_path: str,
    job_path: str,
    iterations: int,
    every: str | None,
) -> None:
    """Publish an updated ranking of a revision log after each micro-batch of the feed."""
    job = current.RankRefresh(
        spark, job_path, _read(spark, "revisions", log_path), iterations
    )
    job.start(read_feed(spark, feed_path), every).awaitTermination()


def follow_link_loss(
    spark: SparkSession,
    log_path: str,
    scores_path: str,
    feed_path: str,
    job_path: str,
    every: str | None,
) -> None:
    """Append an alert for each incoming revision that removes most links from a page in a ranked log."""
    revisions = _read(spark, "revisions", log_path)
    scores = _read(spark, "saved_scores", scores_path)
    job = ingest.LinkLossAlerts(spark, job_path, revisions, scores)
    job.start(read_feed(spark, feed_path), every).awaitTermination()


COMMANDS: dict[str, tuple[Callable[..., object], str]] = {
    "rank": (ranking.rank_dump, "input_path output_path iterations"),
    "rank-as-of": (
        ranking.rank_dump_as_of,
        "input_path output_path iterations cutoff --first-link",
    ),
    "rank-log": (resumable.rank_log, "input_path output_path iterations"),
    "prepare-state": (ranking.prepare_state, "input_path output_path"),
    "export-state": (resumable.export_iteration, "run_path number output_path"),
    "step-state": (ranking.step_state, "state_path output_path"),
    "finish-state": (ranking.finish_from_state, "state_path output_path iterations"),
    "load-dump": (loading.load_dump, "input_path table_path --strict"),
    "check-dump": (loading.quarantine_dump, "input_path quarantine_path"),
    "merge-dump": (loading.merge_dump, "input_path table_path"),
    "load-state": (loading.load_state, "state_path table_path quarantine_path"),
    "serve-requests": (serve_requests, "requests_path log_path output_path"),
    "backfill-years": (backfill_years, "log_path history_path iterations years"),
    "refresh-scores": (refresh_scores, "log_path table_path iterations"),
    "compare-scores": (compare_scores, "first_path second_path"),
    "compact-log": (compact_log, "log_path output_path"),
    "stale-cutoffs": (stale_cutoffs, "log_path feed_path output_path"),
    "number-graph": (number_graph, "log_path graph_path number"),
    "classify-edits": (models.classify_edits, "log_path output_path cutoff"),
    "suggest-links": (models.suggest_links, "log_path output_path cutoff"),
    "suggest-categories": (models.suggest_categories, "log_path output_path cutoff"),
    "find-farm-pages": (models.find_farm_pages, "log_path reviews_path output_path"),
    "follow-dump": (follow_dump, "input_path job_path --every"),
    "follow-feed": (follow_feed, "job feed_path job_path --every"),
    "follow-inlinks": (follow_inlinks, "log_path feed_path job_path --every"),
    "follow-scores": (follow_scores, "log_path feed_path job_path iterations --every"),
    "follow-link-loss": (
        follow_link_loss,
        "log_path scores_path feed_path job_path --every",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the job function as `run`, plus its arguments."""
    options = {
        "iterations": {"type": _at_least_one, "help": "at least 1"},
        "number": {"type": _at_least_one, "help": "counted from 1"},
        "cutoff": {"type": _cutoff, "help": "a UTC time like 2006-01-31T23:59:59Z"},
        "years": {"type": int, "nargs": "+"},
        "job": {"choices": FEED_JOBS},
        "--first-link": {
            "action": "store_true",
            "help": "use each article's first link as the source of its links",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on a malformed record instead of dropping it",
        },
        "--every": {
            "help": "keep running at an interval like '1 minute' instead of stopping when caught up"
        },
    }
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis over wiki revision histories."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **options.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments are rejected before Spark starts; a failed job exits with an error."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    job = arguments.pop("run")
    job(build_session(f"linkloom {job.__name__}"), **arguments)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _at_least_one(text: str) -> int:
    if not (text.isascii() and text.isdigit() and int(text) >= 1):
        raise argparse.ArgumentTypeError(
            f"must be a whole number of at least 1, not {text!r}"
        )
    return int(text)


def _cutoff(text: str) -> datetime:
    try:
        return parse_cutoff(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
