"""Ranking jobs that read dump or state files and write score or state files.

Each job validates its arguments before reading any data, fails if the output path already exists, and
returns the counts of accepted and rejected input records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from linkloom.functions.times import parse_cutoff
from linkloom.jobs.resumable import ResumableRanking
from linkloom.operators.rank_state import (
    continue_ranking,
    build_initial_state,
    run_rank_iteration,
)
from linkloom.operators.ranking import validate_iterations
from linkloom.operators.revision_ranking import rank_as_of, rank_as_of_first_link
from linkloom.operators.snapshots import get_latest_revisions_by_id
from linkloom.sources.dump import open_dump
from linkloom.sources.folders import require_absent
from linkloom.sources.score_files import write_ordered, write_sharded
from linkloom.sources.state_files import open_rank_state, write_rank_state
from linkloom.sources.validation import InputCounts


def rank_dump(
    spark: SparkSession, input_path: str, output_path: str, iterations: int
) -> InputCounts | None:
    """Rank a dump's latest revisions and write sharded score files, checkpointing after each iteration.

    A rerun resumes from the last checkpoint without reading the dump, and returns None.
    Resuming fails if the dump's files have changed.
    """
    ranking = ResumableRanking(spark, input_path, output_path, iterations)
    counts = None
    if ranking.last_saved() is None:
        with open_dump(spark, input_path) as (revisions, counts):
            ranking.start(revisions)
    else:
        ranking.require_same_input()
    ranking.finish()
    return counts


def rank_dump_as_of(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    iterations: int,
    cutoff: str | datetime,
    first_link: bool = False,
) -> InputCounts:
    """Rank a dump's revisions as of `cutoff`, and write the scores in descending order.

    With `first_link`, an article's first link replaces the article as the source of its other links.
    """
    validate_iterations(iterations)
    cutoff = parse_cutoff(cutoff)
    require_absent(spark, output_path)
    rank_fn = rank_as_of_first_link if first_link else rank_as_of
    with open_dump(spark, input_path) as (revisions, counts):
        scores = rank_fn(revisions, iterations, cutoff)
    write_ordered(scores, output_path)
    return counts


def prepare_state(
    spark: SparkSession, input_path: str, output_path: str
) -> InputCounts:
    """Build the initial state files from a dump."""
    with open_dump(spark, input_path) as (revisions, counts):
        write_rank_state(
            build_initial_state(get_latest_revisions_by_id(revisions)), output_path
        )
    return counts


def step_state(spark: SparkSession, state_path: str, output_path: str) -> InputCounts:
    """Run one iteration on saved state files and write the result as new state files."""
    with open_rank_state(spark, state_path) as (state, counts):
        write_rank_state(run_rank_iteration(state), output_path)
    return counts


def finish_from_state(
    spark: SparkSession, state_path: str, output_path: str, iterations: int
) -> InputCounts:
    """Run the remaining iterations on saved state files and write sharded score files."""
    validate_iterations(iterations)
    require_absent(spark, output_path)
    with open_rank_state(spark, state_path) as (state, counts):
        scores = continue_ranking(state, iterations)
    write_sharded(scores, output_path)
    return counts
