"""Queries that run the file-based ranking jobs and score writers and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.text import join_with_spaces
from linkloom.jobs import ranking, requests, resumable
from linkloom.queries.common import (
    AS_OF_ITERATIONS,
    CUTOFF,
    FULL_ITERATIONS,
    WARM_ITERATIONS,
    prepare_dump_dir,
    prepare_state_dir,
)
from linkloom.session import new_scratch_path
from linkloom.sources import score_files
from linkloom.sources.state_files import read_rank_state
from linkloom.sources.tables import read_table

EXPORTED_ITERATION = 7


def rank_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump's latest revisions, checkpointing every iteration, and write sharded score files."""
    output_path = new_scratch_path(spark, "scores")
    ranking.rank_dump(
        spark, prepare_dump_dir(spark, data_dir), output_path, FULL_ITERATIONS
    )
    return score_files.read_scores(spark, output_path)


def rank_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump as of the cutoff and write score files sorted by descending score."""
    output_path = new_scratch_path(spark, "scores")
    ranking.rank_dump_as_of(
        spark, prepare_dump_dir(spark, data_dir), output_path, AS_OF_ITERATIONS, CUTOFF
    )
    return score_files.read_scores(spark, output_path)


def rank_as_of_first_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the as-of job with each article's first link as the source, for comparison with outputs produced that way."""
    output_path = new_scratch_path(spark, "scores")
    ranking.rank_dump_as_of(
        spark,
        prepare_dump_dir(spark, data_dir),
        output_path,
        AS_OF_ITERATIONS,
        CUTOFF,
        first_link=True,
    )
    return score_files.read_scores(spark, output_path)


def dump_to_initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dump into the initial state files for a ranking run."""
    output_path = new_scratch_path(spark, "state")
    ranking.prepare_state(spark, prepare_dump_dir(spark, data_dir), output_path)
    return read_rank_state(spark, output_path).withColumn(
        "outlinks", join_with_spaces("outlinks")
    )


def rank_state_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the saved state and write new state files."""
    output_path = new_scratch_path(spark, "state")
    ranking.step_state(spark, prepare_state_dir(spark, data_dir), output_path)
    return read_rank_state(spark, output_path).withColumn(
        "outlinks", join_with_spaces("outlinks")
    )


def rank_resume_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a ranking run from the saved state without reading the dump."""
    output_path = new_scratch_path(spark, "scores")
    ranking.finish_from_state(
        spark, prepare_state_dir(spark, data_dir), output_path, WARM_ITERATIONS
    )
    return score_files.read_scores(spark, output_path)


def export_saved_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the revision log, export one checkpoint as text state files, and resume from those files alone."""
    scores_path, state_path, final_scores_path = (
        new_scratch_path(spark, purpose) for purpose in ("scores", "state", "scores")
    )
    resumable.rank_log(
        spark, f"{data_dir}/revisions.parquet", scores_path, FULL_ITERATIONS
    )
    resumable.export_iteration(
        spark, f"{scores_path}.state", EXPORTED_ITERATION, state_path
    )
    ranking.finish_from_state(
        spark, state_path, final_scores_path, FULL_ITERATIONS - EXPORTED_ITERATION
    )
    final_scores = score_files.read_scores(spark, final_scores_path).withColumnRenamed(
        "score", "final_score"
    )
    return (
        read_rank_state(spark, state_path)
        .withColumn("outlinks", join_with_spaces("outlinks"))
        .join(final_scores, "title")
    )


def rank_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate point-in-time run requests and rank the revision log for each valid request."""
    output_path = new_scratch_path(spark, "requests")
    run_requests = read_table(spark, data_dir, "run_requests")
    revisions = read_table(spark, data_dir, "revisions")
    requests.serve_requests(run_requests, revisions, output_path)
    return requests.read_results(spark, output_path)


def write_ranks_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved scores in descending order and read them back with line numbers in file order."""
    output_path = new_scratch_path(spark, "scores")
    score_files.write_ordered(read_table(spark, data_dir, "saved_scores"), output_path)
    return score_files.read_ordered(spark, output_path)


def write_ranks_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved scores to shards sorted by title and read them back with each line's shard and position."""
    output_path = new_scratch_path(spark, "scores")
    score_files.write_sharded(read_table(spark, data_dir, "saved_scores"), output_path)
    return score_files.read_sharded(spark, output_path)
