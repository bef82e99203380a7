"""Checkpointed ranking of the latest revisions that can be interrupted at any point and resumed."""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.rank_state import build_initial_state, get_state_edges
from linkloom.operators.ranking import (
    validate_iterations,
    iteration,
    build_graph_with_self_loops,
    initialize_source_scores,
)
from linkloom.operators.snapshots import get_latest_revisions_by_id
from linkloom.plans.routing import routed
from linkloom.sources import folders
from linkloom.sources.score_files import write_sharded
from linkloom.sources.state_files import write_rank_state
from linkloom.sources.tables import RANK_STATE, REVISIONS, SCORES, read_folders
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class ResumableRanking:
    """A ranking run, identified by its arguments and checkpointed to `<output_path>.state`.

    The links never change, so they are saved once with the initial scores. Each iteration then adds
    a directory containing only its scores. Partially written directories are ignored.
    """

    def __init__(
        self, spark: SparkSession, input_path: str, output_path: str, iterations: int
    ):
        self.spark = spark
        self.iterations = validate_iterations(iterations)
        self.input_path = input_path.rstrip("/")
        self.output_path = output_path.rstrip("/")
        args_hash = hashlib.sha256(
            f"{iterations} {self.input_path}".encode()
        ).hexdigest()[:16]
        self.state_path = f"{self.output_path}.state/{args_hash}"
        self.initial, self.scores = _checkpoint_tables(spark, self.state_path)

    def last_saved(self) -> int | None:
        """Return the last committed iteration: 0 for the initial state, or None if there is no checkpoint."""
        if checkpoint := self.scores.latest():
            return int(checkpoint.label.removeprefix("iteration_"))
        return 0 if self.initial.latest() else None

    def start(self, revisions: DataFrame) -> None:
        """Save the initial state, labelled with a digest of the input file listing."""
        folders.require_absent(self.spark, self.output_path)
        self.initial.replace(
            build_initial_state(get_latest_revisions_by_id(revisions)),
            self._input_label(),
        )

    def require_same_input(self) -> None:
        """Raise ValueError if input files were added, changed or removed since the initial state was saved."""
        if self.initial.latest().label != self._input_label():
            raise ValueError(
                f"the files at {self.input_path} have changed since {self.state_path} was saved; "
                "rank them into another output path"
            )

    def advance(self, until: int) -> None:
        """Run and checkpoint the pending iterations up to and including `until`."""
        last_completed = self.last_saved()
        if last_completed is None:
            raise RuntimeError("the starting state has not been saved")
        pending_iterations = range(last_completed + 1, min(until, self.iterations) + 1)
        if not pending_iterations:
            return
        with routed(
            build_graph_with_self_loops(get_state_edges(self.initial.read()))
        ) as graph:
            step, scores = iteration(graph), (
                self.scores.read()
                if last_completed
                else initialize_source_scores(graph)
            )
            for number in pending_iterations:
                scores = self.scores.replace(step(scores), label=f"iteration_{number}")
                log.info(
                    "saved iteration %d of %d for %s",
                    number,
                    self.iterations,
                    self.output_path,
                )

    def finish(self) -> None:
        """Run the remaining iterations and atomically commit the sharded scores, unless the output already exists."""
        self.advance(self.iterations)
        if not folders.exists(self.spark, self.output_path):
            staging_path = f"{self.state_path}/draft-{uuid.uuid4().hex}"
            write_sharded(self.scores.read(), staging_path)
            folders.commit_staging_dir(self.spark, staging_path, self.output_path)

    def _input_label(self) -> str:
        return f"input_{folders.compute_listing_digest(self.spark, self.input_path)}"


def rank_log(
    spark: SparkSession, input_path: str, output_path: str, iterations: int
) -> int | None:
    """Rank the latest revisions in a Parquet revision log and write sharded score files, resuming if interrupted.

    Returns the iteration that this run resumed from, or None if it started from scratch.
    """
    ranking = ResumableRanking(spark, input_path, output_path, iterations)
    resumed_after = ranking.last_saved()
    if resumed_after is None:
        ranking.start(spark.read.schema(REVISIONS).parquet(input_path))
    else:
        ranking.require_same_input()
    ranking.finish()
    return resumed_after


def export_iteration(
    spark: SparkSession, run_path: str, number: int, output_path: str
) -> None:
    """Export a checkpointed iteration as state files that the single-stage jobs can resume from.

    `run_path` is the ranking's `<output>.state` directory, or one run's subdirectory if it holds several.
    No scores are recomputed, and the checkpoint is not modified.
    """
    entries = folders.list_names(spark, run_path)
    if "initial" not in entries:
        if len(entries) != 1:
            raise FileNotFoundError(
                f"expected one saved run in {run_path}, but found {len(entries)}"
            )
        run_path = f"{run_path}/{entries[0]}"
    initial, scores = _checkpoint_tables(spark, run_path)
    checkpoint = scores.latest(f"iteration_{number}")
    if checkpoint is None:
        raise FileNotFoundError(
            f"iteration {number} is not completely saved in {run_path}"
        )
    state = read_folders(spark, SCORES, [checkpoint.path]).join(
        initial.read().drop("score"), "title", "left"
    )
    write_rank_state(state, output_path)


def _checkpoint_tables(
    spark: SparkSession, run_path: str
) -> tuple[VersionedTable, VersionedTable]:
    initial = VersionedTable(spark, f"{run_path}/initial", RANK_STATE, ["title"])
    return initial, VersionedTable(spark, f"{run_path}/scores", SCORES, ["title"])
