"""Batch processing of point-in-time ranking requests whose arguments are raw, user-entered strings."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import parse_unsigned_bigint
from linkloom.functions.times import parse_cutoff, parse_utc_timestamp
from linkloom.operators.revision_ranking import rank_runs
from linkloom.plans.lineage import store
from linkloom.session import run_concurrently
from linkloom.sources import folders
from linkloom.sources.score_files import read_scores, write_ordered
from linkloom.sources.tables import SCORES, create_empty_df

log = logging.getLogger(__name__)

# Requests run in sequential batches of this size. Each batch shares one log scan and one iteration loop.
REQUESTS_PER_GROUP = 100
REQUEST_FOLDER = "request_id="


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each (request_id, iterations, cutoff) row, or null if the request is valid."""
    is_positive = F.coalesce(
        F.col("iterations").rlike(r"^0*[1-9][0-9]*\z"), F.lit(False)
    )
    iterations_error = F.when(
        ~is_positive, "iterations is not a whole number of at least 1"
    ).when(
        parse_unsigned_bigint(F.col("iterations")).isNull(),
        "iterations is 2^63 or more, which could never finish",
    )
    cutoff_error = F.when(
        parse_utc_timestamp(F.col("cutoff")).isNull(),
        "cutoff is not a real time like 2006-01-31T23:59:59Z",
    )
    return requests.withColumn("reason", F.coalesce(iterations_error, cutoff_error))


def serve_requests(requests: DataFrame, revisions: DataFrame, output_path: str) -> None:
    """Write each valid request's scores, in descending order, to `<output_path>/request_id=<id>`.

    Invalid requests are written to the table `<output_path>/refused` with their rejection reason.
    """
    spark = requests.sparkSession
    folders.require_absent(spark, output_path)
    validated = store(validate_requests(requests))
    validated.filter("reason IS NOT NULL").write.parquet(f"{output_path}/refused")
    pending = accepted = validated.filter("reason IS NULL")
    while group := pending.orderBy("request_id").take(REQUESTS_PER_GROUP):
        _process_request_group(group, revisions, output_path)
        log.info(
            "served %d requests; the refused ones are listed in %s/refused",
            len(group),
            output_path,
        )
        pending = accepted.filter(F.col("request_id") > group[-1].request_id)


def read_results(spark: SparkSession, output_path: str) -> DataFrame:
    """Return (request_id, title, score) from the output directories of all processed requests."""
    if not any(
        name.startswith(REQUEST_FOLDER)
        for name in folders.list_names(spark, output_path)
    ):
        return create_empty_df(spark, f"request_id bigint, {SCORES}")
    request_id = F.regexp_extract(
        "_metadata.file_path", rf"{REQUEST_FOLDER}(-?[0-9]+)/[^/]*$", 1
    ).cast("bigint")
    return read_scores(
        spark, f"{output_path}/{REQUEST_FOLDER}*", request_id.alias("request_id")
    )


def _process_request_group(
    group: Sequence[Row], revisions: DataFrame, output_path: str
) -> None:
    run_by_request = {
        row.request_id: (parse_cutoff(row.cutoff), int(row.iterations)) for row in group
    }
    scores_by_run = rank_runs(revisions, set(run_by_request.values()))

    def write_result(request_id: int) -> None:
        write_ordered(
            scores_by_run[run_by_request[request_id]],
            f"{output_path}/{REQUEST_FOLDER}{request_id}",
        )

    run_concurrently(revisions.sparkSession, write_result, run_by_request)
