"""Streaming jobs produce the same tables regardless of failures, restarts and batch boundaries."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkloom.queries import live_sql
from linkloom.sources.dump import stream_records
from linkloom.sources.tables import REVISION_FEED, REVISIONS, read_table
from linkloom.streaming.activity import BlankingRepairs, EditorSessions, HourlyActivity
from linkloom.streaming.base import StreamJob, read_feed
from linkloom.streaming.current import CurrentSnapshot, InlinkCounts, RankRefresh
from linkloom.streaming.ingest import DumpIngest, LateRouting, LinkLossAlerts
from tests.compare import assert_same_table, connect_duckdb
from tests.made_up import SMALL_HISTORY, arrow_table, odd_wiki, record, revision, utc
from tests.stops import InjectedFailure, inject_failure

NOON = utc("2009-01-01T12:00:00")


def write_feed_file(feed_dir: Path, rows: list[dict]) -> None:
    """Write a new feed file with a later modification time than the existing files."""
    feed_dir.mkdir(exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    pq.write_table(arrow_table(rows, REVISION_FEED), feed_dir / f"{file_index}.parquet")
    os.utime(feed_dir / f"{file_index}.parquet", (time.time() - 100 + file_index,) * 2)


def make_feed_revision(
    rev_id: int, title: str, offset_minutes: int, links: str = "", **fields
) -> dict:
    ts = NOON + timedelta(minutes=offset_minutes)
    return revision(
        rev_id, title, ts, links, **{"published_at": ts, "username": "Ada", **fields}
    )


def fail_before_next_commit(job: StreamJob, stream) -> None:
    """Apply a batch, then fail before Spark commits it, so it is replayed on restart."""
    original_apply = job.apply

    def apply_and_fail(batch_df):
        original_apply(batch_df)
        raise InjectedFailure("stopped on purpose")

    with mock.patch.object(job, "apply", apply_and_fail), pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("job_type", "tables", "statement"),
    [
        pytest.param(
            CurrentSnapshot, [], live_sql.STREAM_CURRENT_SNAPSHOT, id="snapshot"
        ),
        pytest.param(
            InlinkCounts, ["revisions"], live_sql.STREAM_INLINK_COUNTS, id="inlinks"
        ),
        pytest.param(LateRouting, [], live_sql.STREAM_LATE_ROUTING, id="routing"),
        pytest.param(
            LinkLossAlerts,
            ["revisions", "saved_scores"],
            live_sql.STREAM_LINK_LOSS_ALERTS,
            id="alerts",
        ),
        pytest.param(
            HourlyActivity, [], live_sql.STREAM_HOURLY_PAGE_ACTIVITY, id="hours"
        ),
        pytest.param(
            EditorSessions, [], live_sql.STREAM_EDITOR_SESSIONS, id="sessions"
        ),
        pytest.param(
            BlankingRepairs, [], live_sql.STREAM_BLANKING_REPAIRS, id="repairs"
        ),
    ],
)
def test_batch_replay_and_late_duplicates_do_not_change_results(
    spark, odd_dir, tmp_path, job_type, tables, statement
):
    def create_job_and_stream():
        job = job_type(
            spark,
            str(tmp_path / "job"),
            *(read_table(spark, odd_dir, name) for name in tables),
        )
        return job, read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)

    feed = sorted(odd_wiki()["revision_feed"], key=lambda row: row["published_at"])
    write_feed_file(tmp_path / "feed", feed[:170])
    fail_before_next_commit(*create_job_and_stream())
    write_feed_file(tmp_path / "feed", feed[170:] + feed[:170:5])
    job, stream = create_job_and_stream()
    actual = job.catch_up(stream).toArrow()
    expected = connect_duckdb(odd_dir).sql(statement).to_arrow_table()
    common_columns = [
        name for name in expected.column_names if name in actual.column_names
    ]
    assert_same_table(actual.select(common_columns), expected.select(common_columns))


def test_link_deltas_are_applied_once_after_failure_between_table_writes(
    spark, frame, tmp_path
):
    job = InlinkCounts(
        spark, str(tmp_path / "job"), frame(SMALL_HISTORY[:4], REVISIONS)
    )
    write_feed_file(
        tmp_path / "feed",
        [
            make_feed_revision(90, "A", 0, "D D A"),
            make_feed_revision(5, "B", 0, "Ignored"),
        ],
    )
    with inject_failure(job.pages, "merge"), pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        job.catch_up(read_feed(spark, str(tmp_path / "feed")))
    assert dict(job.catch_up(read_feed(spark, str(tmp_path / "feed"))).collect()) == {
        "D": 2
    }


def test_every_batch_publishes_a_ranking_even_after_failure(spark, frame, tmp_path):
    job = RankRefresh(
        spark, str(tmp_path / "job"), frame(SMALL_HISTORY[:1], REVISIONS), iterations=1
    )
    write_feed_file(tmp_path / "feed", [make_feed_revision(90, "B", 0, "A")])
    write_feed_file(tmp_path / "feed", [make_feed_revision(91, "C", 0, "A")])
    stream = read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    with inject_failure(job.scores, "replace"), pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        job.catch_up(stream)
    assert job.result().isEmpty()
    assert dict(job.catch_up(stream).collect()) == pytest.approx(
        {"A": 1.85, "B": 1.0, "C": 0.15}
    )
    assert job.scores.latest().number == 2


def test_late_revision_merges_two_sessions(spark, tmp_path):
    job = EditorSessions(spark, str(tmp_path / "job"))
    write_feed_file(
        tmp_path / "feed",
        [
            make_feed_revision(1, "A", 0),
            make_feed_revision(2, "A", 60),
            make_feed_revision(3, "A", 91),
        ],
    )
    assert job.catch_up(read_feed(spark, str(tmp_path / "feed"))).count() == 3
    write_feed_file(
        tmp_path / "feed",
        [make_feed_revision(4, "B", 30, published_at=NOON + timedelta(hours=20))],
    )
    sessions = job.catch_up(read_feed(spark, str(tmp_path / "feed"))).collect()
    assert [(row.edits, row.pages) for row in sorted(sessions)] == [(3, 2), (1, 1)]


def test_hourly_state_is_evicted_but_not_by_future_dated_revision(spark, tmp_path):
    job = HourlyActivity(spark, str(tmp_path / "job"))
    write_feed_file(
        tmp_path / "feed", [make_feed_revision(0, "Future", 10**6, published_at=NOON)]
    )
    for day in (0, 0, 3):
        file_index = len(list((tmp_path / "feed").iterdir()))
        write_feed_file(
            tmp_path / "feed",
            [
                make_feed_revision(100 * file_index + n, f"Page_{n}", day * 24 * 60)
                for n in range(20)
            ],
        )
    query = job.start(read_feed(spark, str(tmp_path / "feed"), files_per_batch=1))
    query.awaitTermination()
    assert sum(row.edits for row in job.result().collect()) == 61
    assert all(
        operator.numRowsTotal <= 21 for operator in query.lastProgress.stateOperators
    )


def test_dump_files_of_any_age_are_ingested_and_quarantined_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DumpIngest(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    # The truncated record is synthetic test data.
    (landing_dir / "a.txt").write_text(
        "\n\n".join([*map(record, SMALL_HISTORY[:6]), "REVISION torn", "REVISION torn"])
    )
    fail_before_next_commit(job, stream_records(spark, str(landing_dir)))
    shortened_revision = {**SMALL_HISTORY[1], "main": ["B"]}
    (landing_dir / "b.txt").write_text(
        "\n\n".join(map(record, [*SMALL_HISTORY, shortened_revision]))
    )
    one_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(landing_dir / "b.txt", (one_year_ago, one_year_ago))
    ingested_rows = job.catch_up(stream_records(spark, str(landing_dir))).collect()
    assert sorted((row.rev_id, row.main) for row in ingested_rows) == sorted(
        (row["rev_id"], row["main"]) for row in [*SMALL_HISTORY, shortened_revision]
    )
    assert [row[1:] for row in job.quarantine.read().collect()] == [
        ("REVISION torn", "line_count", 2)
    ]
