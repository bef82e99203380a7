"""Tests for batch job outputs, reports and failure recovery. All malformed input is synthetic."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkloom import cli
from linkloom.jobs import loading, maintenance, ranking, requests, resumable
from linkloom.sources import score_files
from linkloom.sources.tables import REVISION_FEED, REVISIONS, SCHEMAS, SCORES
from linkloom.sources.validation import InputCounts
from tests.made_up import CUTOFF, EDGE_CASE_TITLES, SMALL_HISTORY, record, revision, utc
from tests.stops import InjectedFailure, inject_failure

SCORES_AFTER_TWO_ITERATIONS = dict(
    zip(
        "ABCDEFGX",
        [1.02390625, 0.58828125, 1.0265625, 0.521875, 0.15, 0.15, 0.15, 0.394375],
    )
)
DUMP_COUNTS = InputCounts(accepted=11, rejected={"line_count": 1})


@pytest.fixture
def dump_path(tmp_path) -> str:
    path = tmp_path / "dump.txt"
    path.write_text("\n\n".join([*map(record, SMALL_HISTORY), "REVISION cut short"]))
    return str(path)


def read_part_file_lines(directory: Path) -> list[list[str]]:
    return [
        path.read_text(encoding="utf-8").split("\n")[:-1]
        for path in sorted(directory.glob("part-*"))
    ]


def read_scores(spark, directory: Path) -> dict[str, float]:
    return dict(score_files.read_scores(spark, str(directory)).collect())


def modification_times(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_ordered_output_is_globally_sorted_by_descending_score(spark, frame, tmp_path):
    rows = [(f'"P,{n}', 1e7 if n == 5 else 0.15 + n % 9 / 7) for n in range(200)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    score_files.write_ordered(
        session.createDataFrame(frame(rows, SCORES).toArrow()), str(tmp_path / "out")
    )
    files = read_part_file_lines(tmp_path / "out")
    assert len(files) > 1 and files[0][0] == '"P,5 1.0E7'
    written_rows = [
        (title, float(score))
        for lines in files
        for title, score in map(str.split, lines)
    ]
    assert written_rows == sorted(rows, key=lambda row: (-row[1], row[0]))
    assert [
        row[1:]
        for row in sorted(
            score_files.read_ordered(spark, str(tmp_path / "out")).collect()
        )
    ] == written_rows


def test_shards_are_sorted_and_partitioned_by_title_only(
    spark, frame, tmp_path, as_if_huge
):
    rows = [(f"P{n}", 0.15 + n / 3) for n in range(300)] + [
        (title, 1e7) for title in EDGE_CASE_TITLES
    ]
    for name, input_rows in {"all": rows, "some": rows[::-3]}.items():
        score_files.write_sharded(
            frame(input_rows, SCORES), str(tmp_path / name), shards=5
        )
    all_rows, subset_rows = (
        score_files.read_sharded(spark, str(tmp_path / name)).collect()
        for name in ("all", "some")
    )
    file_rows = [
        (line.split("\t")[0], float(line.split("\t")[1]), shard_no, line_no)
        for shard_no, lines in enumerate(read_part_file_lines(tmp_path / "all"))
        for line_no, line in enumerate(lines, start=1)
    ]
    assert file_rows == sorted(map(tuple, all_rows), key=lambda row: (row[2], row[0]))
    assert sorted(row[:2] for row in all_rows) == sorted(rows)
    assert {(row.title, row.shard_no) for row in subset_rows} < {
        (row.title, row.shard_no) for row in all_rows
    }


def test_rank_dump_checkpoints_each_iteration_and_writes_output_once(
    spark, dump_path, tmp_path
):
    output_dir = tmp_path / "scores"
    assert ranking.rank_dump(spark, dump_path, str(output_dir), 2) == DUMP_COUNTS
    assert read_scores(spark, output_dir) == pytest.approx(SCORES_AFTER_TWO_ITERATIONS)
    assert len(list(tmp_path.glob("scores.state/*/scores/*/_SUCCESS"))) == 2

    mtimes_before = modification_times(tmp_path)
    assert ranking.rank_dump(spark, dump_path, str(output_dir), 2) is None
    with pytest.raises(FileExistsError):
        ranking.rank_dump(spark, dump_path, str(output_dir), 3)
    assert modification_times(tmp_path) == mtimes_before


def test_restart_skips_partial_checkpoint_and_reuses_completed_iterations(
    spark, frame, tmp_path
):
    log_path = str(tmp_path / "log")
    output_dir = tmp_path / "scores"
    frame(SMALL_HISTORY, REVISIONS).write.parquet(log_path)
    interrupted_run = resumable.ResumableRanking(spark, log_path, str(output_dir), 2)
    interrupted_run.start(spark.read.parquet(log_path))
    interrupted_run.advance(until=1)
    partial_checkpoint = Path(
        interrupted_run.scores.path, "000000002-whole-iteration_2"
    )
    partial_checkpoint.mkdir()
    (partial_checkpoint / "part-00000.parquet").write_bytes(b"PAR1")
    mtimes_before = modification_times(tmp_path)

    assert (
        resumable.ResumableRanking(
            spark, log_path, str(tmp_path / "other"), 2
        ).last_saved()
        is None
    )
    assert resumable.rank_log(spark, log_path, str(output_dir), 2) == 1
    assert read_scores(spark, output_dir) == pytest.approx(SCORES_AFTER_TWO_ITERATIONS)
    assert mtimes_before.items() <= modification_times(tmp_path).items()
    assert len(list(partial_checkpoint.parent.glob("*iteration_1"))) == 1


def test_rerun_rejects_modified_dump(spark, dump_path, tmp_path):
    ranking.rank_dump(spark, dump_path, str(tmp_path / "scores"), 1)
    with open(dump_path, "a") as file:
        file.write("\n\n" + record(revision(99, "New", "2008-01-01")))
    with pytest.raises(ValueError, match="have changed since"):
        ranking.rank_dump(spark, dump_path, str(tmp_path / "scores"), 1)


def test_export_requires_complete_checkpoint(spark, dump_path, tmp_path):
    ranking.rank_dump(spark, dump_path, str(tmp_path / "scores"), 2)
    (
        next(tmp_path.glob("scores.state/*/scores")) / "000000003-whole-iteration_3"
    ).mkdir()
    mtimes_before = modification_times(tmp_path / "scores.state")
    for iteration in (3, 4):
        with pytest.raises(FileNotFoundError, match="not completely saved"):
            resumable.export_iteration(
                spark,
                str(tmp_path / "scores.state"),
                iteration,
                str(tmp_path / "state"),
            )
    cli.main(
        ["export-state", str(tmp_path / "scores.state"), "1", str(tmp_path / "state")]
    )
    cli.main(["finish-state", str(tmp_path / "state"), str(tmp_path / "finished"), "1"])
    assert read_scores(spark, tmp_path / "finished") == pytest.approx(
        SCORES_AFTER_TWO_ITERATIONS
    )
    assert modification_times(tmp_path / "scores.state") == mtimes_before


def test_stages_run_as_separate_commands(spark, dump_path, tmp_path):
    cli.main(["prepare-state", dump_path, str(tmp_path / "0")])
    assert {"A\t1.0 B C C A", "G\t1.0"} < {
        line for lines in read_part_file_lines(tmp_path / "0") for line in lines
    }
    cli.main(["step-state", str(tmp_path / "0"), str(tmp_path / "1")])
    cli.main(["finish-state", str(tmp_path / "1"), str(tmp_path / "scores"), "1"])
    assert read_scores(spark, tmp_path / "scores") == pytest.approx(
        SCORES_AFTER_TWO_ITERATIONS
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_arguments_match_job_signature(command):
    sample_values = {"cutoff": CUTOFF, "job": "snapshot"}
    cli_args = [
        sample_values.get(name, "1")
        for name in cli.COMMANDS[command][1].split()
        if not name.startswith("--")
    ]
    parsed_args = vars(cli.build_parser().parse_args([command, *cli_args]))
    inspect.signature(parsed_args.pop("run")).bind("session", **parsed_args)


def test_cutoff_before_all_revisions_writes_empty_output(spark, dump_path, tmp_path):
    assert (
        ranking.rank_dump_as_of(
            spark, dump_path, str(tmp_path / "out"), 2, "2000-12-03T12:12:12Z"
        )
        == DUMP_COUNTS
    )
    assert (tmp_path / "out" / "_SUCCESS").exists() and not any(
        read_part_file_lines(tmp_path / "out")
    )


@pytest.mark.parametrize("arguments", [(0, CUTOFF), (3, "2007-02-29T00:00:00Z")])
def test_arguments_are_validated_before_reading_data(spark, tmp_path, arguments):
    paths = str(tmp_path / "missing"), str(tmp_path / "out")
    with pytest.raises(ValueError):
        ranking.rank_dump_as_of(spark, *paths, *arguments)
    with pytest.raises(SystemExit):
        cli.main(["rank-as-of", *paths, *map(str, arguments)])


def test_failed_stage_aborts_job_without_output(spark, tmp_path):
    with pytest.raises(PySparkException):
        ranking.rank_dump(spark, str(tmp_path / "missing"), str(tmp_path / "out"), 1)
    assert not (tmp_path / "out").exists()


def test_malformed_records_are_quarantined_or_fail_a_strict_load(
    spark, dump_path, tmp_path
):
    assert (
        loading.quarantine_dump(spark, dump_path, str(tmp_path / "bad")) == DUMP_COUNTS
    )
    (row,) = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert row.file_name.endswith("dump.txt") and row[1:] == (
        "REVISION cut short",
        "line_count",
    )
    with pytest.raises(PySparkException, match="malformed"):
        loading.load_dump(spark, dump_path, str(tmp_path / "table"), strict=True)
    assert not list((tmp_path / "table").glob("part-*"))


def test_malformed_state_lines_are_counted_and_quarantined(spark, tmp_path):
    (tmp_path / "state" / "nested").mkdir(parents=True)
    (tmp_path / "state" / "nested" / "shard").write_text(
        "A\t1  B B \n\n \t\nBare\nC\tNaN A\nA 2\n"
    )
    state_path = str(tmp_path / "state")
    expected = InputCounts(2, {"no_score": 1, "bad_score": 1})
    assert (
        loading.load_state(
            spark, state_path, str(tmp_path / "table"), str(tmp_path / "bad")
        )
        == expected
    )
    assert sorted(
        row.line_text for row in spark.read.parquet(str(tmp_path / "bad")).collect()
    ) == ["Bare", "C\tNaN A"]
    assert ranking.step_state(spark, state_path, str(tmp_path / "next")) == expected


def test_merge_dump_is_idempotent(spark, frame, dump_path, tmp_path):
    table_path = str(tmp_path / "log")
    frame([revision(10, "Stored", "2006-01-01")], REVISIONS).write.parquet(table_path)
    for _ in range(2):
        assert loading.merge_dump(spark, dump_path, table_path) == DUMP_COUNTS
    merged = {row.rev_id: row for row in spark.read.parquet(table_path).collect()}
    assert spark.read.parquet(table_path).count() == len(merged) == 11
    assert merged[10].title == "Stored" and merged[20].word_count == 120


def test_upserts_are_order_independent_and_idempotent(spark, frame, tmp_path):
    table = maintenance.snapshot_table(spark, str(tmp_path))
    maintenance.initialise_snapshot(table, frame(SMALL_HISTORY[:4], REVISIONS))
    feed = [
        revision(99, "A", "2001-01-01", published_at=utc("2009-01-01T23:59:59")),
        revision(98, "A", "2009-01-02", published_at=utc("2009-01-02")),
        revision(5, "B", "2009-01-02", published_at=utc("2009-01-02")),
        revision(6, "New", "2009-01-02", published_at=utc("2009-01-02")),
    ]
    maintenance.upsert_daily(table, frame(feed, REVISION_FEED))
    assert table.latest().number == 3
    maintenance.upsert_snapshot(table, frame(feed[1:], REVISION_FEED))
    assert sorted(row[:2] for row in table.read().collect()) == [
        ("A", 99),
        ("B", 21),
        ("New", 6),
    ]


@pytest.mark.parametrize("unwritten", ["links", "pages"])
def test_rerun_completes_interrupted_link_merge(spark, frame, tmp_path, unwritten):
    table = maintenance.LinkTable(spark, str(tmp_path))
    table.start(frame(SMALL_HISTORY[:4], REVISIONS))
    batch_df = frame(
        [revision(90, "A", "2009-01-01", "C Z"), revision(91, "B", "2009-01-01")],
        REVISIONS,
    )
    with inject_failure(getattr(table, unwritten), "merge"), pytest.raises(
        InjectedFailure
    ):
        table.merge(batch_df)
    table.merge(batch_df)
    assert sorted(map("".join, table.links.read().collect())) == ["AC", "AZ"]
    assert sorted(map(tuple, table.change_log.read().collect())) == [
        (90, "A", "B", "removed"),
        (90, "A", "Z", "added"),
        (91, "B", "D", "removed"),
    ]


def test_backfill_overwrites_only_target_partition_even_with_empty_result(
    spark, frame, tmp_path
):
    maintenance.backfill_years(
        frame(SMALL_HISTORY, REVISIONS), str(tmp_path), [2006, 2007], 1
    )
    mtimes_before = modification_times(tmp_path / "cutoff_year=2007")
    maintenance.backfill_years(
        frame(SMALL_HISTORY[2:4], REVISIONS), str(tmp_path), [2006], 1
    )
    history_df = maintenance.read_score_history(spark, str(tmp_path))
    assert sorted(row[:2] for row in history_df.collect()) == [
        (2007, title) for title in "ABCDX"
    ]
    assert modification_times(tmp_path / "cutoff_year=2007") == mtimes_before


def test_invalid_requests_are_reported_and_valid_requests_run(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(requests, "REQUESTS_PER_GROUP", 1)
    request_rows = [
        (1, "1", CUTOFF),
        (2, "1", "2000-01-01T00:00:00Z"),
        (3, "ten", CUTOFF),
        (4, "1", "2006-01-01"),
    ]
    output_dir = tmp_path / "out"
    requests.serve_requests(
        frame(request_rows, SCHEMAS["run_requests"]),
        frame(SMALL_HISTORY, REVISIONS),
        str(output_dir),
    )
    assert [
        line[0]
        for lines in read_part_file_lines(output_dir / "request_id=1")
        for line in lines
    ] == list("ACBDX")
    assert (output_dir / "request_id=2" / "_SUCCESS").exists()
    rejected_rows = spark.read.parquet(str(output_dir / "refused")).collect()
    assert {row.request_id: row.reason.split()[0] for row in rejected_rows} == {
        3: "iterations",
        4: "cutoff",
    }
