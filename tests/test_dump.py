"""Tests for splitting, validating and parsing dump records. The malformed records are synthetic."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from linkloom.functions.times import parse_cutoff
from linkloom.session import session_settings
from linkloom.sources import dump
from linkloom.sources.tables import LIST_COLUMNS, REVISIONS, create_empty_df, read_table
from tests.compare import assert_same_rows
from tests.made_up import SMALL_HISTORY, record, revision, utc

VALID_RECORD = record(revision(10, "A", "2006-01-31T23:59:59", "B C C A"))
INVALID_TIMESTAMPS = [
    "2006-13-01T00:00:00Z",
    "2007-02-29T00:00:00Z",
    "2006-01-31T23:59:60Z",
    "0000-01-01T00:00:00Z",
    "2006-01-31",
]


@pytest.mark.parametrize("split_bytes", [401, 402, 403, 997, 2**20])
def test_read_records_is_independent_of_split_size(spark, tmp_path, split_bytes):
    records = [
        record(revision(n, f"Page_{n}", "2006-01-01", ["Über"] * (n % 7)))
        for n in range(300)
    ]
    records[::25] = ["CATEGORY of a torn record"] * 12
    text = "".join(
        record_text + "\n" * (2 + n % 4) for n, record_text in enumerate(records)
    )
    (tmp_path / "plain.txt").write_text(text.rstrip("\n"), encoding="utf-8")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(f"\n\n\n{text}".encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = [
            row.record_text for row in dump.read_records(spark, str(tmp_path)).collect()
        ]
    assert sorted(actual) == sorted(records * 2)


def test_read_records_handles_split_boundaries_within_blank_lines(spark, tmp_path):
    expected = []
    for num_newlines in range(2, 6):
        for length in range(50, 62):
            records = [
                f"REVISION {n} {num_newlines} ".ljust(length if n == 0 else 25, "x")
                for n in range(3)
            ]
            (tmp_path / f"{num_newlines}-{length}.txt").write_text(
                ("\n" * num_newlines).join(records)
            )
            expected += records
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 60}):
        assert sorted(
            row.record_text for row in dump.read_records(spark, str(tmp_path)).collect()
        ) == sorted(expected)


@pytest.mark.parametrize("split_bytes", [7, 31, 2**20])
def test_batch_and_streaming_reads_preserve_malformed_and_indented_records(
    spark, tmp_path, split_bytes
):
    fragments = ["REVISION"[:length] for length in range(1, 9)] + [
        "REVISIoN 1",
        "REVISI REVISION 1",
        " REVISION",
        "ON",
    ]
    file_contents = [
        f"{fragment}\n\n\n{fragment}\n\n{fragment}" for fragment in fragments
    ]
    file_contents += [
        "x" * length + "\n" * num_newlines + "y\nz"
        for length in range(1, 8)
        for num_newlines in (3, 4, 11)
    ]
    (tmp_path / "dump files").mkdir()
    for i, text in enumerate(file_contents):
        (tmp_path / "dump files" / f"{i}.txt").write_text(text)
    expected = sorted(
        record_text for text in file_contents for record_text in re.split("\n\n+", text)
    )

    stream_rows = []
    multi_split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 6,
    }
    with session_settings(spark, multi_split_conf):
        batch_rows = dump.read_records(spark, str(tmp_path / "dump files")).collect()
        writer = dump.stream_records(
            spark, str(tmp_path / "dump files")
        ).writeStream.trigger(availableNow=True)
        writer.foreachBatch(
            lambda batch_df, _: stream_rows.extend(batch_df.collect())
        ).start().awaitTermination()
    assert (
        sorted(row.record_text for row in batch_rows)
        == sorted(row.record_text for row in stream_rows)
        == expected
    )


def test_file_of_indented_records_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "indented.txt").write_text(f" {VALID_RECORD}\n\n\n" * 400)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 10_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, small_split_conf):
        rows_per_partition = Counter(
            dump.read_records(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 100


def test_validation_reports_first_failure_reason(frame):
    expected = {
        VALID_RECORD: None,
        VALID_RECORD.replace(" 10 ", f" {2**63 - 1} "): None,
        VALID_RECORD.replace("TALK", "ANYTHING"): None,
        VALID_RECORD.replace("\nTALK", "\r"): "carriage_return",
        VALID_RECORD.replace("\nTALK", ""): "line_count",
        f"{VALID_RECORD}\n{VALID_RECORD}": "line_count",
        VALID_RECORD.replace("MAIN ", "MAIN\u00a0"): "tag",
        VALID_RECORD.replace("REVISION", "Revision"): "tag",
        VALID_RECORD.replace(" 2006-01-31T23:59:59Z Editor 7", ""): "short_header",
        VALID_RECORD.replace(" 10 ", f" {2**63} "): "rev_id",
        VALID_RECORD.replace(" 10 ", " -10 "): "rev_id",
        VALID_RECORD.replace(" 10 ", " 10\u2028 "): "rev_id",
        **{
            VALID_RECORD.replace("2006-01-31T23:59:59Z", ts): "time"
            for ts in INVALID_TIMESTAMPS
        },
    }
    validated = dump.validate_records(
        frame([(text,) for text in expected], "record_text string")
    )
    assert dict(validated.select("record_text", "reason").collect()) == expected


def test_irregular_records_parse_to_declared_schema(spark, frame):
    text = (
        VALID_RECORD.replace("REVISION 1", " REVISION\t?")
        .replace("B C C A", " B\t\tx~~y  ")
        .replace("MINOR 0", "MINOR yes")
    )
    parsed = dump.parse_revisions(frame([(text,)], "record_text string"))
    assert parsed.dtypes == create_empty_df(spark, REVISIONS).dtypes
    assert parsed.toArrow().to_pylist() == [
        revision(
            10,
            "A",
            "2006-01-31T23:59:59",
            "B x~~y",
            article_id=None,
            username="Editor",
            user_id="7",
        )
        | {"edit_comment": "some words", "minor": None, "word_count": 120}
    ]


def test_strict_parsing_fails_even_if_all_columns_are_pruned(frame):
    records = frame(
        [(VALID_RECORD,), (VALID_RECORD.replace("\nTALK", ""),)], "record_text string"
    )
    assert dump.parse_revisions(records).count() == 1
    with pytest.raises(PySparkException, match=r"malformed dump record \(line_count\)"):
        dump.parse_revisions(records, strict=True).count()


@pytest.mark.parametrize(
    "cutoff", [*INVALID_TIMESTAMPS, "", None, utc("2006-01-01").replace(tzinfo=None)]
)
def test_parse_cutoff_rejects_invalid_values(cutoff):
    with pytest.raises(ValueError, match="cutoff"):
        parse_cutoff(cutoff)


def test_dump_round_trip_preserves_all_fields(spark, frame, tmp_path):
    list_fields = {name: [name, "\u00dcber", name] for name in LIST_COLUMNS}
    metadata = {
        "username": "ip:host.example",
        "user_id": "7",
        "edit_comment": "a  b",
        "minor": True,
        "word_count": 3,
    }
    revisions = frame(
        [
            revision(1, "A", "1969-12-31T23:59:58", **list_fields, **metadata),
            *SMALL_HISTORY,
        ],
        REVISIONS,
    )
    dump.write_dump(revisions, str(tmp_path / "dump"), compression="gzip")
    actual = dump.parse_revisions(
        dump.read_records(spark, str(tmp_path / "dump")), strict=True
    )
    assert_same_rows(actual.collect(), revisions.collect())


def test_dump_round_trip_preserves_all_parsed_revisions(spark, data_root, tmp_path):
    parsed = dump.parse_revisions(
        dump.split_chunks_into_records(
            read_table(spark, f"{data_root}/sf0.1", "dump_chunks")
        )
    )
    dump.write_dump(parsed, str(tmp_path / "dump"))
    expected = parsed.collect()
    actual = dump.parse_revisions(
        dump.read_records(spark, str(tmp_path / "dump"))
    ).collect()
    assert any(row.article_id is None for row in expected)
    assert_same_rows(actual, expected)
