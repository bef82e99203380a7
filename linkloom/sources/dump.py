"""Revision dumps: text files of 13-line records separated by blank lines.

    REVISION article_id rev_id title time username user_id
    CATEGORY, IMAGE, MAIN, TALK, USER, USER_TALK, OTHER, EXTERNAL, TEMPLATE    (a list on each line)
    COMMENT free text
    MINOR 0 or 1
    TEXTDATA word count

Reading has three steps: `read_records`, `validate_records` and `to_typed_revisions`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import (
    token_after_tag,
    tokens,
    tokens_after_tag,
    parse_unsigned_bigint,
)
from linkloom.functions.times import format_utc_timestamp, parse_utc_timestamp
from linkloom.sources.folders import ACCEPT_OLD_FILES
from linkloom.sources.splits import SEPARATOR, deduplicate_split_records
from linkloom.sources.tables import LIST_COLUMNS
from linkloom.sources.validation import InputCounts, counted, with_rejection_reason

RECORD_LINES = 13
# Tags of the list-valued lines, in record order.
LIST_TAGS = (
    "CATEGORY",
    "IMAGE",
    "MAIN",
    "TALK",
    "USER",
    "USER_TALK",
    "OTHER",
    "EXTERNAL",
    "TEMPLATE",
)
MAIN_LINE = 3
COMMENT_LINE = 10
MINOR_LINE = 11
WORD_COUNT_LINE = 12
DEFECTS = ("carriage_return", "line_count", "tag", "short_header", "rev_id", "time")
READ_OPTIONS = {"lineSep": SEPARATOR, "recursiveFileLookup": "true"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan plain or compressed dump files in parallel into (file_name, record_text)."""
    return _extract_records_from_splits(
        spark.read.format("text").options(**READ_OPTIONS).load(path)
    )


def stream_records(
    spark: SparkSession, path: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream records from dump files as they land in a directory, with the same schema as `read_records`."""
    reader = spark.readStream.format("text").options(**READ_OPTIONS, **ACCEPT_OLD_FILES)
    return _extract_records_from_splits(
        reader.option("maxFilesPerTrigger", max_files_per_trigger).load(path)
    )


def split_chunks_into_records(chunks: DataFrame) -> DataFrame:
    """Split a dump stored as `dump_text` rows into (chunk_id, file_name, record_text)."""
    return _split_records(chunks, F.col("dump_text"), "chunk_id", "file_name")


def validate_records(records: DataFrame) -> DataFrame:
    """Add a `reason` column with each record's first failed check in `DEFECTS`, plus the intermediate parsed columns."""
    lines, header = F.col("lines"), F.col("header")
    parsed = (
        records.withColumn("lines", F.split("record_text", "\n"))
        .withColumn("header", tokens(F.get(lines, 0)))
        .withColumns(
            {
                "rev_id": parse_unsigned_bigint(F.get(header, 2)),
                "ts": parse_utc_timestamp(F.get(header, 4)),
            }
        )
    )
    has_required_tags = F.get(header, 0).eqNullSafe("REVISION") & F.get(
        lines, MAIN_LINE
    ).rlike(r"^[ \t\f]*MAIN([ \t\f]|\z)")
    reason = (
        F.when(F.col("record_text").contains("\r"), "carriage_return")
        .when(F.size(lines) != RECORD_LINES, "line_count")
        .when(~has_required_tags, "tag")
        .when(F.size(header) < 5, "short_header")
        .when(F.isnull("rev_id"), "rev_id")
        .when(F.isnull("ts"), "time")
    )
    return with_rejection_reason(parsed, reason)


def to_typed_revisions(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Convert validated records to typed revisions. Malformed records are dropped, or fail the job if `strict`."""
    lines, header = F.col("lines"), F.col("header")
    is_valid = F.isnull("reason")
    if strict:
        message = F.concat(
            F.lit("malformed dump record ("), "reason", F.lit("): "), F.get(lines, 0)
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    comment = F.regexp_replace(F.get(lines, COMMENT_LINE), r"^[ \t\f]*[^ \t\f]+", "")
    minor = token_after_tag(F.get(lines, MINOR_LINE))
    return validated.filter(is_valid).select(
        parse_unsigned_bigint(F.get(header, 1)).alias("article_id"),
        "rev_id",
        F.get(header, 3).alias("title"),
        "ts",
        F.get(header, 5).alias("username"),
        F.get(header, 6).alias("user_id"),
        *(
            tokens_after_tag(F.get(lines, index)).alias(column)
            for index, column in enumerate(LIST_COLUMNS, start=1)
        ),
        F.nullif(F.btrim(comment, F.lit(" \t\f")), F.lit("")).alias("edit_comment"),
        F.when(minor == "1", True).when(minor == "0", False).alias("minor"),
        parse_unsigned_bigint(token_after_tag(F.get(lines, WORD_COUNT_LINE))).alias(
            "word_count"
        ),
    )


def parse_revisions(records: DataFrame, strict: bool = False) -> DataFrame:
    """Validate and parse records. Column pruning ensures that only the lines a job needs are tokenised."""
    return to_typed_revisions(validate_records(records), strict)


def extract_outlinks(records: DataFrame) -> DataFrame:
    """Return each record's article links as (rev_id, title, main), preserving order and duplicates."""
    return parse_revisions(records).select("rev_id", "title", "main")


@contextmanager
def open_dump(
    spark: SparkSession, path: str, strict: bool = False
) -> Iterator[tuple[DataFrame, InputCounts]]:
    """Yield a dump's revisions and record counts. The counts are populated when the block exits."""
    with counted(
        validate_records(read_records(spark, path)), DEFECTS, f"records of {path}"
    ) as (validated, counts):
        yield to_typed_revisions(validated, strict), counts


def write_dump(revisions: DataFrame, path: str, compression: str = "none") -> None:
    """Write revisions as dump files, for example to create sample input for test runs.

    The format supports only whole-second timestamps, single-line comments and single-token names, and cannot
    store a user id without a username. A missing article id is written as `?`, which reads back as null.
    """
    article_id = F.coalesce(F.col("article_id").cast("string"), F.lit("?"))
    username, user_id = (
        F.regexp_replace(column, r"\s", "_") for column in ("username", "user_id")
    )
    fields = {
        "REVISION": [
            article_id,
            "rev_id",
            "title",
            format_utc_timestamp("ts"),
            username,
            F.when(username != "", user_id),
        ],
        **{tag: [column] for tag, column in zip(LIST_TAGS, LIST_COLUMNS)},
        "COMMENT": [F.translate("edit_comment", "\r\n", "  ")],
        "MINOR": [F.col("minor").cast("int")],
        "TEXTDATA": ["word_count"],
    }
    lines = [F.concat_ws(" ", F.lit(tag), *values) for tag, values in fields.items()]
    revisions.select(F.concat_ws("\n", *lines)).write.text(
        path, compression=compression, lineSep="\n\n"
    )


def _extract_records_from_splits(raw_df: DataFrame) -> DataFrame:
    return _split_records(deduplicate_split_records(raw_df), F.col("text"), "file_name")


def _split_records(df: DataFrame, text: Column, *passthrough_cols: str) -> DataFrame:
    # Most rows read from a file are a single record and skip the regex. Padding lets it also strip outer newlines.
    needs_split = text.contains("\n\n") | text.startswith("\n") | text.endswith("\n")
    padded = F.concat(F.lit("\n\n"), text, F.lit("\n\n"))
    records = F.when(needs_split, F.split(padded, "\n\n+")).otherwise(F.array(text))
    return df.select(*passthrough_cols, F.explode(records).alias("record_text")).filter(
        F.col("record_text") != ""
    )
