"""Common table expressions shared by the DuckDB statements of the queries' results."""

from __future__ import annotations

from linkloom.queries.common import CUTOFF

TOKEN = r"'[^ \t\n\r\f]+'"
OUTLINKS = "coalesce(array_to_string(main, ' '), '') AS outlinks"


def parse_timestamp_sql(text: str) -> str:
    """An expression for the real time that `text` names in the strict form, else null."""
    shape = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"
    return f"""CASE WHEN regexp_full_match({text}, {shape}) AND NOT starts_with({text}, '0000')
                    THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END"""


def parse_bigint_sql(text: str) -> str:
    """An expression for the bigint that `text` spells in ASCII digits, else null."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS BIGINT) END"


RECORDS = rf"""
records AS (
    SELECT chunk_id, file_name, trim(piece, chr(10)) AS record_text
    FROM (SELECT *, unnest(regexp_split_to_array(dump_text, '\n\n+')) AS piece FROM dump_chunks)
    WHERE trim(piece, chr(10)) <> ''),
checked AS (
    SELECT *, string_split(record_text, chr(10)) AS lines,
           list_transform(lines, lambda line: regexp_extract_all(line, {TOKEN})) AS fields,
           {parse_bigint_sql("fields[1][3]")} AS rev_id, {parse_timestamp_sql("fields[1][5]")} AS ts,
           CASE WHEN contains(record_text, chr(13)) THEN 'carriage_return'
                WHEN len(lines) <> 13 THEN 'line_count'
                WHEN fields[1][1] IS DISTINCT FROM 'REVISION' OR fields[4][1] IS DISTINCT FROM 'MAIN' THEN 'tag'
                WHEN len(fields[1]) < 5 THEN 'short_header'
                WHEN rev_id IS NULL THEN 'rev_id'
                WHEN ts IS NULL THEN 'time' END AS reason
    FROM records),
dump AS (SELECT *, fields[1][4] AS title, fields[4][2:] AS main FROM checked WHERE reason IS NULL)"""

STATE = rf"""
state AS (
    SELECT fields[1] AS title, try_cast(fields[2] AS DOUBLE) AS score, fields[3:] AS outlinks
    FROM (SELECT regexp_extract_all(line_text, {TOKEN}) AS fields FROM state_lines)
    WHERE regexp_full_match(fields[2], '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(score))"""

VALID_EDGES = "(SELECT * FROM edge_list WHERE src <> '' AND dst <> '')"
SIMPLE_EDGES = "(SELECT DISTINCT src, dst FROM edge_list WHERE src <> '' AND dst <> '' AND src <> dst)"

GRAPH = f"""
edges AS {SIMPLE_EDGES},
neighbours AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
vertices AS (SELECT DISTINCT src AS title FROM neighbours)"""


def latest(source: str = "revisions") -> str:
    """A subquery for each title's row with the highest id."""
    return f"""(SELECT * FROM {source}
                QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC, main DESC) = 1)"""


REDIRECTS = f"""
newest AS (SELECT *, coalesce(len(main) = 1 AND word_count <= 5, false) AS is_redirect FROM {latest()}),
redirects AS (SELECT title, main[1] AS target FROM newest WHERE is_redirect),
resolved(title, final_title, hops) AS (
    SELECT title, target, 1::BIGINT FROM redirects WHERE target NOT IN (SELECT title FROM redirects)
    UNION ALL
    SELECT redirects.title, final_title, hops + 1 FROM redirects JOIN resolved ON target = resolved.title)"""


def as_of(source: str = "revisions", cutoff: str = CUTOFF) -> str:
    """A subquery for each title's row in force at a cutoff."""
    return f"""(SELECT * FROM {source} WHERE ts < TIMESTAMPTZ '{cutoff}'
                QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC, main DESC) = 1)"""


def all_links(snapshot: str, source: str = "title") -> str:
    """A subquery for every link of a snapshot as (src, dst)."""
    return f"(SELECT {source} AS src, unnest(main) AS dst FROM {snapshot})"


def simple_links(snapshot: str, source: str = "title") -> str:
    """A subquery for a snapshot's distinct links between different pages."""
    return f"(SELECT DISTINCT src, dst FROM {all_links(snapshot, source)} WHERE src <> dst)"


def inbound_only_scores(edges: str, iterations: int) -> str:
    """A subquery for the scores of the pages that still receive something after some iterations."""
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM {edges}),
        steps(step, title, score) AS (
            SELECT DISTINCT 0, src, 1::DOUBLE FROM links
            UNION ALL
            SELECT step + 1, dst, 0.15 + 0.85 * sum(score / degree)
            FROM steps JOIN links ON src = title WHERE step < {iterations} GROUP BY step, dst)
        SELECT title, score FROM steps WHERE step = {iterations})"""


def score_steps(
    edges: str,
    iterations: int,
    pages: str | None = None,
    weight: str = "1",
    start: str | None = None,
) -> str:
    """A subquery for (step, title, score) of all ends of edges and all `pages`, from step 0 on."""
    more_pages = f"UNION SELECT title FROM {pages}" if pages else ""
    first = (
        f"coalesce(score, 1) FROM everyone LEFT JOIN {start} USING (title)"
        if start
        else "1::DOUBLE FROM everyone"
    )
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED (
            SELECT src, dst, {weight} / sum({weight}) OVER (PARTITION BY src) AS share FROM {edges}),
        everyone AS MATERIALIZED (SELECT src AS title FROM links UNION SELECT dst FROM links {more_pages}),
        steps(step, title, score) AS (
            SELECT 0, title, {first}
            UNION ALL
            SELECT step + 1, title, 0.15 + 0.85 * coalesce(total, 0)
            FROM steps LEFT JOIN (
                SELECT dst, sum(score * share) AS total FROM steps JOIN links ON src = title GROUP BY dst
            ) ON dst = title
            WHERE step < {iterations})
        SELECT * FROM steps)"""


def all_page_scores(edges: str, iterations: int, **options: str) -> str:
    """A subquery for the last of the `score_steps`."""
    return f"(SELECT title, score FROM {score_steps(edges, iterations, **options)} WHERE step = {iterations})"
