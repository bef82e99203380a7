"""The results of `linkloom.queries.programs` in DuckDB SQL."""

from linkloom.queries.common_sql import (
    OUTLINKS,
    RECORDS,
    STATE,
    all_links,
    all_page_scores,
    as_of,
    inbound_only_scores,
    latest,
    simple_links,
    parse_timestamp_sql,
    parse_bigint_sql,
)

_NEXT_STATE = f"""{STATE},
received AS (
    SELECT title, sum(part) AS total
    FROM (SELECT unnest(outlinks) AS title, score / len(outlinks) AS part FROM state) GROUP BY title),
stepped AS (
    SELECT title, 0.15 + 0.85 * coalesce(total, 0) AS score, coalesce(main, []) AS main
    FROM (SELECT title, max(outlinks) AS main FROM state GROUP BY title) FULL JOIN received USING (title))"""

RANK_LATEST_JOB = f"""
WITH {RECORDS}, newest AS {latest("dump")}
FROM {all_page_scores(all_links("newest"), 15, pages="newest")}"""

RANK_AS_OF_JOB = (
    f"WITH {RECORDS} FROM {inbound_only_scores(simple_links(as_of('dump')), 10)}"
)

RANK_AS_OF_FIRST_LINK_JOB = f"WITH {RECORDS} FROM {inbound_only_scores(simple_links(as_of('dump'), 'main[1]'), 10)}"

DUMP_TO_INITIAL_STATE = f"""
WITH {RECORDS}
SELECT title, 1::DOUBLE AS score, {OUTLINKS} FROM {latest("dump")}"""

RANK_STATE_STEP = f"WITH {_NEXT_STATE} SELECT title, score, {OUTLINKS} FROM stepped"

RANK_RESUME_FROM_STATE = f"""
WITH {_NEXT_STATE} FROM {all_page_scores(all_links("stepped"), 4, pages="stepped", start="stepped")}"""

RANK_RUN_REQUESTS = f"""
WITH RECURSIVE accepted AS (
    SELECT request_id, {parse_bigint_sql("iterations")} AS last_step, {parse_timestamp_sql("cutoff")} AS moment
    FROM run_requests WHERE last_step >= 1),
snapshots AS (
    SELECT request_id, last_step, title, main FROM accepted JOIN revisions ON ts < moment
    QUALIFY row_number() OVER (PARTITION BY request_id, title ORDER BY ts DESC, rev_id DESC) = 1),
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY request_id, title) AS degree
    FROM (SELECT request_id, last_step, title, unnest(list_distinct(main)) AS dst FROM snapshots) WHERE title <> dst),
steps(request_id, steps_left, title, score) AS (
    SELECT DISTINCT request_id, last_step, title, 1::DOUBLE FROM links
    UNION ALL
    SELECT request_id, steps_left - 1, dst, 0.15 + 0.85 * sum(score / degree)
    FROM steps JOIN links USING (request_id, title) WHERE steps_left > 0 GROUP BY request_id, steps_left, dst)
SELECT request_id, title, score FROM steps WHERE steps_left = 0"""

WRITE_RANKS_ORDERED = "SELECT row_number() OVER (ORDER BY score DESC, title) AS line_no, title, score FROM saved_scores"

EXPORT_SAVED_ITERATION = f"""
SELECT title, saved.score, {OUTLINKS}, finished.score AS final_score
FROM {all_page_scores(all_links(latest()), 7, pages="revisions")} saved
JOIN {all_page_scores(all_links(latest()), 15, pages="revisions")} finished USING (title)
LEFT JOIN {latest()} USING (title)"""
