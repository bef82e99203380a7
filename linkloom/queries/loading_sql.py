"""The results of `linkloom.queries.loading` in DuckDB SQL."""

from linkloom.queries.common_sql import (
    OUTLINKS,
    RECORDS,
    STATE,
    latest,
    simple_links,
    parse_bigint_sql,
)
from linkloom.sources.tables import LIST_COLUMNS

LOG_AND_FEED = "(SELECT * FROM revisions UNION ALL SELECT * EXCLUDE (published_at) FROM revision_feed)"

_LISTS = ", ".join(
    f"coalesce(array_to_string(fields[{line_no}][2:], ' '), '') AS {name}"
    for line_no, name in enumerate(LIST_COLUMNS, start=2)
)

READ_DUMP_RECORDS = (
    f"WITH {RECORDS} SELECT record_text, len(lines)::INTEGER AS line_count FROM checked"
)

LOAD_REVISION_TABLE = rf"""
WITH {RECORDS}
SELECT {parse_bigint_sql("fields[1][2]")} AS article_id, rev_id, title, ts,
       fields[1][6] AS username, fields[1][7] AS user_id, {_LISTS},
       nullif(trim(regexp_replace(lines[11], '^[ \t\f]*[^ \t\f]+', ''), ' ' || chr(9) || chr(12)), '') AS edit_comment,
       CASE fields[12][2] WHEN '1' THEN true WHEN '0' THEN false END AS minor,
       {parse_bigint_sql("fields[13][2]")} AS word_count
FROM dump"""

EXPORT_DUMP = f"SELECT rev_id, title, date_trunc('second', ts) AS ts, {OUTLINKS}, minor FROM revisions"

QUARANTINE_BAD_RECORDS = f"""
WITH {RECORDS} SELECT chunk_id, file_name, reason, record_text FROM checked WHERE reason IS NOT NULL"""

MERGE_DUMP_INTO_LOG = f"""
WITH {RECORDS}
SELECT DISTINCT rev_id, title, ts, len(main) AS link_count, 'stored' AS origin FROM revisions
UNION ALL
SELECT rev_id, title, ts, len(main), 'inserted' FROM dump ANTI JOIN revisions USING (rev_id)
QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY main DESC, ts DESC, title DESC) = 1"""

UPSERT_LATEST_SNAPSHOT = f"""
SELECT title, rev_id, ts, {OUTLINKS},
       CASE WHEN started IS NULL THEN 'inserted' WHEN started = rev_id THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM {latest(LOG_AND_FEED)}
LEFT JOIN (SELECT title, max(rev_id) AS started FROM revisions GROUP BY title) USING (title)"""

MERGE_LINK_TABLE = f"""
SELECT src, dst,
       CASE WHEN earlier.src IS NULL THEN 'added' WHEN later.src IS NULL THEN 'removed' ELSE 'kept' END AS change_kind
FROM {simple_links(latest())} AS earlier FULL JOIN {simple_links(latest(LOG_AND_FEED))} AS later USING (src, dst)"""

LOAD_RANK_STATE = f"""
WITH {STATE}
SELECT title, score, coalesce(array_to_string(outlinks, ' '), '') AS outlinks,
       count(*) OVER (PARTITION BY title) AS title_lines
FROM state"""

EXPORT_NUMBERED_GRAPH = f"""
WITH seen AS (
    SELECT unnest(list_append(main, title)) AS page, 1 AS load_no FROM {latest()}
    UNION ALL SELECT unnest(list_append(main, title)), 2 FROM {latest(LOG_AND_FEED)}),
numbers AS (
    SELECT row_number() OVER (ORDER BY min(load_no), page) - 1 AS page_no, page AS title, min(load_no) AS first_load
    FROM seen GROUP BY page),
links AS (SELECT title AS src, unnest(main) AS dst, generate_subscripts(main, 1) AS place FROM {latest(LOG_AND_FEED)}),
lists AS (
    SELECT src, string_agg(page_no, ' ' ORDER BY place) AS list FROM links JOIN numbers ON dst = title GROUP BY src)
SELECT numbers.*, coalesce(list, '') AS targets FROM numbers LEFT JOIN lists ON src = title"""
