"""The final results of `linkloom.queries.live` in DuckDB SQL."""

from linkloom.queries.common_sql import (
    OUTLINKS,
    RECORDS,
    all_links,
    all_page_scores,
    as_of,
    latest,
    simple_links,
)
from linkloom.queries.loading_sql import LOG_AND_FEED

_ON_TIME_REVISIONS = "(SELECT DISTINCT * FROM revision_feed WHERE published_at <= ts + INTERVAL 24 HOURS)"

STREAM_DUMP_INGEST = f"""
WITH {RECORDS}
SELECT DISTINCT rev_id, title, ts, {OUTLINKS}, len(main) AS link_count FROM dump"""

STREAM_CURRENT_SNAPSHOT = f"""
SELECT title, rev_id, ts, {OUTLINKS} FROM {as_of("revision_feed", "infinity")}"""

STREAM_INLINK_COUNTS = f"""
SELECT dst AS title, count(*) AS in_pages FROM {simple_links(latest(LOG_AND_FEED))} GROUP BY dst"""

STREAM_RANK_REFRESH = (
    f"FROM {all_page_scores(all_links(latest(LOG_AND_FEED)), 15, pages=LOG_AND_FEED)}"
)

STREAM_LATE_ROUTING = """
SELECT DISTINCT rev_id, title, ts, floor((epoch_us(published_at) - epoch_us(ts)) / 1000000)::BIGINT AS delay_seconds,
       if(published_at > ts + INTERVAL 1 HOUR, 'late', 'on_time') AS route
FROM revision_feed"""

STREAM_HOURLY_PAGE_ACTIVITY = f"""
SELECT title, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS edits,
       count(DISTINCT username) AS editors, count(*) FILTER (starts_with(username, 'ip:')) AS anonymous_edits
FROM {_ON_TIME_REVISIONS} GROUP BY ALL"""

STREAM_EDITOR_SESSIONS = f"""
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY username ORDER BY ts, rev_id) + INTERVAL 30 MINUTES AS is_break
    FROM {_ON_TIME_REVISIONS} WHERE username IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY username ORDER BY ts, rev_id) AS session_no FROM gaps)
SELECT username, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS edits, count(DISTINCT title) AS pages
FROM numbered GROUP BY username, session_no"""

STREAM_LINK_LOSS_ALERTS = f"""
SELECT DISTINCT fed.rev_id, title, fed.ts, len(list_distinct(ranked.main)) AS links_before,
       len(list_filter(list_distinct(ranked.main), lambda link: NOT list_contains(fed.main, link))) AS links_lost, score
FROM revision_feed AS fed JOIN {latest()} AS ranked USING (title) LEFT JOIN saved_scores USING (title)
WHERE ranked.rev_id < fed.rev_id AND 2 * links_lost > links_before"""

STREAM_BLANKING_REPAIRS = f"""
WITH counted AS {_ON_TIME_REVISIONS}
SELECT blank.rev_id, blank.title, blank.ts, repair.rev_id AS repair_rev_id, repair.ts AS repair_ts
FROM counted AS blank LEFT JOIN counted AS repair
  ON repair.title = blank.title AND len(repair.main) > 0 AND repair.ts <= blank.ts + INTERVAL 1 HOUR
 AND (repair.ts, repair.rev_id) > (blank.ts, blank.rev_id)
WHERE len(blank.main) = 0
QUALIFY row_number() OVER (PARTITION BY blank.rev_id ORDER BY repair.ts, repair.rev_id) = 1"""
