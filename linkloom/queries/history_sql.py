"""The results of `linkloom.queries.history` in DuckDB SQL."""

from linkloom.queries.common_sql import OUTLINKS, as_of, latest

_TIMELINE = """
timeline AS (
    SELECT *, list_distinct(main) AS links, coalesce(lag(list_distinct(main)) OVER page, []) AS prev_links,
           row_number() OVER page AS version_no, lag(rev_id) OVER page AS prev_rev_id, lag(main) OVER page AS prev_main,
           lead(rev_id) OVER page AS next_rev_id, lead(ts) OVER page AS next_ts, lead(main) OVER page AS next_main
    FROM (SELECT DISTINCT * FROM revisions) WINDOW page AS (PARTITION BY title ORDER BY ts, rev_id)),
changes AS (
    SELECT *, list_filter(links, lambda link: NOT list_contains(prev_links, link)) AS added,
           list_filter(prev_links, lambda link: NOT list_contains(links, link)) AS removed
    FROM timeline)"""

LATEST_REVISION = f"SELECT title, article_id, rev_id, ts, {OUTLINKS} FROM {latest()}"

SNAPSHOT_AS_OF = f"SELECT title, article_id, rev_id, ts, {OUTLINKS} FROM {as_of()}"

LINK_EDGES_AS_OF = f"""
SELECT src, dst, rev_id, count(*) AS occurrences FROM (SELECT title AS src, unnest(main) AS dst, rev_id FROM {as_of()})
WHERE src <> dst GROUP BY ALL"""

SNAPSHOT_RULE_CONFLICTS = f"""
SELECT title, a.rev_id AS by_id, b.rev_id AS by_time,
       len(list_filter(list_distinct(a.main), lambda link: NOT list_contains(b.main, link))) AS links_only_by_id,
       len(list_filter(list_distinct(b.main), lambda link: NOT list_contains(a.main, link))) AS links_only_by_time
FROM {latest()} AS a JOIN {as_of(cutoff="infinity")} AS b USING (title) WHERE a.rev_id <> b.rev_id"""

REVISION_VALIDITY_INTERVALS = f"""
WITH {_TIMELINE} SELECT rev_id, title, version_no, ts AS valid_from, next_ts AS valid_to FROM timeline"""

LINK_CHANGES_PER_REVISION = f"""
WITH {_TIMELINE}
SELECT rev_id, title, prev_rev_id, len(added) AS links_added, len(removed) AS links_removed,
       len(links) - len(added) AS links_kept
FROM changes"""

LINK_LIFETIMES = f"""
WITH {_TIMELINE},
held AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY src, dst ORDER BY version_no) AS stretch
    FROM (SELECT title AS src, unnest(links) AS dst, version_no, rev_id, ts, next_rev_id, next_ts FROM timeline)
    WHERE src <> dst)
SELECT src, dst, first(rev_id ORDER BY version_no) AS added_rev_id, first(ts ORDER BY version_no) AS added_at,
       last(next_rev_id ORDER BY version_no) AS removed_rev_id, last(next_ts ORDER BY version_no) AS removed_at
FROM held GROUP BY src, dst, stretch"""

GRAPH_GROWTH_BY_MONTH = f"""
WITH {_TIMELINE},
months AS (SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS edits FROM timeline GROUP BY ALL),
spans AS (
    SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS since,
           coalesce(strftime(next_ts AT TIME ZONE 'UTC', '%Y-%m'), 'never') AS replaced,
           len(links) - list_contains(links, title)::INTEGER AS targets
    FROM timeline)
SELECT year_month, edits, count(*) AS pages, count(*) FILTER (targets > 0) AS linking_pages,
       sum(targets)::BIGINT AS edges
FROM months JOIN spans ON since <= year_month AND year_month < replaced GROUP BY ALL"""

LINK_TARGETS_AT_EDIT_TIME = f"""
WITH {_TIMELINE},
states AS (SELECT title AS dst, ts, len(main) AS size FROM timeline WHERE next_ts IS DISTINCT FROM ts),
found AS (
    SELECT rev_id, dst, size FROM (SELECT rev_id, title, ts, unnest(links) AS dst FROM timeline) AS asked
    ASOF LEFT JOIN (SELECT dst AS page, ts AS saved, size FROM states) ON dst = page AND ts > saved WHERE dst <> title)
SELECT rev_id, title, count(dst) FILTER (size IS NULL) AS missing_targets,
       count(*) FILTER (size = 0) AS dead_end_targets, count(*) FILTER (size > 0) AS live_targets
FROM timeline LEFT JOIN found USING (rev_id) GROUP BY ALL"""

REVERTED_LINK_EDITS = f"""
WITH {_TIMELINE}
SELECT rev_id, title, username, next_rev_id AS reverted_by,
       (epoch_us(next_ts) - epoch_us(ts)) // 1000000 AS seconds_live
FROM timeline WHERE prev_main = next_main AND prev_main <> main"""

CONTESTED_LINKS = f"""
WITH {_TIMELINE},
events AS (
    SELECT title AS src, unnest(added) AS dst, true AS is_added, username, ts, version_no FROM changes
    UNION ALL
    SELECT title, unnest(removed), false, username, ts, version_no FROM changes)
SELECT src, dst, count(*) FILTER (NOT is_added) AS removals, count(DISTINCT username) AS editors,
       max(ts) AS last_changed_at, arg_max(is_added, version_no) AS is_standing
FROM events WHERE src <> dst GROUP BY src, dst HAVING removals >= 2"""

TITLE_MOVES = """
SELECT article_id, rev_id, ts, lag(title) OVER (PARTITION BY article_id ORDER BY ts, rev_id) AS old_title,
       title AS new_title
FROM revisions QUALIFY old_title <> new_title"""

EDITOR_LINK_IMPACT = f"""
WITH {_TIMELINE},
worth AS (
    SELECT rev_id, sum(score) AS total FROM (SELECT rev_id, unnest(added) AS title FROM changes)
    JOIN saved_scores USING (title) GROUP BY rev_id)
SELECT username, count(*) AS edits, count(DISTINCT title) AS pages, sum(len(added))::BIGINT AS links_added,
       sum(len(removed))::BIGINT AS links_removed, coalesce(sum(total), 0) AS added_score
FROM changes LEFT JOIN worth USING (rev_id) WHERE username IS NOT NULL GROUP BY username"""

COMPACT_LINK_HISTORY = f"""
WITH candidates AS (FROM revisions QUALIFY row_number() OVER (PARTITION BY title, ts ORDER BY rev_id DESC) = 1)
SELECT rev_id, title, ts,
       CASE WHEN row_number() OVER page = 1 THEN 'first' WHEN main <> lag(main) OVER page THEN 'changed'
            WHEN rev_id = max(rev_id) OVER (PARTITION BY title) THEN 'newest' END AS reason, {OUTLINKS}
FROM candidates WINDOW page AS (PARTITION BY title ORDER BY ts) QUALIFY reason IS NOT NULL"""

STALE_CUTOFF_SPANS = """
WITH logs AS (
    SELECT *, list_sort(list_distinct(list_filter(main, lambda link: link <> title))) AS targets FROM (
        SELECT rev_id, title, ts, main, true AS is_old FROM revisions
        UNION SELECT rev_id, title, ts, main, false FROM revision_feed ANTI JOIN revisions USING (rev_id))),
moments AS (
    SELECT title, ts, targets <> coalesce(last_value(if(is_old, targets, NULL) IGNORE NULLS) OVER page, []) AS is_stale
    FROM logs WINDOW page AS (PARTITION BY title ORDER BY ts, rev_id) QUALIFY ts IS DISTINCT FROM lead(ts) OVER page)
SELECT title, ts AS stale_after,
       min(if(is_stale, NULL, ts)) OVER (page ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS stale_through
FROM moments WINDOW page AS (PARTITION BY title ORDER BY ts)
QUALIFY is_stale AND NOT lag(is_stale, 1, false) OVER page"""
