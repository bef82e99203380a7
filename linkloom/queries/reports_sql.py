"""The results of `linkloom.queries.reports` in DuckDB SQL."""

from linkloom.functions.text import UPPER_CASE
from linkloom.queries.common_sql import REDIRECTS, latest, simple_links
from linkloom.queries.rankings_sql import RANK_CONTRIBUTIONS
from linkloom.sources.tables import LIST_COLUMNS

TOP_CONTRIBUTORS = f"""
SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY contrib DESC, src)::INTEGER AS place, src, contrib,
       contrib / sum(contrib) OVER (PARTITION BY dst) AS share
FROM ({RANK_CONTRIBUTIONS}) QUALIFY place <= 3"""

CATEGORY_TOP_PAGES = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY score DESC, title)::INTEGER AS place, title, score,
       count(*) OVER (PARTITION BY category) AS members, sum(score) OVER (PARTITION BY category) AS category_score
FROM (SELECT title, unnest(list_distinct(category)) AS category FROM {latest()}) JOIN saved_scores USING (title)
QUALIFY place <= 5"""

EXTERNAL_HOST_SCORES = f"""
WITH addresses AS (
    SELECT title, translate(unnest(external_links), '{UPPER_CASE}', '{UPPER_CASE.lower()}') AS address
    FROM {latest()}),
hosts AS (
    SELECT title, split_part(split_part(authority, '@', -1), ':', 1) AS host, count(*) AS links
    FROM (SELECT title, regexp_extract(address, '^(https?|ftp)://([^/?#]*)', 2) AS authority FROM addresses)
    GROUP BY ALL)
SELECT host, sum(links)::BIGINT AS links, count(*) AS pages, coalesce(sum(score), 0) AS score_sum
FROM hosts LEFT JOIN saved_scores USING (title) WHERE host <> '' GROUP BY host"""

WANTED_PAGES = f"""
SELECT dst AS title, count(*) AS linking_pages, coalesce(sum(score), 0) AS linking_score, min(src) AS first_linker
FROM {simple_links(latest())} LEFT JOIN saved_scores ON saved_scores.title = src
WHERE dst NOT IN (SELECT title FROM revisions) GROUP BY dst"""

ORPHAN_AND_DEAD_END_PAGES = f"""
WITH edges AS {simple_links(latest())},
degrees AS (
    SELECT title, (SELECT count(*) FROM edges WHERE dst = title) AS in_pages,
           (SELECT count(*) FROM edges WHERE src = title) AS out_pages
    FROM {latest()})
SELECT title,
       CASE WHEN in_pages + out_pages = 0 THEN 'isolated' WHEN in_pages = 0 THEN 'orphan' ELSE 'dead_end' END AS kind,
       in_pages, out_pages
FROM degrees WHERE in_pages = 0 OR out_pages = 0"""

REDIRECT_DEFECTS = f"""
WITH RECURSIVE {REDIRECTS}
SELECT title,
       CASE WHEN hops IS NULL THEN 'circular' WHEN final_title NOT IN (SELECT title FROM revisions) THEN 'broken'
            WHEN hops > 1 THEN 'chained' END AS defect,
       final_title, hops
FROM redirects LEFT JOIN resolved USING (title) WHERE defect IS NOT NULL"""

ITEM_USAGE = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, item, count(DISTINCT title) AS pages, count(*) AS occurrences
        FROM (SELECT title, unnest({kind}) AS item FROM {latest()}) GROUP BY item"""
    for kind in LIST_COLUMNS
    if kind != "main"
)
