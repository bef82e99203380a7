"""The results of `linkloom.queries.rankings` in DuckDB SQL."""

from linkloom.queries.common import AFTER_ALL_REVISIONS, CUTOFF, HISTORY_YEARS
from linkloom.queries.common_sql import (
    GRAPH,
    REDIRECTS,
    SIMPLE_EDGES,
    STATE,
    VALID_EDGES,
    all_links,
    all_page_scores,
    as_of,
    inbound_only_scores,
    latest,
    score_steps,
    simple_links,
)

_FINAL_SNAPSHOT = as_of(cutoff=AFTER_ALL_REVISIONS)
_TOP_20_TEMPLATE = """
SELECT row_number() OVER (ORDER BY score DESC, title)::INTEGER AS place, title, score FROM {} QUALIFY place <= 20"""

RANK_CONTRIBUTIONS = f"""
SELECT src, dst, score / count(*) OVER (PARTITION BY src) AS contrib
FROM {SIMPLE_EDGES} JOIN saved_scores ON title = src"""

DAMPED_SCORES = f"SELECT dst AS title, 0.15 + 0.85 * sum(contrib) AS score FROM ({RANK_CONTRIBUTIONS}) GROUP BY dst"

RANK_ALL_VERTICES = f"FROM {all_page_scores(VALID_EDGES, 15, pages='saved_scores')}"

RANK_INBOUND_ONLY = f"FROM {inbound_only_scores(SIMPLE_EDGES, 10)}"

RANK_UNTIL_CONVERGED = f"""
WITH RECURSIVE {GRAPH},
links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM edges),
steps(step, title, score, moved) AS (
    SELECT 0, title, 1::DOUBLE, true FROM vertices
    UNION ALL
    SELECT step + 1, title, 0.15 + 0.85 * coalesce(total, 0) AS next_score, abs(next_score - score) > 0.001 * score
    FROM steps LEFT JOIN (
        SELECT dst, sum(score / degree) AS total FROM steps JOIN links ON src = title GROUP BY dst) ON dst = title
    WHERE (SELECT bool_or(moved) FROM steps))
SELECT title, score, step AS rounds FROM steps WHERE step = (SELECT max(step) FROM steps)"""

RANK_NORMALIZED = f"""
WITH RECURSIVE {GRAPH},
links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM edges),
steps(step, title, score) AS (
    SELECT 0, title, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, title,
           0.15 / count(*) OVER () + 0.85 * (coalesce(total, 0)
               + (SELECT coalesce(sum(score), 0) FROM steps ANTI JOIN links ON src = title) / count(*) OVER ())
    FROM steps LEFT JOIN (
        SELECT dst, sum(score / degree) AS total FROM steps JOIN links ON src = title GROUP BY dst) ON dst = title
    WHERE step < 15)
SELECT title, score FROM steps WHERE step = 15"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {GRAPH},
steps(step, title, authority, hub) AS (
    SELECT 0, title, 0::DOUBLE, 1::DOUBLE FROM vertices
    UNION ALL (
        WITH authorities AS (
            SELECT dst AS title, sum(hub) / max(sum(hub)) OVER () AS value
            FROM steps JOIN edges ON src = title GROUP BY dst),
        hubs AS (
            SELECT src AS title, sum(value) / max(sum(value)) OVER () AS value
            FROM authorities JOIN edges ON dst = title GROUP BY src)
        SELECT step + 1, title, coalesce(authorities.value, 0), coalesce(hubs.value, 0)
        FROM steps LEFT JOIN authorities USING (title) LEFT JOIN hubs USING (title) WHERE step < 10))
SELECT title, authority, hub FROM steps WHERE step = 10"""

RANK_LATEST = f"FROM {all_page_scores(all_links(latest()), 15, pages='revisions')}"

RANK_AS_OF = f"FROM {inbound_only_scores(simple_links(as_of()), 10)}"

RANK_AS_OF_FIRST_LINK = (
    f"FROM {inbound_only_scores(simple_links(as_of(), 'main[1]'), 10)}"
)

TOP_RANKED_PAGES = _TOP_20_TEMPLATE.format("saved_scores")

TOP_PAGES_AS_OF = _TOP_20_TEMPLATE.format(
    inbound_only_scores(simple_links(as_of()), 10)
)

RANK_HISTORY_BY_YEAR = " UNION ALL ".join(
    f"""SELECT {year} AS cutoff_year, *
        FROM {inbound_only_scores(simple_links(as_of(cutoff=f"{year}-01-01T00:00:00Z")), 10)}"""
    for year in HISTORY_YEARS
)

RANK_MOVERS = f"""
SELECT title, earlier.score AS score_before, later.score AS score_after, later.score / earlier.score AS ratio,
       CASE WHEN earlier.score IS NULL THEN 'appeared' WHEN later.score IS NULL THEN 'vanished'
            ELSE 'both' END AS presence
FROM {inbound_only_scores(simple_links(as_of()), 10)} AS earlier
FULL JOIN {inbound_only_scores(simple_links(_FINAL_SNAPSHOT), 10)} AS later USING (title)"""

RANK_VARIANT_COMPARISON = f"""
SELECT title, newest.score AS score_latest, in_force.score AS score_as_of, first_link.score AS score_first_link
FROM {all_page_scores(all_links(latest()), 10, pages="revisions")} AS newest
FULL JOIN {inbound_only_scores(simple_links(_FINAL_SNAPSHOT), 10)} AS in_force USING (title)
FULL JOIN {inbound_only_scores(simple_links(_FINAL_SNAPSHOT, "main[1]"), 10)} AS first_link USING (title)"""

RANK_ITERATION_AUDIT = f"""
WITH trail AS (
    SELECT *, lag(score) OVER (PARTITION BY title ORDER BY step) AS earlier,
           title NOT IN (SELECT src FROM {all_links(latest())}) AS dead_end
    FROM {score_steps(all_links(latest()), 15, pages="revisions")})
SELECT number::INTEGER AS round_no, count(score) AS pages, coalesce(sum(score), 0) AS total_score,
       sum(if(dead_end, score, 0)) AS dead_end_score, max(score) AS max_score,
       coalesce(sum(abs(score - earlier)), 0) AS total_change
FROM range(1, 16) AS numbers(number) LEFT JOIN trail ON step = number GROUP BY number"""

RANK_WARM_START = f"""
SELECT title, fresh.score, saved_scores.score AS saved_score
FROM {all_page_scores(all_links(latest()), 5, pages="revisions", start="saved_scores")} AS fresh
LEFT JOIN saved_scores USING (title)"""

RANK_BY_TOPIC = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM {simple_links(latest())}),
memberships AS (SELECT title, unnest(list_distinct(category)) AS topic FROM {latest()}),
members AS MATERIALIZED (
    SELECT * FROM memberships
    WHERE topic IN (SELECT topic FROM memberships GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 3)),
steps(step, topic, title, score) AS (
    SELECT 0, topic, title, 1::DOUBLE FROM members
    UNION ALL
    SELECT step + 1, topic, title, sum(part) FROM (
        SELECT step, topic, dst AS title, 0.85 * score / degree AS part FROM steps JOIN links ON src = title
        UNION ALL
        SELECT step, topic, title, 0.15 FROM steps JOIN members USING (topic, title))
    WHERE step < 10 GROUP BY step, topic, title)
SELECT topic, title, score FROM steps WHERE step = 10"""

RANK_WEIGHTED_BY_LINK_AGE = f"""
WITH spans AS (
    SELECT title, main, lead(ts, 1, TIMESTAMPTZ '{CUTOFF}') OVER (PARTITION BY title ORDER BY ts, rev_id) AS ended,
           epoch_us(ended) - epoch_us(ts) AS span
    FROM (SELECT DISTINCT * FROM revisions) WHERE ts < TIMESTAMPTZ '{CUTOFF}'),
ages AS (
    SELECT src, dst, sum(span) AS age FROM (SELECT title AS src, unnest(list_distinct(main)) AS dst, span FROM spans)
    WHERE src <> dst GROUP BY src, dst HAVING age > 0)
FROM {all_page_scores("ages", 10, weight="age")}"""

RANK_WITH_RENAMES_MERGED = f"""
WITH articles AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY rev_id DESC) = 1),
names AS (
    SELECT borne.title AS dst, articles.title AS current_title
    FROM {latest()} AS borne JOIN articles USING (article_id)),
merged AS (
    SELECT src, coalesce(current_title, dst) AS dst FROM {all_links(latest("articles"))} LEFT JOIN names USING (dst))
FROM {all_page_scores("merged", 15, pages="articles")}"""

RANK_WITH_REDIRECTS_RESOLVED = f"""
WITH RECURSIVE {REDIRECTS},
articles AS (SELECT * FROM newest WHERE NOT is_redirect),
direct AS (
    SELECT src, coalesce(final_title, dst) AS dst FROM {all_links("articles")} LEFT JOIN resolved ON title = dst
    WHERE final_title IS NOT NULL OR dst NOT IN (SELECT title FROM redirects))
FROM {all_page_scores("direct", 15, pages="articles")}"""

RANK_AGREEMENT = f"""
WITH {STATE},
other AS (SELECT title, max(score) AS score FROM state GROUP BY title),
lists AS (SELECT title, x.score AS a, y.score AS b FROM saved_scores x FULL JOIN other y USING (title)),
shared AS (
    SELECT *, rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2 AS place_a,
              rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2 AS place_b
    FROM lists WHERE a + b IS NOT NULL),
signs AS (SELECT sign(x.a - y.a) AS by_a, sign(x.b - y.b) AS by_b FROM shared x JOIN shared y ON x.title < y.title),
pairs AS (
    SELECT count(*) FILTER (by_a * by_b > 0) AS concordant, count(*) FILTER (by_a * by_b < 0) AS discordant,
           nullif(count(*) FILTER (by_a <> 0) * count(*) FILTER (by_b <> 0), 0) AS untied FROM signs),
tops AS (
    (SELECT title FROM saved_scores ORDER BY score DESC, title LIMIT 20)
    INTERSECT (SELECT title FROM other ORDER BY score DESC, title LIMIT 20))
SELECT (SELECT count(*) FROM shared) AS shared_pages,
       (SELECT count(*) FROM lists WHERE b IS NULL) AS only_a, (SELECT count(*) FROM lists WHERE a IS NULL) AS only_b,
       concordant, discordant, (concordant - discordant) / sqrt(untied) AS kendall_tau,
       if(untied IS NULL, NULL, (SELECT corr(place_a, place_b) FROM shared)) AS spearman,
       (SELECT count(*) FROM tops) AS top_shared
FROM pairs"""
