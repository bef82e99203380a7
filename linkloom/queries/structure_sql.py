"""The results of `linkloom.queries.structure` in DuckDB SQL. Some are quadratic, and meant for small tables."""

from linkloom.queries.common_sql import GRAPH, SIMPLE_EDGES, latest

ADJACENCY_LISTS = f"""
SELECT src AS title, string_agg(dst, ' ' ORDER BY dst) AS outlinks, count(*) AS degree
FROM {SIMPLE_EDGES} GROUP BY src"""

ADJACENCY_SLICES = f"""
SELECT title, slice_no, string_agg(dst, ' ' ORDER BY dst) AS targets, count(*)::INTEGER AS target_count
FROM (SELECT src AS title, dst, ceil(row_number() OVER (PARTITION BY src ORDER BY dst) / 500)::INTEGER AS slice_no
      FROM {SIMPLE_EDGES})
GROUP BY title, slice_no"""

PAGE_DEGREES = f"""
WITH links AS (SELECT * FROM edge_list WHERE src <> '' AND dst <> ''), edges AS {SIMPLE_EDGES}
SELECT title, (SELECT count(*) FROM links WHERE src = title) AS out_links,
       (SELECT count(*) FROM links WHERE dst = title) AS in_links,
       (SELECT count(*) FROM edges WHERE src = title) AS out_pages,
       (SELECT count(*) FROM edges WHERE dst = title) AS in_pages,
       (SELECT count(*) FROM (FROM edges INTERSECT SELECT dst, src FROM edges) WHERE src = title) AS mutual_pages
FROM (SELECT src AS title FROM links UNION SELECT dst FROM links)"""

DEGREE_DISTRIBUTION = f"""
WITH {GRAPH},
degrees AS (
    SELECT 'in' AS direction, (SELECT count(*) FROM edges WHERE dst = title) AS degree FROM vertices
    UNION ALL
    SELECT 'out', (SELECT count(*) FROM edges WHERE src = title) FROM vertices)
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)::BIGINT AS pages_at_least
FROM degrees GROUP BY direction, degree"""

BACKLINK_INDEX = f"""
SELECT title, slice_no, string_agg(src, ' ' ORDER BY src) AS sources, count(*)::INTEGER AS source_count
FROM (SELECT dst AS title, src, ceil(row_number() OVER (PARTITION BY dst ORDER BY src) / 500)::INTEGER AS slice_no
      FROM {SIMPLE_EDGES})
GROUP BY title, slice_no"""

COCITED_PAGES = f"""
WITH edges AS {SIMPLE_EDGES}
SELECT a.dst AS title, row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INTEGER AS place,
       b.dst AS related, count(*) AS shared_sources
FROM edges AS a JOIN edges AS b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY place <= 5"""

TRIANGLE_COUNTS = f"""
WITH {GRAPH},
closed AS (
    SELECT a.src, count(*) AS found
    FROM neighbours AS a JOIN neighbours AS b ON a.dst = b.src AND b.src < b.dst
    JOIN neighbours AS c ON c.src = b.dst AND c.dst = a.src GROUP BY a.src)
SELECT src AS title, degree AS neighbours, coalesce(found, 0) AS triangles,
       if(degree < 2, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM (SELECT src, count(*) AS degree FROM neighbours GROUP BY src) LEFT JOIN closed USING (src)"""

# k-core peeling: repeatedly remove pages with at most k remaining neighbours, increasing k when none qualify.
CORE_NUMBERS = f"""
WITH RECURSIVE {GRAPH},
peeling(title, k, is_peeled) AS (
    SELECT title, 0, false FROM vertices
    UNION ALL
    SELECT src, greatest(a.k, min(count(*)) OVER ())::INTEGER AS next_k, count(*) <= next_k
    FROM neighbours JOIN peeling AS a ON a.title = src JOIN peeling AS b ON b.title = dst
    WHERE NOT a.is_peeled AND NOT b.is_peeled GROUP BY src, a.k)
SELECT title, max(k) AS core_no FROM peeling GROUP BY title"""

LINK_COMMUNITIES = f"""
WITH RECURSIVE {GRAPH},
voters AS MATERIALIZED (FROM neighbours UNION ALL SELECT title, title FROM vertices),
steps(step, title, community) AS (
    SELECT 0, title, title FROM vertices
    UNION ALL
    SELECT step + 1, dst, community FROM steps JOIN voters ON src = title WHERE step < 5
    GROUP BY step, dst, community QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1)
SELECT title, community, count(*) OVER (PARTITION BY community) AS community_size FROM steps WHERE step = 5"""

WEAK_COMPONENTS = f"""
WITH RECURSIVE {GRAPH},
heard(title, name) AS (
    SELECT title, title FROM vertices UNION SELECT dst, name FROM heard JOIN neighbours ON src = title WHERE name < dst)
SELECT title, min(name) AS component, count(*) OVER (PARTITION BY min(name)) AS component_size
FROM heard GROUP BY title"""

STRONG_COMPONENTS = f"""
WITH RECURSIVE {GRAPH},
reaches(title, other) AS (
    SELECT title, title FROM vertices UNION SELECT title, dst FROM reaches JOIN edges ON src = other),
members AS (
    SELECT title, min(other) AS component
    FROM (FROM reaches INTERSECT SELECT other, title FROM reaches) GROUP BY title),
leaky AS (
    SELECT a.component FROM edges JOIN members AS a ON a.title = src JOIN members AS b ON b.title = dst
    WHERE a.component <> b.component)
SELECT title, component, count(*) OVER (PARTITION BY component) AS component_size,
       component_size > 1 AND component NOT IN (FROM leaky) AS is_trap
FROM members"""

CLICKS_TO_TOP_PAGE = f"""
WITH RECURSIVE {GRAPH},
distances(title, clicks) USING KEY (title) AS (
    (SELECT dst, 0 FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)
    UNION ALL
    SELECT DISTINCT src, clicks + 1 FROM distances JOIN edges ON dst = title
    WHERE src NOT IN (SELECT title FROM recurring.distances))
SELECT title, clicks,
       (SELECT min(dst) FROM edges JOIN distances AS next ON next.title = dst
        WHERE src = vertices.title AND next.clicks = own.clicks - 1) AS next_title
FROM vertices LEFT JOIN distances AS own USING (title)"""

FIRST_LINK_CHAINS = f"""
WITH RECURSIVE articles AS MATERIALIZED (SELECT title AS page, main[1] AS target FROM {latest()}),
walks(title, page, visited) AS (
    SELECT page, page, []::VARCHAR[] FROM articles
    UNION ALL
    SELECT title, target, list_append(visited, page) FROM walks JOIN articles USING (page)
    WHERE target IS NOT NULL AND NOT list_contains(visited, page)),
ends AS (
    SELECT *, list_position(visited, page) AS entered FROM walks
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY len(visited) DESC) = 1)
SELECT title,
       CASE WHEN entered > 0 THEN 'loop' WHEN page IN (SELECT page FROM articles) THEN 'dead_end'
            ELSE 'missing' END AS outcome,
       if(entered > 0, list_min(visited[entered:]), page) AS end_title,
       if(entered > 0, entered - 1, len(visited)) AS hops
FROM ends"""

SIMILAR_LINK_SETS = f"""
WITH members AS (
    SELECT title, len(list_distinct(main)) AS size, unnest(list_distinct(main)) AS link FROM {latest()} WHERE size >= 5)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS shared_links,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.link = b.link AND a.title < b.title
GROUP BY a.title, b.title, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

EQUAL_LINK_GROUPS = f"""
SELECT title, min(title) OVER same AS first_title, count(*) OVER same AS group_size
FROM {latest()} WHERE len(list_distinct(main)) >= 5
WINDOW same AS (PARTITION BY list_sort(list_distinct(main))) QUALIFY group_size > 1"""
