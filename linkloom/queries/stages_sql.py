"""The results of `linkloom.queries.stages` in DuckDB SQL."""

from linkloom.queries.common import CUTOFF
from linkloom.queries.common_sql import (
    RECORDS,
    VALID_EDGES,
    all_links,
    as_of,
    latest,
    simple_links,
)

EXTRACT_OUTLINKS = f"""
WITH {RECORDS} SELECT rev_id, title, coalesce(array_to_string(main, ' '), '') AS outlinks FROM dump"""

REVISIONS_BEFORE = (
    f"SELECT rev_id, title, ts FROM revisions WHERE ts < TIMESTAMPTZ '{CUTOFF}'"
)

PAGES_WITH_OUTLINKS = f"SELECT title, rev_id, array_to_string(main, ' ') AS outlinks FROM {as_of()} WHERE main <> []"

LINK_EDGES = f"FROM {all_links(latest())}"

FIRST_LINK_EDGES = f"FROM {simple_links(as_of(), 'main[1]')}"

DROP_SELF_LOOPS = f"FROM {VALID_EDGES} WHERE src <> dst"

DISTINCT_EDGES = f"SELECT DISTINCT * FROM {VALID_EDGES}"

OUT_DEGREE = (
    f"SELECT title AS src, len(main) AS degree FROM {latest()} WHERE degree > 0"
)

INITIAL_RANKS = f"SELECT DISTINCT unnest([src, dst]) AS title, 1::DOUBLE AS score FROM {VALID_EDGES}"
