"""Column expressions for a revision's array of article links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def links_or_empty(links: Column | str) -> Column:
    """Replace a null link array with an empty one."""
    return F.coalesce(links, F.array().cast("array<string>"))


def distinct_outlinks(
    links: Column | str = "main", title: Column | str = "title"
) -> Column:
    """Return the distinct outbound links, excluding self-links."""
    return F.array_except(links, F.array(title))


def count_difference(links: Column | str, other_links: Column | str) -> Column:
    """Count the distinct links that are not in `other_links`."""
    return F.size(F.array_except(links, other_links)).cast("bigint")


def count_intersection(links: Column | str, other_links: Column | str) -> Column:
    """Count the distinct links present in both arrays."""
    return F.size(F.array_intersect(links, other_links)).cast("bigint")
