"""The link graph with contiguous page ids, for tools that need integer vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.maintenance import filter_newer_revisions, snapshot_table
from linkloom.plans.lineage import store
from linkloom.plans.ordered import add_global_row_number
from linkloom.plans.skew import balanced_join
from linkloom.sources.versioned import VersionedTable


class IndexedGraph:
    """Page ids (`numbers`) and adjacency lists (`links`) under one directory. Ids are stable across loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.numbers = VersionedTable(
            spark,
            f"{path}/numbers",
            "page_no bigint, title string, first_load int",
            ["title"],
            for_lookups=True,
        )
        self.links = VersionedTable(
            spark, f"{path}/links", "page_no bigint, targets array<bigint>", ["page_no"]
        )
        self.pages = snapshot_table(spark, f"{path}/pages")

    def load(self, revisions: DataFrame, load_id: int) -> None:
        """Upsert the revisions that are newer than the stored ones, assigning ids to new pages in title order.

        The page table determines which revisions are newer and is written last, so an interrupted load
        can be completed by rerunning it. A load with no newer revisions is a no-op.
        """
        newer_revisions = store(
            filter_newer_revisions(self.pages, revisions).drop("replaced")
        )
        if newer_revisions.isEmpty():
            return
        # Prepend the page's own title so that a page without links still produces a row.
        page_refs = newer_revisions.selectExpr(
            "title AS src", "posexplode(array_prepend(main, title)) AS (place, title)"
        )
        titles = store(page_refs.select("title").distinct())

        new_titles = store(
            titles.join(self.numbers.rows_for(titles), "title", "left_anti")
        )
        latest_version = self.numbers.latest()
        id_offset = (
            int(latest_version.label.removeprefix("pages_")) if latest_version else 0
        )
        new_ids = add_global_row_number(new_titles, ["title"], "place")
        new_ids = new_ids.selectExpr(
            f"place - 1 + {id_offset} AS page_no", "title", f"{load_id} AS first_load"
        )
        self.numbers.merge(new_ids, label=f"pages_{id_offset + new_titles.count()}")

        adjacency = balanced_join(
            page_refs, store(self.numbers.rows_for(titles)), "title"
        ).groupBy("src")
        adjacency = adjacency.agg(
            F.expr("sort_array(collect_list(struct(place, page_no))).page_no AS pages")
        )
        self.links.merge(
            adjacency.selectExpr(
                "pages[0] AS page_no", "slice(pages, 2, size(pages)) AS targets"
            )
        )
        self.pages.merge(newer_revisions)
