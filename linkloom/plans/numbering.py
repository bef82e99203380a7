"""Encode page titles as numeric ids for iterative algorithms that shuffle every page repeatedly."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import cut, store, store_with_metrics, temporary_tables
from linkloom.plans.skew import balanced_join, get_rows_per_split

# Number of low bits in a page id that hold the row offset within its partition. The high bits hold the partition id.
ROW_OFFSET_BITS = 33
# With fewer edge splits than this, id encoding takes more time than it saves.
MIN_SPLITS_FOR_ID_ENCODING = 10


@dataclass(frozen=True)
class PageIdMapping:
    """Title-to-id mapping, held in `pages` as (title, number). Ids do not preserve title order."""

    pages: DataFrame

    def replace(self, df: DataFrame, *columns: str) -> DataFrame:
        """Encode the titles in `columns` as page ids. Null or unknown titles become null."""
        for name in columns:
            joined_df = balanced_join(
                df, self.pages.toDF(name, "_number"), name, "left"
            )
            df = joined_df.withColumn(name, F.col("_number")).select(*df.columns)
        return df

    def titled(self, df: DataFrame) -> DataFrame:
        """Decode the page ids in the `title` column back to titles."""
        return self.pages.join(
            df.withColumnRenamed("title", "number"), "number", "right"
        ).drop("number")


def assign_page_ids(titles: DataFrame) -> PageIdMapping:
    """Assign ids to already distinct titles without a shuffle. The mapping is materialized to keep ids stable."""
    return PageIdMapping(
        store(titles.select("title", F.monotonically_increasing_id().alias("number")))
    )


def run_with_page_ids(
    algorithm: Callable[..., DataFrame], edges: DataFrame, *page_dfs: DataFrame
) -> DataFrame:
    """Return `algorithm(edges, *page_dfs)`, running it on page ids instead of titles if the graph is large.

    The algorithm may only compare pages for equality and must checkpoint its result.
    The result and each of `page_dfs` must have a `title` column.
    """
    spark = edges.sparkSession
    with temporary_tables(spark):
        edges, metrics = store_with_metrics(edges, count=F.count("*"))
        if metrics["count"] < MIN_SPLITS_FOR_ID_ENCODING * get_rows_per_split(spark):
            return algorithm(edges, *page_dfs)
        page_ids = assign_page_ids(
            edges.selectExpr("explode(array(src, dst)) AS title").distinct()
        )
        result = algorithm(
            page_ids.replace(edges, "src", "dst"),
            *(page_ids.replace(df, "title") for df in page_dfs),
        )
        return cut(page_ids.titled(result))
