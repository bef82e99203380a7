"""Betweenness centrality: how often a page lies on the shortest paths between other pages.

Paths are counted exactly from a uniform sample of origins, over the whole graph, and scaled up (Brandes
and Pich, "Centrality Estimation in Large Networks", 2007). All origins share one pass over the edges per
breadth-first search (BFS) level, first forward and then backward.

There is a count for every (page, origin) pair, so pages are partitioned into blocks, which exchange
counts as messages. A count's cell index is `page offset in the block * width + origin index`, where
`width` is the padded number of origins.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import to_simple_graph, get_vertices
from linkloom.plans.lineage import (
    STEPS_PER_CUT,
    store,
    store_with_metrics,
    temporary_tables,
)
from linkloom.plans.numbering import ROW_OFFSET_BITS, assign_page_ids
from linkloom.plans.parcels import (
    BlockMessages,
    opened,
    parcel,
    apply_per_block,
    to_block_messages,
)
from linkloom.plans.skew import choose_partition_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each page's cells are padded to a multiple of this many origins, so its bits in a bitmap are word-aligned.
BATCH_ORIGINS = 64
# Approximate limit on (pages + links) * origins per block, which bounds the size of a task's arrays.
BLOCK_LOAD = 1 << 26


def required_sample_size(page_count: int, error: float, failure_prob: float) -> int:
    """Return the sample size required by Hoeffding's inequality."""
    if not (error > 0 and 0 < failure_prob < 1):
        raise ValueError(
            f"need an error above 0 and a risk between 0 and 1, not {error} and {failure_prob}"
        )
    return math.ceil(math.log(2 * max(page_count, 1) / failure_prob) / (2 * error**2))


def betweenness(
    edges: DataFrame,
    error: float = 0.125,
    failure_prob: float = 0.1,
    origins: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Estimate (title, betweenness) for every page. The result is exact if every page with outlinks is an origin.

    Unless `origins` is given, enough origins are sampled that, with probability at least
    `1 - failure_prob`, no estimate is off by more than `error` times the number of ordered pairs of
    pages. Typical errors are far smaller.
    """
    spark = edges.sparkSession
    with temporary_tables(spark):
        edges = store(to_simple_graph(edges))
        titles = store(get_vertices(edges))
        sources = edges.selectExpr("src AS title").distinct()
        edge_count = edges.count()
        page_count = titles.count()
        source_count = sources.count()
        origins = min(
            origins or required_sample_size(page_count, error, failure_prob),
            source_count,
        )
        if not origins:
            return store(titles.withColumn("betweenness", F.lit(0.0)), lasting=True)
        width = math.ceil(origins / BATCH_ORIGINS) * BATCH_ORIGINS
        num_blocks = max(
            choose_partition_count(spark, edge_count),
            math.ceil(width * (page_count + edge_count) / BLOCK_LOAD),
        )
        page_ids = assign_page_ids(titles.repartition(num_blocks, "title"))

        endpoint_exprs = [
            *_block_offset_exprs("src", "block", "value"),
            *_block_offset_exprs("dst", "peer", "cell"),
        ]
        links = store(
            to_block_messages(
                "links",
                page_ids.replace(edges, "dst", "src").selectExpr(*endpoint_exprs),
            )
        )
        sample = (
            sources.orderBy(F.xxhash64(F.lit(seed), "title"), "title")
            .limit(origins)
            .join(page_ids.pages, "title")
        )
        indexed_origins = sample.selectExpr(
            "sort_array(collect_list(number)) AS pages"
        ).selectExpr("posexplode(pages)")
        start = indexed_origins.selectExpr(
            "pos", *_block_offset_exprs("col", "block", "place")
        ).selectExpr(
            "block", "block AS peer", f"place * {width} + pos AS cell", "1 AS value"
        )
        levels = _count_shortest_paths(
            links, to_block_messages("arrivals", start), num_blocks, width
        )
        dependencies = _accumulate_dependencies(links, levels, num_blocks, width)
        estimate = (source_count / origins * F.coalesce("through", F.lit(0.0))).alias(
            "betweenness"
        )
        return store(
            page_ids.pages.join(dependencies, "number", "left").select(
                "title", estimate
            ),
            lasting=True,
        )


def _block_offset_exprs(number: str, block: str, offset: str) -> list[str]:
    return [
        f"int(shiftright({number}, {ROW_OFFSET_BITS})) AS {block}",
        f"{number} & {(1 << ROW_OFFSET_BITS) - 1} AS {offset}",
    ]


def _count_shortest_paths(
    links: DataFrame, start: DataFrame, num_blocks: int, width: int
) -> list[DataFrame]:
    """Run the forward BFS and return the messages that `_update_visited` emits at each level."""
    levels, incoming = [], start
    while True:
        updated = apply_per_block(num_blocks, partial(_update_visited, width), incoming)
        level, metrics = store_with_metrics(
            updated, new=F.expr("count_if(kind = 'paths')")
        )
        if not metrics["new"]:
            return levels
        levels.append(level)
        expanded = apply_per_block(
            num_blocks,
            partial(_expand_frontier, width),
            links,
            level.filter("kind = 'paths'"),
        )
        incoming = expanded.union(level.filter("kind = 'seen'"))


def _accumulate_dependencies(
    links: DataFrame, levels: Sequence[DataFrame], num_blocks: int, width: int
) -> DataFrame:
    """Traverse the BFS levels in reverse and return each page's id (`number`) and total dependency (`through`)."""
    messages = links.limit(0)
    for step, level in enumerate(reversed(levels[1:]), 1):
        messages = apply_per_block(
            num_blocks,
            partial(_propagate_dependencies, width),
            messages,
            links,
            level.filter("kind <> 'seen'"),
        )
        if step % STEPS_PER_CUT == 0:
            messages = store(messages)
    return messages.filter("kind = 'through'").mapInArrow(
        _emit_page_totals, "number bigint, through double"
    )


def _update_visited(width: int, block: int, held: BlockMessages) -> Iterator[dict]:
    """Accept incoming path counts for unvisited cells and mark those cells as visited.

    Yields their shortest-path counts (`paths`), the cells `accepted` from each peer, and the visited bitmap (`seen`).
    """
    bitmap = opened(held["seen"][block])[1] if held["seen"] else np.empty(0, np.uint8)
    visited = np.unpackbits(bitmap).view(bool)
    path_counts = np.zeros(len(visited))
    for peer, row in held["arrivals"].items():
        cells, counts = opened(row)
        if (missing := (cells[-1] // width + 1) * width - len(visited)) > 0:
            visited, path_counts = (
                np.pad(array, (0, missing + len(visited) // 8))
                for array in (visited, path_counts)
            )
        unvisited = np.flatnonzero(~visited[cells])
        if len(unvisited):
            path_counts[cells[unvisited]] += counts[unvisited]
            yield parcel("accepted", block, peer, cells[unvisited])
    frontier = np.flatnonzero(path_counts > 0)
    visited[frontier] = True
    yield parcel("seen", block, block, frontier[:0], np.packbits(visited))
    if len(frontier):
        yield parcel("paths", block, block, frontier, path_counts[frontier])


def _expand_frontier(width: int, block: int, held: BlockMessages) -> Iterator[dict]:
    """Extend the paths by one link, pre-aggregating counts per target cell to limit skew from hubs."""
    if held["paths"]:
        cells, path_counts = opened(held["paths"][block])
        for peer, source_indices, targets in _join_links_to_cells(
            held["links"].values(), cells, width
        ):
            order = np.argsort(targets, kind="stable")
            targets = targets[order]
            counts = path_counts[source_indices[order]]
            is_first = np.diff(targets, prepend=-1) > 0
            yield parcel(
                "arrivals",
                peer,
                block,
                targets[is_first],
                np.bincount(is_first.cumsum(), counts)[1:],
            )


def _propagate_dependencies(
    width: int, block: int, held: BlockMessages
) -> Iterator[dict]:
    """Add one level's dependencies to the block's `through` totals and send `credits` to the previous level.

    A cell's credit is (1 + dependency) / path count, the contribution of each shortest path that reaches it.
    """
    if not held["paths"]:
        yield from held["through"].values()
        return
    cells, path_counts = opened(held["paths"][block])
    successor_credits = np.zeros(len(cells))
    for peer, source_indices, targets in _join_links_to_cells(
        map(held["links"].get, held["credits"]), cells, width
    ):
        successor_cells, credits = opened(held["credits"][peer])
        positions = np.searchsorted(successor_cells[:-1], targets)
        matched = np.flatnonzero(successor_cells[positions] == targets)
        np.add.at(
            successor_credits,
            source_indices[matched],
            credits[positions[matched]].astype(np.float64),
        )
    previous_totals = (
        opened(held["through"][block])
        if held["through"]
        else (cells[:0], successor_credits[:0])
    )
    totals = np.bincount(
        np.append(cells // width, previous_totals[0]),
        np.append(path_counts * successor_credits, previous_totals[1]),
    )
    yield parcel("through", block, block, np.flatnonzero(totals), totals[totals != 0])
    credits = 1 / path_counts.astype(np.float64) + successor_credits
    for peer, row in held["accepted"].items():
        accepted = opened(row)[0]
        yield parcel(
            "credits", peer, block, accepted, credits[np.searchsorted(cells, accepted)]
        )


def _join_links_to_cells(
    links: Iterable[dict], cells: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join each link to its source's cells, yielding (peer, indices into `cells`, target cells) per peer."""
    offsets, origins = np.divmod(cells, width)
    cells_per_page = np.append(np.bincount(offsets), 0)
    end_indices = cells_per_page.cumsum()
    for row in links:
        targets, sources = opened(row)
        counts = cells_per_page.take(sources, mode="clip")
        if total := counts.sum():
            source_indices = np.repeat(
                end_indices.take(sources, mode="clip") - counts.cumsum(), counts
            ) + np.arange(total)
            yield row["peer"], source_indices, np.repeat(
                targets * width, counts
            ) + origins[source_indices]


def _emit_page_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            offsets, totals = opened(row)
            yield pa.record_batch(
                {
                    "number": (row["block"] << ROW_OFFSET_BITS) + offsets,
                    "through": totals.astype(float),
                }
            )
