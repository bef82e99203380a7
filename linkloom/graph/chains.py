"""Pointer doubling on graphs in which each page points to at most one other.

Each step doubles the distance that a pointer spans, so a chain of n pages takes about log2(n) steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import store, store_with_metrics
from linkloom.plans.skew import balanced_join


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve (title, target) pointers to the first page with no outgoing pointer.

    Returns (title, target, hops, arrived). If a chain enters a cycle, `arrived` is false and `target`
    and `hops` are undefined.
    """
    unresolved_count = F.expr("count_if(NOT arrived)")
    initial_state = pointers.selectExpr(
        "title", "target", "1L AS hops", "false AS arrived"
    )
    state, metrics = store_with_metrics(initial_state, travelling=unresolved_count)
    previous_count = None
    # Distances to a terminal page are contiguous, so if a step resolves no chain, no later step will.
    while metrics["travelling"] not in (0, previous_count):
        previous_count = metrics["travelling"]
        successors = state.selectExpr(
            "title AS target", "struct(target, hops, arrived) AS onward"
        )
        doubled = balanced_join(state, successors, "target", "left").selectExpr(
            "title",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.arrived, true) AS arrived",
        )
        state, metrics = store_with_metrics(doubled, travelling=unresolved_count)
    return state


def find_cycles(pointers: DataFrame) -> DataFrame:
    """Return (title, cycle) for the pages on a cycle of (title, target) pointers.

    A cycle is identified by its smallest title. Each step drops the pages with no remaining incoming
    pointer and those whose chain has terminated.
    """
    state, metrics = store_with_metrics(
        pointers.selectExpr("title", "target", "title AS cycle"), pages=F.count("*")
    )
    while True:
        previous_count = metrics["pages"]
        referenced = state.join(
            state.selectExpr("target AS title").distinct(), "title", "left_semi"
        )
        successors = state.selectExpr(
            "title AS target", "struct(target, cycle) AS onward"
        )
        doubled = balanced_join(referenced, successors, "target").selectExpr(
            "title",
            "onward.target",
            "least(cycle, onward.cycle) AS cycle",
            "onward.cycle < cycle AS renamed",
        )
        state, metrics = store_with_metrics(
            doubled, pages=F.count("*"), renamed=F.count_if("renamed")
        )
        if metrics["pages"] in (0, previous_count) and not metrics["renamed"]:
            return state.select("title", "cycle")


def first_link_chains(snapshot: DataFrame) -> DataFrame:
    """Follow each article's first link until the chain reaches a missing page, a dead end or a cycle."""
    articles = store(snapshot.selectExpr("title", "get(main, 0) AS target"))
    with_cycles = articles.join(
        find_cycles(articles.filter("target IS NOT NULL")), "title", "left"
    )
    is_terminal = F.expr("target IS NULL OR cycle IS NOT NULL")
    terminals = store(
        with_cycles.filter(is_terminal).selectExpr(
            "title AS target",
            "cycle",
            "if(cycle IS NULL, 'dead_end', 'loop') AS outcome",
        )
    )
    chains = resolve_chains(with_cycles.filter(~is_terminal)).select(
        "title", "target", "hops"
    )
    chains = chains.union(terminals.selectExpr("target AS title", "target", "0L"))
    return balanced_join(chains, terminals, "target", "left").selectExpr(
        "title",
        "coalesce(outcome, 'missing') AS outcome",
        "coalesce(cycle, target) AS end_title",
        "hops",
    )
