"""Traverse parent-child hierarchies of any depth, including cycles, in a logarithmic number of passes.

Uses binary lifting (pointer jumping): jump table k maps a node to its ancestor 2**k steps up. Any
distance is a sum of such jumps, so the transitive closure, which is quadratic for one long chain,
is never built. Every join on an ancestor is salted, since most nodes may share the same one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohort_catalog.operators.frames import (
    materialize,
    materialize_with_metrics,
    materialize_pass,
    union_all,
)
from cohort_catalog.operators.relational import distinct_keys, drop_null_keys
from cohort_catalog.operators.skew import can_have_hot_key, salted_lookup


class _JumpTable(NamedTuple):
    """`table` has `node, ancestor, lowest`, where `lowest` is the minimum id on the path, including the ancestor."""

    table: DataFrame
    n_rows: int
    lowest_total: int | None


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each node, given `node, parent` rows that are unique by node.

    Returns `node, top, depth, top_parent`: the last known node in the parent chain, the distance to it
    and its parent id, which is null or unknown. All three are null if the chain reaches a cycle.
    """
    nodes, n_links = _materialize_with_link_count(nodes)
    *levels, last_level = _jump_tables_until(
        nodes, n_links, until=_exceeds_all_finite_chains
    )
    rootless_nodes = last_level.select("node")

    def join_on_top(df: DataFrame, other: DataFrame, how: str) -> DataFrame:
        # Materialize first, or sampling for hot keys would recompute all preceding joins.
        return salted_lookup(
            materialize(df) if can_have_hot_key(n_links) else df,
            other,
            "top",
            "node",
            n_links,
            how,
        )

    traversal = nodes.filter("parent IS NOT NULL").join(
        rootless_nodes, "node", "left_anti"
    )
    traversal = traversal.selectExpr("node", "node AS top", "0 AS depth")
    for power, level in reversed(list(enumerate(levels))):
        traversal = join_on_top(
            traversal, level.selectExpr("node AS top", "ancestor"), "left"
        ).selectExpr(
            "node",
            "coalesce(ancestor, top) AS top",
            f"depth + IF(ancestor IS NULL, 0, {2**power}) AS depth",
        )
    resolved_nodes = join_on_top(
        traversal, nodes.selectExpr("node AS top", "parent AS top_parent"), "inner"
    )
    roots = nodes.filter("parent IS NULL").selectExpr(
        "node", "node AS top", "0 AS depth", "parent AS top_parent"
    )
    return roots.unionByName(resolved_nodes).unionByName(
        rootless_nodes, allowMissingColumns=True
    )


def aggregate_subtrees(nodes: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up `node, item` rows over a hierarchy of `node, parent` rows that are unique by node.

    Returns `node, n_descendants, n_items`: the number of other nodes in its subtree and of distinct items
    in the whole subtree. The subtree of a node on a cycle includes everything on and below that cycle.
    """
    nodes, n_links = _materialize_with_link_count(nodes)
    *levels, last_level = _jump_tables_until(nodes, n_links, until=_covers_all_cycles)
    # Every remaining jump ends on a cycle, and a second jump from there covers the cycle's minimum id.
    cycle_ids = last_level.selectExpr("node AS ancestor", "lowest AS loop")
    rootless_nodes = salted_lookup(
        last_level.drop("lowest"), cycle_ids, "ancestor", "node", n_links, "inner"
    )
    cycle_nodes = rootless_nodes.selectExpr("ancestor AS node", "loop").distinct()

    item_df = drop_null_keys(items, "item").selectExpr("node", "item", "0L AS n_nodes")
    base = _merge_item_counts(
        item_df.unionByName(
            nodes.selectExpr("node", "1L AS n_nodes"), allowMissingColumns=True
        )
    )
    direct_counts = materialize(base.join(_max_jump_levels(nodes, levels), "node"))

    # Jumps commute. Applying the longest first defers each node until a jump starts or ends at it.
    rollup = direct_counts.filter(f"longest = {len(levels) - 1}").drop("longest")
    for power, level in reversed(list(enumerate(levels))):
        propagated = rollup.join(level, "node", "left").selectExpr(
            "explode(IF(ancestor IS NULL, array(node), array(node, ancestor))) AS node",
            "item",
            "n_nodes",
        )
        rollup = _merge_item_counts(propagated).union(
            direct_counts.filter(f"longest = {power - 1}").drop("longest")
        )
    acyclic_totals = _aggregate_totals(rollup, "node").join(
        cycle_nodes, "node", "left_anti"
    )
    cycle_totals = _aggregate_totals(
        _merge_item_counts(direct_counts.join(rootless_nodes, "node"), "loop"), "loop"
    )
    return acyclic_totals.unionByName(
        salted_lookup(cycle_nodes, cycle_totals, "loop", "node", n_links).drop("loop")
    )


def _materialize_with_link_count(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the nodes and count those with a parent, an upper bound on the rows in any jump table."""
    nodes, metrics = materialize_with_metrics(nodes, n_links=F.count("parent"))
    return nodes, metrics["n_links"]


def _max_jump_levels(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return `node, longest`: the index of the last jump table with the node as either endpoint, or -1."""
    ends = [
        level.selectExpr("explode(array(node, ancestor)) AS node", f"{k} AS k")
        for k, level in enumerate(levels)
    ]
    return (
        union_all([nodes.selectExpr("node", "-1 AS k"), *ends])
        .groupBy("node")
        .agg(F.max("k").alias("longest"))
    )


def _merge_item_counts(counts: DataFrame, key: str = "node") -> DataFrame:
    return counts.groupBy(key, "item").agg(F.sum("n_nodes").alias("n_nodes"))


def _aggregate_totals(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        expr("sum(n_nodes) - 1 AS n_descendants"), F.count("item").alias("n_items")
    )


def _jump_tables_until(
    nodes: DataFrame, n_links: int, until: Callable[[_JumpTable, _JumpTable], bool]
) -> Iterator[DataFrame]:
    """Yield jump tables of doubling distance, stopping after the first for which `until(current, next)` is true."""
    for current_level, next_level in pairwise(_iter_jump_tables(nodes, n_links)):
        yield current_level.table
        if until(current_level, next_level):
            return


def _iter_jump_tables(nodes: DataFrame, n_links: int) -> Iterator[_JumpTable]:
    """Yield jump tables for 1, 2, 4, ... steps. A node is dropped once its chain is shorter than the jump."""
    links = drop_null_keys(nodes, "parent").selectExpr(
        "node", "parent AS ancestor", "parent AS lowest"
    )
    table = salted_lookup(
        links,
        nodes.selectExpr("node AS ancestor"),
        "ancestor",
        "node",
        n_links,
        "inner",
    )
    for iteration in count(1):
        table, metrics = materialize_pass(
            table,
            iteration,
            n_rows=F.count("*"),
            lowest_total=expr("sum(CAST(lowest AS DECIMAL(28, 0)))"),
        )
        yield _JumpTable(table, **metrics)
        next_jumps = table.selectExpr(
            "node AS ancestor", "ancestor AS next", "lowest AS next_lowest"
        )
        table = salted_lookup(
            table, next_jumps, "ancestor", "node", metrics["n_rows"], "inner"
        ).selectExpr("node", "next AS ancestor", "least(lowest, next_lowest) AS lowest")


def _exceeds_all_finite_chains(jumps: _JumpTable, further: _JumpTable) -> bool:
    """Return whether only nodes whose parent chain reaches a cycle remain."""
    return jumps.n_rows == further.n_rows


def _covers_all_cycles(jumps: _JumpTable, further: _JumpTable) -> bool:
    """Return whether the distance of `jumps` exceeds every finite chain and path to a cycle, and spans any cycle.

    This holds when doubling the distance drops no node, finds no lower id and reaches no fewer ancestors.
    """
    if (jumps.n_rows, jumps.lowest_total) != (further.n_rows, further.lowest_total):
        return False
    ancestors, next_ancestors = (
        distinct_keys(level.table, "ancestor") for level in (jumps, further)
    )
    return (
        jumps.n_rows == 0
        or ancestors.join(next_ancestors, "ancestor", "left_anti").isEmpty()
    )
