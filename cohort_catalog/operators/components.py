"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in component size. No step collects a component, or even one node's neighbours, into a
single task: edges of high-degree nodes are salted regardless of the session's AQE settings.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from cohort_catalog.operators.frames import (
    materialize,
    materialize_with_metrics,
    materialize_pass,
)
from cohort_catalog.operators.skew import salted_lookup


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the minimum node reachable through the undirected `a, b` edges."""
    links = (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    # No step increases the edge count, so the initial count is an upper bound.
    links, initial_metrics = materialize_with_metrics(links, max_links=F.count("*"))
    for iteration in count(1):
        relinked = _small_star(
            materialize(_large_star(links, **initial_metrics)), **initial_metrics
        )
        links, metrics = materialize_pass(relinked, iteration, moved=count_if("moved"))
        if not metrics["moved"]:
            break
    roots = links.selectExpr("high AS node", "low")
    return nodes.join(roots, "node", "left").selectExpr(
        "node", "coalesce(low, node) AS component"
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame, max_links: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return salted_lookup(links, min_neighbours, "low", "high", max_links).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame, max_links: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked = salted_lookup(
        links, _min_neighbours(links), "high", "low", max_links
    ).selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))
