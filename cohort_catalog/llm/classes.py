"""Duplicate classes: documents with identical sets share a node, and each connected component is a class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, octet_length

from cohort_catalog.llm.frames import stored, materialize_with_count
from cohort_catalog.llm.joins import lookup_join
from cohort_catalog.operators.components import connected_components


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Return one row per `digest`, with the lowest `row_nr` as `node`, the lowest `document` as `first`, and `n_rows`."""
    aggregations = (
        F.min("row_nr").alias("node"),
        F.min("document").alias("first"),
        count("*").alias("n_rows"),
    )
    return stored(df.groupBy("digest").agg(*aggregations))


def merge_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Compute connected components (`node, component`) from edges `a, b`, merged with any `known` components."""
    edges, n_edges = materialize_with_count(edges)
    if known is not None:
        if not n_edges:
            return known
        edges = edges.union(known)
    return stored(
        connected_components(
            edges.selectExpr("explode(array(a, b)) AS node").distinct(), edges
        )
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def with_duplicate_class(
    df: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add the `first` document of each row's duplicate class, and the class's row count as `class_size`."""
    duplicates = nodes.join(components, "node", "left").filter(
        "n_rows > 1 OR component IS NOT NULL"
    )
    duplicates = stored(
        duplicates.withColumn("component", coalesce("component", "node"))
    )
    classes = duplicates.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("n_rows").alias("class_size"),
        count("*").alias("n_rows"),
    )
    members = duplicates.selectExpr("digest", "component", "n_rows AS n_copies")
    labels = lookup_join(members, classes, "component", spread_by="digest")
    labels = labels.selectExpr("digest", "first", "class_size", "n_copies AS n_rows")
    labelled = lookup_join(
        df, labels, "digest", "row_nr", "left", payload_bytes=octet_length("digest")
    )
    return labelled.withColumn("first", coalesce("first", "document")).fillna(
        1, "class_size"
    )
