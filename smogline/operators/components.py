"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.session import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge table, component being its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones.  The distance to the smallest node shrinks
    geometrically, so a chain of a million nodes takes some twenty rounds.  Edges need no
    order; loops, repeats and edges with a null end are ignored.
    """
    links = written(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = _state(links)
    while True:
        links = _toward_smallest(_toward_smallest(links, larger=True), larger=False)
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )


def _toward_smallest(links: DataFrame, *, larger: bool) -> DataFrame:
    """Links (u > v) after every node has joined its larger or its smaller neighbours to the smallest."""
    around = links.union(links.select("v", "u")) if larger else links
    smallest = written(around.groupBy("u").agg(F.min("v").alias("m")), "smallest-neighbours")
    # Both sides are plain tables, so adaptive execution can split the links of a hub.
    joined = around.join(smallest, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    else:
        moved = joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest)
    return written(moved.distinct(), "links")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
