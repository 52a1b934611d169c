"""Connected components of a graph given as an edge table.

Alternates the large-star and small-star steps: each step is one aggregation and
one join, the number of rounds grows with the logarithm of the longest path, and
no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.sinks import write_stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    pairs = edges
    if large:
        pairs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least"))
    joined = pairs.join(smallest, "a")
    if large:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        found = (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", F.col("least").alias("b"))))
    return found.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another one; root is the smallest node it reaches.

    ``edges`` has two columns of comparable ids. Self-links, repeated links and
    links with a null end are ignored; an empty table gives an empty table.
    """
    first, second = edges.columns
    current, _ = write_stage(edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct(), "links")
    state = None
    while True:
        current, _ = write_stage(_star(_star(current, large=True), large=False), "links")
        seen = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if seen == state:
            break
        state = seen
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def name_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``members`` (doc_id, n_shingles, set_id).

    ``links`` holds pairs of set_ids. component_id is the smallest doc_id of all rows
    whose sets are equal or linked; a row without set_id is a class of its own.
    """
    by_set = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    roots = connected_components(links)
    classes = by_set.join(roots, by_set.set_id == roots.node, "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    named = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = classes.join(named, "root").select("set_id", "component_id")
    return members.join(linked, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
