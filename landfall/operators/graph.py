"""Connected components of graphs held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import shared_root


def _state(edges: DataFrame) -> tuple:
    """Size and order-free checksum of an edge list."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node that it can reach.

    ``edges`` has two columns of one orderable type; direction, repeats and self-links do not
    matter, and a null end links nothing. Returns ``node, component`` for each node with a link to
    another one.

    Two steps alternate until the edges stop changing. The first links each node's larger
    neighbours to its smallest neighbour, the second does so with the smaller ones. Paths shorten by
    a constant factor each time, so the rounds grow with the logarithm of the longest path. A node
    with very many links costs one edge per link: minima are partly aggregated before they are
    exchanged, and adaptive execution splits the joins of a hot node.
    """
    shared_root(edges.sparkSession)
    left, right = edges.columns
    links = edges.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNotNull().alias("l"),
        F.col(right).isNotNull().alias("r"),
    )
    links = links.where("l AND r AND a <> b").select("a", "b").distinct().checkpoint()
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def components_from_groups(memberships: DataFrame) -> DataFrame:
    """Label every item with the smallest item of its connected component.

    ``memberships`` has columns ``item`` and ``group``: two items are linked when they share a
    group, and links close transitively. Each item is linked to the smallest item of each of its
    groups, so a large group costs one edge per member, never one per pair. Returns
    ``item, component``.
    """
    pairs = memberships.select("item", "group").where("item IS NOT NULL AND group IS NOT NULL")
    heads = pairs.groupBy("group").agg(F.min("item").alias("head"))
    linked = connected_components(pairs.join(heads, "group").select("item", "head"))
    items = pairs.select("item").distinct()
    return items.join(linked.withColumnRenamed("node", "item"), "item", "left").select(
        "item", F.coalesce("component", "item").alias("component")
    )
