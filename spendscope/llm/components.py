"""Connected components of a graph whose edges are rows of a table.

Each round every vertex points to the neighbour (or itself) with the least seeded hash,
and edges are drawn anew between the vertices pointed to. Stars collapse in one round and
long chains shrink by a constant share per round, so the rounds grow with the logarithm
of the longest chain. Vertices with many edges are reduced by partial aggregation and by
joins against written tables, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex that has an edge, from rows of (a, b).

    ``a`` and ``b`` are longs, never null; direction, repeats and loops don't matter.
    ``component`` is the id of some vertex of the component. No edges give no rows.
    """
    edges = edges.select("a", "b")
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(both.filter("a <> b").distinct(), "links")
    labels, seed = None, 0
    while not links.isEmpty():
        seed += 1
        # Structs order by their first field; the hash is a bijection on longs, so the
        # smallest hash names one vertex.
        near = F.min(F.xxhash64(F.lit(seed), "b"))
        own = F.xxhash64(F.lit(seed), "a")
        least = links.groupBy("a").agg(near.alias("near")).withColumn("near", F.least("near", own))
        names = links.groupBy("a").agg(F.lit(1).alias("one")).select(own.alias("near"), F.col("a").alias("to"))
        points = materialize(least.join(names, "near").select(F.col("a").alias("at"), "to"), "points")
        if labels is None:
            labels = points.select(F.col("at").alias("vertex"), F.col("to").alias("component"))
        else:
            labels = materialize(
                labels.join(points, F.col("component") == F.col("at"), "left")
                .select("vertex", F.coalesce("to", "component").alias("component")), "labels")
        links = materialize(
            links.join(points, F.col("a") == F.col("at")).select(F.col("to").alias("c"), "b")
            .join(points, F.col("b") == F.col("at")).select(F.col("c").alias("a"), F.col("to").alias("b"))
            .filter("a <> b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return labels
