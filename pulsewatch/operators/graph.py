"""Connected components with DataFrames, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.session import store


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of an undirected edge list (src, dst).

    ``component`` is the smallest vertex of the component. Each round every
    vertex joins the neighbour (or itself) that a fresh random order puts
    first, and edges are redrawn between the chosen ones. A constant share of
    the vertices disappears per round whatever the shape of the graph, so a
    chain of n vertices takes O(log n) rounds; the loop ends when no edge is
    left. Then the choices are followed back from the last round to the first.
    Self-loops and repeated edges do no harm; edges with a NULL end are
    ignored; no edge gives an empty result. Each round is stored, which
    keeps lineage short and survives lost executors.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = known.select("src", "dst").unionByName(known.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = store(links.distinct(), "components")
    choices = []
    while not links.isEmpty():
        salt = F.lit(len(choices))
        # In a random order, the first vertex of each closed neighbourhood.
        rank = lambda c: F.struct(F.xxhash64(salt, c).alias("r"), F.col(c).alias("v"))
        chosen = links.groupBy(F.col("src").alias("vertex")).agg(F.min(rank("dst")).alias("best"))
        chosen = store(chosen.select("vertex", F.least("best", rank("vertex"))["v"].alias("into")), "components")
        choices.append(chosen)
        a = chosen.select(F.col("vertex").alias("src"), F.col("into").alias("a"))
        b = chosen.select(F.col("vertex").alias("dst"), F.col("into").alias("b"))
        links = links.join(a, "src").join(b, "dst").where("a <> b")
        links = store(links.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "components")
    if not choices:
        return links.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    found = choices.pop()
    for chosen in reversed(choices):
        later = found.select(F.col("vertex").alias("into"), F.col("into").alias("root"))
        found = chosen.join(later, "into", "left").select("vertex", F.coalesce("root", "into").alias("into"))
    found = store(found, "components")
    smallest = found.groupBy("into").agg(F.min("vertex").alias("component"))
    return found.join(smallest, "into").select("vertex", "component")
