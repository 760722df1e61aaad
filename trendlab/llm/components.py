"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a: long, b: long); ``component`` is the smallest id.

    Every round moves each node to the smallest of itself and its neighbours, in an order
    scrambled by hashing so that chains shrink by a constant share, and drops the edges that
    closed.  Both ends of an edge stay in one component, so rounds end when no edge is left.
    Loops and repeated edges do no harm.
    """
    mixed = F.xxhash64  # one-to-one on 64-bit integers
    named = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", mixed("id").alias("at"))
    place = stored(named, "components")
    open_edges = stored(edges.where("a <> b").select(mixed("a").alias("a"), mixed("b").alias("b")).distinct(), "edges")
    while not open_edges.isEmpty():
        both = open_edges.union(open_edges.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "moves")
        place = stored(place.join(moves, place["at"] == moves["a"], "left")
                       .select("id", F.coalesce("to", "at").alias("at")), "components")
        first, second = moves.toDF("a", "x"), moves.toDF("b", "y")
        open_edges = stored(open_edges.join(first, "a").join(second, "b").where("x <> y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    smallest = place.groupBy("at").agg(F.min("id").alias("component"))
    return place.join(smallest, "at").select("id", "component")
