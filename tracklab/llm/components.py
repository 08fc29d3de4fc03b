"""Connected components of a graph whose edges are rows of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node reaches, as rows (node, component).

    Alternates two steps until the edges stay the same: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.  The
    number of passes grows with the logarithm of the graph's size, not with its
    diameter.  Each pass keeps one row per edge, groups by partial minima, and is
    written to the session's shared folder, so neither a hub with many
    neighbours nor a lost executor needs special care.  Nodes must not be null;
    loops and repeated edges don't matter; no edges give no rows.
    """
    edges = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u != v").distinct(), "graph")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = larger.where("u != v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.unionAll(least.select("u", F.col("m").alias("v")))
                            .where("u != v").distinct(), "graph")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                        F.count_distinct("u")).first()
        if now == before or now[0] == now[2] and edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select("v", "v").distinct())
