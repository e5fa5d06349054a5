"""Connected components of a link table by alternating star contraction.

Each pass links every node's larger neighbours to the smallest one it knows,
then every node's smaller neighbours likewise, until the table stops changing:
each component is then a star around its smallest node.  Links stay in Spark
tables written between the passes.  The smallest neighbour comes from an
aggregate with a partial step and is joined back, so a hub with a large share
of all links is pre-aggregated and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.session import saved


def _sweep(near: DataFrame) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` at the smallest of all of them."""
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return near.join(least, "a")


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its
    smallest node.

    ``links`` has two columns of one orderable type.  Repeated links, links in
    both directions and links of a node to itself are allowed; links with a
    null end are left out.  No links give no rows.
    """
    x, y = (F.col(c) for c in links.columns)
    links = links.filter(x.isNotNull() & y.isNotNull()).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    stars = saved(links.filter("a > b").distinct(), name)
    seen = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _sweep(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _sweep(large)
        stars = saved(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b"))).filter("a > b").distinct(), name)
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
