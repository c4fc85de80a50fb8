"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (columns ``a``, ``b``); a component shares its root.

    Each round maps every node to its smallest neighbour and redraws the links between the images;
    with hashes as nodes few rounds remain.  Only the number of links left reaches the driver.
    """
    order = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    edges = cut_lineage(links.where("a <> b").select(*order("a", "b")).distinct())
    steps = []
    while not steps or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
        steps.append(step)
        left = edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
        both_sides = left.join(step.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
        edges = cut_lineage(both_sides.where("to_a <> to_b").select(*order("to_a", "to_b")).distinct())
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("middle"), F.col("root").alias("end"))
        found = steps.pop().join(later, F.col("root") == F.col("middle"), "left").select("node", F.coalesce("end", "root").alias("root"))
    return found
