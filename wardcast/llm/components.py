"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.session import keep_table


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Both directions of each link, with the smallest node around ``node`` (itself included)."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one sortable type.  Links with a
    null end and links of a node to itself say nothing and are left out.  Returns
    ``node`` and ``component`` for every node that has a link to another.

    Rounds alternate between tying larger neighbours, then smaller ones, to the
    smallest neighbour, until each component is a star around its smallest node.
    The number of rounds grows with the logarithm of a component's size, each
    works on at most as many links as before, and only sums reach the driver.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        stars = keep_table(stars, "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        larger = _smallest_neighbour(stars).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars = smaller.select("link.*").where("a <> b").distinct()
