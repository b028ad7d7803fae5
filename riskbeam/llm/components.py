"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.session import checkpoint_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on links with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).withColumn("least", F.least("a", "least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = _least_neighbour(large)
    small = large.join(least, "a").select(
        F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                          F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*")
    return small.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the smallest node that it reaches.

    ``links`` has two columns of one ordered type. Each round moves links towards the smallest node
    (large-star and small-star steps), which ends after a logarithmic number of rounds. Rounds are written
    to the checkpoint folder, so neither lineage nor a lost executor makes later rounds start over.
    """
    checkpoint_dir(links.sparkSession)
    x, y = links.columns
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        if now[0]:
            links = _round(links).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
