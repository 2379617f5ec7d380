"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. In every round a node takes the
    smallest label among its own and its neighbours', and then that label's
    own label, so labels travel twice as far in each round as in the one
    before. Each round is written to the checkpoint folder. Nodes without
    links don't appear; no links give no rows.
    """
    spark = links.sparkSession
    links_path = scratch_path(spark, "links")
    links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().write.parquet(links_path)
    both_ways = spark.read.parquet(links_path)
    labels = both_ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed("a", "node")
    while True:
        path = scratch_path(spark, "labels")
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        nearby = both_ways.join(labels.toDF("b", "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        reached = labels.join(nearby.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("label").alias("before"), F.least("label", "near").alias("next")
        )
        following = reached.join(labels.toDF("next", "further"), "next").select(
            "node", F.least("next", "further").alias("label"), "before"
        )
        path = scratch_path(spark, "labels")
        following.write.parquet(path)
        following = spark.read.parquet(path)
        if following.where("label != before").isEmpty():
            return following.select("node", F.col("label").alias("component"))
        labels = following.select("node", "label")
