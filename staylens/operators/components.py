"""Connected components of links that may outgrow any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from every linked node, as ``root``.

    ``links`` has ``a`` and ``b`` (long). Alternating large-star and small-star
    steps replace links by shorter ones until each node is linked to its root
    alone; the number of steps grows with the logarithm of a component's size.
    Each step is written to the shared work folder, so a lost executor costs one step.
    """
    spark, before = links.sparkSession, None
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        folder = fresh_folder(spark, "links")
        current.write.parquet(folder)
        current = spark.read.parquet(folder)
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct()
