"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.workspace import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and root.

    ``links`` has two long columns a and b; direction, repeats and loops do not
    matter. Rounds of star contraction: each node links its larger neighbours to
    its smallest one, then its smaller neighbours and itself to the smallest. The
    rounds end when the links no longer change, after about the logarithm of the
    longest path. Each round is stored in the shared folder, which cuts the
    lineage and survives lost executors. Minima are combined before the shuffle.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "links")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def star(pairs: DataFrame) -> DataFrame:
        """Link each pair's neighbour to the least of the node and its neighbours."""
        least = pairs.groupBy(F.col("u").alias("n")).agg(F.least(F.min("v"), F.first("u")).alias("least"))
        return pairs.join(least, F.col("u") == F.col("n"))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = star(large)
        edges = stored(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                       .where("u <> v").distinct())
