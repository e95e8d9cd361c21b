"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocatlas.llm.work import settle


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node that isn't a root itself.

    ``links`` has two columns of nodes, in either order; links of a node to itself and nulls are ignored.
    Large and small stars alternate: each node hands its neighbours to the smallest one it knows, so
    the number of steps grows with the logarithm of a component's size.  Minima are combined before
    each shuffle and no node's neighbours are gathered in one place.
    """
    a, b = links.columns
    links = settle(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .filter("node > root").distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.union(links.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"))
        links = settle(small.distinct(), "links")
        before, now = now, _fingerprint(links)
    return links
