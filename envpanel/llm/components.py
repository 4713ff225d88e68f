"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.llm import corpus


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select("node", "low").union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return both.join(least, "node").filter("low > node").select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    inner = links.join(least, "node").filter("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return inner.union(least.select("node", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every linked node but the smallest ones themselves.

    ``links`` has two integer columns. Each pass pulls nodes closer to the smallest of their
    component; all passes run as joins, and each is written to the shared folder. Ends when a
    pass changes nothing, after about log(longest path) passes.
    """
    a, b = links.columns
    # Written first: each pass reads its links several times, and they must be the same each time.
    links = corpus.written(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        links = corpus.written(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % (1 << 40))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("low").alias("component"))
        state = now
