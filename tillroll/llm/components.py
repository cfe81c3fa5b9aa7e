"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def _toward_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: hang each node's larger (or smaller) neighbours on its smallest neighbour.

    Only the minimum of a neighbourhood is gathered, never the neighbourhood, so a node linked to a third of
    all others costs one partially aggregated row per task.
    """
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = links.join(least, "a")
    if larger:
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component named by its smallest node.

    Alternates large-star and small-star steps until the links no longer change; the number of rounds grows
    with the logarithm of the longest chain. Each round is stored, so a lost executor repeats one round at
    most. The driver sees only the count and hash sum that tell whether anything changed.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = stored(_toward_minimum(_toward_minimum(links, larger=True), larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
