"""Shares of a total, computed on aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_ratio


def share_of_total(
    df: DataFrame,
    keys: list[str],
    within: list[str],
    measure: str,
    out: str,
    scale: int = 2,
    dtype: str = "decimal(6,2)",
) -> DataFrame:
    """Sum ``measure`` per ``keys`` and give each group's percentage of its ``within`` total.

    One aggregate, then a window over the aggregated rows only; ``within``
    must be a prefix-free subset of ``keys`` (empty means the grand total).
    The percentage is exact, rounded half away from zero, and NULL when a sum
    is NULL or the total is 0.
    """
    agg = df.groupBy(*keys).agg(F.sum(measure).alias("_part"))
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    agg = agg.withColumn("_whole", F.sum("_part").over(w))
    pct = round_ratio(F.col("_part") * 100, F.col("_whole"), scale, dtype)
    return agg.select(*keys, pct.alias(out))
