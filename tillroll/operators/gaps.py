"""Finding the numbered periods that a series lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_numbers(df: DataFrame, keys: list[Column], value: Column, lo: int, hi, names: list[str], out: str) -> DataFrame:
    """Per group, the ascending array of numbers in ``lo..hi`` absent from ``value``.

    ``hi`` may be a Column computed from the group keys. ``collect_set`` is
    combined map-side, so each task sends at most one value per number and
    group, whatever the row count.
    """
    seen = df.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(F.collect_set(value).alias("_seen"))
    upper = hi if isinstance(hi, Column) else F.lit(hi)
    return seen.select(*names, F.array_sort(F.array_except(F.sequence(F.lit(lo), upper), F.coalesce(F.col("_seen"), F.array().cast("array<int>")))).alias(out))
