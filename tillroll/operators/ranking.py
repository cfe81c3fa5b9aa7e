"""Picking rows by rank, written as aggregations where possible.

A window partitioned by a hot key sorts all of that key's rows in one task;
a ``min`` over a struct is a partial aggregate instead, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list[Column], values: list[str], nulls_last: bool = True) -> DataFrame:
    """Per group of ``keys``, the ``values`` of the row that sorts first by ``order``.

    NULLs in an ordering column sort after every value (``nulls_last``). Ties
    on every ordering column are broken by the values themselves, so the
    result is deterministic.
    """
    parts = []
    for i, o in enumerate(order):
        if nulls_last:
            parts.append(o.isNull().alias(f"_n{i}"))
        parts.append(o.alias(f"_o{i}"))
    parts += [F.col(v).isNull().alias(f"_vn_{v}") for v in values]
    parts += [F.col(v).alias(v) for v in values]
    best = F.min(F.struct(*parts)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def keep_top_ties(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum within their group, ties kept.

    Meant for aggregated input, where each group holds few rows.
    """
    w = Window.partitionBy(*keys)
    return df.withColumn("_top", F.max(measure).over(w)).filter(F.col(measure) == F.col("_top")).drop("_top")


def top_one(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row by ``order`` (a global top-1, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(1)
