"""Helpers shared by the corpus operators: reading tables, storing intermediate results, binding columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sinks import shared_root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str, *, free_shuffles: bool = False, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return a reader of the stored copy.

    Later steps then start from durable files: nothing upstream runs again when an executor is lost or when
    two branches of a plan use the same rows. ``free_shuffles`` lets Spark drop the shuffle files of this step as soon
    as the copy is complete, instead of at some later garbage collection. ``compression`` replaces Parquet's usual one:
    "none" suits values that are packed already, as compressing takes native memory of twice a page, and a page may
    hold a hundred rows of any size.
    """
    path = f"{shared_root(df.sparkSession)}/tillroll/llm/{label}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path, compression=compression)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]
