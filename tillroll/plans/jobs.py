"""Turning a DataFrame function into a job that reads its raw tables from a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.sinks import source_root, write_table
from tillroll.sources.tables import read_tables


def tables_job(fn: Callable[..., DataFrame], *names: str, **params) -> Callable[[SparkSession, str], DataFrame]:
    """A job ``(spark, tables_dir) -> DataFrame`` that reads ``names`` and calls ``fn`` on them."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(*read_tables(spark, tables_dir, *names), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Read {', '.join(names)} from a folder of Parquet tables and run :func:`{fn.__module__}.{fn.__name__}`."
    return job


def stored_job(fn: Callable[..., DataFrame], name: str, *names: str, partition_by: str | None = None) -> Callable[[SparkSession, str], DataFrame]:
    """Like :func:`tables_job`, but the result is stored as table ``name`` under the shared folder and read back.

    Each source folder has a stored table of its own, which a rerun replaces.
    """

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        result = fn(*read_tables(spark, tables_dir, *names))
        table = write_table(result, f"{source_root(spark, 'tables', tables_dir)}/{name}", [partition_by] if partition_by else None)
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in result.schema])

    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Run :func:`{fn.__module__}.{fn.__name__}` and store the result as table {name}."
    return job
