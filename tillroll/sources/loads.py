"""Loading the raw feeds into stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.sources.sinks import source_root
from tillroll.sources.tables import RAW_SCHEMAS, check_complete, check_files, declared_schema, table_path


def load_raw_tables(
    spark: SparkSession, source_dir: str, out_dir: str, names: list[str] | None = None, concurrent: int = 4
) -> DataFrame:
    """Store every raw table unchanged under ``out_dir/<name>`` and report rows read and written.

    All part files are checked against the declared schemas before anything is
    written, so a drifted file fails the job, naming its table, and leaves no
    table of the run half-written. Values are stored exactly as read. Each
    table replaces its earlier copy, so a rerun after a stop gives identical
    tables. Tables are independent jobs, stored up to ``concurrent`` at once.
    """
    names = list(names or RAW_SCHEMAS)
    for name in names:
        check_files(spark, source_dir, name)
        check_complete(spark, source_dir, name)

    def store(name: str) -> tuple[str, int, int]:
        src = spark.read.schema(declared_schema(name)).parquet(table_path(source_dir, name))
        dest = f"{out_dir}/{name}"
        src.write.mode("overwrite").parquet(dest)
        return name, src.count(), spark.read.schema(declared_schema(name)).parquet(dest).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        rows = list(pool.map(store, names))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


RATINGS_BATCH = "batch"


def _ratings_schema() -> StructType:
    return StructType(declared_schema("runner_ratings").fields + [StructField(RATINGS_BATCH, IntegerType())])


def load_ratings(spark: SparkSession, batch_paths: list[str], table_dir: str, resume: bool = False) -> DataFrame:
    """Create the ratings table and append each batch exactly as given.

    No range or order check is applied: ratings outside 1-5, NULLs, ratings
    of cancelled orders and repeated rows all stay. Batch ``i`` is stored in
    its own partition and written with dynamic partition overwrite, so
    rerunning a batch replaces it instead of appending it twice. With
    ``resume`` the table is kept and batches already stored are skipped;
    otherwise the table is dropped and created first.
    """
    schema = _ratings_schema()
    done: set[int] = set()
    if resume:
        try:
            done = {r[0] for r in spark.read.schema(schema).parquet(table_dir).select(RATINGS_BATCH).distinct().collect()}
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    else:
        spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(RATINGS_BATCH).parquet(table_dir)
    for i, path in enumerate(batch_paths):
        if i in done:
            continue
        batch = spark.read.schema(declared_schema("runner_ratings")).parquet(path).withColumn(RATINGS_BATCH, F.lit(i))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RATINGS_BATCH).parquet(table_dir))
    return spark.read.schema(schema).parquet(table_dir).select("order_id", "rating", "review")


def load_raw_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the twelve raw tables of ``tables_dir`` under the session's shared folder."""
    return load_raw_tables(spark, tables_dir, source_root(spark, "raw_tables", tables_dir))


def ratings_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the ratings table under the shared folder from the ratings file of ``tables_dir`` (one batch)."""
    return load_ratings(spark, [table_path(tables_dir, "runner_ratings")], source_root(spark, "runner_ratings", tables_dir))


# DuckDB statements stating what the loaders return.
LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) AS BIGINT) AS rows_written FROM {name}"
    for name in RAW_SCHEMAS
)
RATINGS_LOAD_SQL = "SELECT order_id, rating, review FROM runner_ratings"
