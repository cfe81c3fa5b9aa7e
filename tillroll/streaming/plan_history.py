"""A stored history of every subscriber's plans, right whatever the order in which plan changes arrive.

Changes are read as a stream. Each micro-batch rewrites the history of the customers that it names: their stored
plan starts and the new ones are put together, and each period ends where the next one starts. So a late change
splits the period it falls into. The rewritten histories go into the batch's own partition, which appears as a
whole or not at all; a replayed batch replaces it. Of a customer's histories the one of the latest batch counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.fixed import PLANS
from tillroll.sources.sinks import source_root
from tillroll.sources.tables import declared_schema, table_path

SCHEMA = "customer_id bigint, plan_id int, valid_from date, valid_to date, batch_id bigint"
OPEN_END = dt.date(9999, 12, 31)


def _latest(stored: DataFrame) -> DataFrame:
    """The rows of each customer's latest batch; a customer has few of them, as a history holds one row per start."""
    newest = F.max("batch_id").over(Window.partitionBy("customer_id"))
    return stored.withColumn("newest", newest).filter("batch_id = newest").drop("newest")


def merge_changes(changes: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge plan changes into the history at ``table_dir`` as batch ``batch_id``.

    Only known plans with a start date count. Of several plans that start on one day the largest id stays.
    """
    spark = changes.sparkSession
    new = changes.filter(F.col("plan_id").isin(*PLANS) & F.col("start_date").isNotNull()).select("customer_id", "plan_id", F.col("start_date").alias("valid_from"))
    earlier = spark.read.schema(SCHEMA).parquet(table_dir).filter(F.col("batch_id") < batch_id).join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    starts = _latest(earlier).select("customer_id", "plan_id", "valid_from").union(new).groupBy("customer_id", "valid_from").agg(F.max("plan_id").alias("plan_id"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    periods = starts.select("customer_id", "plan_id", "valid_from", F.coalesce(F.date_sub(following, 1), F.lit(OPEN_END)).alias("valid_to"))
    periods.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir)


def plan_history(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge all plan changes that have arrived in ``source_dir`` since the last run, and return the history.

    (customer_id, plan_id, valid_from, valid_to): a customer's periods neither overlap nor leave gaps, and the last
    one has no end (9999-12-31).
    """
    table_dir = f"{work_dir}/history"
    spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy("batch_id").parquet(table_dir)
    reader = spark.readStream.schema(declared_schema("subscriptions"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    merge = lambda changes, batch_id: merge_changes(changes, batch_id, table_dir)
    query = reader.parquet(source_dir).writeStream.queryName("plan_history").option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(merge)
    query.trigger(availableNow=True).start().awaitTermination()
    return _latest(spark.read.schema(SCHEMA).parquet(table_dir)).drop("batch_id")


def plan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the plan history of ``tables_dir`` under the shared folder."""
    # A stream takes a pattern for one file as well as for a folder of part files.
    files = table_path(tables_dir, "subscriptions").removesuffix("t") + "[t]"
    return plan_history(spark, files, source_root(spark, "plan_history", tables_dir))


# The history as DuckDB derives it from all changes at once.
PLAN_HISTORY_SQL = """WITH s AS (SELECT customer_id, MAX(plan_id) AS plan_id, start_date AS valid_from FROM subscriptions
    WHERE plan_id BETWEEN 0 AND 4 AND start_date IS NOT NULL GROUP BY customer_id, start_date)
SELECT customer_id, plan_id, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1, DATE '9999-12-31') AS valid_to FROM s"""
