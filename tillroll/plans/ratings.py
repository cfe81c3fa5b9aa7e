"""Screening the ratings feed: usable ratings in one table, the rest in quarantine with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sql import missing_sql
from tillroll.plans.delivery import clean_runner_orders
from tillroll.sources.sinks import source_root, write_table
from tillroll.sources.tables import read_tables


def screen_ratings(ratings: DataFrame, runner_orders: DataFrame, out_dir: str) -> DataFrame:
    """Store usable ratings and the others apart, and return both with the ``reason`` for which one is not usable.

    A rating is usable if it is 1 to 5 (else ``rating``) and its order was delivered (else ``order``). Every row of
    ``ratings`` goes to exactly one of the tables ``out_dir/accepted`` and ``out_dir/quarantine``, repeats included.
    A rerun replaces both.
    """
    delivered = clean_runner_orders(runner_orders).filter("cancellation is null").select("order_id", F.lit(True).alias("delivered")).distinct()
    usable = F.coalesce(F.col("rating").between(1, 5), F.lit(False))
    reason = F.when(~usable, "rating").when(F.col("delivered").isNull(), "order")
    screened = ratings.join(delivered, "order_id", "left").select("order_id", "rating", "review", reason.alias("reason"))
    accepted = write_table(screened.filter("reason is null").drop("reason"), f"{out_dir}/accepted")
    rest = write_table(screened.filter("reason is not null"), f"{out_dir}/quarantine")
    return accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(rest)


def ratings_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen the ratings of ``tables_dir``, with both tables under the shared folder."""
    return screen_ratings(*read_tables(spark, tables_dir, "runner_ratings", "runner_orders"), source_root(spark, "ratings_screen", tables_dir))


# What the screen returns, for DuckDB.
RATINGS_SCREEN_SQL = f"""WITH d AS (SELECT DISTINCT order_id, 1 AS ok FROM runner_orders WHERE {missing_sql('cancellation')} IS NULL)
SELECT order_id, rating, review, CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating' WHEN ok IS NULL THEN 'order' END AS reason
FROM runner_ratings LEFT JOIN d USING (order_id)"""
