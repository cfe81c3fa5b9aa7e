"""Which ids in the raw tables point to nothing, counted before reports run: joins leave such rows out silently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import parse_id_list
from tillroll.plans.delivery import _ids_sql
from tillroll.sources.fixed import MENU, PLANS, REGIONS
from tillroll.sources.tables import read_table

# Each source column and what its ids refer to: a column of another table, or fixed ids.
REFERENCES = {
    "customer_orders.order_id": "runner_orders.order_id",
    "runner_orders.order_id": "customer_orders.order_id",
    "runner_ratings.order_id": "customer_orders.order_id",
    "runner_orders.runner_id": "runners.runner_id",
    "customer_orders.pizza_id": "pizza_recipes.pizza_id",
    "customer_orders.exclusions": "pizza_toppings.topping_id",
    "customer_orders.extras": "pizza_toppings.topping_id",
    "pizza_recipes.toppings": "pizza_toppings.topping_id",
    "customer_transactions.customer_id": "customer_nodes.customer_id",
    "diner_sales.product_id": list(MENU),
    "subscriptions.plan_id": list(PLANS),
    "customer_nodes.region_id": list(REGIONS),
}


def _ids(table: DataFrame, column: str) -> Column:
    """The ids of a column, one row each; lists written as text give all of theirs, or NULL if there is no list."""
    return F.explode_outer(parse_id_list(F.col(column))) if table.schema[column].dataType.simpleString() == "string" else F.col(column)


def unmatched(table: DataFrame, column: str, known: DataFrame | list[int]) -> DataFrame:
    """One row: how many of ``column``'s ids there are, and how many are not in ``known`` (ids in its first column).

    Ids are counted per value first, so a value that fills a third of the table meets its match once.
    """
    found = table.select(_ids(table, column).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    if isinstance(known, list):
        found = found.withColumn("match", F.col("id").isin(known))
    else:
        found = found.join(known.toDF("id").distinct().withColumn("match", F.lit(True)), "id", "left")
    lost = F.col("id").isNotNull() & ~F.coalesce("match", F.lit(False))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    return found.agg(
        total(F.col("id").isNull()).alias("null_rows"), total(F.col("id").isNotNull()).alias("ids"),
        total(lost).alias("unmatched"), F.count_if(lost).alias("unmatched_distinct"),
    )


def reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source column of :data:`REFERENCES`, in any order; columns without a fault have zeros."""

    def row(source: str, target: str | list[int]) -> DataFrame:
        table, column = source.split(".")
        known = target if isinstance(target, list) else tables[target.split(".")[0]].select(target.split(".")[1])
        return unmatched(tables[table], column, known).select(F.lit(source).alias("source"), "*")

    return reduce(DataFrame.union, [row(s, t) for s, t in REFERENCES.items()])


def reference_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the raw tables of ``tables_dir``."""
    names = {c.split(".")[0] for s, t in REFERENCES.items() for c in (s, t) if isinstance(c, str)}
    return reference_audit({n: read_table(spark, tables_dir, n) for n in sorted(names)})


def _row_sql(source: str, target: str | list[int]) -> str:
    table, column = source.split(".")
    rows = f"SELECT {column} AS id FROM {table}"
    if column in ("exclusions", "extras", "toppings"):
        rows = f"SELECT unnest(coalesce({_ids_sql(column)}, [NULL])) AS id FROM {table}"
    known = ", ".join(map(str, target)) if isinstance(target, list) else f"SELECT {target.split('.')[1]} FROM {target.split('.')[0]}"
    lost = f"id IS NOT NULL AND id NOT IN ({known})"
    return f"""SELECT '{source}' AS source, COUNT(*) FILTER (id IS NULL) AS null_rows, COUNT(id) AS ids,
    COUNT(*) FILTER ({lost}) AS unmatched, COUNT(DISTINCT id) FILTER ({lost}) AS unmatched_distinct FROM ({rows})"""


# What the audit returns, for DuckDB.
REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(_row_sql(s, t) for s, t in REFERENCES.items())
