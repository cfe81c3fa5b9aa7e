"""Declared schemas of the twelve raw tables and schema-checked readers."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column names and Spark types of every raw table, as the feeds deliver them.
RAW_SCHEMAS: dict[str, str] = {
    "diner_sales": "customer_id string, order_date date, product_id int",
    "members": "customer_id string, join_date date",
    "runners": "runner_id bigint, registration_date date",
    "customer_orders": "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
    "runner_orders": "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    "runner_ratings": "order_id bigint, rating int, review string",
    "pizza_recipes": "pizza_id int, pizza_name string, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
    "subscriptions": "customer_id bigint, plan_id int, start_date date",
    "customer_nodes": "customer_id bigint, region_id int, node_id int, start_date date, end_date date",
    "customer_transactions": "customer_id bigint, txn_date date, txn_type string, txn_amount int",
    "weekly_sales": "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint",
}


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: StructType) -> None:
    """Raise :class:`SchemaMismatch`, naming the table, unless ``found`` has the declared columns and types."""
    want = _shape(declared_schema(name))
    got = _shape(found)
    if sorted(want) != sorted(got):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"table {name}: schema mismatch; expected but absent {missing}; found but not declared {extra}")


def check_files(spark: SparkSession, base_dir: str, name: str) -> None:
    """Compare the merged schema of all part files, which a Spark job reads from their footers, with the declared one.

    This finds added, renamed and retyped columns in any file, but not a file that only lacks a column.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name)).schema
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE" in str(e):
            raise SchemaMismatch(f"table {name}: files disagree on a column's type") from e
        raise
    check_schema(name, found)


def check_complete(spark: SparkSession, base_dir: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` if a part file with rows lacks a declared column.

    A column that a file lacks reads as NULL throughout, so one scan finds the files to look at.
    """
    declared = declared_schema(name)
    table = spark.read.schema(declared).parquet(table_path(base_dir, name))
    filled = table.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*[F.count(c).alias(c) for c in declared.names])
    for row in filled.filter(F.least(*declared.names) == 0).select("_file").toLocalIterator():
        check_schema(name, spark.read.parquet(row["_file"]).schema)


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema, never inferring types.

    The files' schemas are compared first so that a drifted file fails loudly, naming the table, instead of
    reading as NULLs.
    """
    if check:
        check_files(spark, base_dir, name)
    return spark.read.schema(declared_schema(name)).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
