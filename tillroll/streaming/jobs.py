"""Streaming jobs over order lines, courier records and ledger entries read from landing folders.

Files are read in arrival order, all that have arrived at once unless ``files_per_batch`` limits a batch.
Late rows are never dropped: a row may arrive after rows of later periods and must still change its own period,
so the state keeps every key (hours of order volume, customer-months of the ledger, orders), which is bounded by
the keys themselves rather than by the number of rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.functions.sql import missing_sql
from tillroll.operators.balances import running_balance, signed_amount
from tillroll.plans.delivery import clean_runner_orders
from tillroll.sources.sinks import source_root
from tillroll.sources.tables import declared_schema
from tillroll.streaming.changelog import keep_current


def _stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def order_volume_stream(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Pizzas per clock hour from streamed order lines; late lines count in their own hour.

    Returns the current counts after every available file has been read.
    """
    lines = _stream(spark, source_dir, "customer_orders", files_per_batch)
    counts = (
        lines.filter(F.col("order_time").isNotNull())
        .groupBy(F.date_trunc("hour", F.col("order_time")).cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pizza_count"))
    )
    return keep_current(counts, work_dir, ["hour_start"], "order_volume")


def ledger_balance_stream(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Monthly net movement per customer kept current from a streamed ledger, with closing balances.

    The stream maintains the net per customer and month number; a late entry
    updates its month, and the running balance, recomputed over at most
    thirteen rows per customer when read, moves every later month with it.
    """
    entries = _stream(spark, source_dir, "customer_transactions", files_per_batch)
    net = entries.groupBy("customer_id", F.month("txn_date").alias("txn_month")).agg(
        F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))).cast("bigint").alias("net_transaction")
    )
    latest = keep_current(net, work_dir, ["customer_id", "txn_month"], "ledger_balance")
    out = running_balance(latest, "customer_id", "txn_month", "net_transaction")
    return out.select("customer_id", "txn_month", "net_transaction", F.col("closing_balance").cast("bigint"))


def order_status_stream(
    spark: SparkSession, orders_dir: str, runner_orders_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Which orders still wait, were delivered or cancelled, from streamed order lines and courier records.

    Both feeds are one stream of facts about orders, so an order has a single state, whichever side comes first:
    its earliest time, its pizzas, and whether a courier record says that it was delivered. Each of these is the
    same for any order of arrival, and a repeated courier record changes none.
    """
    lines = _stream(spark, orders_dir, "customer_orders", files_per_batch).select(
        "order_id", "order_time", F.lit(1).alias("pizza"), F.lit(0).alias("record")
    )
    records = clean_runner_orders(_stream(spark, runner_orders_dir, "runner_orders", files_per_batch)).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"), F.lit(0).alias("pizza"),
        F.when(F.col("cancellation").isNull(), 2).otherwise(1).alias("record"),
    )
    state = lines.union(records).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.sum("pizza").alias("pizza_count"), F.max("record").alias("record")
    )
    status = F.when(F.col("record") == 2, "delivered").when(F.col("record") == 1, "cancelled").otherwise("waiting")
    return keep_current(state.select("order_id", "order_time", "pizza_count", status.alias("status")), work_dir, ["order_id"], "order_status")


def _micros(t: Column) -> Column:
    """Microseconds since 1970 of a zone-free time, whatever the session's time zone."""
    minutes = (F.datediff(t, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


# Neighbouring orders are followed together: a call for each order would cost more than all the work in it.
ORDERS_PER_GROUP = 64


class _PickupWatch:
    """Follows a group of orders: says for which an alert is to be raised, moved to another time, or withdrawn.

    The state maps each order to its earliest time, its earliest pickup, what its courier records say (0: there are
    none, 1: all are cancelled, 2: not all), and the time of the order for which an alert stands. Times are in
    microseconds.
    """

    STATE = "orders string"

    def __init__(self, limit: dt.timedelta):
        self.limit = limit // dt.timedelta(microseconds=1)

    def __call__(self, key: tuple, facts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = json.loads(state.get[0]) if state.exists else {}
        if not state.hasTimedOut:
            for f in facts:
                f = f[f["record"].notna()]
                # Numbers with gaps arrive as floats, which hold microseconds exactly for the next two centuries.
                for order_id, placed, picked, record in zip(f["order_id"].tolist(), f["placed"].tolist(), f["picked"].tolist(), f["record"].tolist(), strict=True):
                    order = orders.setdefault(str(order_id), [None, None, 0, None])
                    for i, time in enumerate((placed, picked)):
                        if time == time and time is not None and (order[i] is None or time < order[i]):
                            order[i] = int(time)
                    order[2] = max(order[2], int(record))

        clock, timers, steps = state.getCurrentWatermarkMs(), [], []
        for order_id, order in orders.items():
            placed, picked, record, alerted = order
            late = False
            if placed is not None and record != 1 and (picked is None or picked > placed + self.limit):
                due = (placed + self.limit) // 1000
                late = due <= clock
                if not late:
                    # A timer ends when the clock has passed it, so this one ends once the clock has reached the due time.
                    timers.append(due - 1)
            order[3] = placed if late else None
            if order[3] != alerted:
                steps.append((int(order_id), placed, late))
        state.update((json.dumps(orders),))
        if timers:
            state.setTimeoutTimestamp(min(timers))
        if steps:
            yield pd.DataFrame(steps, columns=["order_id", "placed", "stands"])


def late_pickup_alerts(
    spark: SparkSession, orders_dir: str, runner_orders_dir: str, work_dir: str,
    limit: dt.timedelta = dt.timedelta(minutes=30), files_per_batch: int | None = None,
) -> DataFrame:
    """Orders that no courier had picked up ``limit`` after they were placed, one alert each.

    The clock is the latest time of any order. Each waiting order sets a timer on it, so an alert is raised once its
    due time has passed, without another row of that order. Cancelled orders, and those picked up in time, raise
    none, and withdraw theirs if that is only known later. Alerts that stand are returned; the change log under
    ``work_dir`` holds each step.
    """
    lines = _stream(spark, orders_dir, "customer_orders", files_per_batch).select(
        "order_id", _micros(F.col("order_time")).alias("placed"), F.lit(None).cast("long").alias("picked"), F.lit(0).alias("record")
    )
    records = clean_runner_orders(_stream(spark, runner_orders_dir, "runner_orders", files_per_batch)).select(
        "order_id", F.lit(None).cast("long").alias("placed"), _micros(F.col("pickup_time")).alias("picked"),
        F.when(F.col("cancellation").isNull(), 2).otherwise(1).alias("record"),
    )
    # Spark leaves out rows that are behind the clock. So the times that move it travel in rows of their own, which
    # say nothing else, and the facts have no time to be late by.
    moves = F.when(F.col("placed").isNotNull(), F.array(F.lit(None).cast("timestamp"), F.timestamp_micros("placed"))).otherwise(F.array(F.lit(None).cast("timestamp")))
    timed = lines.union(records).withColumn("clock", F.explode(moves))
    fact = lambda c: F.when(F.col("clock").isNull(), F.col(c)).alias(c)
    facts = timed.select("order_id", fact("placed"), fact("picked"), fact("record"), "clock").withWatermark("clock", "0 seconds")
    steps = facts.withColumn("orders", F.expr(f"order_id div {ORDERS_PER_GROUP}")).groupBy("orders").applyInPandasWithState(
        _PickupWatch(limit), "order_id long, placed long, stands boolean", _PickupWatch.STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    placed = _time(F.col("placed"))
    alerts = steps.select("order_id", placed.alias("order_time"), (placed + F.lit(limit)).alias("due_time"), "stands")
    return keep_current(alerts, work_dir, ["order_id"], "late_pickups").filter("stands").drop("stands")


def _table_files(tables_dir: str, table: str) -> str:
    """A table's path as a pattern, which a stream accepts for one file as well as for a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def order_volume_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order lines of ``tables_dir`` with state under the session's shared folder."""
    work = source_root(spark, "order_volume_stream", tables_dir)
    return order_volume_stream(spark, _table_files(tables_dir, "customer_orders"), work)


def ledger_balance_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ledger of ``tables_dir`` with state under the session's shared folder."""
    work = source_root(spark, "ledger_balance_stream", tables_dir)
    return ledger_balance_stream(spark, _table_files(tables_dir, "customer_transactions"), work)


def order_status_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order lines and courier records of ``tables_dir`` with state under the session's shared folder."""
    work = source_root(spark, "order_status_stream", tables_dir)
    return order_status_stream(spark, _table_files(tables_dir, "customer_orders"), _table_files(tables_dir, "runner_orders"), work)


def late_pickup_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over the order lines and courier records of ``tables_dir`` with state under the session's shared folder."""
    work = source_root(spark, "late_pickup_alerts", tables_dir)
    return late_pickup_alerts(spark, _table_files(tables_dir, "customer_orders"), _table_files(tables_dir, "runner_orders"), work)


# DuckDB statements stating what the streams hold once every file has been read.
ORDER_VOLUME_SQL = """SELECT CAST(date_trunc('hour', order_time) AS TIMESTAMP) AS hour_start, CAST(COUNT(*) AS BIGINT) AS pizza_count
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1"""
ORDER_STATUS_SQL = f"""WITH o AS (SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS n FROM customer_orders GROUP BY 1),
r AS (SELECT order_id, bool_or({missing_sql('cancellation')} IS NULL) AS delivered FROM runner_orders GROUP BY 1)
SELECT order_id, o.order_time, CAST(coalesce(o.n, 0) AS BIGINT) AS pizza_count,
       CASE WHEN r.delivered THEN 'delivered' WHEN r.order_id IS NOT NULL THEN 'cancelled' ELSE 'waiting' END AS status
FROM o FULL JOIN r USING (order_id)"""
LATE_PICKUPS_SQL = f"""WITH o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY 1 HAVING MIN(order_time) IS NOT NULL),
r AS (SELECT order_id, bool_and({missing_sql('cancellation')} IS NOT NULL) AS cancelled,
             MIN(try_cast({missing_sql('pickup_time')} AS TIMESTAMP)) AS picked FROM runner_orders GROUP BY 1)
SELECT o.order_id, o.order_time, o.order_time + INTERVAL 30 MINUTE AS due_time
FROM o LEFT JOIN r USING (order_id)
WHERE o.order_time + INTERVAL 30 MINUTE <= (SELECT MAX(order_time) FROM customer_orders)
  AND NOT coalesce(r.cancelled, FALSE) AND NOT coalesce(r.picked <= o.order_time + INTERVAL 30 MINUTE, FALSE)"""
