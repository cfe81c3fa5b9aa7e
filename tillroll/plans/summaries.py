"""Summaries stored once per day or month, from which any longer period is answered without the raw rows.

Each summary can be merged: sketches of durations into one of all their values, and sets of subscribers, kept as
bitmaps, into those who were there in any or in every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.delivery import CLEAN_RUNNERS_CTE, clean_runner_orders
from tillroll.plans.subscriptions import CHURN
from tillroll.sources.fixed import PLANS
from tillroll.sources.sinks import source_root, write_table
from tillroll.sources.tables import read_table

PERCENTILES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
# Sketches of this size are off by about 0.2% in rank.
SKETCH_SIZE = 2000


def daily_durations(runner_orders: DataFrame) -> DataFrame:
    """Per day of pickup, the number of deliveries and a quantile sketch of their minutes; repeated rows count once."""
    done = clean_runner_orders(runner_orders).distinct().filter("cancellation is null and pickup_time is not null and duration is not null")
    return done.groupBy(F.to_date("pickup_time").alias("day")).agg(
        F.count("*").alias("deliveries"), F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), F.lit(SKETCH_SIZE)).alias("minutes")
    )


def duration_percentiles(daily: DataFrame) -> DataFrame:
    """Median, 80th and 95th percentile duration per calendar month and over ``all`` days, from the daily sketches.

    To answer for other periods, pass the days in question.
    """
    periods = daily.select(F.explode(F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))).alias("period"), "deliveries", "minutes")
    merged = periods.groupBy("period").agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_bigint("minutes").alias("minutes"))
    at = [F.kll_sketch_get_quantile_bigint("minutes", F.lit(p)).cast("int").alias(name) for name, p in PERCENTILES.items()]
    return merged.select("period", "deliveries", *at)


def monthly_subscribers(subs: DataFrame) -> DataFrame:
    """The exact set of subscribers of every month, as bitmaps of 32,768 customer ids each.

    A plan lasts until the customer's next start, and the last one to the end of the table's last month. Windows see
    one row per customer and day.
    """
    dated = subs.filter(F.col("plan_id").isin(*PLANS) & F.col("start_date").isNotNull())
    last = dated.select(F.trunc(F.max("start_date"), "month")).scalar()
    starts = dated.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    following = F.lead("start_date").over(Window.partitionBy("customer_id").orderBy("start_date"))
    spells = starts.withColumn("end", F.coalesce(F.trunc(F.date_sub(following, 1), "month"), last)).filter(F.col("plan_id") != CHURN)
    months = spells.select("customer_id", F.explode(F.sequence(F.trunc("start_date", "month"), "end", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.groupBy("month", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("members")
    )


def reach(monthly: DataFrame) -> DataFrame:
    """Distinct subscribers per month, quarter and year, and those who were subscribed in each of its months.

    Months after the last stored one do not count. Bitmaps meet by bucket, so each task merges a few at a time.
    """
    last = monthly.select(F.max("month")).scalar()
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start"), F.lit(n).alias("months")) for p, n in (("month", 1), ("quarter", 3), ("year", 12))]
    spread = monthly.select(F.inline(F.array(*starts)), "month", "bucket", "members").withColumn("last", last)
    counted = F.least("months", F.floor(F.months_between("last", "period_start")).cast("int") + 1)
    merged = spread.groupBy("period", "period_start", "bucket", counted.alias("counted")).agg(
        F.bitmap_count(F.bitmap_or_agg("members")).alias("any"), F.bitmap_count(F.bitmap_and_agg("members")).alias("all"), F.count("*").alias("present")
    )
    every = F.when(F.col("present") == F.col("counted"), F.col("all")).otherwise(0)
    return merged.groupBy("period", "period_start").agg(F.sum("any").alias("subscribers"), F.sum(every).alias("every_month"))


def duration_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries of ``tables_dir`` under the shared folder, replacing earlier ones, and answer from them."""
    path = f"{source_root(spark, 'summaries', tables_dir)}/daily_durations"
    return duration_percentiles(write_table(daily_durations(read_table(spark, tables_dir, "runner_orders")), path))


def subscriber_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each month's subscribers of ``tables_dir`` under the shared folder, and answer from these sets."""
    path = f"{source_root(spark, 'summaries', tables_dir)}/monthly_subscribers"
    return reach(write_table(monthly_subscribers(read_table(spark, tables_dir, "subscriptions")), path))


# The durations behind the percentiles, and the reach as counts of distinct customers, for DuckDB.
DURATIONS_SQL = f"""WITH {CLEAN_RUNNERS_CTE}, d AS (SELECT DISTINCT * FROM ro WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration IS NOT NULL)
SELECT strftime(pickup_time, '%Y-%m') AS month, duration FROM d"""
SUBSCRIBER_REACH_SQL = """WITH s AS (SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions
    WHERE plan_id BETWEEN 0 AND 4 AND start_date IS NOT NULL GROUP BY 1, 2),
final AS (SELECT last_day(MAX(start_date)) AS d FROM s),
spells AS (SELECT customer_id, plan_id, start_date, coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1, (SELECT d FROM final)) AS stop FROM s),
months AS (SELECT CAST(m AS DATE) AS m FROM (SELECT unnest(generate_series(date_trunc('month', MIN(start_date)), date_trunc('month', MAX(start_date)), INTERVAL 1 MONTH)) AS m FROM s)),
there AS (SELECT DISTINCT customer_id, m FROM spells JOIN months ON start_date <= last_day(m) AND stop >= m WHERE plan_id <> 4),
periods AS (SELECT unnest(['month', 'quarter', 'year']) AS period),
per AS (SELECT period, CAST(date_trunc(period, m) AS DATE) AS period_start, customer_id, COUNT(*) AS n FROM there, periods GROUP BY 1, 2, 3)
SELECT period, period_start, COUNT(*) AS subscribers, CAST(COUNT(*) FILTER (n = least(
    CASE period WHEN 'month' THEN 1 WHEN 'quarter' THEN 3 ELSE 12 END, date_diff('month', period_start, (SELECT d FROM final)) + 1)) AS BIGINT) AS every_month
FROM per GROUP BY 1, 2"""
