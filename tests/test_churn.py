"""Churn risks: who is scored, what is learned from, and how much better they are than the overall share."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root
from tillroll.plans import churn


def test_scored_customers_and_outcomes(spark, table_dir):
    assert_same(churn.churn_risk_job(spark, table_dir).drop("churn_risk"), table_dir, churn.CHURNED_SQL)


def test_risks_beat_the_overall_share(spark):
    rows = churn.churn_risk_job(spark, os.path.join(data_root(), "sf0.1")).collect()
    loss = lambda p, y: -math.log(p if y else 1 - p)
    share = sum(r.churned for r in rows) / len(rows)
    assert len(rows) > 5000 and all(0 < r.churn_risk < 1 for r in rows)
    assert sum(loss(r.churn_risk, r.churned) for r in rows) < 0.95 * sum(loss(share, r.churned) for r in rows)


def test_later_rows_and_repeats_change_no_risk(spark, small_dir):
    subs = spark.read.parquet(f"{small_dir}/subscriptions.parquet")
    risks = lambda table: {r.customer_id: r.churn_risk for r in churn.churn_risk(table).collect()}
    known = subs.filter(F.col("start_date") <= dt.date(2021, 1, 30))
    assert risks(subs) == risks(known) == risks(subs.union(known.limit(500)))
    assert risks(subs.limit(0)) == {}
