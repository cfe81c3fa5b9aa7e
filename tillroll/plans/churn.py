"""Each current subscriber's risk of cancelling soon, learned from what subscribers like them did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.jobs import tables_job
from tillroll.plans.subscriptions import CHURN
from tillroll.sources.fixed import PLANS

# Plans held for this many months or more are taken together, as only the oldest customers have held one for longer.
LONG_HELD = 8
# A group's share of cancellations is drawn towards the overall share as if by so many more customers.
PRIOR_CUSTOMERS = 10


def _group(day: Column) -> Column:
    """Months of 30 days for which the plan had been held on ``day``."""
    return F.least(F.floor(F.datediff(day, F.col("start_date")) / 30), F.lit(LONG_HELD)).cast("int")


def churn_risk(subs: DataFrame, cutoff: dt.date = dt.date(2021, 1, 30), horizon: int = 90, snapshots: int = 6) -> DataFrame:
    """(customer_id, churn_risk, churned) of every customer who is subscribed at ``cutoff``.

    The risk is the share of cancellations within ``horizon`` days among customers who had held the same plan for as
    long on one of ``snapshots`` earlier days, the last of them ``horizon`` days before ``cutoff``. It is learned from
    plan starts up to ``cutoff`` alone. ``churned`` says what then happened, as far as the table goes.
    """
    dated = subs.filter(F.col("plan_id").isin(*PLANS) & F.col("start_date").isNotNull())
    starts = dated.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    own = Window.partitionBy("customer_id").orderBy("start_date")
    leaves = F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(own.rowsBetween(1, Window.unboundedFollowing))
    held = starts.filter(F.col("start_date") <= F.lit(cutoff)).select("*", F.lead("start_date").over(own).alias("next"), leaves.alias("leaves")).filter(F.col("plan_id") != CHURN)

    days = F.array(*[F.lit(cutoff - dt.timedelta(horizon + 30 * k)) for k in range(snapshots)])
    earlier = held.withColumn("day", F.explode(days)).filter((F.col("start_date") <= F.col("day")) & (F.col("next").isNull() | (F.col("next") > F.col("day"))))
    left = F.count_if(F.col("leaves") <= F.date_add("day", horizon))
    groups = earlier.groupBy("plan_id", _group(F.col("day")).alias("months")).agg(F.count("*").alias("n"), left.alias("left"))
    overall = groups.agg((F.coalesce(F.sum("left"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).scalar()

    current = held.filter("next is null").select("customer_id", "plan_id", _group(F.lit(cutoff)).alias("months"), overall.alias("overall"))
    share = (F.coalesce("left", F.lit(0)) + PRIOR_CUSTOMERS * F.col("overall")) / (F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)
    gone = dated.filter((F.col("plan_id") == CHURN) & F.col("start_date").between(F.lit(cutoff + dt.timedelta(1)), F.lit(cutoff + dt.timedelta(horizon))))
    return current.join(groups, ["plan_id", "months"], "left").join(gone.select("customer_id", F.lit(True).alias("gone")).distinct(), "customer_id", "left").select(
        "customer_id", share.alias("churn_risk"), F.coalesce("gone", F.lit(False)).alias("churned")
    )


churn_risk_job = tables_job(churn_risk, "subscriptions")

# Who is scored and what happened, for DuckDB.
CHURNED_SQL = """WITH s AS (SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions WHERE plan_id BETWEEN 0 AND 4 AND start_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, EXISTS (SELECT 1 FROM subscriptions c WHERE c.customer_id = s.customer_id AND plan_id = 4 AND start_date > DATE '2021-01-30' AND start_date <= DATE '2021-04-30') AS churned
FROM s WHERE start_date <= DATE '2021-01-30' GROUP BY 1 HAVING arg_max(plan_id, start_date) <> 4"""
