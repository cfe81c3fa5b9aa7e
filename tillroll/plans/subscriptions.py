"""Streaming-service subscriptions: plan history, churn, conversion and snapshots.

A customer's history is a change log: one row per plan start, valid until
the next row. Windows over a customer's rows run only after exact repeats are
dropped, which never changes a transition between different plans (repeats
are adjacent in (start_date, plan_id) order) and bounds each partition by the
number of distinct (date, plan) values. Totals used as denominators are
scalar subqueries, evaluated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_ratio, truncated_percent
from tillroll.functions.sql import PLANS_SQL, round_ratio_sql, truncated_percent_sql
from tillroll.functions.text import lookup
from tillroll.plans.jobs import tables_job
from tillroll.sources.fixed import PLAN_NAMES, PLAN_PRICES, PLANS

TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
REPORT_YEAR = 2020
SNAPSHOT = dt.date(2020, 12, 31)
JOURNEY_SIZE = 4
# Log2 of the number of hashes that the distinct-count sketch keeps.
SKETCH_LG_K = 16


def _known(subs: DataFrame) -> DataFrame:
    return subs.filter(F.col("plan_id").isin(*PLANS))


def _history_order():
    return [F.col("start_date").asc_nulls_last(), F.col("plan_id").asc()]


def _distinct_history(subs: DataFrame) -> DataFrame:
    return _known(subs).select("customer_id", "plan_id", "start_date").distinct()


def _year_range(col: str, year: int):
    """A calendar-year test written as a date range, so it reaches the Parquet scan."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def _customers_with_plans(subs: DataFrame):
    return _known(subs).select(F.count_distinct("customer_id")).scalar()


def plan_details(subs: DataFrame) -> DataFrame:
    """Plan history rows with plan name and price; unknown or NULL plans dropped."""
    pid = F.col("plan_id")
    return _known(subs).select(
        "customer_id", "plan_id", "start_date",
        lookup(PLAN_NAMES, pid).alias("plan_name"),
        lookup(PLAN_PRICES, pid, "decimal(5,2)").alias("price"),
    )


def trial_starts(subs: DataFrame) -> DataFrame:
    """Every trial start, repeats kept."""
    return subs.filter(F.col("plan_id") == TRIAL).select("customer_id", "start_date", "plan_id")


def customer_journey(subs: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Full plan history of the given customers (default: the four smallest ids), sorted."""
    if ids is None:
        chosen = subs.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().orderBy("customer_id").limit(JOURNEY_SIZE)
        chosen = F.broadcast(chosen)
    else:
        chosen = subs.sparkSession.createDataFrame([(int(i),) for i in ids], "customer_id bigint")
    rows = plan_details(subs).join(chosen, "customer_id", "left_semi")
    return rows.orderBy("customer_id", F.col("start_date").asc_nulls_last(), "plan_id")


def customer_count(subs: DataFrame) -> DataFrame:
    """Customers the service has ever had."""
    return subs.agg(F.count_distinct("customer_id").alias("customer_count"))


def customer_count_approx(subs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct customers estimated in one pass with a theta sketch of ``2**lg_k`` hashes.

    The sketch keeps the smallest hashes, so it is exact until it is full (about 65,000 customers) and has a
    standard error of about 0.4% beyond. Each task sends one sketch of bounded size.
    """
    return subs.agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_k)).cast("bigint").alias("customer_count"))


def monthly_trials(subs: DataFrame) -> DataFrame:
    """Distinct customers starting a trial per calendar month."""
    t = subs.filter((F.col("plan_id") == TRIAL) & F.col("start_date").isNotNull())
    return t.groupBy(F.trunc("start_date", "month").alias("month_start_date")).agg(F.count_distinct("customer_id").alias("customer_count"))


def plans_after_year(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Distinct customers per plan among plan starts after ``year``."""
    rows = plan_details(subs).filter(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))
    return rows.groupBy("plan_name").agg(F.count_distinct("customer_id").alias("customer_count"))


def plan_reach(subs: DataFrame) -> DataFrame:
    """Customers ever on each plan, with a truncated percentage of all customers ever."""
    total = subs.select(F.count_distinct("customer_id")).scalar()
    per_plan = plan_details(subs).groupBy("plan_name").agg(F.count_distinct("customer_id").alias("customer_count"))
    return per_plan.withColumn("plan_percn", truncated_percent(F.col("customer_count"), total))


def churn_after_trial(subs: DataFrame) -> DataFrame:
    """Customers whose trial is directly followed by churn, and their whole-number share."""
    h = _distinct_history(subs)
    w = Window.partitionBy("customer_id").orderBy(*_history_order())
    flagged = h.withColumn("_churned", (F.col("plan_id") == TRIAL) & (F.lead("plan_id").over(w) == CHURN))
    per = flagged.groupBy("customer_id").agg(F.max(F.coalesce(F.col("_churned"), F.lit(False)).cast("int")).alias("c"))
    stats = per.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("all"))
    return stats.select(
        F.col("n").cast("bigint").alias("churn_after_trial"),
        round_ratio(F.col("n") * 100, F.col("all"), 0, "bigint").alias("churn_after_trial_pct"),
    )


def post_trial_plans(subs: DataFrame) -> DataFrame:
    """Customers ever on each paid or churn plan, as a share of all customers with a known plan."""
    per_plan = plan_details(subs).filter(F.col("plan_id") != TRIAL).groupBy("plan_name").agg(F.count_distinct("customer_id").alias("customer_count"))
    return per_plan.withColumn("pct", round_ratio(F.col("customer_count") * 100, _customers_with_plans(subs), 2, "decimal(5,2)"))


def plan_snapshot(subs: DataFrame, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """Customers per plan they were on at ``snapshot`` (latest start on or before it; largest plan id on ties)."""
    upto = _known(subs).filter(F.col("start_date") <= F.lit(snapshot))
    latest = upto.groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id")).alias("_s"))
    per_plan = latest.groupBy(lookup(PLAN_NAMES, F.col("_s.plan_id")).alias("plan_name")).agg(F.count(F.lit(1)).alias("customer_count"))
    return per_plan.withColumn("perc", round_ratio(F.col("customer_count") * 100, _customers_with_plans(subs), 2, "decimal(5,2)"))


def annual_upgrades(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Annual-plan rows starting in ``year`` (rows, not customers)."""
    return subs.filter((F.col("plan_id") == ANNUAL) & _year_range("start_date", year)).agg(F.count(F.lit(1)).alias("annual_count"))


def _plan_dates(subs: DataFrame, plan: int, prefix: str) -> DataFrame:
    rows = subs.filter((F.col("plan_id") == plan) & F.col("start_date").isNotNull())
    return rows.groupBy("customer_id", "start_date").agg(F.count(F.lit(1)).alias(f"{prefix}_n")).withColumnRenamed("start_date", f"{prefix}_date")


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Mean days from a trial start to an annual start over every (trial, annual) pair of a customer.

    The pairs are never built: per customer, the pair sum is
    ``trials * sum(annual days) - annuals * sum(trial days)`` and the pair count
    ``trials * annuals``.
    """
    day = F.unix_date(F.col("start_date")).cast("decimal(38,0)")
    t = subs.filter((F.col("plan_id") == TRIAL) & F.col("start_date").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("t"), F.sum(day).alias("st"))
    a = subs.filter((F.col("plan_id") == ANNUAL) & F.col("start_date").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("a"), F.sum(day).alias("sa"))
    per = t.join(a, "customer_id")
    stats = per.agg(
        F.sum(F.col("t") * F.col("sa") - F.col("a") * F.col("st")).alias("gap_sum"),
        F.sum(F.col("t") * F.col("a")).alias("pairs"),
    )
    return stats.select(round_ratio(F.col("gap_sum"), F.col("pairs"), 2, "decimal(10,2)").alias("date_diff"))


def days_to_annual_buckets(subs: DataFrame) -> DataFrame:
    """Trial-to-annual pair gaps in 30-day buckets; negative gaps fall in ``120+ days``.

    Each customer's distinct trial and annual dates are paired with the
    product of their repeat counts as weight, so repeats never multiply rows.
    """
    pairs = _plan_dates(subs, TRIAL, "t").join(_plan_dates(subs, ANNUAL, "a"), "customer_id")
    gap = F.datediff(F.col("a_date"), F.col("t_date"))
    bucket = (
        F.when(gap.between(0, 30), "0-30 days")
        .when(gap.between(31, 60), "31-60 days")
        .when(gap.between(61, 90), "61-90 days")
        .when(gap.between(91, 120), "91-120 days")
        .otherwise("120+ days")
    )
    return pairs.groupBy(bucket.alias("bucket")).agg(F.sum(F.col("t_n") * F.col("a_n")).cast("bigint").alias("customer_count"))


def downgrades(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Moves from pro monthly directly to basic monthly, both rows starting within ``year``."""
    h = _distinct_history(subs.filter(_year_range("start_date", year)))
    w = Window.partitionBy("customer_id").orderBy(*_history_order())
    moved = h.withColumn("_next", F.lead("plan_id").over(w))
    return moved.agg(F.count_if((F.col("plan_id") == PRO) & (F.col("_next") == BASIC)).alias("downgrade_count"))


def next_plan_after_trial(subs: DataFrame) -> DataFrame:
    """Distribution of the first different plan after each customer's first trial row."""
    h = _distinct_history(subs)
    w = Window.partitionBy("customer_id").orderBy(*_history_order())
    ranked = h.withColumn("_rn", F.row_number().over(w))
    first_trial = F.min(F.when(F.col("plan_id") == TRIAL, F.col("_rn"))).over(Window.partitionBy("customer_id"))
    after = ranked.withColumn("_ft", first_trial).filter((F.col("_rn") > F.col("_ft")) & (F.col("plan_id") != TRIAL))
    nxt = after.groupBy("customer_id").agg(F.min(F.struct("_rn", "plan_id")).alias("_n"))
    per_plan = nxt.groupBy(lookup(PLAN_NAMES, F.col("_n.plan_id")).alias("plan_name")).agg(F.count(F.lit(1)).alias("customer_count"))
    return per_plan.withColumn("pct", round_ratio(F.col("customer_count") * 100, _customers_with_plans(subs), 2, "decimal(5,2)"))


# Months between bills of each paid plan; trial and churn bill nothing.
BILLING_MONTHS = {BASIC: 1, PRO: 1, ANNUAL: 12}


def monthly_revenue(subs: DataFrame) -> DataFrame:
    """Payments and revenue per calendar month implied by the plan history.

    A paid plan bills its price on its start date and again every billing
    period (one month, or twelve for the annual plan) on the same day of the
    month, moved back to the month's last day when that day is missing. It
    bills while it lasts: up to the day before the customer's next start
    date (a plan replaced on its own start day bills nothing) or, for the
    current plan, up to the last day of the month of the latest start in the
    table. Each row emits at most one bill per month of its span, so the
    expansion is bounded by the calendar, not by the number of customers.
    """
    h = _distinct_history(subs).filter(F.col("start_date").isNotNull())
    w = Window.partitionBy("customer_id").orderBy(*_history_order())
    until = F.last_day(subs.select(F.max("start_date")).scalar())
    pid = F.col("plan_id")
    paid = h.withColumn("_next", F.lead("start_date").over(w)).filter(pid.isin(*BILLING_MONTHS))
    stop = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), until), until)
    period = lookup(BILLING_MONTHS, pid)
    span = (F.year(stop) - F.year("start_date")) * 12 + F.month(stop) - F.month("start_date")
    bills = paid.select(
        pid, "start_date", stop.alias("_stop"), period.alias("_period"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.floor(span / period).cast("int"), F.lit(0)))).alias("_k"),
    ).select(pid, "_stop", F.add_months("start_date", F.col("_k") * F.col("_period")).alias("bill_date"))
    bills = bills.filter(F.col("bill_date") <= F.col("_stop"))
    price = lookup(PLAN_PRICES, pid, "decimal(5,2)")
    return bills.groupBy(F.trunc("bill_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(price).cast("decimal(18,2)").alias("revenue")
    )


def trial_funnel(subs: DataFrame) -> DataFrame:
    """Plans that each monthly trial cohort, and all customers together, ever reached."""
    known = F.when(F.col("plan_id").isin(*PLANS), F.col("plan_id"))
    first_trial = F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date")))
    customers = subs.filter("customer_id is not null").groupBy("customer_id").agg(first_trial.alias("first"), F.collect_set(known).alias("plans"))
    cohorts = F.array(F.coalesce(F.date_format("first", "yyyy-MM"), F.lit("none")), F.lit("all"))
    reached = [F.struct(F.lit(name).alias("plan_name"), F.count_if(F.array_contains("plans", plan)).alias("customer_count")) for plan, name in PLAN_NAMES.items()]
    sizes = customers.select(F.explode(cohorts).alias("cohort"), "plans").groupBy("cohort").agg(
        F.count("*").alias("cohort_size"), F.array(*reached).alias("reached")
    )
    pct = 100 * F.col("customer_count") / F.col("cohort_size")
    return sizes.select("cohort", "cohort_size", F.inline("reached")).filter("customer_count > 0").select(
        "cohort", "plan_name", "cohort_size", "customer_count", pct.alias("pct")
    )


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Share of each monthly trial cohort that is subscribed at every later month end.

    A customer's months with a plan start are reduced to the plan in force at their end, which lasts until the next
    such month; so windows see one row per customer and month.
    """
    dated = _known(subs).filter("start_date is not null")
    last_month = dated.select(F.trunc(F.max("start_date"), "month")).scalar()
    first_trial = F.min(F.when(F.col("plan_id") == TRIAL, F.trunc("start_date", "month")))
    months = dated.filter("customer_id is not null").groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(
        F.max(F.struct("start_date", "plan_id"))["plan_id"].alias("plan_id"), first_trial.alias("trial")
    )
    history = Window.partitionBy("customer_id")
    spells = months.select(
        F.min("trial").over(history).alias("cohort_month"), "month", "plan_id",
        F.lead("month").over(history.orderBy("month")).alias("next"), last_month.alias("last"),
    ).filter("month >= cohort_month")
    ends = F.coalesce(F.add_months("next", -1), F.col("last"))
    retained = spells.filter(F.col("plan_id") != CHURN).select(
        "cohort_month", F.explode(F.sequence("month", ends, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    ).groupBy("cohort_month", "month_start").agg(F.count("*").alias("retained"))
    sizes = spells.filter("month = cohort_month").groupBy("cohort_month", "last").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    kept = F.coalesce(F.col("retained"), F.lit(0))
    return grid.join(retained, ["cohort_month", "month_start"], "left").select(
        "cohort_month", "month_start", "cohort_size", kept.alias("retained"), (100 * kept / F.col("cohort_size")).alias("retained_pct")
    )


trial_funnel_job = tables_job(trial_funnel, "subscriptions")
cohort_retention_job = tables_job(cohort_retention, "subscriptions")
plan_details_job = tables_job(plan_details, "subscriptions")
trial_starts_job = tables_job(trial_starts, "subscriptions")
customer_journey_job = tables_job(customer_journey, "subscriptions")
customer_count_job = tables_job(customer_count, "subscriptions")
customer_count_approx_job = tables_job(customer_count_approx, "subscriptions")
monthly_trials_job = tables_job(monthly_trials, "subscriptions")
plans_after_year_job = tables_job(plans_after_year, "subscriptions")
plan_reach_job = tables_job(plan_reach, "subscriptions")
churn_after_trial_job = tables_job(churn_after_trial, "subscriptions")
post_trial_plans_job = tables_job(post_trial_plans, "subscriptions")
plan_snapshot_job = tables_job(plan_snapshot, "subscriptions")
annual_upgrades_job = tables_job(annual_upgrades, "subscriptions")
days_to_annual_job = tables_job(days_to_annual, "subscriptions")
days_to_annual_buckets_job = tables_job(days_to_annual_buckets, "subscriptions")
downgrades_job = tables_job(downgrades, "subscriptions")
next_plan_after_trial_job = tables_job(next_plan_after_trial, "subscriptions")
monthly_revenue_job = tables_job(monthly_revenue, "subscriptions")


# DuckDB statements over the raw tables that state what each query returns.

DETAILS_CTE = f"""{PLANS_SQL},
details AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name, p.price FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id)"""
_VALID_CUSTOMERS = "(SELECT COUNT(DISTINCT customer_id) FROM subscriptions WHERE plan_id BETWEEN 0 AND 4)"

PLAN_DETAILS_SQL = f"WITH {DETAILS_CTE} SELECT customer_id, CAST(plan_id AS INTEGER) AS plan_id, start_date, plan_name, price FROM details"
TRIAL_STARTS_SQL = "SELECT customer_id, start_date, plan_id FROM subscriptions WHERE plan_id = 0"
CUSTOMER_JOURNEY_SQL = f"""WITH {DETAILS_CTE}
SELECT customer_id, CAST(plan_id AS INTEGER) AS plan_id, start_date, plan_name, price FROM details
WHERE customer_id IN (SELECT DISTINCT customer_id FROM subscriptions WHERE customer_id IS NOT NULL ORDER BY customer_id LIMIT 4)
ORDER BY customer_id, start_date, plan_id"""
CUSTOMER_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count FROM subscriptions"
MONTHLY_TRIALS_SQL = """SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start_date, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM subscriptions WHERE plan_id = 0 AND start_date IS NOT NULL GROUP BY 1"""
PLANS_AFTER_YEAR_SQL = f"""WITH {DETAILS_CTE}
SELECT plan_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count FROM details WHERE year(start_date) > 2020 GROUP BY plan_name"""
PLAN_REACH_SQL = f"""WITH {DETAILS_CTE},
g AS (SELECT plan_name, COUNT(DISTINCT customer_id) AS customer_count FROM details GROUP BY plan_name)
SELECT plan_name, CAST(customer_count AS BIGINT) AS customer_count,
       {truncated_percent_sql('customer_count', '(SELECT COUNT(DISTINCT customer_id) FROM subscriptions)')} AS plan_percn FROM g"""
CHURN_AFTER_TRIAL_SQL = f"""WITH n AS (
  SELECT customer_id, plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date NULLS LAST, plan_id) AS nxt
  FROM subscriptions WHERE plan_id BETWEEN 0 AND 4),
c AS (SELECT COUNT(DISTINCT customer_id) AS k FROM n WHERE plan_id = 0 AND nxt = 4)
SELECT CAST(k AS BIGINT) AS churn_after_trial, {round_ratio_sql('k * 100', _VALID_CUSTOMERS, 0, 'BIGINT')} AS churn_after_trial_pct FROM c"""
POST_TRIAL_PLANS_SQL = f"""WITH {DETAILS_CTE},
g AS (SELECT plan_name, COUNT(DISTINCT customer_id) AS customer_count FROM details WHERE plan_id <> 0 GROUP BY plan_name)
SELECT plan_name, CAST(customer_count AS BIGINT) AS customer_count,
       {round_ratio_sql('customer_count * 100', _VALID_CUSTOMERS, 2, 'DECIMAL(5,2)')} AS pct FROM g"""
PLAN_SNAPSHOT_SQL = f"""WITH {DETAILS_CTE},
l AS (SELECT plan_name, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
      FROM details WHERE start_date <= DATE '2020-12-31'),
g AS (SELECT plan_name, COUNT(*) AS customer_count FROM l WHERE rn = 1 GROUP BY plan_name)
SELECT plan_name, CAST(customer_count AS BIGINT) AS customer_count,
       {round_ratio_sql('customer_count * 100', _VALID_CUSTOMERS, 2, 'DECIMAL(5,2)')} AS perc FROM g"""
ANNUAL_UPGRADES_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS annual_count FROM subscriptions WHERE plan_id = 3 AND year(start_date) = 2020"
_PAIRS = """pairs AS (SELECT date_diff('day', t.start_date, a.start_date) AS gap
  FROM subscriptions t JOIN subscriptions a ON t.customer_id = a.customer_id
  WHERE t.plan_id = 0 AND a.plan_id = 3 AND t.start_date IS NOT NULL AND a.start_date IS NOT NULL)"""
DAYS_TO_ANNUAL_SQL = f"""WITH {_PAIRS}
SELECT {round_ratio_sql('SUM(gap)', 'COUNT(gap)', 2, 'DECIMAL(10,2)')} AS date_diff FROM pairs"""
DAYS_TO_ANNUAL_BUCKETS_SQL = f"""WITH {_PAIRS}
SELECT CASE WHEN gap BETWEEN 0 AND 30 THEN '0-30 days' WHEN gap BETWEEN 31 AND 60 THEN '31-60 days'
            WHEN gap BETWEEN 61 AND 90 THEN '61-90 days' WHEN gap BETWEEN 91 AND 120 THEN '91-120 days'
            ELSE '120+ days' END AS bucket, CAST(COUNT(*) AS BIGINT) AS customer_count
FROM pairs GROUP BY 1"""
DOWNGRADES_SQL = """WITH n AS (
  SELECT plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS nxt
  FROM subscriptions WHERE plan_id BETWEEN 0 AND 4 AND year(start_date) = 2020)
SELECT CAST(COUNT(*) FILTER (WHERE plan_id = 2 AND nxt = 1) AS BIGINT) AS downgrade_count FROM n"""
NEXT_PLAN_AFTER_TRIAL_SQL = f"""WITH {PLANS_SQL},
v AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id BETWEEN 0 AND 4),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date NULLS LAST, plan_id) AS rn FROM v),
ft AS (SELECT customer_id, MIN(rn) AS trn FROM o WHERE plan_id = 0 GROUP BY customer_id),
nx AS (SELECT o.customer_id, o.plan_id, row_number() OVER (PARTITION BY o.customer_id ORDER BY o.rn) AS k
       FROM o JOIN ft ON o.customer_id = ft.customer_id AND o.rn > ft.trn AND o.plan_id <> 0),
g AS (SELECT p.plan_name, COUNT(*) AS customer_count FROM nx JOIN plans p ON nx.plan_id = p.plan_id WHERE k = 1 GROUP BY p.plan_name)
SELECT plan_name, CAST(customer_count AS BIGINT) AS customer_count,
       {round_ratio_sql('customer_count * 100', _VALID_CUSTOMERS, 2, 'DECIMAL(5,2)')} AS pct FROM g"""
MONTHLY_REVENUE_SQL = f"""WITH {PLANS_SQL},
h AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id BETWEEN 0 AND 4 AND start_date IS NOT NULL),
n AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_start FROM h),
lim AS (SELECT last_day(max(start_date)) AS until FROM subscriptions),
p AS (SELECT n.plan_id, n.start_date, CASE WHEN n.plan_id = 3 THEN 12 ELSE 1 END AS period,
             CASE WHEN n.next_start IS NULL OR CAST(n.next_start - 1 AS DATE) > lim.until THEN lim.until
                  ELSE CAST(n.next_start - 1 AS DATE) END AS stop
      FROM n, lim WHERE n.plan_id IN (1, 2, 3)),
b AS (SELECT p.plan_id, p.stop, CAST(p.start_date + to_months(CAST(k.k * p.period AS INTEGER)) AS DATE) AS bill_date
      FROM p, LATERAL (SELECT unnest(generate_series(0, greatest(date_diff('month', p.start_date, p.stop) // p.period, 0))) AS k) k)
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(pl.price) AS DECIMAL(18,2)) AS revenue
FROM b JOIN plans pl ON b.plan_id = pl.plan_id WHERE bill_date <= stop GROUP BY 1"""

TRIAL_FUNNEL_SQL = """WITH c AS (
  SELECT customer_id, coalesce(strftime(MIN(start_date) FILTER (WHERE plan_id = 0), '%Y-%m'), 'none') AS cohort
  FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT * FROM c UNION ALL SELECT customer_id, 'all' FROM c),
n AS (SELECT cohort, COUNT(*) AS cohort_size FROM b GROUP BY 1),
p AS (SELECT * FROM (VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn')) v(plan_id, plan_name))
SELECT cohort, plan_name, cohort_size, COUNT(DISTINCT customer_id) AS customer_count, 100.0 * COUNT(DISTINCT customer_id) / cohort_size AS pct
FROM b JOIN n USING (cohort) JOIN subscriptions USING (customer_id) JOIN p USING (plan_id) GROUP BY 1, 2, 3"""

COHORT_RETENTION_SQL = """WITH s AS (SELECT * FROM subscriptions WHERE plan_id BETWEEN 0 AND 4 AND start_date IS NOT NULL),
c AS (SELECT customer_id, date_trunc('month', MIN(start_date)) AS cohort_month FROM s WHERE plan_id = 0 AND customer_id IS NOT NULL GROUP BY 1),
m AS (SELECT c.*, unnest(generate_series(CAST(cohort_month AS TIMESTAMP), (SELECT MAX(start_date) FROM s), INTERVAL 1 MONTH)) AS month_start FROM c),
l AS (SELECT m.customer_id, m.cohort_month, m.month_start, arg_max(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
      FROM m JOIN s ON s.customer_id = m.customer_id AND s.start_date < m.month_start + INTERVAL 1 MONTH GROUP BY 1, 2, 3)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(month_start AS DATE) AS month_start, COUNT(*) AS cohort_size,
       COUNT(*) FILTER (WHERE plan_id <> 4) AS retained, 100.0 * COUNT(*) FILTER (WHERE plan_id <> 4) / COUNT(*) AS retained_pct
FROM l GROUP BY 1, 2"""
