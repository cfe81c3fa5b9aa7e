import datetime as dt

import pytest

from tests.compare import assert_same, duckdb_rows
from tillroll.plans import subscriptions as S

CASES = [
    (S.trial_funnel_job, S.TRIAL_FUNNEL_SQL),
    (S.cohort_retention_job, S.COHORT_RETENTION_SQL),
    (S.plan_details_job, S.PLAN_DETAILS_SQL),
    (S.trial_starts_job, S.TRIAL_STARTS_SQL),
    (S.customer_journey_job, S.CUSTOMER_JOURNEY_SQL),
    (S.customer_count_job, S.CUSTOMER_COUNT_SQL),
    (S.monthly_trials_job, S.MONTHLY_TRIALS_SQL),
    (S.plans_after_year_job, S.PLANS_AFTER_YEAR_SQL),
    (S.plan_reach_job, S.PLAN_REACH_SQL),
    (S.churn_after_trial_job, S.CHURN_AFTER_TRIAL_SQL),
    (S.post_trial_plans_job, S.POST_TRIAL_PLANS_SQL),
    (S.plan_snapshot_job, S.PLAN_SNAPSHOT_SQL),
    (S.annual_upgrades_job, S.ANNUAL_UPGRADES_SQL),
    (S.days_to_annual_job, S.DAYS_TO_ANNUAL_SQL),
    (S.days_to_annual_buckets_job, S.DAYS_TO_ANNUAL_BUCKETS_SQL),
    (S.downgrades_job, S.DOWNGRADES_SQL),
    (S.next_plan_after_trial_job, S.NEXT_PLAN_AFTER_TRIAL_SQL),
    (S.monthly_revenue_job, S.MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), table_dir, sql)


def test_journey_is_sorted(spark, small_dir):
    rows = S.customer_journey_job(spark, small_dir).collect()
    keys = [(r.customer_id, r.start_date, r.plan_id) for r in rows]
    assert keys == sorted(keys)


def test_approximate_count_is_exact_when_small(spark, table_dir):
    got = S.customer_count_approx_job(spark, table_dir).first()[0]
    _, want = duckdb_rows(table_dir, S.CUSTOMER_COUNT_SQL)
    assert got == want[0][0]


def test_monthly_revenue_by_hand(spark):
    import datetime as dt
    from decimal import Decimal

    d = dt.date
    # made-up histories: a month-end start, a same-day replacement, an annual plan and a churn
    rows = [
        (1, 0, d(2020, 1, 24)), (1, 1, d(2020, 1, 31)), (1, 4, d(2020, 4, 15)),
        (2, 0, d(2020, 2, 1)), (2, 1, d(2020, 2, 8)), (2, 2, d(2020, 2, 8)), (2, 3, d(2020, 3, 8)),
        (3, 0, d(2020, 5, 30)), (3, 2, d(2020, 6, 6)), (3, 2, d(2020, 6, 6)),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date")
    got = {r.month_start: (r.payments, r.revenue) for r in S.monthly_revenue(df).collect()}
    # customer 1: basic on Jan 31, Feb 29, Mar 31 (churn on Apr 15 stops the Apr 30 bill)
    # customer 2: basic replaced the same day bills nothing; pro on Feb 8; annual on Mar 8
    # customer 3: pro on Jun 6 and nothing later (the table ends in June)
    assert got == {
        d(2020, 1, 1): (1, Decimal("9.90")),
        d(2020, 2, 1): (2, Decimal("29.80")),
        d(2020, 3, 1): (2, Decimal("208.90")),
        d(2020, 6, 1): (1, Decimal("19.90")),
    }


def test_approximate_count_meets_its_bound_and_repeats(spark):
    from pyspark.sql import functions as F

    ids = spark.range(0, 600_000).select((F.col("id") * 7919 % 250_000).alias("customer_id"))
    first = S.customer_count_approx(ids).first()[0]
    again = S.customer_count_approx(ids.repartition(13)).first()[0]
    assert first == again
    assert abs(first - 250_000) <= 0.02 * 250_000


def test_churn_counts_are_zero_when_customers_have_only_a_trial(spark):
    rows = [(1, 0, dt.date(2020, 1, 1)), (2, 0, dt.date(2020, 1, 2))]
    subs = spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date")
    assert tuple(S.churn_after_trial(subs).first()) == (0, 0)
