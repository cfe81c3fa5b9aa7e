import datetime as dt

import pytest

from tests.compare import assert_same
from tillroll.plans import retail as RT

CASES = [
    (RT.clean_weekly_sales_job, RT.CLEAN_WEEKLY_SALES_SQL),
    (RT.weekday_job, RT.WEEKDAY_SQL),
    (RT.missing_weeks_52_job, RT.MISSING_WEEKS_52_SQL),
    (RT.missing_weeks_53_job, RT.MISSING_WEEKS_53_SQL),
    (RT.weekly_gap_report_job, RT.WEEKLY_GAP_REPORT_SQL),
    (RT.yearly_transactions_job, RT.YEARLY_TRANSACTIONS_SQL),
    (RT.region_month_sales_job, RT.REGION_MONTH_SALES_SQL),
    (RT.platform_transactions_job, RT.PLATFORM_TRANSACTIONS_SQL),
    (RT.platform_share_job, RT.PLATFORM_SHARE_SQL),
    (RT.demographic_share_job, RT.DEMOGRAPHIC_SHARE_SQL),
    (RT.segment_contribution_job, RT.SEGMENT_CONTRIBUTION_SQL),
    (RT.avg_transaction_job, RT.AVG_TRANSACTION_SQL),
    (RT.platform_growth_job, RT.PLATFORM_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), table_dir, sql)


def test_week_date_parsing(spark):
    rows = [("7/1/19",), ("31/12/69",), ("1/1/70",), ("30/2/20",), ("2020-01-01",), (None,), (" 3/2/21 ",)]
    raw = spark.createDataFrame(
        [(w, "R", "Retail", "C1", "New", 1, 2) for (w,) in rows],
        "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint",
    )
    got = [r.week_date for r in RT.clean_weekly_sales(raw).collect()]
    assert got == [dt.date(2019, 1, 7), dt.date(2069, 12, 31), dt.date(1970, 1, 1), None, None, None, dt.date(2021, 2, 3)]


def test_before_after_totals(spark, small_dir):
    out = RT.before_after_impact_job(spark, small_dir)
    rows = {(r.dimension, r.value): r for r in out.collect()}
    total = rows[("all", "all")]
    for dim in ["region", "platform", "age_band", "demographic", "customer_type"]:
        parts = [r for (d, _), r in rows.items() if d == dim]
        assert sum(r.before_sales for r in parts) == total.before_sales
        assert sum(r.after_sales for r in parts) == total.after_sales


def test_platform_growth_by_hand(spark):
    from decimal import Decimal

    # made-up slices: two slices in one week, a skipped week, a zero week and a NULL market
    rows = [
        ("6/1/20", "EU", "Retail", 100), ("6/1/20", "EU", "Retail", 50), ("13/1/20", "EU", "Retail", 165),
        ("27/1/20", "EU", "Retail", 10), ("3/2/20", "EU", "Retail", 0), ("10/2/20", "EU", "Retail", 5),
        ("6/1/20", None, "Shopify", 8), ("13/1/20", None, "Shopify", 6),
    ]
    raw = spark.createDataFrame(
        [(w, r, p, "C1", "New", 1, v) for (w, r, p, v) in rows],
        "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint",
    )
    got = {(r.region, r.week_date): (r.sales, r.prev_week_sales, r.growth_pct) for r in RT.platform_growth(RT.clean_weekly_sales(raw)).collect()}
    assert got == {
        ("EU", dt.date(2020, 1, 6)): (150, None, None),
        ("EU", dt.date(2020, 1, 13)): (165, 150, Decimal("10.00")),
        ("EU", dt.date(2020, 1, 27)): (10, None, None),
        ("EU", dt.date(2020, 2, 3)): (0, 10, Decimal("-100.00")),
        ("EU", dt.date(2020, 2, 10)): (5, 0, None),
        (None, dt.date(2020, 1, 6)): (8, None, None),
        (None, dt.date(2020, 1, 13)): (6, 8, Decimal("-25.00")),
    }
