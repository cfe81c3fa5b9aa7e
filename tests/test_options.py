"""The alternative readings each query offers besides its default."""

import datetime as dt
from decimal import Decimal

from tillroll.plans import banking as B
from tillroll.plans import delivery as D
from tillroll.plans import retail as RT

SALES_SCHEMA = "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint"


def _sales(spark, rows):
    return spark.createDataFrame([(w, "EU", p, "C1", "New", t, s) for (w, p, t, s) in rows], SALES_SCHEMA)


def test_week_numbering_and_average_scale(spark):
    # made-up slices around the turn of the year; one has no transactions
    raw = _sales(spark, [("30/12/19", "Retail", 3, 10), ("1/1/20", "Retail", 2, 5), ("8/1/20", "Shopify", 0, 4), ("31/12/20", "Shopify", 4, 9)])
    iso = {r.week_date: (r.week_num, r.avg_transaction) for r in RT.clean_weekly_sales(raw).collect()}
    ordinal = {r.week_date: (r.week_num, r.avg_transaction) for r in RT.clean_weekly_sales(raw, week="ordinal", avg_scale=2).collect()}
    d = dt.date
    assert iso == {d(2019, 12, 30): (1, 3), d(2020, 1, 1): (1, 2), d(2020, 1, 8): (2, None), d(2020, 12, 31): (53, 2)}
    assert ordinal == {
        d(2019, 12, 30): (52, Decimal("3.33")), d(2020, 1, 1): (1, Decimal("2.50")),
        d(2020, 1, 8): (2, None), d(2020, 12, 31): (53, Decimal("2.25")),
    }


def test_platform_transactions_can_sum(spark):
    raw = _sales(spark, [("6/1/20", "Retail", 3, 10), ("13/1/20", "Retail", None, 5), ("6/1/20", "Shopify", 7, 4)])
    clean = RT.clean_weekly_sales(raw)
    assert {r.platform: r.trans_count for r in RT.platform_transactions(clean).collect()} == {"Retail": 1, "Shopify": 1}
    assert {r.platform: r.trans_count for r in RT.platform_transactions(clean, measure="sum").collect()} == {"Retail": 3, "Shopify": 7}


def test_success_rate_without_truncation(spark):
    # made-up runner rows: runner 1 picked up two of three orders
    ro = spark.createDataFrame(
        [(1, 1, "2021-01-01 10:00:00", "5km", "10", None), (2, 1, "2021-01-01 11:00:00", "5", "10", ""), (3, 1, "null", "null", "null", "Customer Cancellation")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    )
    assert D.success_rate(ro).first().delivery_percentage == 66
    assert D.success_rate(ro, truncate=False).first().delivery_percentage == Decimal("66.67")


def test_nodes_per_region_can_count_distinct_nodes(spark):
    d = dt.date
    nodes = spark.createDataFrame(
        [(1, 1, 2, d(2020, 1, 1), d(2020, 1, 5)), (1, 1, 2, d(2020, 1, 6), d(2020, 1, 9)), (2, 1, 3, d(2020, 1, 1), d(2020, 1, 3)), (3, 9, 1, d(2020, 1, 1), d(2020, 1, 2))],
        "customer_id bigint, region_id int, node_id int, start_date date, end_date date",
    )
    assert {r.region_id: r.node_count for r in B.nodes_per_region(nodes).collect()} == {1: 3}
    assert {r.region_id: r.node_count for r in B.nodes_per_region(nodes, measure="distinct").collect()} == {1: 2}
