import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from tillroll.plans import banking as B
from tillroll.sources.tables import RAW_SCHEMAS

CASES = [
    (B.region_nodes_job, B.REGION_NODES_SQL),
    (B.node_transactions_job, B.NODE_TRANSACTIONS_SQL),
    (B.region_transactions_job, B.REGION_TRANSACTIONS_SQL),
    (B.active_node_transactions_job, B.ACTIVE_NODE_TRANSACTIONS_SQL),
    (B.nodes_unique_job, B.NODES_UNIQUE_SQL),
    (B.nodes_per_region_job, B.NODES_PER_REGION_SQL),
    (B.customers_per_region_job, B.CUSTOMERS_PER_REGION_SQL),
    (B.reallocation_days_job, B.REALLOCATION_DAYS_SQL),
    (B.reallocation_days_merged_job, B.REALLOCATION_DAYS_MERGED_SQL),
    (B.reallocation_percentiles_job, B.REALLOCATION_PERCENTILES_SQL),
    (B.type_totals_job, B.TYPE_TOTALS_SQL),
    (B.deposit_averages_job, B.DEPOSIT_AVERAGES_SQL),
    (B.active_customers_job, B.ACTIVE_CUSTOMERS_SQL),
    (B.closing_balance_job, B.CLOSING_BALANCE_SQL),
    (B.balance_growth_job, B.BALANCE_GROWTH_SQL),
    (B.balance_growth_abs_job, B.BALANCE_GROWTH_ABS_SQL),
    (B.monthly_balance_filled_job, B.MONTHLY_BALANCE_FILLED_SQL),
    (B.customer_profile_job, B.CUSTOMER_PROFILE_SQL),
    (B.negative_balance_days_job, B.NEGATIVE_BALANCE_DAYS_SQL),
    (B.month_end_holdings_job, B.MONTH_END_HOLDINGS_SQL),
    (B.growth_by_region_job, B.GROWTH_BY_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), table_dir, sql)


def test_approximate_percentiles_meet_rank_bound(spark, table_dir):
    _, gaps = duckdb_rows(table_dir, B.REALLOCATION_GAP_VALUES_SQL)
    by_region = {}
    for region, gap in gaps:
        by_region.setdefault(region, []).append(gap)
    got = B.reallocation_percentiles_approx_job(spark, table_dir).collect()
    assert {r.region_id for r in got} == set(by_region)
    for r in got:
        values = sorted(by_region[r.region_id])
        n = len(values)
        for p, v in zip(B.PERCENTILES, (r.p50, r.p80, r.p95)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (r.region_id, p, v)
            target = p * n
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1, (r.region_id, p, v)


def _allocation_by_hand(rows, average_days=30):
    """Day-by-day statement of the three provisioning options for a small ledger."""
    import datetime as dt
    from collections import defaultdict
    from decimal import Decimal

    rows = [r for r in rows if r[1] is not None and r[3] is not None]
    first = min(r[1] for r in rows)
    last = max(r[1] for r in rows)
    net = defaultdict(int)
    for c, d, t, a in rows:
        net[(c, d)] += a if t == "deposit" else -a
    customers = sorted({r[0] for r in rows})
    starts = {c: min(d for (k, d) in net if k == c) for c in customers}
    day, bal, series = first, defaultdict(int), defaultdict(dict)
    while day <= last:
        for c in customers:
            bal[c] += net.get((c, day), 0)
            if day >= starts[c]:
                series[c][day] = bal[c]
        day += dt.timedelta(days=1)

    def month_start(d):
        return d.replace(day=1)

    def add_month(d, k=1):
        y, m = divmod(d.month - 1 + k, 12)
        return dt.date(d.year + y, m + 1, 1)

    months, m = [], month_start(first)
    while m <= month_start(last):
        months.append(m)
        m = add_month(m)
    out = {}
    for m in months:
        active = [c for c in customers if any(month_start(d) == m for d in series[c])]
        if active:
            peak = sum(max(0, max(v for d, v in series[c].items() if month_start(d) == m)) for c in active)
            out[(m, "real_time_peak")] = (Decimal(peak).quantize(Decimal("0.01")), len(active))
        prev = add_month(m, -1)
        had = [c for c in customers if any(month_start(d) == prev for d in series[c])]
        if had:
            eom = sum(max(0, series[c][max(d for d in series[c] if month_start(d) == prev)]) for c in had)
            out[(m, "end_of_previous_month")] = (Decimal(eom).quantize(Decimal("0.01")), len(had))
        lo = m - dt.timedelta(days=average_days)
        win = [c for c in customers if any(lo <= d < m for d in series[c]) or any(add_month(month_start(d), 2) == m or add_month(month_start(d), 1) == m for d in series[c])]
        if win:
            total = sum(max(0, sum(v for d, v in series[c].items() if lo <= d < m)) for c in win)
            out[(m, "average_previous_30_days")] = ((Decimal(total) / average_days).quantize(Decimal("0.01")), len(win))
    return out


def test_allocation_options_by_hand(spark):
    import datetime as dt

    d = dt.date
    # made-up ledger: an idle month, a negative balance, a NULL amount and repeated entries
    rows = [
        (1, d(2020, 1, 3), "deposit", 100), (1, d(2020, 1, 20), "purchase", 30), (1, d(2020, 3, 5), "deposit", 10),
        (2, d(2020, 1, 31), "deposit", 50), (2, d(2020, 2, 10), "withdrawal", 80), (2, d(2020, 2, 10), "withdrawal", 80),
        (3, d(2020, 2, 28), "deposit", 7), (3, d(2020, 3, 1), "deposit", None), (2, d(2020, 3, 31), "deposit", 200),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    got = {(r.month_start, r.allocation_option): (r.data_required, r.customers) for r in B.data_allocation_options(df).collect()}
    assert got == _allocation_by_hand(rows)


def test_long_averages_reach_back_over_many_months(spark):
    # Made-up ledger: one deposit held for a year.
    df = spark.sql("SELECT 1L AS customer_id, d AS txn_date, 'deposit' AS txn_type, if(d = date'2020-01-01', 100, 0) AS txn_amount "
                   "FROM VALUES (date'2020-01-01'), (date'2020-12-31') AS t(d)")
    rows = B.data_allocation_options(df, average_days=150).filter("allocation_option like 'average%'").collect()
    got = {r.month_start.month: float(r.data_required) for r in rows}
    assert got[2] == round(100 * 31 / 150, 2) and all(got[m] == 100 for m in range(6, 13))


def test_holdings_by_hand(spark):
    d = dt.date
    # Made-up allocations: customer 1 moves on 10 March and is on two nodes in May, one of them given twice;
    # customer 2 has no entries; customer 3's allocation has no end.
    nodes = [
        (1, 1, 1, d(2020, 1, 5), d(2020, 3, 9)), (1, 1, 2, d(2020, 3, 10), d(9999, 12, 31)), (1, None, 3, d(2020, 5, 31), d(2020, 5, 31)),
        (1, None, 3, d(2020, 5, 1), d(2020, 6, 1)), (2, 1, 1, d(2019, 1, 1), d(2020, 2, 28)), (3, 2, 1, d(2020, 1, 1), None),
    ]
    # The ledger runs from January to May; customer 1 is idle in February and April.
    ledger = [(1, d(2020, 1, 7), "deposit", 100), (1, d(2020, 3, 31), "purchase", 130), (1, d(2020, 5, 2), "deposit", None), (3, d(2020, 5, 9), None, 5), (1, None, "deposit", 9)]
    n = spark.createDataFrame(nodes, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    t = spark.createDataFrame(ledger, "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    got = {(r.month_end.month, r.region_id, r.node_id): (r.customers, r.total_balance) for r in B.month_end_holdings(n, t).collect()}
    assert got == {
        (1, 1, 1): (2, 100), (2, 1, 1): (1, 100), (3, 1, 2): (1, -30), (4, 1, 2): (1, -30), (5, 1, 2): (1, -30), (5, None, 3): (1, -30),
    }
    assert B.month_end_holdings(n, t.limit(0)).collect() == []


@pytest.mark.parametrize("pairs", [B.node_transactions, B.region_transactions])
def test_busy_customer_is_paired_by_several_tasks(spark, pairs):
    entries = spark.range(0, 1_000_000, 1, 1).select(
        F.lit(7).cast("long").alias("customer_id"), F.lit(dt.date(2020, 1, 1)).alias("txn_date"),
        F.lit("deposit").alias("txn_type"), F.col("id").cast("int").alias("txn_amount"),
    )
    start, end = dt.date(2020, 1, 1), dt.date(9999, 12, 31)
    nodes = spark.createDataFrame([(7, 1, 4, start, end), (7, 2, 5, start, end), (8, 3, 5, start, end)], RAW_SCHEMAS["customer_nodes"])
    found = pairs(entries, nodes.hint("merge")).groupBy(F.spark_partition_id(), "node_id").agg(F.count("*").alias("n"), F.sum("txn_amount").alias("total")).collect()
    for node in (4, 5):
        assert sum(r.n for r in found if r.node_id == node) == 1_000_000
        assert sum(r.total for r in found if r.node_id == node) == sum(range(1_000_000))
    assert {r.node_id for r in found} == {4, 5}
    assert max(r.n for r in found) <= 700_000
