"""Stored summaries, the ratings screen, plan histories and visit streaks."""

import datetime as dt
import itertools
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duckdb_rows
from tillroll.plans import loyalty, ratings, summaries
from tillroll.sources.sinks import source_root
from tillroll.streaming import plan_history

CASES = [
    (ratings.ratings_screen_job, ratings.RATINGS_SCREEN_SQL),
    (summaries.subscriber_reach_job, summaries.SUBSCRIBER_REACH_SQL),
    (loyalty.visit_streaks_job, loyalty.VISIT_STREAKS_SQL),
    (plan_history.plan_history_job, plan_history.PLAN_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), table_dir, sql)


def test_screened_ratings_are_stored_once_each(spark, small_dir):
    for _ in range(2):
        both = ratings.ratings_screen_job(spark, small_dir)
        root = source_root(spark, "ratings_screen", small_dir)
        accepted, rest = (spark.read.parquet(f"{root}/{t}") for t in ("accepted", "quarantine"))
        assert accepted.count() + rest.count() == both.count() == spark.read.parquet(f"{small_dir}/runner_ratings.parquet").count()
        assert accepted.columns == ["order_id", "rating", "review"] and accepted.filter("rating is null or rating not between 1 and 5").isEmpty()
        assert {r.reason for r in rest.select("reason").distinct().collect()} == {"rating", "order"}


def test_percentiles_from_daily_sketches_are_within_one_percent(spark, table_dir):
    _, rows = duckdb_rows(table_dir, summaries.DURATIONS_SQL)
    minutes = defaultdict(list)
    for month, duration in rows:
        minutes[month].append(duration)
        minutes["all"].append(duration)
    got = {r.period: r for r in summaries.duration_percentiles_job(spark, table_dir).collect()}
    assert {p: r.deliveries for p, r in got.items()} == {p: len(v) for p, v in minutes.items()}
    for period, values in minutes.items():
        n = len(values)
        for name, p in summaries.PERCENTILES.items():
            at = got[period][name]
            assert at in values
            assert sum(v < at for v in values) <= (p + 0.01) * n and sum(v <= at for v in values) >= (p - 0.01) * n


def test_reach_by_hand(spark):
    d = dt.date
    # Made-up histories: 1 stays from January, 2 leaves in February and returns in May, -3 comes in April.
    subs = [(1, 1, d(2020, 1, 31)), (1, 1, d(2020, 1, 31)), (2, 0, d(2020, 1, 2)), (2, 4, d(2020, 2, 1)), (2, 2, d(2020, 5, 9)), (-3, 2, d(2020, 4, 1)), (4, 9, d(2020, 1, 1)), (5, 1, None)]
    table = spark.createDataFrame(subs, "customer_id bigint, plan_id int, start_date date")
    got = {(r.period, r.period_start.month): (r.subscribers, r.every_month) for r in summaries.reach(summaries.monthly_subscribers(table)).collect()}
    # The table ends in May, so the second quarter has two months.
    assert got == {("month", 1): (2, 2), ("month", 2): (1, 1), ("month", 3): (1, 1), ("month", 4): (2, 2), ("month", 5): (3, 3),
                   ("quarter", 1): (2, 1), ("quarter", 4): (3, 2), ("year", 1): (3, 1)}
    assert summaries.reach(summaries.monthly_subscribers(table.limit(0))).collect() == []


def test_streaks_by_hand(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(n)
    # Made-up visits: seven days apart belong together, eight do not; names differ in case.
    sales = [("a", day(0), 1), ("a", day(7), None), ("a", day(7), None), ("a", day(15), 4), ("a", None, 1), ("A", day(8), 1)]
    got = sorted(tuple(r) for r in loyalty.visit_streaks(spark.createDataFrame(sales, "customer_id string, order_date date, product_id int")).collect())
    assert got == [("A", day(8), day(8), 1, 1), ("a", day(0), day(7), 2, 3), ("a", day(15), day(15), 1, 1)]


def test_any_order_of_plan_changes_gives_the_same_history(spark, tmp_path):
    d = dt.date
    # Made-up changes; the third file falls between the first two, and the fourth repeats the first.
    files = [[(1, 0, d(2020, 1, 1)), (2, 0, d(2020, 3, 1))], [(1, 4, d(2020, 6, 1)), (1, None, d(2020, 7, 1))], [(1, 1, d(2020, 1, 8)), (1, 2, d(2020, 1, 8)), (3, 7, d(2020, 1, 1))]]
    files.append(files[0])
    want = [(1, 0, d(2020, 1, 1), d(2020, 1, 7)), (1, 2, d(2020, 1, 8), d(2020, 5, 31)), (1, 4, d(2020, 6, 1), plan_history.OPEN_END), (2, 0, d(2020, 3, 1), plan_history.OPEN_END)]
    schema = pa.schema([("customer_id", pa.int64()), ("plan_id", pa.int32()), ("start_date", pa.date32())])
    for n, order in enumerate([(0, 1, 2, 3), (2, 3, 1, 0), (1, 2, 0, 3)]):
        folder = tmp_path / f"changes{n}"
        folder.mkdir()
        for step, part in enumerate(order):
            pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in files[part]], schema=schema), folder / f"{step}.parquet")
            if step != 1:
                history = plan_history.plan_history(spark, str(folder), str(tmp_path / f"work{n}"), files_per_batch=1)
        assert sorted(tuple(r) for r in history.collect()) == want
    # A batch that is merged again changes nothing.
    changes = spark.createDataFrame(list(itertools.chain(*files)), "customer_id bigint, plan_id int, start_date date")
    for batch in (4, 2, 4):
        plan_history.merge_changes(changes, batch, str(tmp_path / "work0" / "history"))
    assert sorted(tuple(r) for r in plan_history.plan_history(spark, str(tmp_path / "changes0"), str(tmp_path / "work0")).collect()) == want
