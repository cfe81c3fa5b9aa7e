"""Report runners, loaders and streams against DuckDB, plus restart behaviour."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from tillroll.plans import banking as B
from tillroll.plans import delivery as D
from tillroll.plans import reports as P
from tillroll.plans import retail as RT
from tillroll.sources import loads
from tillroll.sources.sinks import is_complete, source_root
from tillroll.sources.tables import SchemaMismatch, table_path
from tillroll.streaming import jobs as ST

CASES = [
    (P.loyalty_report_job, P.LOYALTY_REPORT_SQL),
    (P.subscription_report_job, P.SUBSCRIPTION_REPORT_SQL),
    (P.bank_report_job, P.BANK_REPORT_SQL),
    (P.retail_report_job, P.RETAIL_REPORT_SQL),
    (loads.load_raw_tables_job, loads.LOAD_RAW_TABLES_SQL),
    (loads.ratings_load_job, loads.RATINGS_LOAD_SQL),
    (ST.order_volume_stream_job, ST.ORDER_VOLUME_SQL),
    (ST.ledger_balance_stream_job, B.CLOSING_BALANCE_SQL),
    (ST.order_status_stream_job, ST.ORDER_STATUS_SQL),
    (ST.late_pickup_alerts_job, ST.LATE_PICKUPS_SQL),
    (RT.before_after_impact_job, RT.BEFORE_AFTER_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


def test_report_answers_are_complete(spark, small_dir):
    P.loyalty_report_job(spark, small_dir)
    root = source_root(spark, "loyalty_report", small_dir)
    assert is_complete(spark, f"{root}/loyalty_points")


def test_rerun_replaces_answers(spark, small_dir):
    first = {r.query: r.rows for r in P.subscription_report_job(spark, small_dir).collect()}
    second = {r.query: r.rows for r in P.subscription_report_job(spark, small_dir).collect()}
    assert first == second


def test_load_fails_naming_the_table(spark, tmp_path, small_dir):
    src = tmp_path / "src"
    src.mkdir()
    shutil.copyfile(table_path(small_dir, "runners"), table_path(str(src), "runners"))
    # a made-up members file whose join_date is text instead of a date, written to a fresh path
    pq.write_table(pa.table({"customer_id": ["d1"], "join_date": ["2021-01-01"]}), table_path(str(src), "members"))
    with pytest.raises(SchemaMismatch, match="members"):
        loads.load_raw_tables(spark, str(src), str(tmp_path / "out"), ["runners", "members"])
    assert not (tmp_path / "out" / "runners").exists()


def test_ratings_resume_appends_no_batch_twice(spark, tmp_path, small_dir):
    path = table_path(small_dir, "runner_ratings")
    table = str(tmp_path / "ratings")
    once = loads.load_ratings(spark, [path, path], table).count()
    again = loads.load_ratings(spark, [path, path], table, resume=True).count()
    assert once == again == 2 * spark.read.parquet(path).count()


def _write_batches(tmp_path, rows, schema, sizes):
    src = tmp_path / "landing"
    src.mkdir(exist_ok=True)
    start = 0
    for i, n in enumerate(sizes):
        pq.write_table(pa.Table.from_pylist(rows[start:start + n], schema=schema), src / f"part-{i:03d}.parquet")
        start += n
    return str(src)


def test_ledger_stream_handles_late_rows_and_restarts(spark, tmp_path):
    schema = pa.schema([("customer_id", pa.int64()), ("txn_date", pa.date32()), ("txn_type", pa.string()), ("txn_amount", pa.int32())])
    # made-up ledger rows; the last one is a late January entry arriving after March
    rows = [
        {"customer_id": 1, "txn_date": dt.date(2020, 1, 5), "txn_type": "deposit", "txn_amount": 100},
        {"customer_id": 1, "txn_date": dt.date(2020, 3, 2), "txn_type": "purchase", "txn_amount": 30},
        {"customer_id": 2, "txn_date": dt.date(2020, 2, 9), "txn_type": "deposit", "txn_amount": None},
        {"customer_id": 1, "txn_date": dt.date(2020, 3, 2), "txn_type": "purchase", "txn_amount": 30},
        {"customer_id": 1, "txn_date": dt.date(2020, 1, 20), "txn_type": "withdrawal", "txn_amount": 50},
    ]
    src = _write_batches(tmp_path, rows[:3], schema, [2, 1])
    work = str(tmp_path / "work")
    ST.ledger_balance_stream(spark, src, work)
    _write_batches(tmp_path, rows, schema, [2, 1, 2])
    got = {(r.customer_id, r.txn_month): (r.net_transaction, r.closing_balance) for r in ST.ledger_balance_stream(spark, src, work).collect()}
    assert got == {(1, 1): (50, 50), (1, 3): (-60, -10), (2, 2): (None, None)}


def test_order_stream_counts_late_lines(spark, tmp_path):
    schema = pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()), ("pizza_id", pa.int32()),
                        ("exclusions", pa.string()), ("extras", pa.string()), ("order_time", pa.timestamp("us"))])
    t = lambda h, m: dt.datetime(2021, 1, 1, h, m)
    # made-up order lines; the third arrives late for hour 10
    rows = [
        {"order_id": 1, "customer_id": 7, "pizza_id": 1, "exclusions": None, "extras": None, "order_time": t(10, 5)},
        {"order_id": 2, "customer_id": 7, "pizza_id": 2, "exclusions": "", "extras": "1", "order_time": t(11, 0)},
        {"order_id": 3, "customer_id": 8, "pizza_id": 1, "exclusions": None, "extras": None, "order_time": t(10, 59)},
        {"order_id": 3, "customer_id": 8, "pizza_id": 1, "exclusions": None, "extras": None, "order_time": t(10, 59)},
        {"order_id": 4, "customer_id": 9, "pizza_id": 1, "exclusions": None, "extras": None, "order_time": None},
    ]
    src = _write_batches(tmp_path, rows, schema, [2, 2, 1])
    got = {r.hour_start: r.pizza_count for r in ST.order_volume_stream(spark, src, str(tmp_path / "w")).collect()}
    assert got == {t(10, 0): 3, t(11, 0): 1}


def test_stream_jobs_keep_each_source_apart(spark, small_dir, table_dir):
    first = {r.hour_start: r.pizza_count for r in ST.order_volume_stream_job(spark, small_dir).collect()}
    ST.order_volume_stream_job(spark, table_dir).collect()
    again = {r.hour_start: r.pizza_count for r in ST.order_volume_stream_job(spark, small_dir).collect()}
    assert first == again


def test_order_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/customer_orders.parquet").repartition(3).write.parquet(f"{tmp_path}/customer_orders.parquet")
    whole = ST.order_volume_stream_job(spark, small_dir).collect()
    assert sorted(ST.order_volume_stream_job(spark, str(tmp_path)).collect()) == sorted(whole)


@pytest.mark.parametrize("second", [{"runner_id": [2]}, {"runner_id": [2], "registered": [None]}, {"runner_id": ["2"], "registration_date": [None]}])
def test_load_checks_every_part_file(spark, tmp_path, second):
    # A made-up table of two part files, the second of which lacks, renames or retypes a column.
    folder = tmp_path / "runners.parquet"
    folder.mkdir()
    pq.write_table(pa.table({"runner_id": [1], "registration_date": [dt.date(2021, 1, 1)]}), folder / "part-0.parquet")
    pq.write_table(pa.table({k: pa.array(v, pa.date32()) if v == [None] else pa.array(v) for k, v in second.items()}), folder / "part-1.parquet")
    with pytest.raises(SchemaMismatch, match="runners"):
        loads.load_raw_tables(spark, str(tmp_path), str(tmp_path / "out"), ["runners"])
    assert not (tmp_path / "out").exists()


def _feed(folder, table, rows, part):
    """One more file of a made-up feed; ``rows`` are dictionaries, missing columns are NULL."""
    from pyspark.sql.pandas.types import to_arrow_schema

    from tillroll.sources.tables import declared_schema

    schema = to_arrow_schema(declared_schema(table))
    (folder / table).mkdir(parents=True, exist_ok=True)
    full = [{n: r.get(n) for n in schema.names} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema=schema), folder / table / f"part-{part}.parquet")
    return str(folder / table)


NINE = dt.datetime(2021, 5, 1, 9)
MINUTE = dt.timedelta(minutes=1)


def _line(order_id, minute):
    return {"order_id": order_id, "pizza_id": 1, "order_time": None if minute is None else NINE + minute * MINUTE}


def _record(order_id, minute=None, cancellation=None):
    return {"order_id": order_id, "runner_id": 1, "pickup_time": minute and str(NINE + minute * MINUTE), "cancellation": cancellation}


# Made-up feeds, in parts as they arrive: late lines, repeated records, orders of which only one side is known.
LINES = [[_line(1, 0), _line(2, 5), _line(2, 5)], [_line(3, 10), _line(6, None), _line(7, 11)], [_line(4, 60), _line(1, 3)], [_line(5, 90), _line(2, 2)], [_line(8, 61)]]
RECORDS = [[_record(9, 1), _record(2, 34)], [_record(7, 20)], [_record(3, None, "Customer "), _record(3, None, "Customer ")], [_record(1, 50), _record(4, None, "null")], [_record(2, 34)]]
STATUS = {1: (NINE, 2, "delivered"), 2: (NINE + 2 * MINUTE, 3, "delivered"), 3: (NINE + 10 * MINUTE, 1, "cancelled"), 4: (NINE + 60 * MINUTE, 1, "delivered"),
          5: (NINE + 90 * MINUTE, 1, "waiting"), 6: (None, 1, "waiting"), 7: (NINE + 11 * MINUTE, 1, "delivered"), 8: (NINE + 61 * MINUTE, 1, "waiting"), 9: (None, 0, "delivered")}
# Order 4 is due exactly when the latest order was placed; order 2's earlier line makes its pickup late.
LATE = {1: 0, 2: 2, 4: 60}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3]])
def test_orders_followed_from_two_feeds_in_any_order_and_across_restarts(spark, tmp_path, order):
    for step, part in enumerate(order):
        lines = _feed(tmp_path, "customer_orders", LINES[part], step)
        records = _feed(tmp_path, "runner_orders", RECORDS[order[-1 - step]], step)
        status = ST.order_status_stream(spark, lines, records, str(tmp_path / "status"), files_per_batch=1)
        late = ST.late_pickup_alerts(spark, lines, records, str(tmp_path / "late"), files_per_batch=1)
    assert {r.order_id: tuple(r)[1:] for r in status.collect()} == STATUS
    got = late.collect()
    assert {r.order_id: r.order_time for r in got} == {o: NINE + m * MINUTE for o, m in LATE.items()} and len(got) == len(LATE)
    assert all(r.due_time - r.order_time == 30 * MINUTE for r in got)


def test_alert_is_raised_without_news_of_its_order_and_withdrawn_later(spark, tmp_path):
    lines, records, work = _feed(tmp_path, "customer_orders", [_line(1, 0)], 0), _feed(tmp_path, "runner_orders", [], 0), str(tmp_path / "w")
    run = lambda: [r.order_id for r in ST.late_pickup_alerts(spark, lines, records, work).collect()]
    assert run() == []
    _feed(tmp_path, "customer_orders", [_line(2, 30)], 1)
    assert run() == [1]
    assert run() == [1]
    _feed(tmp_path, "runner_orders", [_record(1, 29)], 1)
    assert run() == []
    steps = spark.read.parquet(f"{work}/changes").orderBy("batch_id").collect()
    assert [(s.order_id, s.stands) for s in steps] == [(1, True), (1, False)]


@pytest.mark.parametrize("run", [ST.order_volume_stream_job, ST.ledger_balance_stream_job, ST.order_status_stream_job, ST.late_pickup_alerts_job])
def test_streams_over_empty_tables(spark, tmp_path, small_dir, run):
    for table in ("customer_orders", "runner_orders", "customer_transactions"):
        spark.read.parquet(table_path(small_dir, table)).limit(0).write.parquet(table_path(str(tmp_path), table))
    assert run(spark, str(tmp_path)).collect() == []


def test_stored_tables_of_two_folders_stay_apart(spark, small_dir, tmp_path):
    for table in ("customer_orders", "runner_ratings"):
        spark.read.parquet(table_path(small_dir, table)).limit(7).write.parquet(table_path(str(tmp_path), table))
    for job in (D.clean_customer_orders_job, loads.ratings_load_job):
        first = job(spark, small_dir)
        n = first.count()
        assert job(spark, str(tmp_path)).count() == 7
        assert first.count() == n > 7
