"""The generic operators against plain Spark or Python, on small inputs built here, with hot keys and NULLs."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from tillroll.operators.gaps import missing_numbers
from tillroll.operators.ranking import first_by, keep_top_ties
from tillroll.operators.shares import share_of_total


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_first_by_breaks_ties_and_puts_nulls_last(spark):
    d = dt.date
    # made-up purchases: diner a ties on its first day, diner b has a NULL date, diner c only NULL products
    rows = [("a", d(2021, 1, 2), 3), ("a", d(2021, 1, 1), 2), ("a", d(2021, 1, 1), 1),
            ("b", None, 1), ("b", d(2021, 1, 5), 3), ("c", d(2021, 1, 1), None), ("c", d(2021, 1, 1), None)]
    df = spark.createDataFrame(rows, "customer_id string, order_date date, product_id int")
    got = {r.customer_id: r.product_id for r in first_by(df, ["customer_id"], [F.col("order_date")], ["product_id"]).collect()}
    assert got == {"a": 1, "b": 3, "c": None}


def test_keep_top_ties(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 2)], "c string, item string, n int")
    assert _rows(keep_top_ties(df, ["c"], "n"), ["c", "item"]) == Counter({("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1})


def test_share_of_total_within_groups(spark):
    from decimal import Decimal

    df = spark.createDataFrame([(1, "r", 1), (1, "r", 1), (1, "s", 1), (2, "r", 0), (2, "s", 0), (3, "r", None)], "y int, p string, v int")
    got = {(r.y, r.p): r.pct for r in share_of_total(df, ["y", "p"], ["y"], "v", "pct").collect()}
    assert got == {(1, "r"): Decimal("66.67"), (1, "s"): Decimal("33.33"), (2, "r"): None, (2, "s"): None, (3, "r"): None}


def test_missing_numbers(spark):
    df = spark.createDataFrame([(2020, 1), (2020, 3), (2020, 3), (2021, None), (2021, 2)], "y int, w int")
    got = {r.y: r.missing for r in missing_numbers(df, [F.col("y")], F.col("w"), 1, 4, ["y"], "missing").collect()}
    assert got == {2020: [2, 4], 2021: [1, 3, 4]}
