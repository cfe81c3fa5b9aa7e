import math
from decimal import Decimal

import pytest
from tillroll.plans import delivery as D


def test_rating_distribution_by_hand(spark):
    # made-up feeds: a repeated runner row, a repeated rating, ratings 0 and 6, a NULL rating, an unassigned order
    ro = spark.createDataFrame(
        [(1, 7, None, None, None, None), (1, 7, None, None, None, None), (2, 7, None, None, None, "customer"), (3, 8, None, None, None, None)],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    )
    ratings = spark.createDataFrame(
        [(1, 5, None), (1, 5, None), (2, 2, None), (2, 0, None), (3, 6, None), (3, None, None), (9, 4, None)],
        "order_id bigint, rating int, review string",
    )
    got = {r.runner_id: tuple(r)[1:] for r in D.rating_distribution(ro, ratings).collect()}
    assert got == {
        7: (3, 0, 1, 0, 0, 2, 1, 0, Decimal("4.00")),
        8: (0, 0, 0, 0, 0, 0, 1, 1, None),
    }


def test_fleet_load_by_hand(spark):
    # Made-up trips: courier 1 has two at once, 2 leaves as 3 returns, and 1 is out past midnight.
    trips = [(1, "2021-05-01 10:00:00", "30 min"), (1, "2021-05-01 10:10:00", "40"), (3, "2021-05-01 10:00:00", "20"), (2, "2021-05-01 10:20:00", "5"),
             (1, "2021-05-01 23:50:00", "20"), (2, "2021-05-02 00:05:00", "0"), (4, "2021-05-02 00:10:00", "1")]
    rows = [(i, r, p, "1km", d, None) for i, (r, p, d) in enumerate(trips)] * 2 + [(9, 5, "2021-05-01 10:05:00", "1km", "9", "customer")]
    table = spark.createDataFrame(rows, "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string")
    got = {(str(r.day), r.peak_couriers, str(r.peak_start)) for r in D.fleet_peak_load(table).collect()}
    assert got == {("2021-05-01", 2, "2021-05-01 10:00:00"), ("2021-05-02", 1, "2021-05-02 00:00:00")}
