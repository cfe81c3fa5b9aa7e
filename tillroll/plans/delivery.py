"""Pizza delivery: cleaning the order feeds, then order and courier metrics.

Raw order lines and runner rows carry hand-typed text. :func:`clean_customer_orders`
and :func:`clean_runner_orders` type it once; every later query reads the
cleaned columns. Lines and runner rows meet on ``order_id``, which has a
handful of rows per value, so joins on it are evenly spread shuffles. An
order is delivered exactly when its cleaned cancellation is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import seconds_between, weekday_name
from tillroll.functions.numeric import round_ratio, truncated_div, truncated_percent
from tillroll.functions.sql import missing_sql, round_ratio_sql, truncated_percent_sql
from tillroll.functions.text import first_decimal, first_int, lower_trimmed, parse_id_list, parse_timestamp_ntz
from tillroll.operators.shares import share_of_total
from tillroll.plans.jobs import stored_job, tables_job

SIGNUP_ORIGIN = dt.date(2021, 1, 1)
# Exact per-pair speeds are kept as integers scaled by this factor before averaging.
SPEED_SCALE = 10**12


def clean_customer_orders(orders: DataFrame) -> DataFrame:
    """Order lines with exclusion and extra lists parsed into ``array<int>``; every line kept.

    Already-cleaned lines (lists typed as arrays) are returned unchanged.
    """
    if orders.schema["exclusions"].dataType.simpleString() == "array<int>":
        return orders.select("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")
    return orders.select(
        "order_id", "customer_id", "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"),
        "order_time",
    )


def clean_runner_orders(runner_orders: DataFrame) -> DataFrame:
    """Runner rows with typed pickup time, distance (km), duration (minutes) and cancellation; every row kept.

    Already-cleaned rows (pickup time typed as a timestamp) are returned unchanged.
    """
    if runner_orders.schema["pickup_time"].dataType.simpleString() != "string":
        return runner_orders.select("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")
    return runner_orders.select(
        "order_id", "runner_id",
        parse_timestamp_ntz(F.col("pickup_time")).alias("pickup_time"),
        first_decimal(F.col("distance"), 10, 2).alias("distance"),
        first_int(F.col("duration")).alias("duration"),
        lower_trimmed(F.col("cancellation")).alias("cancellation"),
    )


def delivered(runners: DataFrame) -> DataFrame:
    return runners.filter(F.col("cancellation").isNull())


def order_deliveries(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Each cleaned line beside each cleaned runner row of its order, cancelled or not."""
    return clean_customer_orders(orders).join(clean_runner_orders(runner_orders), "order_id")


def delivered_lines(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Cleaned lines paired with their order's delivered runner rows (a repeated runner row pairs twice)."""
    return clean_customer_orders(orders).join(delivered(clean_runner_orders(runner_orders)), "order_id")


# Order metrics.

def item_count(orders: DataFrame) -> DataFrame:
    """Pizzas ordered, cancelled orders included."""
    return orders.agg(F.count(F.lit(1)).alias("order_count"))


def unique_count(orders: DataFrame) -> DataFrame:
    """Distinct customers who ordered."""
    return orders.agg(F.count_distinct("customer_id").alias("unique_count"))


def distinct_order_count(orders: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return orders.agg(F.count_distinct("order_id").alias("order_count"))


def delivered_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Delivered runner rows per runner."""
    d = delivered(clean_runner_orders(runner_orders))
    return d.groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered_count"))


def delivered_by_product(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza id."""
    return delivered_lines(orders, runner_orders).groupBy("pizza_id").agg(F.count("pizza_id").alias("delivered_count"))


def product_pivot(orders: DataFrame) -> DataFrame:
    """Per customer, lines of pizza 1 and of pizza 2, cancelled included."""
    pid = F.col("pizza_id")
    return orders.groupBy("customer_id").agg(
        F.count_if(pid == 1).alias("meatlovers"), F.count_if(pid == 2).alias("vegetarian")
    )


def largest_delivery(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Most pizzas in one delivered order."""
    per_order = delivered_lines(orders, runner_orders).groupBy("order_id").agg(F.count("customer_id").alias("n"))
    return per_order.agg(F.max("n").alias("max_pizzas"))


def changed_vs_plain(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with any topping change against those with none."""
    ex, xt = F.col("exclusions"), F.col("extras")
    return delivered_lines(orders, runner_orders).groupBy("customer_id").agg(
        F.count_if(ex.isNotNull() | xt.isNotNull()).alias("change"),
        F.count_if(ex.isNull() & xt.isNull()).alias("no_change"),
    )


def both_changes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with both exclusions and extras (zeros kept)."""
    ex, xt = F.col("exclusions"), F.col("extras")
    return delivered_lines(orders, runner_orders).groupBy("customer_id").agg(
        F.count_if(ex.isNotNull() & xt.isNotNull()).alias("both_count")
    )


def _volume(orders: DataFrame, key, name: str) -> DataFrame:
    keyed = orders.select(key.alias(name), F.col("order_id").isNotNull().cast("int").alias("_line"))
    counts = keyed.groupBy(name).agg(F.sum("_line").alias("order_count"))
    shares = share_of_total(counts, [name, "order_count"], [], "order_count", "volume_pct", 2, "decimal(5,2)")
    return shares.select(name, F.col("order_count").cast("bigint"), "volume_pct")


def by_hour(orders: DataFrame) -> DataFrame:
    """Pizzas per hour of day and their share of all pizzas."""
    return _volume(orders, F.hour("order_time"), "pizza_hour")


def by_weekday(orders: DataFrame) -> DataFrame:
    """Pizzas per weekday and their share of all pizzas."""
    return _volume(orders, weekday_name(F.col("order_time")), "day_name")


def weekday_hour_volume(orders: DataFrame) -> DataFrame:
    """Pizzas per weekday and hour of day with their share of all pizzas, for staffing kitchen and couriers.

    At most 7 x 24 groups, so the share is a window over the aggregated
    counts only.
    """
    t = F.col("order_time")
    keyed = orders.select(weekday_name(t).alias("day_name"), F.hour(t).alias("pizza_hour"), F.col("order_id").isNotNull().cast("int").alias("_line"))
    counts = keyed.groupBy("day_name", "pizza_hour").agg(F.sum("_line").alias("order_count"))
    shares = share_of_total(counts, ["day_name", "pizza_hour", "order_count"], [], "order_count", "volume_pct", 2, "decimal(5,2)")
    return shares.select("day_name", "pizza_hour", F.col("order_count").cast("bigint"), "volume_pct")


# Courier metrics.

def weekly_signups(runners: DataFrame, origin: dt.date = SIGNUP_ORIGIN) -> DataFrame:
    """Runner sign-ups per seven-day period from ``origin``, truncating toward zero."""
    week = truncated_div(F.datediff(F.col("registration_date"), F.lit(origin)), F.lit(7)).cast("int")
    return runners.groupBy(week.alias("week_number")).agg(F.count(F.lit(1)).alias("runners_signed_up"))


def _pickup_seconds() -> "F.Column":
    return seconds_between(F.col("order_time"), F.col("pickup_time"))


def pickup_minutes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, over delivered pizzas."""
    pairs = delivered_lines(orders, runner_orders).filter(F.col("pickup_time").isNotNull())
    secs = _pickup_seconds()
    return pairs.groupBy("runner_id").agg(
        round_ratio(F.sum(secs), F.count(secs) * 60, 2, "decimal(10,2)").alias("avg_pickup_minutes")
    )


def pickup_minutes_by_order(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, each delivered order once."""
    first_time = orders.groupBy("order_id").agg(F.min("order_time").alias("order_time")).filter(F.col("order_time").isNotNull())
    rows = delivered(clean_runner_orders(runner_orders)).filter(F.col("pickup_time").isNotNull()).join(first_time, "order_id")
    secs = _pickup_seconds()
    return rows.groupBy("runner_id").agg(
        round_ratio(F.sum(secs), F.count(secs) * 60, 2, "decimal(10,2)").alias("avg_pickup_minutes")
    )


def prep_time(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per picked-up order, pizzas and the order-to-pickup gap summed over them (seconds)."""
    pairs = clean_customer_orders(orders).join(
        clean_runner_orders(runner_orders).filter(F.col("pickup_time").isNotNull()), "order_id"
    )
    return pairs.groupBy("order_id").agg(
        F.count("pizza_id").alias("pizza_count"), F.sum(_pickup_seconds()).cast("bigint").alias("time_gap")
    )


def customer_distance(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean distance per customer over its pizzas, as text with two decimals and ``km``."""
    dist = F.col("distance")
    mean = round_ratio(F.sum(dist * 100), F.count(dist) * 100, 2, "decimal(12,2)")
    return order_deliveries(orders, runner_orders).groupBy("customer_id").agg(
        F.concat_ws("", mean.cast("string"), F.lit("km")).alias("dis_travelled")
    )


def duration_range(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Longest and shortest duration and their difference, over orders that have pizzas."""
    rows = clean_runner_orders(runner_orders).join(orders.select("order_id"), "order_id", "left_semi")
    stats = rows.agg(F.max("duration").alias("hi"), F.min("duration").alias("lo"))
    return stats.select(
        F.concat(F.col("hi").cast("string"), F.lit("Min")).alias("max_delivery_time"),
        F.concat(F.col("lo").cast("string"), F.lit("Min")).alias("min_delivery_time"),
        F.concat((F.col("hi") - F.col("lo")).cast("string"), F.lit("Min")).alias("delivery_diff_time"),
    )


def speed(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean of ``60 * distance / duration`` (km/h) per runner and delivered order."""
    dist, dur = F.col("distance"), F.col("duration")
    num = (dist * 100).cast("decimal(38,0)") * F.lit(60 * SPEED_SCALE).cast("decimal(38,0)")
    den = (dur * 100).cast("decimal(38,0)")
    scaled = F.when(dist.isNotNull() & (dur > 0), ((num - num % den) / den).cast("decimal(38,0)"))
    return delivered_lines(orders, runner_orders).groupBy("runner_id", "order_id").agg(
        round_ratio(F.sum(scaled), F.count(scaled) * SPEED_SCALE, 2, "decimal(10,2)").alias("avg_speed")
    )


def success_rate(runner_orders: DataFrame, truncate: bool = True) -> DataFrame:
    """Per runner, picked-up over assigned rows as a percentage.

    By default the percentage is truncated to a whole number; with
    ``truncate=False`` it is rounded half away from zero to two decimals.
    """
    ro = clean_runner_orders(runner_orders)
    agg = ro.groupBy("runner_id").agg(F.count("pickup_time").alias("picked_up"), F.count(F.lit(1)).alias("assigned"))
    if truncate:
        pct = truncated_percent(F.col("picked_up"), F.col("assigned"))
    else:
        pct = round_ratio(F.col("picked_up") * 100, F.col("assigned"), 2, "decimal(5,2)")
    return agg.withColumn("delivery_percentage", pct)


def speed_by_week(runners: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery speed per runner and week since registration, to see whether couriers speed up with experience.

    Every delivery weighs the same; pickups before registration fall in negative weeks.
    """
    since = runners.groupBy("runner_id").agg(F.min("registration_date").alias("since")).filter("since is not null")
    done = delivered(clean_runner_orders(runner_orders)).distinct().filter("pickup_time is not null and distance is not null and duration > 0")
    week = F.floor(F.datediff("pickup_time", "since") / 7).cast("int")
    return done.join(since, "runner_id").groupBy("runner_id", week.alias("service_week")).agg(
        F.count("*").alias("deliveries"), F.avg(60 * F.col("distance").cast("double") / F.col("duration")).alias("avg_speed")
    )


def prep_by_size(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean preparation time by pizzas per order, each order weighted once, to see whether large orders take longer."""
    placed = orders.groupBy("order_id").agg(F.min("order_time").alias("placed"), F.count("pizza_id").alias("pizza_count"))
    picked = clean_runner_orders(runner_orders).groupBy("order_id").agg(F.min("pickup_time").alias("picked"))
    both = placed.filter("placed is not null").join(picked.filter("picked is not null"), "order_id")
    minutes = seconds_between(F.col("placed"), F.col("picked")) / 60
    return both.groupBy("pizza_count").agg(F.count("*").alias("orders"), F.avg(minutes).alias("avg_prep_minutes"))


def rating_distribution(runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per runner, how the ratings of their orders spread over 1-5, to check the ratings feed.

    Every rating row counts as given (repeats too, cancelled orders too); a
    rating reaches each runner its order was handed to, once per runner even
    when the runner row is repeated. ``out_of_range`` counts ratings outside
    1-5, ``unrated`` NULL ratings, and ``avg_rating`` is the exact mean of
    the in-range ratings, rounded to two decimals. Both sides meet on
    ``order_id`` (a handful of rows per value) and the result is one partial
    aggregate per runner.
    """
    ro = runner_orders.filter(F.col("runner_id").isNotNull()).select("order_id", "runner_id").distinct()
    rated = ro.join(ratings.select("order_id", "rating"), "order_id")
    r = F.col("rating")
    in_range = r.between(1, 5)
    counts = [F.count_if(r == k).alias(f"rating_{k}") for k in range(1, 6)]
    return rated.groupBy("runner_id").agg(
        F.count_if(in_range).alias("ratings_in_range"), *counts,
        F.count_if(r.isNotNull() & ~in_range).alias("out_of_range"), F.count_if(r.isNull()).alias("unrated"),
        round_ratio(F.sum(F.when(in_range, r)), F.count_if(in_range), 2, "decimal(4,2)").alias("avg_rating"),
    )


def customer_profile(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivery customer: orders, pizzas, mean distance and mean wait, each delivery weighted once.

    The couriers' rows are summed per order before they meet the customers, so a large order weighs no more.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_time").alias("placed"))
    done = delivered(clean_runner_orders(runner_orders)).distinct().join(placed, "order_id")
    wait = seconds_between(F.col("placed"), F.col("pickup_time"))
    trips = done.groupBy("order_id").agg(F.sum("distance").alias("km"), F.count("distance").alias("measured"), F.sum(wait).alias("waited"), F.count(wait).alias("timed"))
    own = orders.groupBy("customer_id", "order_id").agg(F.count("*").alias("pizzas"), F.max("order_time").alias("last"))
    return own.join(trips, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("pizzas").alias("pizzas"), F.count("measured").alias("delivered_orders"), F.max("last").alias("last_order_time"),
        F.try_divide(F.sum("km").cast("double"), F.sum("measured")).alias("avg_distance"), F.try_divide(F.sum("waited") / 60, F.sum("timed")).alias("avg_wait_minutes"),
    )


def fleet_peak_load(runner_orders: DataFrame) -> DataFrame:
    """The most couriers out at the same moment of each day, and the first moment with that many.

    Deliveries are cut at midnight, and those of a courier that overlap are joined, so that each counts once. What is
    then counted through the day is one row per second at most, however many couriers there are.
    """
    done = delivered(clean_runner_orders(runner_orders)).filter("runner_id is not null and pickup_time is not null and duration > 0")
    end = F.timestamp_add("MINUTE", F.col("duration"), F.col("pickup_time"))
    trips = done.select("runner_id", F.col("pickup_time").alias("start"), end.alias("end"))
    midnight = F.col("day").cast("timestamp_ntz")
    days = trips.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(F.timestamp_add("SECOND", F.lit(-1), F.col("end")))))).groupBy(
        "runner_id", "day", F.greatest("start", midnight).alias("start")
    ).agg(F.max(F.least("end", F.date_add("day", 1).cast("timestamp_ntz"))).alias("end"))

    own = Window.partitionBy("runner_id", "day").orderBy("start")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    out = days.withColumn("shift", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("shift", F.sum("shift").over(own))
    shifts = out.groupBy("runner_id", "day", "shift").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    moments = shifts.select("day", F.inline(steps)).groupBy("day", "at").agg(F.sum("step").alias("step"))
    load = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    top = moments.withColumn("load", load).groupBy("day").agg(F.min(F.struct(-F.col("load"), "at")).alias("top"))
    return top.select("day", (-F.col("top.col1")).alias("peak_couriers"), F.col("top.at").alias("peak_start"))


customer_profile_job = tables_job(customer_profile, "customer_orders", "runner_orders")
fleet_peak_load_job = tables_job(fleet_peak_load, "runner_orders")
clean_customer_orders_job = stored_job(clean_customer_orders, "clean_customer_orders", "customer_orders")
clean_runner_orders_job = stored_job(clean_runner_orders, "clean_runner_orders", "runner_orders")
order_deliveries_job = tables_job(order_deliveries, "customer_orders", "runner_orders")
item_count_job = tables_job(item_count, "customer_orders")
unique_count_job = tables_job(unique_count, "customer_orders")
distinct_order_count_job = tables_job(distinct_order_count, "customer_orders")
delivered_by_runner_job = tables_job(delivered_by_runner, "runner_orders")
delivered_by_product_job = tables_job(delivered_by_product, "customer_orders", "runner_orders")
product_pivot_job = tables_job(product_pivot, "customer_orders")
largest_delivery_job = tables_job(largest_delivery, "customer_orders", "runner_orders")
changed_vs_plain_job = tables_job(changed_vs_plain, "customer_orders", "runner_orders")
both_changes_job = tables_job(both_changes, "customer_orders", "runner_orders")
by_hour_job = tables_job(by_hour, "customer_orders")
by_weekday_job = tables_job(by_weekday, "customer_orders")
weekly_signups_job = tables_job(weekly_signups, "runners")
pickup_minutes_job = tables_job(pickup_minutes, "customer_orders", "runner_orders")
pickup_minutes_by_order_job = tables_job(pickup_minutes_by_order, "customer_orders", "runner_orders")
prep_time_job = tables_job(prep_time, "customer_orders", "runner_orders")
customer_distance_job = tables_job(customer_distance, "customer_orders", "runner_orders")
duration_range_job = tables_job(duration_range, "customer_orders", "runner_orders")
speed_job = tables_job(speed, "customer_orders", "runner_orders")
success_rate_job = tables_job(success_rate, "runner_orders")
speed_by_week_job = tables_job(speed_by_week, "runners", "runner_orders")
prep_by_size_job = tables_job(prep_by_size, "customer_orders", "runner_orders")
rating_distribution_job = tables_job(rating_distribution, "runner_orders", "runner_ratings")
weekday_hour_volume_job = tables_job(weekday_hour_volume, "customer_orders")


# DuckDB statements over the raw tables that state what each query returns.

def _ids_sql(c: str) -> str:
    pieces = f"list_transform(string_split({c}, ','), lambda p: TRY_CAST(trim(p) AS INTEGER))"
    return (
        f"(CASE WHEN {c} IS NULL OR lower(trim({c})) IN ('', 'null') THEN NULL "
        f"WHEN list_bool_or(list_transform({pieces}, lambda x: x IS NULL)) THEN NULL ELSE {pieces} END)"
    )


CLEAN_ORDERS_CTE = f"""co AS (
  SELECT order_id, customer_id, pizza_id, {_ids_sql('exclusions')} AS exclusions, {_ids_sql('extras')} AS extras,
         CAST(order_time AS TIMESTAMP) AS order_time
  FROM customer_orders)"""

CLEAN_RUNNERS_CTE = f"""ro AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(trim({missing_sql('pickup_time')}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN TRY_STRPTIME(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract({missing_sql('distance')}, '(\\d+(\\.\\d+)?)', 1), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS distance,
         TRY_CAST(NULLIF(regexp_extract({missing_sql('duration')}, '(\\d+)', 1), '') AS INTEGER) AS duration,
         lower(trim({missing_sql('cancellation')})) AS cancellation
  FROM runner_orders)"""

DELIVERED_CTE = f"""{CLEAN_ORDERS_CTE},
{CLEAN_RUNNERS_CTE},
dl AS (SELECT co.*, ro.runner_id, ro.pickup_time, ro.distance, ro.duration, ro.cancellation
       FROM co JOIN ro ON co.order_id = ro.order_id WHERE ro.cancellation IS NULL)"""

CLEAN_CUSTOMER_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM co"
CLEAN_RUNNER_ORDERS_SQL = f"WITH {CLEAN_RUNNERS_CTE} SELECT * FROM ro"
ORDER_DELIVERIES_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_RUNNERS_CTE}
SELECT co.*, ro.runner_id, ro.pickup_time, ro.distance, ro.duration, ro.cancellation FROM co JOIN ro ON co.order_id = ro.order_id"""

ITEM_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS order_count FROM customer_orders"
UNIQUE_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_count FROM customer_orders"
DISTINCT_ORDER_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count FROM customer_orders"
DELIVERED_BY_RUNNER_SQL = f"""WITH {CLEAN_RUNNERS_CTE}
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS delivered_count FROM ro WHERE cancellation IS NULL GROUP BY runner_id"""
DELIVERED_BY_PRODUCT_SQL = f"""WITH {DELIVERED_CTE}
SELECT pizza_id, CAST(COUNT(pizza_id) AS BIGINT) AS delivered_count FROM dl GROUP BY pizza_id"""
PRODUCT_PIVOT_SQL = """SELECT customer_id, CAST(COUNT(*) FILTER (WHERE pizza_id = 1) AS BIGINT) AS meatlovers,
       CAST(COUNT(*) FILTER (WHERE pizza_id = 2) AS BIGINT) AS vegetarian FROM customer_orders GROUP BY customer_id"""
LARGEST_DELIVERY_SQL = f"""WITH {DELIVERED_CTE}
SELECT CAST(MAX(n) AS BIGINT) AS max_pizzas FROM (SELECT order_id, COUNT(customer_id) AS n FROM dl GROUP BY order_id)"""
CHANGED_VS_PLAIN_SQL = f"""WITH {DELIVERED_CTE}
SELECT customer_id, CAST(COUNT(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS BIGINT) AS change,
       CAST(COUNT(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS BIGINT) AS no_change
FROM dl GROUP BY customer_id"""
BOTH_CHANGES_SQL = f"""WITH {DELIVERED_CTE}
SELECT customer_id, CAST(COUNT(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT) AS both_count
FROM dl GROUP BY customer_id"""
BY_HOUR_SQL = f"""WITH g AS (SELECT CAST(hour(order_time) AS INTEGER) AS pizza_hour, COUNT(order_id) AS order_count
                  FROM customer_orders GROUP BY 1)
SELECT pizza_hour, CAST(order_count AS BIGINT) AS order_count,
       {round_ratio_sql('order_count * 100', '(SELECT SUM(order_count) FROM g)', 2, 'DECIMAL(5,2)')} AS volume_pct FROM g"""
BY_WEEKDAY_SQL = f"""WITH g AS (SELECT dayname(order_time) AS day_name, COUNT(order_id) AS order_count
                  FROM customer_orders GROUP BY 1)
SELECT day_name, CAST(order_count AS BIGINT) AS order_count,
       {round_ratio_sql('order_count * 100', '(SELECT SUM(order_count) FROM g)', 2, 'DECIMAL(5,2)')} AS volume_pct FROM g"""

WEEKLY_SIGNUPS_SQL = """SELECT CAST(trunc(date_diff('day', DATE '2021-01-01', registration_date) / 7) AS INTEGER) AS week_number,
       CAST(COUNT(*) AS BIGINT) AS runners_signed_up FROM runners GROUP BY 1"""
PICKUP_MINUTES_SQL = f"""WITH {DELIVERED_CTE}
SELECT runner_id, {round_ratio_sql('SUM(date_diff(' + "'second'" + ', order_time, pickup_time))', 'COUNT(date_diff(' + "'second'" + ', order_time, pickup_time)) * 60', 2, 'DECIMAL(10,2)')} AS avg_pickup_minutes
FROM dl WHERE pickup_time IS NOT NULL GROUP BY runner_id"""
PICKUP_MINUTES_BY_ORDER_SQL = f"""WITH {CLEAN_RUNNERS_CTE},
ot AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id HAVING MIN(order_time) IS NOT NULL),
r AS (SELECT ro.runner_id, date_diff('second', CAST(ot.order_time AS TIMESTAMP), ro.pickup_time) AS s
      FROM ro JOIN ot ON ro.order_id = ot.order_id WHERE ro.cancellation IS NULL AND ro.pickup_time IS NOT NULL)
SELECT runner_id, {round_ratio_sql('SUM(s)', 'COUNT(s) * 60', 2, 'DECIMAL(10,2)')} AS avg_pickup_minutes FROM r GROUP BY runner_id"""
PREP_TIME_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_RUNNERS_CTE}
SELECT co.order_id, CAST(COUNT(co.pizza_id) AS BIGINT) AS pizza_count,
       CAST(SUM(date_diff('second', co.order_time, ro.pickup_time)) AS BIGINT) AS time_gap
FROM co JOIN ro ON co.order_id = ro.order_id WHERE ro.pickup_time IS NOT NULL GROUP BY co.order_id"""
CUSTOMER_DISTANCE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_RUNNERS_CTE}
SELECT co.customer_id,
       concat_ws('', CAST({round_ratio_sql('SUM(ro.distance * 100)', 'COUNT(ro.distance) * 100', 2, 'DECIMAL(12,2)')} AS VARCHAR), 'km') AS dis_travelled
FROM co JOIN ro ON co.order_id = ro.order_id GROUP BY co.customer_id"""
DURATION_RANGE_SQL = f"""WITH {CLEAN_RUNNERS_CTE},
s AS (SELECT MAX(duration) AS hi, MIN(duration) AS lo FROM ro WHERE order_id IN (SELECT order_id FROM customer_orders))
SELECT CAST(hi AS VARCHAR) || 'Min' AS max_delivery_time, CAST(lo AS VARCHAR) || 'Min' AS min_delivery_time,
       CAST(hi - lo AS VARCHAR) || 'Min' AS delivery_diff_time FROM s"""
SPEED_SQL = f"""WITH {DELIVERED_CTE},
p AS (SELECT runner_id, order_id,
             CASE WHEN distance IS NOT NULL AND duration > 0
                  THEN (CAST(distance * 100 AS HUGEINT) * {60 * SPEED_SCALE}) // (CAST(duration AS HUGEINT) * 100) END AS r
      FROM dl)
SELECT runner_id, order_id, {round_ratio_sql('SUM(r)', f'COUNT(r) * {SPEED_SCALE}', 2, 'DECIMAL(10,2)')} AS avg_speed
FROM p GROUP BY runner_id, order_id"""
SUCCESS_RATE_SQL = f"""WITH {CLEAN_RUNNERS_CTE}
SELECT runner_id, CAST(COUNT(pickup_time) AS BIGINT) AS picked_up, CAST(COUNT(*) AS BIGINT) AS assigned,
       {truncated_percent_sql('COUNT(pickup_time)', 'COUNT(*)')} AS delivery_percentage
FROM ro GROUP BY runner_id"""
RATING_DISTRIBUTION_SQL = f"""WITH ro AS (SELECT DISTINCT order_id, runner_id FROM runner_orders WHERE runner_id IS NOT NULL),
r AS (SELECT ro.runner_id, t.rating FROM ro JOIN runner_ratings t ON ro.order_id = t.order_id)
SELECT runner_id,
       CAST(COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS BIGINT) AS ratings_in_range,
       CAST(COUNT(*) FILTER (WHERE rating = 1) AS BIGINT) AS rating_1, CAST(COUNT(*) FILTER (WHERE rating = 2) AS BIGINT) AS rating_2,
       CAST(COUNT(*) FILTER (WHERE rating = 3) AS BIGINT) AS rating_3, CAST(COUNT(*) FILTER (WHERE rating = 4) AS BIGINT) AS rating_4,
       CAST(COUNT(*) FILTER (WHERE rating = 5) AS BIGINT) AS rating_5,
       CAST(COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS BIGINT) AS out_of_range,
       CAST(COUNT(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS unrated,
       {round_ratio_sql('SUM(rating) FILTER (WHERE rating BETWEEN 1 AND 5)', 'COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5)', 2, 'DECIMAL(4,2)')} AS avg_rating
FROM r GROUP BY runner_id"""
WEEKDAY_HOUR_VOLUME_SQL = f"""WITH g AS (SELECT dayname(order_time) AS day_name, CAST(hour(order_time) AS INTEGER) AS pizza_hour,
                         COUNT(order_id) AS order_count FROM customer_orders GROUP BY 1, 2)
SELECT day_name, pizza_hour, CAST(order_count AS BIGINT) AS order_count,
       {round_ratio_sql('order_count * 100', '(SELECT SUM(order_count) FROM g)', 2, 'DECIMAL(5,2)')} AS volume_pct FROM g"""

SPEED_BY_WEEK_SQL = f"""WITH {CLEAN_RUNNERS_CTE},
d AS (SELECT DISTINCT * FROM ro WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND distance IS NOT NULL AND duration > 0),
s AS (SELECT runner_id, MIN(registration_date) AS since FROM runners GROUP BY 1)
SELECT runner_id, CAST(floor(date_diff('day', since, CAST(pickup_time AS DATE)) / 7.0) AS INTEGER) AS service_week,
       COUNT(*) AS deliveries, AVG(60.0 * CAST(distance AS DOUBLE) / duration) AS avg_speed
FROM d JOIN s USING (runner_id) WHERE since IS NOT NULL GROUP BY 1, 2"""

PREP_BY_SIZE_SQL = f"""WITH {CLEAN_RUNNERS_CTE},
each AS (SELECT o.order_id, o.n, date_diff('second', o.t, MIN(ro.pickup_time)) / 60.0 AS minutes
         FROM (SELECT order_id, COUNT(pizza_id) AS n, MIN(CAST(order_time AS TIMESTAMP)) AS t FROM customer_orders GROUP BY 1) o
         JOIN ro ON o.order_id = ro.order_id WHERE ro.pickup_time IS NOT NULL AND o.t IS NOT NULL GROUP BY o.order_id, o.n, o.t)
SELECT n AS pizza_count, COUNT(*) AS orders, AVG(minutes) AS avg_prep_minutes FROM each GROUP BY n"""

CUSTOMER_PROFILE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_RUNNERS_CTE},
placed AS (SELECT order_id, MIN(order_time) AS placed FROM co GROUP BY 1),
d AS (SELECT DISTINCT * FROM ro WHERE cancellation IS NULL),
c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS pizzas, MAX(order_time) AS last_order_time FROM co GROUP BY 1),
t AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n, CAST(SUM(distance) AS DOUBLE) / COUNT(distance) AS km, AVG(date_diff('second', placed, pickup_time)) / 60 AS wait
      FROM (SELECT DISTINCT customer_id, order_id FROM co) JOIN d USING (order_id) JOIN placed USING (order_id) GROUP BY 1)
SELECT c.customer_id, orders, pizzas, coalesce(n, 0) AS delivered_orders, last_order_time, km AS avg_distance, wait AS avg_wait_minutes
FROM c LEFT JOIN t ON c.customer_id IS NOT DISTINCT FROM t.customer_id"""
# Couriers out at each moment at which one leaves, and at each midnight, counted directly.
FLEET_PEAK_LOAD_SQL = f"""WITH {CLEAN_RUNNERS_CTE},
t AS (SELECT DISTINCT runner_id, pickup_time AS s, pickup_time + duration * INTERVAL 1 MINUTE AS e FROM ro
      WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration > 0),
m AS (SELECT s AS moment FROM t UNION SELECT date_trunc('day', e) FROM t WHERE date_trunc('day', e) > s AND date_trunc('day', e) < e),
n AS (SELECT moment, COUNT(DISTINCT runner_id) AS load FROM m JOIN t ON s <= moment AND moment < e GROUP BY 1)
SELECT CAST(moment AS DATE) AS day, MAX(load) AS peak_couriers, arg_max(moment, (load, -epoch_us(moment))) AS peak_start FROM n GROUP BY 1"""
