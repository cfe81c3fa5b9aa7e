"""Diner loyalty: spend, visits, favourite dishes, and points around the join date.

Queries over the sales log alone aggregate it in one pass, reading only the
columns they need. Queries that meet ``members`` start from
:func:`daily_purchases`, which collapses the log to one row per diner, day
and product with a purchase count. Diners are skewed (a few buy very often),
and this partial aggregate is combined map-side, so the join that follows
sees at most one row per diner, day and product however hot the diner is.
Repeated purchases are expanded again only in the few rows a query returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.sql import MENU_SQL
from tillroll.functions.text import lookup
from tillroll.operators.ranking import first_by, keep_top_ties
from tillroll.plans.jobs import tables_job
from tillroll.sources.fixed import MENU, MENU_NAMES, MENU_PRICES

PROMO_CUTOFF = dt.date(2021, 1, 31)
PROMO_DAYS = 6
SUSHI = "sushi"


def daily_purchases(sales: DataFrame) -> DataFrame:
    """One row per customer, order date and product id with ``n`` purchases (NULLs form groups).

    Applied to its own output it sums the counts, so a stored daily table can
    stand in for the raw sales log in every query of this module.
    """
    n = F.sum("n") if "n" in sales.columns else F.count(F.lit(1))
    return sales.groupBy("customer_id", "order_date", "product_id").agg(n.cast("bigint").alias("n"))


def _on_menu(daily: DataFrame) -> DataFrame:
    pid = F.col("product_id")
    return daily.filter(pid.isin(*MENU)).withColumn("product_name", lookup(MENU_NAMES, pid)).withColumn("price", lookup(MENU_PRICES, pid))


def _repeat(df: DataFrame, count: str = "n") -> DataFrame:
    """Expand a counted row back into ``count`` identical rows."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count)))).drop("_copy")


def _points_rate(product_name) -> "F.Column":
    return F.when(product_name == SUSHI, 20).otherwise(10)


def _purchases(sales: DataFrame) -> "F.Column":
    """Purchases a row stands for: its ``n`` in a daily table, else 1."""
    return F.col("n") if "n" in sales.columns else F.lit(1)


def total_spend(sales: DataFrame) -> DataFrame:
    """Total menu spend per diner; off-menu and NULL products are ignored.

    One aggregation straight from the sales log: dates play no part, so
    they are neither read nor shuffled.
    """
    d = _on_menu(sales)
    return d.groupBy("customer_id").agg(F.sum(F.col("price") * _purchases(sales)).cast("bigint").alias("total_price"))


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct days each diner bought anything (0 when every date is NULL)."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").cast("bigint").alias("days_count"))


def first_item(sales: DataFrame) -> DataFrame:
    """One product per diner: earliest date, then smallest product id, NULL ids last."""
    dated = sales.filter(F.col("order_date").isNotNull())
    return first_by(dated, ["customer_id"], [F.col("order_date")], ["product_id"]).select("customer_id", F.col("product_id").cast("int"))


def item_popularity(sales: DataFrame) -> DataFrame:
    """Purchases of every product id (NULL forms a group), most bought first."""
    counts = sales.groupBy("product_id").agg(F.sum(_purchases(sales)).cast("bigint").alias("prod_count"))
    return counts.select("prod_count", "product_id").orderBy(F.desc("prod_count"), F.asc_nulls_last("product_id"))


def favourite_item(sales: DataFrame) -> DataFrame:
    """Each diner's most bought menu items, ties kept."""
    d = _on_menu(sales)
    counts = d.groupBy("customer_id", "product_name").agg(F.sum(_purchases(sales)).alias("bought"))
    return keep_top_ties(counts, ["customer_id"], "bought").select("customer_id", "product_name")


def _member_pairs(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Counted menu purchases paired with every sign-up row of the same diner."""
    d = _on_menu(daily_purchases(sales))
    m = members.select("customer_id", "join_date")
    return d.join(m, "customer_id")


def _nearest_visit(sales: DataFrame, members: DataFrame, after: bool) -> DataFrame:
    pairs = _member_pairs(sales, members)
    if after:
        pairs = pairs.filter(F.col("order_date") > F.col("join_date"))
        edge = pairs.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    else:
        pairs = pairs.filter(F.col("order_date") < F.col("join_date"))
        edge = pairs.groupBy("customer_id").agg(F.max("order_date").alias("order_date"))
    kept = pairs.join(edge, ["customer_id", "order_date"])
    return _repeat(kept).select("customer_id", "product_name")


def first_after_join(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought on each member's first visit strictly after joining; ties, repeats and double sign-ups kept."""
    return _nearest_visit(sales, members, after=True)


def last_before_join(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought on each member's last visit strictly before joining; ties and repeats kept."""
    return _nearest_visit(sales, members, after=False)


def spend_before_join(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Spend and item count of each member before joining, once per qualifying sign-up row."""
    pairs = _member_pairs(sales, members).filter(F.col("order_date") < F.col("join_date"))
    return pairs.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("n")).cast("bigint").alias("amount_spent"),
        F.sum("n").cast("bigint").alias("total_items"),
    ).select("amount_spent", "total_items", "customer_id")


def points(sales: DataFrame) -> DataFrame:
    """10 points per currency unit, 20 on sushi, for every diner."""
    d = _on_menu(sales)
    pts = F.col("price") * _points_rate(F.col("product_name")) * _purchases(sales)
    return d.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("points"))


def promo_points(sales: DataFrame, members: DataFrame, cutoff: dt.date = PROMO_CUTOFF, promo_days: int = PROMO_DAYS) -> DataFrame:
    """Members' points up to ``cutoff``, with 20 per unit on everything in the first week after joining."""
    pairs = _member_pairs(sales, members).filter(F.col("order_date") <= F.lit(cutoff))
    in_week = F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), promo_days))
    rate = F.when(in_week, 20).otherwise(_points_rate(F.col("product_name")))
    return pairs.groupBy("customer_id").agg(F.sum(F.col("price") * rate * F.col("n")).cast("bigint").alias("points"))


def customer_summary(sales: DataFrame, members: DataFrame) -> DataFrame:
    """One profile row per diner: spend, points, visit days, first product and earliest join date.

    Two aggregation levels (diner and day, then diner) cover all four
    measures with one shuffle of the sales log.
    """
    d = daily_purchases(sales)
    pid = F.col("product_id")
    price = F.when(pid.isin(*MENU), lookup(MENU_PRICES, pid))
    rate = _points_rate(lookup(MENU_NAMES, pid))
    per_day = d.groupBy("customer_id", "order_date").agg(
        F.sum(price * F.col("n")).alias("spend"),
        F.sum(price * rate * F.col("n")).alias("pts"),
        F.min(F.struct(pid.isNull().alias("_null"), pid.alias("product_id"))).alias("_first"),
    )
    first = F.min(F.when(F.col("order_date").isNotNull(), F.struct(F.col("order_date"), F.col("_first"))))
    per_diner = per_day.groupBy("customer_id").agg(
        F.sum("spend").cast("bigint").alias("total_price"),
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("points"),
        F.count("order_date").cast("bigint").alias("days_count"),
        first.alias("_f"),
    )
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    return per_diner.join(joined, "customer_id", "left").select(
        "customer_id", "total_price", "points", "days_count",
        F.col("_f._first.product_id").cast("int").alias("first_product_id"), "join_date",
    )


def membership_effect(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly visits and spend of members and others, to decide whether the programme pays.

    A purchase is a member's from the diner's earliest join date on. Sales shrink to diner-days before they meet members.
    """
    days = _on_menu(sales).filter("order_date is not null").groupBy("customer_id", "order_date").agg(
        F.count("*").alias("items"), F.sum("price").alias("spend")
    )
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("since"))
    is_member = F.coalesce(F.col("order_date") >= F.col("since"), F.lit(False))
    return days.join(joined, "customer_id", "left").groupBy(F.trunc("order_date", "month").alias("month_start"), is_member.alias("is_member")).agg(
        F.count_distinct("customer_id").alias("diners"), F.count("*").alias("visits"), F.sum("items").alias("items"),
        F.sum("spend").cast("bigint").alias("spend"), (F.sum("spend").cast("double") / F.count("*")).alias("spend_per_visit"),
    )


def visit_streaks(sales: DataFrame, max_gap: int = 7) -> DataFrame:
    """Each diner's streaks of visits that follow each other within ``max_gap`` days.

    Sales collapse to one row per diner and day first, so windows are bounded by the calendar.
    """
    days = sales.filter("order_date is not null").groupBy("customer_id", "order_date").agg(F.sum(_purchases(sales)).alias("items"))
    diner = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.datediff("order_date", F.lag("order_date").over(diner)) > max_gap, F.lit(True))
    streaks = days.withColumn("starts", starts.cast("int")).withColumn("streak", F.sum("starts").over(diner))
    return streaks.groupBy("customer_id", "streak").agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"), F.count("*").alias("visit_days"), F.sum("items").cast("bigint").alias("items")
    ).drop("streak")


membership_effect_job = tables_job(membership_effect, "diner_sales", "members")
visit_streaks_job = tables_job(visit_streaks, "diner_sales")
total_spend_job = tables_job(total_spend, "diner_sales")
visit_days_job = tables_job(visit_days, "diner_sales")
first_item_job = tables_job(first_item, "diner_sales")
item_popularity_job = tables_job(item_popularity, "diner_sales")
favourite_item_job = tables_job(favourite_item, "diner_sales")
first_after_join_job = tables_job(first_after_join, "diner_sales", "members")
last_before_join_job = tables_job(last_before_join, "diner_sales", "members")
spend_before_join_job = tables_job(spend_before_join, "diner_sales", "members")
points_job = tables_job(points, "diner_sales")
promo_points_job = tables_job(promo_points, "diner_sales", "members")
customer_summary_job = tables_job(customer_summary, "diner_sales", "members")


# DuckDB statements over the raw tables that state what each query returns.
TOTAL_SPEND_SQL = f"""
WITH {MENU_SQL}
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_price
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS days_count
FROM diner_sales GROUP BY customer_id
"""

FIRST_ITEM_SQL = """
SELECT customer_id, CAST(product_id AS INTEGER) AS product_id FROM (
  SELECT customer_id, product_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id NULLS LAST) AS rn
  FROM diner_sales WHERE order_date IS NOT NULL
) WHERE rn = 1
"""

ITEM_POPULARITY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS prod_count, product_id
FROM diner_sales GROUP BY product_id ORDER BY prod_count DESC
"""

FAVOURITE_ITEM_SQL = f"""
WITH {MENU_SQL},
counts AS (
  SELECT s.customer_id, m.product_name, COUNT(*) AS bought
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name
)
SELECT customer_id, product_name FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY bought DESC) AS rk FROM counts
) WHERE rk = 1
"""

FIRST_AFTER_JOIN_SQL = f"""
WITH {MENU_SQL},
pairs AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  JOIN members j ON s.customer_id = j.customer_id
  WHERE s.order_date > j.join_date
)
SELECT customer_id, product_name FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS rk FROM pairs
) WHERE rk = 1
"""

LAST_BEFORE_JOIN_SQL = f"""
WITH {MENU_SQL},
pairs AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  JOIN members j ON s.customer_id = j.customer_id
  WHERE s.order_date < j.join_date
)
SELECT customer_id, product_name FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) AS rk FROM pairs
) WHERE rk = 1
"""

SPEND_BEFORE_JOIN_SQL = f"""
WITH {MENU_SQL}
SELECT CAST(SUM(m.price) AS BIGINT) AS amount_spent, CAST(COUNT(*) AS BIGINT) AS total_items, s.customer_id
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
JOIN members j ON s.customer_id = j.customer_id
WHERE s.order_date < j.join_date
GROUP BY s.customer_id
"""

POINTS_SQL = f"""
WITH {MENU_SQL}
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""

PROMO_POINTS_SQL = f"""
WITH {MENU_SQL}
SELECT s.customer_id,
       CAST(SUM(CASE WHEN s.order_date BETWEEN j.join_date AND j.join_date + INTERVAL 6 DAY THEN m.price * 20
                     WHEN m.product_name = 'sushi' THEN m.price * 20
                     ELSE m.price * 10 END) AS BIGINT) AS points
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
JOIN members j ON s.customer_id = j.customer_id
WHERE s.order_date <= DATE '2021-01-31'
GROUP BY s.customer_id
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {MENU_SQL},
diners AS (SELECT DISTINCT customer_id FROM diner_sales),
spend AS (
  SELECT s.customer_id, SUM(m.price) AS total_price,
         SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS points
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id
),
days AS (SELECT customer_id, COUNT(DISTINCT order_date) AS days_count FROM diner_sales GROUP BY customer_id),
firsts AS (
  SELECT customer_id, product_id FROM (
    SELECT customer_id, product_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id NULLS LAST) AS rn
    FROM diner_sales WHERE order_date IS NOT NULL) WHERE rn = 1
),
joined AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT d.customer_id, CAST(sp.total_price AS BIGINT) AS total_price, CAST(COALESCE(sp.points, 0) AS BIGINT) AS points,
       CAST(dy.days_count AS BIGINT) AS days_count, CAST(f.product_id AS INTEGER) AS first_product_id, j.join_date
FROM diners d
LEFT JOIN spend sp ON d.customer_id = sp.customer_id
LEFT JOIN days dy ON d.customer_id = dy.customer_id
LEFT JOIN firsts f ON d.customer_id = f.customer_id
LEFT JOIN joined j ON d.customer_id = j.customer_id
"""

MEMBERSHIP_EFFECT_SQL = """WITH p AS (
  SELECT s.customer_id, s.order_date, CASE product_id WHEN 1 THEN 10 WHEN 2 THEN 15 ELSE 12 END AS price,
         EXISTS (SELECT 1 FROM members m WHERE m.customer_id = s.customer_id AND m.join_date <= s.order_date) AS is_member
  FROM diner_sales s WHERE product_id IN (1, 2, 3) AND order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, is_member, COUNT(DISTINCT customer_id) AS diners,
       COUNT(DISTINCT (customer_id, order_date)) AS visits, COUNT(*) AS items, CAST(SUM(price) AS BIGINT) AS spend,
       SUM(price) / COUNT(DISTINCT (customer_id, order_date)) AS spend_per_visit
FROM p GROUP BY 1, 2"""

VISIT_STREAKS_SQL = """WITH d AS (SELECT customer_id, order_date, COUNT(*) AS items FROM diner_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN order_date - lag(order_date) OVER w <= 7 THEN 0 ELSE 1 END AS starts FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY customer_id ORDER BY order_date) AS streak FROM g)
SELECT customer_id, MIN(order_date) AS first_day, MAX(order_date) AS last_day, COUNT(*) AS visit_days, CAST(SUM(items) AS BIGINT) AS items
FROM s GROUP BY customer_id, streak"""
