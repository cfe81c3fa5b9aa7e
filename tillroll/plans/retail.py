"""Retail weekly sales: cleaning the slices, then calendar, share and gap reports.

:func:`clean_weekly_sales` is a single projection (no shuffle). More data
means more markets rather than more weeks, so per-year and per-month groups
are few and large: every report aggregates with partial aggregation first,
and shares are windows over the aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import has_iso_week_53, parse_day_month_year, weekday_name, weekday_number
from tillroll.functions.numeric import millions_text, round_ratio, truncated_div
from tillroll.functions.sql import round_ratio_sql
from tillroll.functions.text import missing_to_null
from tillroll.operators.gaps import missing_numbers
from tillroll.operators.shares import share_of_total
from tillroll.plans.jobs import stored_job, tables_job

UNKNOWN = "unknown"
# Segment decoding: last character gives the age band, first the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
RETAIL = "Retail"
CLEAN_COLUMNS = [
    "week_date", "week_num", "month_num", "calendar_year", "region", "platform", "segment",
    "age_band", "demographic", "customer_type", "transactions", "sales", "avg_transaction",
]
CHANGE_DATE = dt.date(2020, 6, 15)
CHANGE_WEEKS = 4


def _decode(c, mapping: dict):
    out = None
    for k, v in mapping.items():
        out = (F.when(c == k, v) if out is None else out.when(c == k, v))
    return out.otherwise(UNKNOWN)


def clean_weekly_sales(sales: DataFrame, week: str = "iso", avg_scale: int = 0) -> DataFrame:
    """Typed weekly slices with week number, month, year, decoded segment and average transaction.

    ``week="iso"`` numbers weeks by ISO week; ``week="ordinal"`` numbers
    seven-day blocks counted from 1 January (``(day of year - 1) div 7 + 1``).
    ``avg_scale=0`` stores the average transaction truncated to a whole
    number; a positive scale rounds it half away from zero to that many
    decimals instead.
    """
    if week not in ("iso", "ordinal"):
        raise ValueError(f"week must be 'iso' or 'ordinal', not {week!r}")
    day = parse_day_month_year(F.col("week_date"))
    week_num = F.weekofyear(day) if week == "iso" else (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")
    segment = F.coalesce(missing_to_null(F.col("segment")), F.lit(UNKNOWN))
    tx = F.col("transactions")
    avg = truncated_div(F.col("sales"), tx) if avg_scale == 0 else round_ratio(F.col("sales"), tx, avg_scale, f"decimal(38,{avg_scale})")
    return sales.select(
        day.alias("week_date"),
        week_num.alias("week_num"),
        F.month(day).alias("month_num"),
        F.year(day).alias("calendar_year"),
        "region", "platform",
        segment.alias("segment"),
        _decode(F.substring(segment, -1, 1), AGE_BANDS).alias("age_band"),
        _decode(F.substring(segment, 1, 1), DEMOGRAPHICS).alias("demographic"),
        "customer_type", "transactions", "sales",
        avg.alias("avg_transaction"),
    )


def weekday(clean: DataFrame) -> DataFrame:
    """Weekday number (Sunday 0) and lower-case name of every row's week date."""
    d = F.col("week_date")
    return clean.select("week_date", weekday_number(d).alias("day_num"), F.lower(weekday_name(d)).alias("day_name"))


def missing_weeks_52(clean: DataFrame) -> DataFrame:
    """Per year, the ISO weeks 1-52 with no slice (an empty array when none is missing)."""
    dated = clean.filter(F.col("week_date").isNotNull())
    return missing_numbers(dated, [F.year("week_date")], F.col("week_num"), 1, 52, ["date_year"], "missing_weeks")


def missing_weeks_53(clean: DataFrame) -> DataFrame:
    """Per year, the week numbers 1-53 with no slice; complete years are left out."""
    dated = clean.filter(F.col("week_date").isNotNull())
    gaps = missing_numbers(dated, [F.year("week_date")], F.col("week_num"), 1, 53, ["year"], "missing_week_nums")
    return gaps.filter(F.size("missing_week_nums") > 0)


def weekly_gap_report(clean: DataFrame) -> DataFrame:
    """Per market, year and platform: ISO weeks without a slice (53 only in years that have it)."""
    dated = clean.filter(F.col("week_date").isNotNull())
    keys = [F.col("region"), F.year("week_date"), F.col("platform")]
    top = F.when(has_iso_week_53(F.col("year")), 53).otherwise(52)
    gaps = missing_numbers(dated, keys, F.col("week_num"), 1, top, ["region", "year", "platform"], "missing_weeks")
    return gaps.withColumn("missing_count", F.size("missing_weeks")).filter(F.col("missing_count") > 0)


def yearly_transactions(clean: DataFrame) -> DataFrame:
    """Transactions per calendar year in millions, as text such as ``1.50m``."""
    agg = clean.groupBy(F.year("week_date").alias("year")).agg(F.sum("transactions").alias("t"))
    return agg.select("year", millions_text(F.col("t")).alias("total_transactions"))


def region_month_sales(clean: DataFrame) -> DataFrame:
    """Sales per region and month number (years pooled) in millions, as text."""
    agg = clean.groupBy("region", "month_num").agg(F.sum("sales").alias("s"))
    return agg.select("region", "month_num", millions_text(F.col("s")).alias("total_sales"))


def platform_transactions(clean: DataFrame, measure: str = "rows") -> DataFrame:
    """Per platform, slices with a transaction figure (``measure="rows"``) or the summed transactions (``"sum"``)."""
    if measure not in ("rows", "sum"):
        raise ValueError(f"measure must be 'rows' or 'sum', not {measure!r}")
    value = F.count("transactions") if measure == "rows" else F.sum("transactions").cast("bigint")
    return clean.groupBy("platform").agg(value.alias("trans_count"))


def platform_share(clean: DataFrame) -> DataFrame:
    """Each platform's share of sales per year and month."""
    keyed = clean.withColumn("date_year", F.year("week_date"))
    return share_of_total(keyed, ["date_year", "month_num", "platform"], ["date_year", "month_num"], "sales", "platform_percen")


def demographic_share(clean: DataFrame) -> DataFrame:
    """Each demographic's share of sales per year."""
    keyed = clean.withColumn("year_date", F.year("week_date"))
    return share_of_total(keyed, ["year_date", "demographic"], ["year_date"], "sales", "demo_percen")


def segment_contribution(clean: DataFrame) -> DataFrame:
    """Share of Retail sales by age band and demographic, largest first."""
    retail = clean.filter(F.col("platform") == RETAIL)
    shares = share_of_total(retail, ["age_band", "demographic"], [], "sales", "age_demo_retail_percen")
    return shares.orderBy(F.desc_nulls_last("age_demo_retail_percen"), "age_band", "demographic")


def avg_transaction(clean: DataFrame) -> DataFrame:
    """Per year and platform: ratio of summed sales to summed transactions, and the mean stored row average."""
    agg = clean.groupBy(F.year("week_date").alias("year_date"), "platform").agg(
        F.sum("sales").alias("s"), F.sum("transactions").alias("t"),
        F.sum("avg_transaction").alias("sa"), F.count("avg_transaction").alias("na"),
    )
    return agg.select(
        "year_date", "platform",
        round_ratio(F.col("s"), F.col("t"), 2, "decimal(20,2)").alias("without_avg_transc_col"),
        round_ratio(F.col("sa"), F.col("na"), 2, "decimal(20,2)").alias("with_avg_transc_col"),
    )


def before_after_impact(clean: DataFrame, change_date: dt.date = CHANGE_DATE, weeks: int = CHANGE_WEEKS) -> DataFrame:
    """Sales in the ``weeks`` weeks before ``change_date`` against the ``weeks`` weeks from it.

    Rows: the whole business (``dimension`` 'all'), then each region,
    platform, age band, demographic and customer type. One pass with
    grouping sets; ``pct_change`` is exact, rounded to two decimals, NULL
    when there were no sales before.
    """
    lo = change_date - dt.timedelta(weeks=weeks)
    hi = change_date + dt.timedelta(weeks=weeks)
    d = F.col("week_date")
    window = clean.filter((d >= F.lit(lo)) & (d < F.lit(hi)))
    period = window.withColumn("_before", d < F.lit(change_date))
    dims = ["region", "platform", "age_band", "demographic", "customer_type"]
    agg = period.groupingSets([[]] + [[c] for c in dims], *dims).agg(
        F.sum(F.when(F.col("_before"), F.col("sales"))).alias("before_sales"),
        F.sum(F.when(~F.col("_before"), F.col("sales"))).alias("after_sales"),
        F.grouping_id(*dims).alias("_g"),
    )
    full = (1 << len(dims)) - 1
    dim_name = F.when(F.col("_g") == full, F.lit("all"))
    dim_value = F.when(F.col("_g") == full, F.lit("all"))
    for i, c in enumerate(dims):
        bit = 1 << (len(dims) - 1 - i)
        dim_name = dim_name.when(F.col("_g") == full - bit, F.lit(c))
        dim_value = dim_value.when(F.col("_g") == full - bit, F.col(c))
    b = F.coalesce(F.col("before_sales"), F.lit(0))
    a = F.coalesce(F.col("after_sales"), F.lit(0))
    return agg.select(
        dim_name.alias("dimension"), dim_value.alias("value"),
        b.cast("bigint").alias("before_sales"), a.cast("bigint").alias("after_sales"),
        (a - b).cast("bigint").alias("variance"),
        round_ratio((a - b) * 100, b, 2, "decimal(12,2)").alias("pct_change"),
    )


def platform_growth(clean: DataFrame) -> DataFrame:
    """Week-on-week sales growth per market and platform, for the weekly report.

    Each week's total is compared with the same market and platform's total
    for the week exactly seven days earlier (NULL markets or platforms match
    each other). ``growth_pct`` is ``100 * (sales - prev) / prev`` rounded to
    two decimals, NULL when the earlier week has no slice or a zero or NULL
    total. The shifted self-join runs over weekly totals (markets x
    platforms x weeks), never over slices.
    """
    keys = ["region", "platform", "week_date"]
    weekly = clean.filter(F.col("week_date").isNotNull()).groupBy(*keys).agg(F.sum("sales").cast("bigint").alias("sales"))
    prev = weekly.select(
        F.col("region").alias("_r"), F.col("platform").alias("_p"), F.date_add("week_date", 7).alias("_w"), F.col("sales").alias("prev_week_sales")
    )
    on = weekly["region"].eqNullSafe(prev["_r"]) & weekly["platform"].eqNullSafe(prev["_p"]) & (weekly["week_date"] == prev["_w"])
    j = weekly.join(prev, on, "left")
    growth = round_ratio((F.col("sales") - F.col("prev_week_sales")) * 100, F.col("prev_week_sales"), 2, "decimal(20,2)")
    return j.select(*keys, "sales", "prev_week_sales", growth.alias("growth_pct"))


def _from_raw(fn):
    def run(sales: DataFrame) -> DataFrame:
        return fn(clean_weekly_sales(sales))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


clean_weekly_sales_job = stored_job(clean_weekly_sales, "clean_weekly_sales", "weekly_sales", partition_by="calendar_year")
weekday_job = tables_job(_from_raw(weekday), "weekly_sales")
missing_weeks_52_job = tables_job(_from_raw(missing_weeks_52), "weekly_sales")
missing_weeks_53_job = tables_job(_from_raw(missing_weeks_53), "weekly_sales")
weekly_gap_report_job = tables_job(_from_raw(weekly_gap_report), "weekly_sales")
yearly_transactions_job = tables_job(_from_raw(yearly_transactions), "weekly_sales")
region_month_sales_job = tables_job(_from_raw(region_month_sales), "weekly_sales")
platform_transactions_job = tables_job(platform_transactions, "weekly_sales")
platform_share_job = tables_job(_from_raw(platform_share), "weekly_sales")
demographic_share_job = tables_job(_from_raw(demographic_share), "weekly_sales")
segment_contribution_job = tables_job(_from_raw(segment_contribution), "weekly_sales")
avg_transaction_job = tables_job(_from_raw(avg_transaction), "weekly_sales")
before_after_impact_job = tables_job(_from_raw(before_after_impact), "weekly_sales")
platform_growth_job = tables_job(_from_raw(platform_growth), "weekly_sales")


# DuckDB statements over the raw tables that state what each query returns.

def _dmy(group: int) -> str:
    return "regexp_extract(trim(week_date), '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', " + str(group) + ")"


_WEEK_DATE_SQL = (
    f"CASE WHEN regexp_full_match(trim(week_date), '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN TRY_CAST("
    f"concat_ws('-', CAST(CASE WHEN CAST({_dmy(3)} AS INTEGER) < 70 THEN 2000 + CAST({_dmy(3)} AS INTEGER) "
    f"ELSE 1900 + CAST({_dmy(3)} AS INTEGER) END AS VARCHAR), lpad({_dmy(2)}, 2, '0'), lpad({_dmy(1)}, 2, '0')) AS DATE) END"
)
CLEAN_SALES_CTE = f"""p AS (SELECT *, {_WEEK_DATE_SQL} AS wd,
                  coalesce(CASE WHEN segment IS NULL OR lower(trim(segment)) IN ('', 'null') THEN NULL ELSE segment END, 'unknown') AS seg
           FROM weekly_sales),
cws AS (
  SELECT wd AS week_date, CAST(weekofyear(wd) AS INTEGER) AS week_num, CAST(month(wd) AS INTEGER) AS month_num,
         CAST(year(wd) AS INTEGER) AS calendar_year, region, platform, seg AS segment,
         CASE right(seg, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(seg, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales,
         CASE WHEN transactions <> 0 THEN CAST(trunc(CAST(sales AS HUGEINT) / transactions) AS BIGINT) END AS avg_transaction
  FROM p)"""

CLEAN_WEEKLY_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM cws"
WEEKDAY_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT week_date, CAST(dayofweek(week_date) AS INTEGER) AS day_num, lower(dayname(week_date)) AS day_name FROM cws"""
MISSING_WEEKS_52_SQL = f"""WITH {CLEAN_SALES_CTE},
y AS (SELECT CAST(year(week_date) AS INTEGER) AS date_year, list(DISTINCT week_num) AS seen FROM cws WHERE week_date IS NOT NULL GROUP BY 1)
SELECT date_year, CAST(list_sort(list_filter(generate_series(1, 52), lambda w: NOT list_contains(seen, w))) AS INTEGER[]) AS missing_weeks FROM y"""
MISSING_WEEKS_53_SQL = f"""WITH {CLEAN_SALES_CTE},
y AS (SELECT CAST(year(week_date) AS INTEGER) AS year, list(DISTINCT week_num) AS seen FROM cws WHERE week_date IS NOT NULL GROUP BY 1),
m AS (SELECT year, CAST(list_sort(list_filter(generate_series(1, 53), lambda w: NOT list_contains(seen, w))) AS INTEGER[]) AS missing_week_nums FROM y)
SELECT * FROM m WHERE len(missing_week_nums) > 0"""
WEEKLY_GAP_REPORT_SQL = f"""WITH {CLEAN_SALES_CTE},
y AS (SELECT region, CAST(year(week_date) AS INTEGER) AS year, platform, list(DISTINCT week_num) AS seen FROM cws WHERE week_date IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT region, year, platform,
             CAST(list_sort(list_filter(generate_series(1, CASE WHEN weekofyear(make_date(year, 12, 28)) = 53 THEN 53 ELSE 52 END),
                                        lambda w: NOT list_contains(seen, w))) AS INTEGER[]) AS missing_weeks FROM y)
SELECT region, year, platform, missing_weeks, CAST(len(missing_weeks) AS INTEGER) AS missing_count FROM m WHERE len(missing_weeks) > 0"""
YEARLY_TRANSACTIONS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT CAST(year(week_date) AS INTEGER) AS year, CAST({round_ratio_sql('SUM(transactions)', '1000000', 2, 'DECIMAL(38,2)')} AS VARCHAR) || 'm' AS total_transactions
FROM cws GROUP BY 1"""
REGION_MONTH_SALES_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT region, month_num, CAST({round_ratio_sql('SUM(sales)', '1000000', 2, 'DECIMAL(38,2)')} AS VARCHAR) || 'm' AS total_sales
FROM cws GROUP BY 1, 2"""
PLATFORM_TRANSACTIONS_SQL = "SELECT platform, CAST(COUNT(transactions) AS BIGINT) AS trans_count FROM weekly_sales GROUP BY platform"
PLATFORM_SHARE_SQL = f"""WITH {CLEAN_SALES_CTE},
g AS (SELECT CAST(year(week_date) AS INTEGER) AS date_year, month_num, platform, SUM(sales) AS s FROM cws GROUP BY 1, 2, 3),
t AS (SELECT *, SUM(s) OVER (PARTITION BY date_year, month_num) AS whole FROM g)
SELECT date_year, month_num, platform, {round_ratio_sql('s * 100', 'whole', 2, 'DECIMAL(6,2)')} AS platform_percen FROM t"""
DEMOGRAPHIC_SHARE_SQL = f"""WITH {CLEAN_SALES_CTE},
g AS (SELECT CAST(year(week_date) AS INTEGER) AS year_date, demographic, SUM(sales) AS s FROM cws GROUP BY 1, 2),
t AS (SELECT *, SUM(s) OVER (PARTITION BY year_date) AS whole FROM g)
SELECT year_date, demographic, {round_ratio_sql('s * 100', 'whole', 2, 'DECIMAL(6,2)')} AS demo_percen FROM t"""
SEGMENT_CONTRIBUTION_SQL = f"""WITH {CLEAN_SALES_CTE},
g AS (SELECT age_band, demographic, SUM(sales) AS s FROM cws WHERE platform = 'Retail' GROUP BY 1, 2),
t AS (SELECT *, SUM(s) OVER () AS whole FROM g)
SELECT age_band, demographic, {round_ratio_sql('s * 100', 'whole', 2, 'DECIMAL(6,2)')} AS age_demo_retail_percen FROM t
ORDER BY age_demo_retail_percen DESC NULLS LAST"""
AVG_TRANSACTION_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT CAST(year(week_date) AS INTEGER) AS year_date, platform,
       {round_ratio_sql('SUM(sales)', 'SUM(transactions)', 2, 'DECIMAL(20,2)')} AS without_avg_transc_col,
       {round_ratio_sql('SUM(avg_transaction)', 'COUNT(avg_transaction)', 2, 'DECIMAL(20,2)')} AS with_avg_transc_col
FROM cws GROUP BY 1, 2"""
_DIMS = ["region", "platform", "age_band", "demographic", "customer_type"]
_DIM_CASE = " ".join(f"WHEN {31 - (1 << (4 - i))} THEN '{c}'" for i, c in enumerate(_DIMS))
_VAL_CASE = " ".join(f"WHEN {31 - (1 << (4 - i))} THEN {c}" for i, c in enumerate(_DIMS))
BEFORE_AFTER_IMPACT_SQL = f"""WITH {CLEAN_SALES_CTE},
w AS (SELECT *, week_date < DATE '2020-06-15' AS before FROM cws WHERE week_date >= DATE '2020-05-18' AND week_date < DATE '2020-07-13'),
g AS (SELECT grouping({', '.join(_DIMS)}) AS gid, {', '.join(_DIMS)},
             coalesce(SUM(CASE WHEN before THEN sales END), 0) AS b, coalesce(SUM(CASE WHEN NOT before THEN sales END), 0) AS a
      FROM w GROUP BY GROUPING SETS ((), {', '.join(f'({c})' for c in _DIMS)}))
SELECT CASE gid WHEN 31 THEN 'all' {_DIM_CASE} END AS dimension, CASE gid WHEN 31 THEN 'all' {_VAL_CASE} END AS value,
       CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales, CAST(a - b AS BIGINT) AS variance,
       {round_ratio_sql('(a - b) * 100', 'b', 2, 'DECIMAL(12,2)')} AS pct_change FROM g"""
PLATFORM_GROWTH_SQL = f"""WITH {CLEAN_SALES_CTE},
w AS (SELECT region, platform, week_date, CAST(SUM(sales) AS BIGINT) AS sales FROM cws WHERE week_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT w.region, w.platform, w.week_date, w.sales, p.sales AS prev_week_sales,
       {round_ratio_sql('(w.sales - p.sales) * 100', 'p.sales', 2, 'DECIMAL(20,2)')} AS growth_pct
FROM w LEFT JOIN w p ON w.region IS NOT DISTINCT FROM p.region AND w.platform IS NOT DISTINCT FROM p.platform
 AND w.week_date = CAST(p.week_date + 7 AS DATE)"""
