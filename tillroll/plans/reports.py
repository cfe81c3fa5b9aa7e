"""Entry points that answer a whole domain's questions and store every answer.

Each runner reads its inputs once, stores the intermediate tables the
domain's questions share (so every answer reads one snapshot and the raw
text is parsed once), then writes each answer whole to ``out_dir/<query>``
with Spark's overwrite mode. A rerun after a stop replaces every answer, so
none is left partial; a finished answer carries Spark's ``_SUCCESS`` marker.
The returned rows give, per answer, the rows stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import banking as B
from tillroll.plans import delivery as D
from tillroll.plans import loyalty as L
from tillroll.plans import recipes as R
from tillroll.plans import retail as RT
from tillroll.plans import subscriptions as S
from tillroll.sources.sinks import source_root, write_answers, write_table
from tillroll.sources.tables import read_table


def loyalty_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Answer the ten loyalty questions from one stored daily-purchase snapshot."""
    daily = write_table(L.daily_purchases(read_table(spark, tables_dir, "diner_sales")), f"{out_dir}/_snapshot/daily_purchases")
    members = write_table(read_table(spark, tables_dir, "members"), f"{out_dir}/_snapshot/members")
    answers = {
        "loyalty_total_spend": L.total_spend(daily),
        "loyalty_visit_days": L.visit_days(daily),
        "loyalty_first_item": L.first_item(daily),
        "loyalty_item_popularity": L.item_popularity(daily),
        "loyalty_favourite_item": L.favourite_item(daily),
        "loyalty_first_after_join": L.first_after_join(daily, members),
        "loyalty_last_before_join": L.last_before_join(daily, members),
        "loyalty_spend_before_join": L.spend_before_join(daily, members),
        "loyalty_points": L.points(daily),
        "loyalty_promo_points": L.promo_points(daily, members),
    }
    return write_answers(spark, answers, out_dir)


def delivery_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean and store the order feeds once, then answer every order, courier, recipe and pricing question."""
    co = write_table(D.clean_customer_orders(read_table(spark, tables_dir, "customer_orders")), f"{out_dir}/clean_customer_orders")
    ro = write_table(D.clean_runner_orders(read_table(spark, tables_dir, "runner_orders")), f"{out_dir}/clean_runner_orders")
    cleaned = spark.createDataFrame([("clean_customer_orders", co.count()), ("clean_runner_orders", ro.count())], "query string, rows bigint")
    runners = read_table(spark, tables_dir, "runners")
    ratings = read_table(spark, tables_dir, "runner_ratings")
    recipes = read_table(spark, tables_dir, "pizza_recipes")
    toppings = read_table(spark, tables_dir, "pizza_toppings")
    answers = {
        "orders_item_count": D.item_count(co),
        "orders_unique_count": D.unique_count(co),
        "orders_distinct_count": D.distinct_order_count(co),
        "orders_delivered_by_runner": D.delivered_by_runner(ro),
        "orders_delivered_by_product": D.delivered_by_product(co, ro),
        "orders_product_pivot": D.product_pivot(co),
        "orders_largest_delivery": D.largest_delivery(co, ro),
        "orders_changed_vs_plain": D.changed_vs_plain(co, ro),
        "orders_both_changes": D.both_changes(co, ro),
        "orders_by_hour": D.by_hour(co),
        "orders_by_weekday": D.by_weekday(co),
        "courier_weekly_signups": D.weekly_signups(runners),
        "courier_pickup_minutes": D.pickup_minutes(co, ro),
        "courier_prep_time": D.prep_time(co, ro),
        "courier_customer_distance": D.customer_distance(co, ro),
        "courier_duration_range": D.duration_range(co, ro),
        "courier_speed": D.speed(co, ro),
        "courier_speed_by_week": D.speed_by_week(runners, ro),
        "courier_success_rate": D.success_rate(ro),
        "recipe_standard_ingredients": R.standard_ingredients(recipes, toppings),
        "recipe_top_extra": R.top_extra(co, toppings),
        "recipe_top_exclusion": R.top_exclusion(co, toppings),
        "recipe_order_labels": R.order_labels(co, recipes, toppings),
        "recipe_order_ingredients": R.order_ingredients(co, recipes, toppings),
        "recipe_line_ingredients": R.line_ingredients(co, recipes, toppings),
        "recipe_ingredient_usage": R.ingredient_usage(co, ro, recipes, toppings),
        "pricing_revenue": R.revenue(co, ro, recipes),
        "pricing_revenue_with_extras": R.revenue_with_extras(co, ro, recipes, toppings),
        "pricing_delivery_report": R.delivery_report(co, ro, ratings),
        "pricing_net_profit": R.net_profit(co, ro, recipes),
    }
    return cleaned.unionByName(write_answers(spark, answers, out_dir))


def subscription_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Store the plan history with names and prices for analysts, then answer every subscription question from one snapshot."""
    subs = write_table(read_table(spark, tables_dir, "subscriptions"), f"{out_dir}/_snapshot/subscriptions")
    write_table(S.plan_details(subs), f"{out_dir}/_snapshot/subscription_details")
    answers = {
        "subs_trial_starts": S.trial_starts(subs),
        "subs_customer_journey": S.customer_journey(subs),
        "subs_customer_count": S.customer_count(subs),
        "subs_monthly_trials": S.monthly_trials(subs),
        "subs_plans_after_year": S.plans_after_year(subs),
        "subs_plan_reach": S.plan_reach(subs),
        "subs_churn_after_trial": S.churn_after_trial(subs),
        "subs_post_trial_plans": S.post_trial_plans(subs),
        "subs_plan_snapshot": S.plan_snapshot(subs),
        "subs_annual_upgrades": S.annual_upgrades(subs),
        "subs_days_to_annual": S.days_to_annual(subs),
        "subs_days_to_annual_buckets": S.days_to_annual_buckets(subs),
        "subs_downgrades": S.downgrades(subs),
        "subs_trial_funnel": S.trial_funnel(subs),
        "subs_cohort_retention": S.cohort_retention(subs),
    }
    return write_answers(spark, answers, out_dir)


def bank_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Store the monthly closing balances, then answer every node and ledger question."""
    nodes = write_table(read_table(spark, tables_dir, "customer_nodes"), f"{out_dir}/_snapshot/customer_nodes")
    txns = write_table(read_table(spark, tables_dir, "customer_transactions"), f"{out_dir}/_snapshot/customer_transactions")
    write_table(B.region_nodes(nodes), f"{out_dir}/_snapshot/region_customer_nodes")
    balances = write_table(B.closing_balance(txns), f"{out_dir}/ledger_closing_balance")
    stored = spark.createDataFrame([("ledger_closing_balance", balances.count())], "query string, rows bigint")
    answers = {
        "nodes_unique": B.nodes_unique(nodes),
        "nodes_per_region": B.nodes_per_region(nodes),
        "nodes_customers_per_region": B.customers_per_region(nodes),
        "nodes_reallocation_days": B.reallocation_days(nodes),
        "nodes_reallocation_percentiles": B.reallocation_percentiles(nodes),
        "ledger_type_totals": B.type_totals(txns),
        "ledger_deposit_averages": B.deposit_averages(txns),
        "ledger_active_customers": B.active_customers(txns),
        "ledger_balance_growth": B.balance_growth(txns, balances),
    }
    return stored.unionByName(write_answers(spark, answers, out_dir))


def retail_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean and store weekly sales partitioned by year, then answer every exploration question from it."""
    path = f"{out_dir}/clean_weekly_sales"
    cws = write_table(RT.clean_weekly_sales(read_table(spark, tables_dir, "weekly_sales")), path, ["calendar_year"])
    cws = cws.select(*RT.CLEAN_COLUMNS)
    stored = spark.createDataFrame([("clean_weekly_sales", cws.count())], "query string, rows bigint")
    answers = {
        "retail_weekday": RT.weekday(cws),
        "retail_missing_weeks_52": RT.missing_weeks_52(cws),
        "retail_missing_weeks_53": RT.missing_weeks_53(cws),
        "retail_yearly_transactions": RT.yearly_transactions(cws),
        "retail_region_month_sales": RT.region_month_sales(cws),
        "retail_platform_transactions": RT.platform_transactions(cws),
        "retail_platform_share": RT.platform_share(cws),
        "retail_demographic_share": RT.demographic_share(cws),
        "retail_segment_contribution": RT.segment_contribution(cws),
        "retail_avg_transaction": RT.avg_transaction(cws),
        "retail_before_after_impact": RT.before_after_impact(cws),
    }
    return stored.unionByName(write_answers(spark, answers, out_dir))


def _shared(runner, job: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return runner(spark, tables_dir, source_root(spark, job, tables_dir))

    run.__name__ = f"{runner.__name__}_job"
    run.__doc__ = f"Run :func:`{runner.__name__}` with output under the session's shared folder (``spark.checkpoint.dir``)."
    return run


loyalty_report_job = _shared(loyalty_report, "loyalty_report")
delivery_report_job = _shared(delivery_report, "delivery_report")
subscription_report_job = _shared(subscription_report, "subscription_report")
bank_report_job = _shared(bank_report, "bank_report")
retail_report_job = _shared(retail_report, "retail_report")


# DuckDB statements stating each runner's returned rows: the row count of every answer it stores.

def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS query, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql.strip()}) AS a_{i}"
        for i, (name, sql) in enumerate(parts.items())
    )


LOYALTY_REPORT_SQL = _counts_sql({
    "loyalty_total_spend": L.TOTAL_SPEND_SQL,
    "loyalty_visit_days": L.VISIT_DAYS_SQL,
    "loyalty_first_item": L.FIRST_ITEM_SQL,
    "loyalty_item_popularity": L.ITEM_POPULARITY_SQL,
    "loyalty_favourite_item": L.FAVOURITE_ITEM_SQL,
    "loyalty_first_after_join": L.FIRST_AFTER_JOIN_SQL,
    "loyalty_last_before_join": L.LAST_BEFORE_JOIN_SQL,
    "loyalty_spend_before_join": L.SPEND_BEFORE_JOIN_SQL,
    "loyalty_points": L.POINTS_SQL,
    "loyalty_promo_points": L.PROMO_POINTS_SQL,
})

SUBSCRIPTION_REPORT_SQL = _counts_sql({
    "subs_trial_starts": S.TRIAL_STARTS_SQL,
    "subs_customer_journey": S.CUSTOMER_JOURNEY_SQL,
    "subs_customer_count": S.CUSTOMER_COUNT_SQL,
    "subs_monthly_trials": S.MONTHLY_TRIALS_SQL,
    "subs_plans_after_year": S.PLANS_AFTER_YEAR_SQL,
    "subs_plan_reach": S.PLAN_REACH_SQL,
    "subs_churn_after_trial": S.CHURN_AFTER_TRIAL_SQL,
    "subs_post_trial_plans": S.POST_TRIAL_PLANS_SQL,
    "subs_plan_snapshot": S.PLAN_SNAPSHOT_SQL,
    "subs_annual_upgrades": S.ANNUAL_UPGRADES_SQL,
    "subs_days_to_annual": S.DAYS_TO_ANNUAL_SQL,
    "subs_days_to_annual_buckets": S.DAYS_TO_ANNUAL_BUCKETS_SQL,
    "subs_downgrades": S.DOWNGRADES_SQL,
    "subs_trial_funnel": S.TRIAL_FUNNEL_SQL,
    "subs_cohort_retention": S.COHORT_RETENTION_SQL,
})

BANK_REPORT_SQL = _counts_sql({
    "ledger_closing_balance": B.CLOSING_BALANCE_SQL,
    "nodes_unique": B.NODES_UNIQUE_SQL,
    "nodes_per_region": B.NODES_PER_REGION_SQL,
    "nodes_customers_per_region": B.CUSTOMERS_PER_REGION_SQL,
    "nodes_reallocation_days": B.REALLOCATION_DAYS_SQL,
    "nodes_reallocation_percentiles": B.REALLOCATION_PERCENTILES_SQL,
    "ledger_type_totals": B.TYPE_TOTALS_SQL,
    "ledger_deposit_averages": B.DEPOSIT_AVERAGES_SQL,
    "ledger_active_customers": B.ACTIVE_CUSTOMERS_SQL,
    "ledger_balance_growth": B.BALANCE_GROWTH_SQL,
})

RETAIL_REPORT_SQL = _counts_sql({
    "clean_weekly_sales": RT.CLEAN_WEEKLY_SALES_SQL,
    "retail_weekday": RT.WEEKDAY_SQL,
    "retail_missing_weeks_52": RT.MISSING_WEEKS_52_SQL,
    "retail_missing_weeks_53": RT.MISSING_WEEKS_53_SQL,
    "retail_yearly_transactions": RT.YEARLY_TRANSACTIONS_SQL,
    "retail_region_month_sales": RT.REGION_MONTH_SALES_SQL,
    "retail_platform_transactions": RT.PLATFORM_TRANSACTIONS_SQL,
    "retail_platform_share": RT.PLATFORM_SHARE_SQL,
    "retail_demographic_share": RT.DEMOGRAPHIC_SHARE_SQL,
    "retail_segment_contribution": RT.SEGMENT_CONTRIBUTION_SQL,
    "retail_avg_transaction": RT.AVG_TRANSACTION_SQL,
    "retail_before_after_impact": RT.BEFORE_AFTER_IMPACT_SQL,
})
