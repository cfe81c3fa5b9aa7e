"""Bank nodes and ledger: allocations, reallocation gaps, balances and growth.

Ledger entries are skewed (one customer can hold a large share of them), so
every per-customer measure is first reduced to one row per customer and
month, or per customer and day, by partial aggregation that combines
map-side; windows then run over those bounded rows. Averages of consecutive
gaps telescope to ``(last start - first start) / (rows - 1)`` per customer and
need no window at all. Joins of the ledger with allocations leave hot
customers to adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_ratio, truncated_percent
from tillroll.functions.sql import REGIONS_SQL, round_ratio_sql, truncated_percent_sql
from tillroll.functions.text import lookup
from tillroll.operators.balances import running_balance, signed_amount
from tillroll.plans.jobs import stored_job, tables_job
from tillroll.sources.fixed import REGIONS

PERCENTILES = [0.5, 0.8, 0.95]
GROWTH_THRESHOLD = 5
APPROX_ACCURACY = 10_000
SHARE_ENTRIES = 100_000  # ledger entries of one customer that one task pairs with allocations


def region_nodes(nodes: DataFrame) -> DataFrame:
    """Allocations in known regions with the region name attached."""
    rid = F.col("region_id")
    return nodes.filter(rid.isin(*REGIONS)).select(
        "region_id", lookup(REGIONS, rid).alias("region_name"), "customer_id", "node_id", "start_date", "end_date"
    )


def node_transactions(transactions: DataFrame, nodes: DataFrame, share_entries: int = SHARE_ENTRIES) -> DataFrame:
    """Every ledger entry paired with every allocation of its customer, dates ignored.

    The output of a customer is entries x allocations, many times the input, so one busy customer could keep a
    single task at work long after the others. The entries of a customer with more than ``share_entries`` are dealt
    into shares by their content, and each share meets a copy of the customer's allocations in a task of its own.
    """
    entries = transactions.select("customer_id", "txn_date", "txn_type", "txn_amount")
    busy = entries.groupBy("customer_id").count().filter(F.col("count") > share_entries)
    busy = F.broadcast(busy.select("customer_id", F.ceil(F.col("count") / share_entries).alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = entries.join(busy, ["customer_id"], "left").withColumn(
        "_share", F.pmod(F.xxhash64("txn_date", "txn_type", "txn_amount"), shares)
    )
    copies = nodes.join(busy, ["customer_id"], "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    pairs = dealt.drop("_shares").repartition("customer_id", "_share").join(copies.drop("_shares"), ["customer_id", "_share"])
    return pairs.select("customer_id", "txn_date", "txn_type", "txn_amount", "region_id", "node_id", "start_date", "end_date")


def region_transactions(transactions: DataFrame, nodes: DataFrame) -> DataFrame:
    """The entry-allocation pairs of :func:`node_transactions` over known regions, with the region name."""
    rid = F.col("region_id")
    pairs = node_transactions(transactions, nodes.filter(rid.isin(*REGIONS))).withColumn("region_name", lookup(REGIONS, rid))
    return pairs.select("customer_id", "txn_date", "txn_type", "txn_amount", "region_id", "region_name", "node_id", "start_date", "end_date")


def active_node_transactions(transactions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each ledger entry paired only with the allocations active on its date (inclusive bounds).

    A range join written as an equi-join: allocations are spread over the
    calendar months they cover (open ends clipped to the last ledger date),
    entries are keyed by their month, the pair (customer, month) is joined,
    and the exact date test runs after.
    """
    last_txn = transactions.select(F.max("txn_date")).scalar()
    live = nodes.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    stop = F.least(F.col("end_date"), last_txn)
    live = live.filter(F.col("start_date") <= stop).withColumn(
        "_month", F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc(stop, "month"), F.expr("INTERVAL 1 MONTH")))
    )
    entries = transactions.filter(F.col("txn_date").isNotNull()).select(
        "customer_id", "txn_date", "txn_type", "txn_amount", F.trunc("txn_date", "month").alias("_month")
    )
    pairs = entries.join(live, ["customer_id", "_month"])
    pairs = pairs.filter(F.col("txn_date").between(F.col("start_date"), F.col("end_date")))
    return pairs.select("customer_id", "txn_date", "txn_type", "txn_amount", "region_id", "node_id", "start_date", "end_date")


def nodes_unique(nodes: DataFrame) -> DataFrame:
    """Distinct node ids, regions ignored."""
    return nodes.agg(F.count_distinct("node_id").alias("node_count"))


def nodes_per_region(nodes: DataFrame, measure: str = "rows") -> DataFrame:
    """Per known region, allocation rows with a node (``measure="rows"``) or distinct node ids (``"distinct"``)."""
    if measure not in ("rows", "distinct"):
        raise ValueError(f"measure must be 'rows' or 'distinct', not {measure!r}")
    value = F.count("node_id") if measure == "rows" else F.count_distinct("node_id")
    return region_nodes(nodes).groupBy("region_id", "region_name").agg(value.alias("node_count"))


def customers_per_region(nodes: DataFrame) -> DataFrame:
    """Distinct customers allocated in each known region."""
    return region_nodes(nodes).groupBy("region_id", "region_name").agg(F.count_distinct("customer_id").alias("customer_count"))


def reallocation_days(nodes: DataFrame) -> DataFrame:
    """Mean days between a customer's consecutive allocation starts (repeats give 0-day gaps)."""
    per = nodes.filter(F.col("start_date").isNotNull()).groupBy("customer_id").agg(
        F.datediff(F.max("start_date"), F.min("start_date")).alias("span"), (F.count(F.lit(1)) - 1).alias("gaps")
    )
    stats = per.agg(F.sum("span").alias("s"), F.sum("gaps").alias("n"))
    return stats.select(round_ratio(F.col("s"), F.col("n"), 2, "decimal(10,2)").alias("avg_days"))


def reallocation_days_merged(nodes: DataFrame) -> DataFrame:
    """Mean days between moves to a different node, consecutive same-node allocations merged into one stay."""
    rows = nodes.filter(F.col("start_date").isNotNull() & F.col("node_id").isNotNull()).select("customer_id", "start_date", "node_id").distinct()
    w = Window.partitionBy("customer_id").orderBy("start_date", "node_id")
    prev = F.lag("node_id").over(w)
    marked = rows.withColumn("_new", prev.isNull() | (prev != F.col("node_id")))
    per = marked.groupBy("customer_id").agg(
        F.datediff(F.max(F.when(F.col("_new"), F.col("start_date"))), F.min("start_date")).alias("span"),
        (F.count_if(F.col("_new")) - 1).alias("gaps"),
    )
    stats = per.agg(F.sum("span").alias("s"), F.sum("gaps").alias("n"))
    return stats.select(round_ratio(F.col("s"), F.col("n"), 2, "decimal(10,2)").alias("avg_days"))


def _region_gaps(nodes: DataFrame) -> DataFrame:
    """Weighted reallocation gaps per region: ``(region_id, region_name, gap, weight)``.

    Exact repeats are collapsed with a count first; a run of ``c`` repeats
    yields ``c - 1`` zero gaps, and each distinct row one gap to the next.
    """
    rows = region_nodes(nodes).filter(F.col("start_date").isNotNull())
    keys = ["customer_id", "region_id", "region_name", "node_id", "start_date", "end_date"]
    grouped = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("customer_id").orderBy("start_date", "node_id", "region_id", "end_date")
    nxt = grouped.withColumn("_next", F.lead("start_date").over(w))
    gaps = F.array(
        F.when(F.col("c") > 1, F.struct(F.lit(0).alias("gap"), (F.col("c") - 1).alias("weight"))),
        F.when(F.col("_next").isNotNull(), F.struct(F.datediff("_next", "start_date").alias("gap"), F.lit(1).cast("bigint").alias("weight"))),
    )
    return nxt.select("region_id", "region_name", F.explode(F.filter(gaps, lambda g: g.isNotNull())).alias("g")).select(
        "region_id", "region_name", "g.gap", "g.weight"
    )


def reallocation_percentiles(nodes: DataFrame) -> DataFrame:
    """Exact interpolated 50th, 80th and 95th percentile of reallocation gaps per region.

    Spark's exact ``percentile`` keeps one counter per distinct value, and day
    gaps have few distinct values, so the aggregate state stays small.
    """
    g = _region_gaps(nodes)
    p = F.percentile(F.col("gap"), F.array(*[F.lit(x) for x in PERCENTILES]), F.col("weight")).alias("p")
    return g.groupBy("region_id", "region_name").agg(p).select(
        "region_id", "region_name", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p80"), F.col("p")[2].alias("p95")
    )


def reallocation_percentiles_approx(nodes: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate percentiles (a quantile sketch, rank error about ``1 / accuracy``) of the same gaps."""
    g = _region_gaps(nodes)
    expanded = g.withColumn("gap", F.explode(F.array_repeat(F.col("gap"), F.col("weight").cast("int"))))
    p = F.percentile_approx(F.col("gap"), PERCENTILES, accuracy).alias("p")
    return expanded.groupBy("region_id", "region_name").agg(p).select(
        "region_id", "region_name", F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p80"), F.col("p")[2].cast("int").alias("p95")
    )


def type_totals(transactions: DataFrame) -> DataFrame:
    """Entries and total amount per transaction type, largest total first."""
    agg = transactions.groupBy("txn_type").agg(F.count(F.lit(1)).alias("type_count"), F.sum("txn_amount").alias("txn_amount"))
    return agg.orderBy(F.desc_nulls_last("txn_amount"))


def deposit_averages(transactions: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposited total over depositing customers."""
    per = transactions.filter(F.col("txn_type") == "deposit").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("amount")
    )
    stats = per.agg(F.sum("n").alias("sn"), F.count(F.lit(1)).alias("k"), F.sum("amount").alias("sa"), F.count("amount").alias("ka"))
    return stats.select(
        round_ratio(F.col("sn"), F.col("k"), 2, "decimal(20,2)").alias("avg_deposit_count"),
        round_ratio(F.col("sa"), F.col("ka"), 2, "decimal(20,2)").alias("avg_deposit_amount"),
    )


def active_customers(transactions: DataFrame) -> DataFrame:
    """Per month number (years pooled): customers with over one deposit and exactly one purchase or withdrawal."""
    t = F.col("txn_type")
    per = transactions.groupBy("customer_id", F.month("txn_date").alias("month_num")).agg(
        F.count_if(t == "deposit").alias("d"), F.count_if(t == "purchase").alias("p"), F.count_if(t == "withdrawal").alias("w")
    )
    ok = per.filter((F.col("d") > 1) & ((F.col("p") == 1) | (F.col("w") == 1)))
    return ok.groupBy("month_num").agg(F.count(F.lit(1)).alias("customer_count")).select("customer_count", "month_num")


def monthly_net(transactions: DataFrame) -> DataFrame:
    """Signed net movement per customer and month number (1-12, years pooled)."""
    amount = signed_amount(F.col("txn_type"), F.col("txn_amount"))
    return transactions.groupBy("customer_id", F.month("txn_date").alias("txn_month")).agg(F.sum(amount).cast("bigint").alias("net_transaction"))


def closing_balance(transactions: DataFrame) -> DataFrame:
    """Net movement and running closing balance per customer and month number."""
    return running_balance(monthly_net(transactions), "customer_id", "txn_month", "net_transaction").select(
        "customer_id", "txn_month", "net_transaction", F.col("closing_balance").cast("bigint")
    )


def _opening_and_last(balances: DataFrame) -> DataFrame:
    m = F.col("txn_month")
    return balances.groupBy("customer_id").agg(
        F.min_by("closing_balance", m).alias("opening"), F.max_by("closing_balance", m).alias("last")
    )


def balance_growth(transactions: DataFrame, balances: DataFrame | None = None) -> DataFrame:
    """Truncated percentage of customers whose balance grew over 5% from first to last month.

    Growth is rounded to two decimals before the test; a negative opening
    balance is used as is. ``balances`` may be a stored closing-balance table.
    """
    b = balances if balances is not None else closing_balance(transactions)
    per = _opening_and_last(b)
    growth = round_ratio((F.col("last") - F.col("opening")) * 100, F.col("opening"), 2)
    stats = per.agg(F.count_if(growth > GROWTH_THRESHOLD).alias("q"), F.count(F.lit(1)).alias("n"))
    return stats.select(truncated_percent(F.col("q"), F.col("n")).alias("closing_bal_increase_by_5_perc"))


def balance_growth_abs(transactions: DataFrame) -> DataFrame:
    """Share of customers whose growth against the absolute opening balance exceeds 5%, exact, 2 decimals."""
    per = _opening_and_last(closing_balance(transactions))
    o, l = F.col("opening"), F.col("last")
    grew = (o != 0) & ((l - o).cast("decimal(38,0)") * 100 > F.abs(o).cast("decimal(38,0)") * GROWTH_THRESHOLD)
    stats = per.agg(F.count_if(grew).alias("q"), F.count(F.lit(1)).alias("n"))
    return stats.select(round_ratio(F.col("q") * 100, F.col("n"), 2, "decimal(5,2)").alias("growth_pct"))


def monthly_balance_filled(transactions: DataFrame) -> DataFrame:
    """Closing balance per customer for every calendar month from its first entry to the ledger's last month.

    Idle months get a zero movement; each customer's series is bounded by the
    number of months the ledger spans.
    """
    dated = transactions.filter(F.col("txn_date").isNotNull())
    last_month = dated.select(F.trunc(F.max("txn_date"), "month")).scalar()
    amount = signed_amount(F.col("txn_type"), F.col("txn_amount"))
    net = dated.groupBy("customer_id", F.trunc("txn_date", "month").alias("month_start")).agg(F.sum(amount).alias("net"))
    spans = net.groupBy("customer_id").agg(F.min("month_start").alias("first"))
    months = spans.select("customer_id", F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = months.join(net, ["customer_id", "month_start"], "left").withColumn(
        "net_transaction", F.coalesce(F.col("net"), F.lit(0)).cast("bigint")
    )
    out = running_balance(filled, "customer_id", "month_start", "net_transaction")
    return out.select("customer_id", "month_start", "net_transaction", F.col("closing_balance").cast("bigint"))


def customer_profile(nodes: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per bank customer: current node and region, allocation and entry counts, final balance."""
    current = F.max_by(F.struct("node_id", "region_id"), F.when(F.col("start_date").isNotNull(), F.struct("start_date", "node_id")))
    alloc = nodes.groupBy("customer_id").agg(current.alias("_cur"), F.count(F.lit(1)).alias("allocations"))
    amount = signed_amount(F.col("txn_type"), F.col("txn_amount"))
    ledger = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("entries"), F.sum(amount).alias("_bal"))
    both = alloc.join(ledger, "customer_id", "full")
    return both.select(
        "customer_id",
        F.col("_cur.node_id").alias("current_node_id"),
        F.col("_cur.region_id").alias("current_region_id"),
        F.coalesce(F.col("allocations"), F.lit(0)).cast("bigint").alias("allocations"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.col("_bal"), F.lit(0)).cast("bigint").alias("final_balance"),
    )


def month_end_holdings(nodes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers and money on each bank node at every month end that the ledger spans.

    Allocations are spread over the month ends they cover. A balance holds from its month until the customer's next
    month with entries, so idle months carry it forward; customers without entries hold nothing. Both sides have at
    most one row per customer, month and node, however many entries a customer has.
    """
    span = transactions.select(F.struct(F.trunc(F.min("txn_date"), "month").alias("first"), F.trunc(F.max("txn_date"), "month").alias("last"))).scalar()
    every_month = F.expr("INTERVAL 1 MONTH")
    held = nodes.filter("start_date is not null and end_date is not null").withColumn("s", span).filter("s.first is not null").select(
        "customer_id", "region_id", "node_id",
        F.greatest(F.trunc("start_date", "month"), "s.first").alias("lo"),
        F.add_months(F.trunc(F.date_add(F.least("end_date", F.last_day("s.last")), 1), "month"), -1).alias("hi"),
    ).filter("lo <= hi")
    held = held.select("customer_id", "region_id", "node_id", F.explode(F.sequence("lo", "hi", every_month)).alias("month")).distinct()

    amount = signed_amount(F.col("txn_type"), F.col("txn_amount"))
    net = transactions.filter("txn_date is not null").groupBy("customer_id", F.trunc("txn_date", "month").alias("month")).agg(F.sum(amount).alias("net"))
    later = Window.partitionBy("customer_id").orderBy("month")
    balances = running_balance(net, "customer_id", "month", "net", "balance").withColumn("next", F.lead("month").over(later)).withColumn("s", span)
    until = F.coalesce(F.add_months("next", -1), F.col("s.last"))
    balances = balances.select("customer_id", "balance", F.explode(F.sequence("month", until, every_month)).alias("month"))
    return held.join(balances, ["customer_id", "month"], "left").groupBy(F.last_day("month").alias("month_end"), "region_id", "node_id").agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("balance"), F.lit(0)).cast("bigint").alias("total_balance")
    )


def growth_by_region(transactions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Share of ledger customers whose balance grew over 5%, per region they were ever allocated in and for all.

    A customer with several regions counts in each; one without any known region counts as ``unknown``.
    """
    per = _opening_and_last(closing_balance(transactions))
    growth = round_ratio((F.col("last") - F.col("opening")) * 100, F.col("opening"), 2)
    per = per.select("customer_id", F.coalesce(growth > GROWTH_THRESHOLD, F.lit(False)).alias("grew"))
    regions = region_nodes(nodes).groupBy("customer_id").agg(F.collect_set("region_name").alias("regions"))
    names = F.concat(F.coalesce("regions", F.array(F.lit("unknown"))), F.array(F.lit("all")))
    placed = per.join(regions, "customer_id", "left").select("grew", F.explode(names).alias("region_name"))
    return placed.groupBy("region_name").agg(F.count("*").alias("customers"), F.count_if("grew").alias("grown")).select(
        "region_name", "customers", "grown", (100 * F.col("grown") / F.col("customers")).alias("growth_pct")
    )


month_end_holdings_job = tables_job(month_end_holdings, "customer_nodes", "customer_transactions")
growth_by_region_job = tables_job(growth_by_region, "customer_transactions", "customer_nodes")
region_nodes_job = tables_job(region_nodes, "customer_nodes")
node_transactions_job = tables_job(node_transactions, "customer_transactions", "customer_nodes")
region_transactions_job = tables_job(region_transactions, "customer_transactions", "customer_nodes")
active_node_transactions_job = tables_job(active_node_transactions, "customer_transactions", "customer_nodes")
nodes_unique_job = tables_job(nodes_unique, "customer_nodes")
nodes_per_region_job = tables_job(nodes_per_region, "customer_nodes")
customers_per_region_job = tables_job(customers_per_region, "customer_nodes")
reallocation_days_job = tables_job(reallocation_days, "customer_nodes")
reallocation_days_merged_job = tables_job(reallocation_days_merged, "customer_nodes")
reallocation_percentiles_job = tables_job(reallocation_percentiles, "customer_nodes")
reallocation_percentiles_approx_job = tables_job(reallocation_percentiles_approx, "customer_nodes")
type_totals_job = tables_job(type_totals, "customer_transactions")
deposit_averages_job = tables_job(deposit_averages, "customer_transactions")
active_customers_job = tables_job(active_customers, "customer_transactions")
closing_balance_job = stored_job(closing_balance, "ledger_closing_balance", "customer_transactions")
balance_growth_job = tables_job(balance_growth, "customer_transactions")
balance_growth_abs_job = tables_job(balance_growth_abs, "customer_transactions")
monthly_balance_filled_job = tables_job(monthly_balance_filled, "customer_transactions")
customer_profile_job = tables_job(customer_profile, "customer_nodes", "customer_transactions")


# DuckDB statements over the raw tables that state what each query returns.

REGION_NODES_CTE = f"""{REGIONS_SQL},
rn AS (SELECT n.region_id, r.region_name, n.customer_id, n.node_id, n.start_date, n.end_date
       FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id)"""
SIGNED_SQL = "CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END"
CLOSING_CTE = f"""net AS (SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS txn_month, SUM({SIGNED_SQL}) AS net_transaction
               FROM customer_transactions GROUP BY 1, 2),
cb AS (SELECT customer_id, txn_month, net_transaction,
              SUM(net_transaction) OVER (PARTITION BY customer_id ORDER BY txn_month NULLS LAST
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_balance FROM net)"""
_TX_COLS = "t.customer_id, t.txn_date, t.txn_type, t.txn_amount"

REGION_NODES_SQL = f"WITH {REGION_NODES_CTE} SELECT * FROM rn"
NODE_TRANSACTIONS_SQL = f"""SELECT {_TX_COLS}, n.region_id, n.node_id, n.start_date, n.end_date
FROM customer_transactions t JOIN customer_nodes n ON t.customer_id = n.customer_id"""
REGION_TRANSACTIONS_SQL = f"""WITH {REGION_NODES_CTE}
SELECT {_TX_COLS}, n.region_id, n.region_name, n.node_id, n.start_date, n.end_date
FROM customer_transactions t JOIN rn n ON t.customer_id = n.customer_id"""
ACTIVE_NODE_TRANSACTIONS_SQL = f"""SELECT {_TX_COLS}, n.region_id, n.node_id, n.start_date, n.end_date
FROM customer_transactions t JOIN customer_nodes n ON t.customer_id = n.customer_id
WHERE t.txn_date BETWEEN n.start_date AND n.end_date"""
NODES_UNIQUE_SQL = "SELECT CAST(COUNT(DISTINCT node_id) AS BIGINT) AS node_count FROM customer_nodes"
NODES_PER_REGION_SQL = f"WITH {REGION_NODES_CTE} SELECT region_id, region_name, CAST(COUNT(node_id) AS BIGINT) AS node_count FROM rn GROUP BY 1, 2"
CUSTOMERS_PER_REGION_SQL = f"WITH {REGION_NODES_CTE} SELECT region_id, region_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count FROM rn GROUP BY 1, 2"
REALLOCATION_DAYS_SQL = f"""WITH g AS (
  SELECT date_diff('day', start_date, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, node_id)) AS gap
  FROM customer_nodes WHERE start_date IS NOT NULL)
SELECT {round_ratio_sql('SUM(gap)', 'COUNT(gap)', 2, 'DECIMAL(10,2)')} AS avg_days FROM g"""
REALLOCATION_DAYS_MERGED_SQL = f"""WITH r AS (SELECT DISTINCT customer_id, start_date, node_id FROM customer_nodes
                WHERE start_date IS NOT NULL AND node_id IS NOT NULL),
m AS (SELECT *, lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, node_id) AS prev FROM r),
stays AS (SELECT customer_id, start_date FROM m WHERE prev IS NULL OR prev <> node_id),
g AS (SELECT date_diff('day', start_date, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date)) AS gap FROM stays)
SELECT {round_ratio_sql('SUM(gap)', 'COUNT(gap)', 2, 'DECIMAL(10,2)')} AS avg_days FROM g"""
REALLOCATION_GAPS_CTE = f"""{REGION_NODES_CTE},
g AS (SELECT region_id, region_name,
             date_diff('day', start_date, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, node_id, region_id, end_date)) AS gap
      FROM rn WHERE start_date IS NOT NULL)"""
REALLOCATION_PERCENTILES_SQL = f"""WITH {REALLOCATION_GAPS_CTE},
q AS (SELECT region_id, region_name, quantile_cont(gap, [0.5, 0.8, 0.95]) AS p FROM g WHERE gap IS NOT NULL GROUP BY 1, 2)
SELECT region_id, region_name, CAST(p[1] AS DOUBLE) AS p50, CAST(p[2] AS DOUBLE) AS p80, CAST(p[3] AS DOUBLE) AS p95 FROM q"""
REALLOCATION_GAP_VALUES_SQL = f"WITH {REALLOCATION_GAPS_CTE} SELECT region_id, gap FROM g WHERE gap IS NOT NULL"
TYPE_TOTALS_SQL = """SELECT txn_type, CAST(COUNT(*) AS BIGINT) AS type_count, CAST(SUM(txn_amount) AS BIGINT) AS txn_amount
FROM customer_transactions GROUP BY txn_type ORDER BY txn_amount DESC NULLS LAST"""
DEPOSIT_AVERAGES_SQL = f"""WITH p AS (SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS amount FROM customer_transactions
           WHERE txn_type = 'deposit' GROUP BY customer_id)
SELECT {round_ratio_sql('SUM(n)', 'COUNT(*)', 2, 'DECIMAL(20,2)')} AS avg_deposit_count,
       {round_ratio_sql('SUM(amount)', 'COUNT(amount)', 2, 'DECIMAL(20,2)')} AS avg_deposit_amount FROM p"""
ACTIVE_CUSTOMERS_SQL = """WITH p AS (
  SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS month_num,
         COUNT(*) FILTER (WHERE txn_type = 'deposit') AS d, COUNT(*) FILTER (WHERE txn_type = 'purchase') AS p,
         COUNT(*) FILTER (WHERE txn_type = 'withdrawal') AS w
  FROM customer_transactions GROUP BY 1, 2)
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count, month_num FROM p
WHERE d > 1 AND (p = 1 OR w = 1) GROUP BY month_num"""
CLOSING_BALANCE_SQL = f"""WITH {CLOSING_CTE}
SELECT customer_id, txn_month, CAST(net_transaction AS BIGINT) AS net_transaction, CAST(closing_balance AS BIGINT) AS closing_balance FROM cb"""
_ENDS_CTE = f"""{CLOSING_CTE},
ends AS (SELECT customer_id, arg_min(closing_balance, txn_month) FILTER (WHERE txn_month IS NOT NULL) AS opening,
                arg_max(closing_balance, txn_month) FILTER (WHERE txn_month IS NOT NULL) AS last FROM cb GROUP BY customer_id)"""
BALANCE_GROWTH_SQL = f"""WITH {_ENDS_CTE}
SELECT {truncated_percent_sql(f"COUNT(*) FILTER (WHERE {round_ratio_sql('(last - opening) * 100', 'opening', 2)} > 5)", '(SELECT COUNT(DISTINCT customer_id) FROM customer_transactions)')} AS closing_bal_increase_by_5_perc
FROM ends"""
BALANCE_GROWTH_ABS_SQL = f"""WITH {_ENDS_CTE}
SELECT {round_ratio_sql("COUNT(*) FILTER (WHERE opening <> 0 AND CAST(last - opening AS HUGEINT) * 100 > abs(CAST(opening AS HUGEINT)) * 5) * 100", '(SELECT COUNT(DISTINCT customer_id) FROM customer_transactions)', 2, 'DECIMAL(5,2)')} AS growth_pct
FROM ends"""
MONTHLY_BALANCE_FILLED_SQL = f"""WITH d AS (SELECT * FROM customer_transactions WHERE txn_date IS NOT NULL),
net AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, SUM({SIGNED_SQL}) AS net FROM d GROUP BY 1, 2),
firsts AS (SELECT customer_id, MIN(month_start) AS first FROM net GROUP BY 1),
months AS (SELECT f.customer_id, CAST(unnest(generate_series(f.first, (SELECT CAST(date_trunc('month', MAX(txn_date)) AS DATE) FROM d), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM firsts f),
filled AS (SELECT m.customer_id, m.month_start, CAST(coalesce(n.net, 0) AS BIGINT) AS net_transaction
           FROM months m LEFT JOIN net n ON m.customer_id = n.customer_id AND m.month_start = n.month_start)
SELECT customer_id, month_start, net_transaction,
       CAST(SUM(net_transaction) OVER (PARTITION BY customer_id ORDER BY month_start) AS BIGINT) AS closing_balance FROM filled"""
CUSTOMER_PROFILE_SQL = f"""WITH ids AS (SELECT customer_id FROM customer_nodes UNION SELECT customer_id FROM customer_transactions),
cur AS (SELECT customer_id, node_id, region_id FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, node_id DESC NULLS LAST) AS rn
          FROM customer_nodes WHERE start_date IS NOT NULL) WHERE rn = 1),
al AS (SELECT customer_id, COUNT(*) AS allocations FROM customer_nodes GROUP BY 1),
le AS (SELECT customer_id, COUNT(*) AS entries, SUM({SIGNED_SQL}) AS bal FROM customer_transactions GROUP BY 1)
SELECT i.customer_id, cur.node_id AS current_node_id, cur.region_id AS current_region_id,
       CAST(coalesce(al.allocations, 0) AS BIGINT) AS allocations, CAST(coalesce(le.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(le.bal, 0) AS BIGINT) AS final_balance
FROM ids i LEFT JOIN cur ON i.customer_id = cur.customer_id LEFT JOIN al ON i.customer_id = al.customer_id
LEFT JOIN le ON i.customer_id = le.customer_id"""


AVERAGE_DAYS = 30
ALLOCATION_OPTIONS = ("end_of_previous_month", "average_previous_30_days", "real_time_peak")


def balance_segments(transactions: DataFrame) -> DataFrame:
    """Each customer's end-of-day balance as constant pieces within calendar months.

    Columns: ``customer_id``, ``month`` (first day), ``start`` (the entry day
    that set the balance), ``lo`` and ``hi`` (the piece covers days
    ``lo <= day < hi``), and ``bal``. Entries with no date or amount are left
    out; every customer's pieces run from their first entry to the day after
    the last ledger date of the whole table. Entries are netted per customer
    and day first (a partial aggregate, so a customer holding much of the
    ledger costs one row per active day), and the window over those rows is
    bounded by the calendar.
    """
    dated = transactions.filter(F.col("txn_date").isNotNull() & F.col("txn_amount").isNotNull())
    horizon = dated.select(F.date_add(F.max("txn_date"), 1)).scalar()
    daily = dated.groupBy("customer_id", "txn_date").agg(F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))).alias("net"))
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    seg = daily.select(
        "customer_id", F.col("txn_date").alias("start"),
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("bal"),
        F.coalesce(F.lead("txn_date").over(w), horizon).alias("stop"),
    )
    return seg.withColumn(
        "month", F.explode(F.sequence(F.trunc("start", "month"), F.trunc(F.date_sub("stop", 1), "month"), F.expr("INTERVAL 1 MONTH")))
    ).withColumn("lo", F.greatest("start", "month")).withColumn("hi", F.least("stop", F.add_months("month", 1)))


def negative_balance_days(transactions: DataFrame) -> DataFrame:
    """Days each customer ends below zero in every month from their first entry to the ledger's last date.

    ``days_below_zero`` counts days whose end-of-day balance is negative
    (0 in a month that stays at or above zero) and ``lowest_balance`` is the
    month's lowest end-of-day balance. Built from :func:`balance_segments`,
    so it costs an aggregation over at most one piece per customer and
    active day.
    """
    pieces = balance_segments(transactions)
    below = F.when(F.col("bal") < 0, F.datediff("hi", "lo")).otherwise(0)
    return pieces.groupBy("customer_id", F.col("month").alias("month_start")).agg(
        F.sum(below).cast("bigint").alias("days_below_zero"), F.min("bal").cast("bigint").alias("lowest_balance")
    )


def data_allocation_options(transactions: DataFrame, average_days: int = AVERAGE_DAYS) -> DataFrame:
    """Data (one unit per currency unit of positive balance) to provision per month under three options.

    * ``end_of_previous_month``: each customer's balance at the end of the month before.
    * ``average_previous_30_days``: each customer's mean end-of-day balance over the
      ``average_days`` days before the month starts (days before the first entry count as 0).
    * ``real_time_peak``: each customer's highest balance at any point of the month.

    A customer never needs less than zero. Entries are netted per customer
    and day first (a partial aggregate, skew-proof); the running balance
    then holds from each change day until the next one, and these segments
    are split at month boundaries, so windows see at most one row per
    customer and active day, and every later step is an aggregation.
    """
    pieces = balance_segments(transactions)
    last_month = transactions.filter(F.col("txn_date").isNotNull() & F.col("txn_amount").isNotNull()).select(
        F.trunc(F.max("txn_date"), "month")).scalar()

    peak = pieces.groupBy("customer_id", "month").agg(F.max("bal").alias("v")).select(
        F.col("month").alias("month_start"), F.lit(ALLOCATION_OPTIONS[2]).alias("allocation_option"), F.col("v").alias("units"), F.lit(1).alias("per")
    )
    eom = pieces.groupBy("customer_id", "month").agg(F.max_by("bal", "start").alias("v")).select(
        F.add_months("month", 1).alias("month_start"), F.lit(ALLOCATION_OPTIONS[0]).alias("allocation_option"), F.col("v").alias("units"), F.lit(1).alias("per")
    )
    following = F.add_months("month", 1)
    last_reached = F.greatest(following, F.date_add("hi", average_days - 1))
    spread = pieces.withColumn("target", F.explode(F.sequence(following, last_reached, F.expr("INTERVAL 1 MONTH"))))
    overlap = F.greatest(F.lit(0), F.datediff(F.least("hi", "target"), F.greatest("lo", F.date_sub("target", average_days))))
    avg = spread.groupBy("customer_id", "target").agg(F.sum(F.col("bal") * overlap).alias("v")).select(
        F.col("target").alias("month_start"), F.lit(ALLOCATION_OPTIONS[1]).alias("allocation_option"), F.col("v").alias("units"),
        F.lit(average_days).alias("per"),
    )
    per_customer = peak.unionByName(eom).unionByName(avg).filter(F.col("month_start") <= last_month)
    totals = per_customer.groupBy("month_start", "allocation_option").agg(
        F.sum(F.greatest(F.col("units"), F.lit(0))).alias("s"), F.max("per").alias("per"), F.count(F.lit(1)).alias("customers")
    )
    return totals.select(
        "month_start", "allocation_option",
        round_ratio(F.col("s"), F.col("per"), 2, "decimal(22,2)").alias("data_required"),
        F.col("customers").cast("bigint").alias("customers"),
    )


data_allocation_options_job = tables_job(data_allocation_options, "customer_transactions")
negative_balance_days_job = tables_job(negative_balance_days, "customer_transactions")

NEGATIVE_BALANCE_DAYS_SQL = f"""WITH d AS (SELECT customer_id, txn_date, SUM({SIGNED_SQL}) AS net FROM customer_transactions
           WHERE txn_date IS NOT NULL AND txn_amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT customer_id, txn_date, SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS bal FROM d),
f AS (SELECT customer_id, MIN(txn_date) AS first_date FROM d GROUP BY 1),
lim AS (SELECT MAX(txn_date) AS last_date FROM d),
days AS (SELECT f.customer_id, CAST(unnest(generate_series(f.first_date, lim.last_date, INTERVAL 1 DAY)) AS DATE) AS day FROM f, lim),
b AS (SELECT days.customer_id, days.day, r.bal FROM days ASOF JOIN r ON days.customer_id = r.customer_id AND days.day >= r.txn_date)
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(COUNT(*) FILTER (WHERE bal < 0) AS BIGINT) AS days_below_zero, CAST(MIN(bal) AS BIGINT) AS lowest_balance
FROM b GROUP BY 1, 2"""

MONTH_END_HOLDINGS_SQL = f"""WITH ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM
    (SELECT unnest(generate_series(date_trunc('month', MIN(txn_date)), date_trunc('month', MAX(txn_date)), INTERVAL 1 MONTH)) AS m FROM customer_transactions)),
on_node AS (SELECT DISTINCT month_end, region_id, node_id, customer_id FROM customer_nodes JOIN ends ON month_end BETWEEN start_date AND end_date),
balance AS (SELECT month_end, customer_id, SUM({SIGNED_SQL}) AS b FROM customer_transactions JOIN ends ON txn_date <= month_end GROUP BY 1, 2)
SELECT month_end, region_id, node_id, COUNT(*) AS customers, CAST(coalesce(SUM(b), 0) AS BIGINT) AS total_balance
FROM on_node LEFT JOIN balance USING (month_end, customer_id) GROUP BY 1, 2, 3"""
GROWTH_BY_REGION_SQL = f"""WITH {REGIONS_SQL}, {CLOSING_CTE},
per AS (SELECT customer_id, arg_min(closing_balance, txn_month) AS o, arg_max(closing_balance, txn_month) AS l FROM cb GROUP BY 1),
grew AS (SELECT customer_id, coalesce({round_ratio_sql('(l - o) * 100', 'o')} > 5, FALSE) AS g FROM per),
known AS (SELECT DISTINCT customer_id, region_name FROM customer_nodes JOIN regions USING (region_id)),
placed AS (SELECT coalesce(region_name, 'unknown') AS region_name, g FROM grew LEFT JOIN known USING (customer_id) UNION ALL SELECT 'all', g FROM grew)
SELECT region_name, COUNT(*) AS customers, CAST(COUNT(*) FILTER (g) AS BIGINT) AS grown, 100.0 * COUNT(*) FILTER (g) / COUNT(*) AS growth_pct
FROM placed GROUP BY 1"""
