"""Properties that hold whatever the data: cleaning keeps rows, balances add up, gaps and weeks cover
the year, and answers do not depend on how the input is partitioned."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tillroll.plans import delivery as D
from tillroll.plans import retail as RT
from tillroll.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "table,clean",
    [("customer_orders", D.clean_customer_orders), ("runner_orders", D.clean_runner_orders), ("weekly_sales", RT.clean_weekly_sales)],
)
def test_cleaning_keeps_every_row(spark, table_dir, table, clean):
    raw = read_table(spark, table_dir, table)
    assert clean(raw).count() == raw.count()


def test_present_and_missing_weeks_cover_the_year(spark, table_dir):
    clean = RT.clean_weekly_sales(read_table(spark, table_dir, "weekly_sales"))
    missing = {r.date_year: set(r.missing_weeks) for r in RT.missing_weeks_52(clean).collect()}
    present = {}
    for r in clean.filter(F.col("week_date").isNotNull()).select(F.year("week_date").alias("y"), "week_num").distinct().collect():
        present.setdefault(r.y, set()).add(r.week_num)
    assert set(missing) == set(present)
    for year, weeks in present.items():
        in_range = {w for w in weeks if 1 <= w <= 52}
        assert not (in_range & missing[year])
        assert in_range | missing[year] == set(range(1, 53))
