import pytest

from tests.compare import assert_same
from tillroll.plans import loyalty as L

CASES = [
    (L.membership_effect_job, L.MEMBERSHIP_EFFECT_SQL),
    (L.total_spend_job, L.TOTAL_SPEND_SQL),
    (L.visit_days_job, L.VISIT_DAYS_SQL),
    (L.first_item_job, L.FIRST_ITEM_SQL),
    (L.item_popularity_job, L.ITEM_POPULARITY_SQL),
    (L.favourite_item_job, L.FAVOURITE_ITEM_SQL),
    (L.first_after_join_job, L.FIRST_AFTER_JOIN_SQL),
    (L.last_before_join_job, L.LAST_BEFORE_JOIN_SQL),
    (L.spend_before_join_job, L.SPEND_BEFORE_JOIN_SQL),
    (L.points_job, L.POINTS_SQL),
    (L.promo_points_job, L.PROMO_POINTS_SQL),
    (L.customer_summary_job, L.CUSTOMER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), table_dir, sql)
