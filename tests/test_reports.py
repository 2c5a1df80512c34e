"""Report jobs against DuckDB SQL over the same tables, on the regular and the odd table sets."""

import pytest

from bazaar.plans import reports as r
from tests.helpers import assert_same

CASES = [
    ("daily_delivered_revenue", r.DAILY_DELIVERED_REVENUE_SQL),
    ("monthly_category_revenue", r.MONTHLY_CATEGORY_REVENUE_SQL),
    ("payment_method_mix_monthly", r.PAYMENT_METHOD_MIX_MONTHLY_SQL),
    ("failed_payment_retry_outcome", r.FAILED_PAYMENT_RETRY_OUTCOME_SQL),
    ("orders_by_dropoff_location", r.ORDERS_BY_DROPOFF_LOCATION_SQL),
    ("order_status_breakdown", r.ORDER_STATUS_BREAKDOWN_SQL),
    ("monthly_cohort_retention", r.MONTHLY_COHORT_RETENTION_SQL),
    ("repeat_purchase_rate", r.REPEAT_PURCHASE_RATE_SQL),
    ("top_products_per_category", r.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("category_brand_profit_rollup", r.CATEGORY_BRAND_PROFIT_ROLLUP_SQL),
    ("customer_rfm_scores", r.CUSTOMER_RFM_SCORES_SQL),
    ("order_payment_reconciliation", r.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("customer_age_bands", r.CUSTOMER_AGE_BANDS_SQL),
    ("average_order_value_by_month", r.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    ("unpaid_delivered_orders", r.UNPAID_DELIVERED_ORDERS_SQL),
    ("restated_profit_after_repricing", r.RESTATED_PROFIT_AFTER_REPRICING_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(r, name)(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(r, name)(spark, odd_dir), sql, odd_dir)
