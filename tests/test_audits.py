import pytest

from lakesync.plans import audits, current, sales
from tests.oracle import assert_same, duck

CASES = [
    (audits.high_water_marks, audits.HIGH_WATER_MARKS_SQL),
    (audits.change_volume, audits.CHANGE_VOLUME_SQL),
    (audits.duplicate_changes, audits.DUPLICATE_CHANGES_SQL),
    (audits.tie_conflicts, audits.TIE_CONFLICTS_SQL),
    (audits.purchase_staging, audits.PURCHASE_STAGING_SQL),
    (audits.purchase_changes_after, audits.PURCHASE_CHANGES_AFTER_SQL),
    (audits.customer_order_history, audits.CUSTOMER_ORDER_HISTORY_SQL),
    (audits.orphan_order_changes, audits.ORPHAN_ORDER_CHANGES_SQL),
    (audits.late_purchase_changes, audits.LATE_PURCHASE_CHANGES_SQL),
    (audits.late_changes_by_day, audits.LATE_CHANGES_BY_DAY_SQL),
    (audits.landing_calendar, audits.LANDING_CALENDAR_SQL),
    (audits.late_change_counts, audits.LATE_CHANGE_COUNTS_SQL),
    (audits.purchase_max_ids, audits.PURCHASE_MAX_IDS_SQL),
    (audits.shopper_merge, current.CURRENT_SHOPPER_SQL),
    (current.current_order_facts, current.CURRENT_ORDER_FACTS_SQL),
    (current.orphan_orders, current.ORPHAN_ORDERS_SQL),
    (sales.monthly_store_sales, sales.MONTHLY_STORE_SALES_SQL),
    (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
    (current.reconcile_customer_values, current.RECONCILE_CUSTOMER_VALUES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder, sf001, odd):
    root = {"sf0.01": sf001, "odd": odd}[folder]
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ["shopper", "store", "product", "purchase"])
def test_current_tables_match_sql(spark, sf001, name):
    from lakesync.plans.tables import SPECS

    sql = getattr(current, f"CURRENT_{name.upper()}_SQL")
    assert_same(current.current_table(spark, sf001, SPECS[name]), duck(sf001), sql)
