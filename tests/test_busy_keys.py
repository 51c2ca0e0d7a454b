"""Joins of busy ids: every input is merged once and every row is kept once."""

import pytest

from lakesync.operators.joins import split_hot_left_join
from lakesync.plans import current, payments


@pytest.mark.parametrize("report, merges", [(current.current_order_facts, 4), (current.orphan_orders, 3), (payments.payment_report, 2)])
def test_each_table_is_merged_once(spark, sf001, report, merges):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == merges


def test_null_and_busy_keys_join_on_two_columns(spark):
    fact = spark.createDataFrame([(i, "busy" if i % 3 else None, str(i % 2)) for i in range(90)], "id int, k string, m string")
    dim = spark.createDataFrame([("busy", "0", 5), ("idle", "1", 6)], "k string, m string, v int")
    rows = split_hot_left_join(fact, dim, "k", hot=["busy"], also=["m"]).collect()
    assert sorted(r.id for r in rows) == list(range(90))
    assert all(r.v == (5 if r.k and r.m == "0" else None) for r in rows)


def test_payment_table_has_every_order_once_and_keeps_its_definition(spark, sf001, workdir):
    from lakesync.plans.store import TableStore
    from lakesync.plans.tables import PRODUCT, PURCHASE

    store = TableStore(spark, f"{workdir}/payments")
    first = payments.rebuild_payment_table(spark, sf001, store)
    again = payments.rebuild_payment_table(spark, sf001, store)
    assert again.schema == first.schema
    orders = {r.ORDERID: r.PRODUCTID for r in current.current_table(spark, sf001, PURCHASE).collect()}
    prices = {r.PRODUCTID: r.PRODUCTPRICE for r in current.current_table(spark, sf001, PRODUCT).collect()}
    rows = again.collect()
    assert sorted(r.ORDERID for r in rows) == sorted(orders)
    assert all(r.PRODUCTID == orders[r.ORDERID] and r.PRODUCTPRICE == prices.get(r.PRODUCTID) for r in rows)
