"""What rows looked like earlier: customer versions and orders at the prices of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.cdc import apply_changes, winning_changes
from lakesync.operators.history import plan_spans, row_events, row_versions, values_as_of
from lakesync.plans.current import current_sql
from lakesync.plans.tables import PRODUCT, PURCHASE, SHOPPER, TableSpec, read_table


def _events(spark: SparkSession, root: str, spec: TableSpec, values) -> DataFrame:
    snapshot, log = (read_table(spark, root, name) for name in (spec.snapshot_table, spec.log_table))
    return row_events(snapshot, log, spec.keys[0], values, spec.seq, spec.op, spec.landed)


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's row, with the changes that began and ended it.

    Versions without an end are the current customer table.
    """
    spans = plan_spans(read_table(spark, root, SHOPPER.log_table), "custid", SHOPPER.seq)
    return row_versions(_events(spark, root, SHOPPER, SHOPPER.values), "custid", SHOPPER.values, spans)


def orders_with_change(snapshot: DataFrame, log: DataFrame, spec: TableSpec = PURCHASE) -> DataFrame:
    """The current table with ``change_id``, the change that set each row (NULL for snapshot rows)."""
    winners = winning_changes(log, spec.keys, spec.values, spec.seq, spec.op, spec.landed)
    columns = (*spec.columns, spec.seq)
    target = snapshot.select(*spec.columns, F.lit(None).cast("string").alias(spec.seq))
    return apply_changes(target, winners, spec.keys, columns, spec.op).withColumnRenamed(spec.seq, "change_id")


def orders_at_their_price(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with the product price in force when the order was last changed."""
    log = read_table(spark, root, PURCHASE.log_table)
    orders = orders_with_change(read_table(spark, root, PURCHASE.snapshot_table), log).select("ORDERID", "PRODUCTID", "change_id")
    prices = _events(spark, root, PRODUCT, ["PRODUCTPRICE"])
    # A product can be busy by its orders or by its own changes; the ids of both logs follow one clock.
    ids = log.select("PRODUCTID", PURCHASE.seq).unionByName(read_table(spark, root, PRODUCT.log_table).select("PRODUCTID", PRODUCT.seq))
    return values_as_of(orders, prices, "PRODUCTID", "change_id", ["PRODUCTPRICE"], plan_spans(ids, "PRODUCTID", PURCHASE.seq))


# One change for each key and id: D over U over I, then the later landing time.
_ONE_CHANGE_SQL = """(
  SELECT * FROM {log} WHERE {key} IS NOT NULL AND TRANSACT_ID IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY {key}, TRANSACT_ID
    ORDER BY CASE Op WHEN 'D' THEN 3 WHEN 'U' THEN 2 ELSE 1 END DESC, landed_at DESC, {values}) = 1
)"""


def _one_change_sql(spec: TableSpec) -> str:
    values = ", ".join(f"{c} DESC NULLS LAST" for c in spec.values)
    return _ONE_CHANGE_SQL.format(log=spec.log_table, key=spec.keys[0], values=values)


CUSTOMER_VERSIONS_SQL = f"""
SELECT custid, custname, custadd, from_id, to_id FROM (
  SELECT *, lead(from_id) OVER (PARTITION BY custid ORDER BY from_id) AS to_id FROM (
    SELECT custid, custname, custadd, '0' AS from_id, 'I' AS Op FROM shopper_snapshot
    UNION ALL SELECT custid, custname, custadd, TRANSACT_ID, Op FROM {_one_change_sql(SHOPPER)}
  )
) WHERE Op <> 'D'
"""

_CHANGED_ORDERS_SQL = current_sql(
    TableSpec("purchase", ("ORDERID",), (*PURCHASE.columns, "TRANSACT_ID")),
    snapshot_source="(SELECT *, NULL AS TRANSACT_ID FROM purchase_snapshot)",
)

ORDERS_AT_THEIR_PRICE_SQL = f"""
WITH prices AS (
  SELECT PRODUCTID, '0' AS id, PRODUCTPRICE FROM product_snapshot
  UNION ALL SELECT PRODUCTID, TRANSACT_ID, CASE WHEN Op <> 'D' THEN PRODUCTPRICE END FROM {_one_change_sql(PRODUCT)}
)
SELECT o.ORDERID, o.PRODUCTID, o.TRANSACT_ID AS change_id, p.PRODUCTPRICE
FROM (SELECT *, coalesce(TRANSACT_ID, '0') AS at FROM {_CHANGED_ORDERS_SQL}) o
ASOF LEFT JOIN prices p ON o.PRODUCTID = p.PRODUCTID AND o.at >= p.id
"""
