"""Current tables derived straight from snapshot + change log, and reports on them.

``current_table`` gives what a full sync produces: the snapshot with the
whole change log merged in.  The reports join current tables; ids compare as
exact text and fact rows are never dropped by a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.cdc import merge_changes
from lakesync.operators.joins import split_hot_left_join
from lakesync.plans.tables import PRODUCT, PURCHASE, SHOPPER, STORE, TableSpec, read_table


def current_from(snapshot: DataFrame, log: DataFrame, spec: TableSpec) -> DataFrame:
    """The snapshot with every usable change of the log applied."""
    return merge_changes(
        snapshot.select(*spec.columns), log, spec.keys, spec.columns,
        seq=spec.seq, op=spec.op, landed=spec.landed,
    )


def current_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Current state of a replicated table read from ``root``."""
    return current_from(read_table(spark, root, spec.snapshot_table), read_table(spark, root, spec.log_table), spec)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    return current_table(spark, root, SHOPPER)


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    hot_customers: list | None = None,
    hot_products: list | None = None,
) -> DataFrame:
    """Every order with its customer, product and store, from current tables.

    Pass the synced tables (``TableStore.read``) in production.  Left joins
    keep every order; looked-up columns are NULL where the id is NULL or
    unknown.  Dimension sides have unique keys, so each order matches at
    most one row.  Customer and product ids listed in ``hot_customers`` /
    ``hot_products`` are spread over tasks (``split_hot_left_join``) so a busy
    customer never lands in one task; any list gives the same rows, so it
    may come from a cheap estimate.  Without lists, adaptive execution
    splits skewed join partitions at runtime.  Stores are joined to the
    products, so a busy store costs no more than its products.
    """
    customers = customers.select(F.col("custid").alias("CUSTID"), "custname")
    products = products.select("PRODUCTID", "PRODUCTNAME", "PRODUCTPRICE", "STOREID")
    products = products.join(stores.select("STOREID", "STORENAME"), "STOREID", "left")
    with_customer = (
        orders.join(customers, "CUSTID", "left")
        if hot_customers is None else split_hot_left_join(orders, customers, "CUSTID", hot=hot_customers)
    )
    with_dims = (
        with_customer.join(products, "PRODUCTID", "left")
        if hot_products is None else split_hot_left_join(with_customer, products, "PRODUCTID", hot=hot_products)
    )
    return with_dims.select(
        "ORDERID", "PURCHASETIMESTAMP", "CUSTID", "custname", "PRODUCTID",
        "PRODUCTNAME", "PRODUCTPRICE", "STOREID", "STORENAME",
    )


def busy_ids(spark: SparkSession, root: str, share: float = 0.01) -> tuple[list, list]:
    """Customer and product ids holding at least ``share`` of the purchase rows.

    Counted over the two id columns of the purchase snapshot and log -- a
    narrow scan, far cheaper than counting the merged table -- and used only
    to choose which ids to spread over tasks, so an estimate is enough.  At most
    ``1 / share`` ids of each kind come back.
    """
    ids = read_table(spark, root, PURCHASE.snapshot_table).select("CUSTID", "PRODUCTID").unionByName(
        read_table(spark, root, PURCHASE.log_table).select("CUSTID", "PRODUCTID")
    )
    total = ids.count()
    stacked = ids.select(
        F.explode(F.array(
            F.struct(F.lit("c").alias("kind"), F.col("CUSTID").alias("id")),
            F.struct(F.lit("p").alias("kind"), F.col("PRODUCTID").alias("id")),
        )).alias("x")
    ).select("x.kind", "x.id")
    counts = stacked.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n"))
    busy = counts.where(F.col("n") >= max(1, int(share * total))).collect()
    return [r.id for r in busy if r.kind == "c"], [r.id for r in busy if r.kind == "p"]


def current_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """``order_facts`` over the current tables derived from the snapshots and logs in ``root``."""
    hot_customers, hot_products = busy_ids(spark, root)
    return order_facts(
        current_table(spark, root, PURCHASE), current_table(spark, root, SHOPPER),
        current_table(spark, root, PRODUCT), current_table(spark, root, STORE),
        hot_customers, hot_products,
    )


def orphaned(
    orders: DataFrame, customers: DataFrame, products: DataFrame,
    hot_customers: list | None = None, hot_products: list | None = None,
) -> DataFrame:
    """Orders whose customer or product is missing from the current tables (or NULL).

    Listed busy customers and products are spread over tasks, as in ``order_facts``.
    """
    customers = customers.select(F.col("custid").alias("CUSTID"), F.lit(True).alias("_c"))
    products = products.select("PRODUCTID", F.lit(True).alias("_p"))
    joined = (
        orders.join(customers, "CUSTID", "left")
        if hot_customers is None else split_hot_left_join(orders, customers, "CUSTID", hot=hot_customers)
    )
    joined = (
        joined.join(products, "PRODUCTID", "left")
        if hot_products is None else split_hot_left_join(joined, products, "PRODUCTID", hot=hot_products)
    )
    return (
        joined
        .select(
            "ORDERID", "CUSTID", "PRODUCTID",
            F.col("_c").isNull().alias("missing_customer"),
            F.col("_p").isNull().alias("missing_product"),
        )
        .where(F.col("missing_customer") | F.col("missing_product"))
    )


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """``orphaned`` over the current tables derived from ``root``."""
    hot_customers, hot_products = busy_ids(spark, root)
    return orphaned(
        current_table(spark, root, PURCHASE), current_table(spark, root, SHOPPER), current_table(spark, root, PRODUCT),
        hot_customers, hot_products,
    )


def compare_values(source: DataFrame, target: DataFrame, keys: list[str], suffix: str = "tgt") -> DataFrame:
    """Keys present on both sides whose other columns differ, NULL equal to NULL."""
    values = [c for c in source.columns if c not in keys]
    renamed = target.select(*keys, *[F.col(c).alias(c + suffix) for c in values])
    joined = source.join(renamed, on=keys, how="inner")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.col(c + suffix))
    return joined.where(differs).select(*keys, *values, *[c + suffix for c in values])


def reconcile_customer_values(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the source export whose name or address differ in the target."""
    source = read_table(spark, root, SHOPPER.snapshot_table).select(*SHOPPER.columns)
    return compare_values(source, current_customers(spark, root), ["custid"])


def current_sql(spec: TableSpec, log_source: str | None = None, snapshot_source: str | None = None) -> str:
    """SQL for one current table: a window picks each key's winning change.

    ``log_source`` and ``snapshot_source`` replace the table names, e.g.
    with a subquery over part of the log.
    """
    log_source = log_source or spec.log_table
    snapshot_source = snapshot_source or spec.snapshot_table
    cols = ", ".join(spec.columns)
    keys = " AND ".join(f"s.{k} = w.{k}" for k in spec.keys)
    part = ", ".join(spec.keys)
    values = ", ".join(f"{c} DESC NULLS LAST" for c in spec.values)
    return f"""(
  WITH usable AS (
    SELECT * FROM {log_source}
    WHERE TRANSACT_ID IS NOT NULL AND {' AND '.join(f'{k} IS NOT NULL' for k in spec.keys)}
  ), ranked AS (
    SELECT *, row_number() OVER (
      PARTITION BY {part}
      ORDER BY TRANSACT_ID DESC,
               CASE Op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
               landed_at DESC, {values}) AS rn
    FROM usable
  ), w AS (SELECT * FROM ranked WHERE rn = 1 AND Op IN ('I', 'U', 'D'))
  SELECT {cols} FROM {snapshot_source} s WHERE NOT EXISTS (SELECT 1 FROM w WHERE {keys})
  UNION ALL
  SELECT {cols} FROM w WHERE Op IN ('I', 'U')
)"""


# Current tables in SQL: each key's latest change by id, then D > U > I,
# then the later landing time; an I or U sets the row, a D removes it.
CURRENT_SHOPPER_SQL = f"SELECT * FROM {current_sql(SHOPPER)}"
CURRENT_STORE_SQL = f"SELECT * FROM {current_sql(STORE)}"
CURRENT_PRODUCT_SQL = f"SELECT * FROM {current_sql(PRODUCT)}"
CURRENT_PURCHASE_SQL = f"SELECT * FROM {current_sql(PURCHASE)}"

CURRENT_ORDER_FACTS_SQL = f"""
SELECT o.ORDERID, o.PURCHASETIMESTAMP, o.CUSTID, c.custname, o.PRODUCTID,
       p.PRODUCTNAME, p.PRODUCTPRICE, p.STOREID, s.STORENAME
FROM {current_sql(PURCHASE)} o
LEFT JOIN {current_sql(SHOPPER)} c ON o.CUSTID = c.custid
LEFT JOIN {current_sql(PRODUCT)} p ON o.PRODUCTID = p.PRODUCTID
LEFT JOIN {current_sql(STORE)} s ON p.STOREID = s.STOREID
"""

ORPHAN_ORDERS_SQL = f"""
SELECT o.ORDERID, o.CUSTID, o.PRODUCTID,
       c.custid IS NULL AS missing_customer, p.PRODUCTID IS NULL AS missing_product
FROM {current_sql(PURCHASE)} o
LEFT JOIN {current_sql(SHOPPER)} c ON o.CUSTID = c.custid
LEFT JOIN {current_sql(PRODUCT)} p ON o.PRODUCTID = p.PRODUCTID
WHERE c.custid IS NULL OR p.PRODUCTID IS NULL
"""

RECONCILE_CUSTOMER_VALUES_SQL = f"""
SELECT s.custid, s.custname, s.custadd, t.custname AS custnametgt, t.custadd AS custaddtgt
FROM shopper_snapshot s JOIN {current_sql(SHOPPER)} t ON s.custid = t.custid
WHERE s.custname IS DISTINCT FROM t.custname OR s.custadd IS DISTINCT FROM t.custadd
"""
