"""The payment report: current orders with price, discount and discount amount.

``SELLPRICE`` is the discount amount (price x discount / 100), not the price
after the discount.  Discounts are drawn from a hash of order and product,
so every run, retry and recomputed partition gives the same value.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import DecimalType

from lakesync.functions.money import discount_amount, hashed_discount, uniform_discount
from lakesync.operators.joins import split_hot_left_join
from lakesync.plans.current import busy_ids, current_table
from lakesync.plans.store import TableStore
from lakesync.plans.tables import PRODUCT, PURCHASE, read_table
from lakesync.session import scratch_dir
from lakesync.sinks.jdbc import reload_jdbc


def priced_orders(orders: DataFrame, products: DataFrame, hot_products: list | None = None) -> DataFrame:
    """Each order with its product's price (NULL when unknown); orders are never dropped.

    Listed busy products are spread over tasks (see ``split_hot_left_join``).
    """
    prices = products.select("PRODUCTID", F.col("PRODUCTPRICE").cast(DecimalType(10, 2)).alias("PRODUCTPRICE"))
    slim = orders.select("ORDERID", "PRODUCTID")
    joined = (
        slim.join(prices, on="PRODUCTID", how="left")
        if hot_products is None else split_hot_left_join(slim, prices, "PRODUCTID", hot=hot_products)
    )
    return joined.select("ORDERID", "PRODUCTID", "PRODUCTPRICE")


def payment_report_from(
    orders: DataFrame, products: DataFrame, seed: int = 42, hot_products: list | None = None
) -> DataFrame:
    """ORDERID, PRODUCTID, PRODUCTPRICE, DISCOUNT (0-30 %), SELLPRICE (the discount amount)."""
    priced = priced_orders(orders, products, hot_products)
    pct = uniform_discount("ORDERID", "PRODUCTID", seed=seed)
    return priced.select(
        "ORDERID", "PRODUCTID", "PRODUCTPRICE",
        pct.alias("DISCOUNT"),
    ).withColumn("SELLPRICE", discount_amount("PRODUCTPRICE", "DISCOUNT").cast("double"))


def payment_report(spark: SparkSession, root: str) -> DataFrame:
    """The payment report over the current purchase and product tables."""
    _, hot_products = busy_ids(spark, root)
    return payment_report_from(
        current_table(spark, root, PURCHASE), current_table(spark, root, PRODUCT), hot_products=hot_products
    )


def rebuild_payment_table(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Replace the payment table's rows with a fresh report, keeping its definition.

    The table lives in a ``TableStore`` (a new version whose recorded schema
    is the table's definition); ``publish_payment_report`` does the same
    against a database table.  Returns the table's new contents.
    """
    store = store or TableStore(spark, scratch_dir(spark, "payments"))
    report = payment_report(spark, root)
    head = store.head("payment")
    if head is not None and head.get("schema"):
        report = report.to(T.StructType.fromJson(json.loads(head["schema"])))
    store.replace("payment", report, "report", None)
    return store.read("payment")


def publish_payment_report(report: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the payment table's rows, keeping its definition (truncate, then insert)."""
    reload_jdbc(report, url, table, properties)


def snapshot_order_prices(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot orders with their snapshot product price; orders without a price keep NULL."""
    return priced_orders(read_table(spark, root, PURCHASE.snapshot_table), read_table(spark, root, PRODUCT.snapshot_table))


# Orders left-joined to product prices.
SNAPSHOT_ORDER_PRICES_SQL = """
SELECT s.ORDERID, s.PRODUCTID, p.PRODUCTPRICE
FROM purchase_snapshot s LEFT JOIN product_snapshot p ON s.PRODUCTID = p.PRODUCTID
"""


def order_discounts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A repeatable uniform discount percentage per snapshot order."""
    orders = read_table(spark, root, PURCHASE.snapshot_table)
    return orders.select("ORDERID", uniform_discount("ORDERID", "PRODUCTID", seed=seed).alias("DISCOUNT"))


def hashed_discount_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Discount amount per snapshot order with the hashed discount, in exact decimals."""
    priced = priced_orders(read_table(spark, root, PURCHASE.snapshot_table), read_table(spark, root, PRODUCT.snapshot_table))
    return priced.withColumn("DISCOUNT", hashed_discount("ORDERID", "PRODUCTID")).withColumn(
        "SELLPRICE", discount_amount("PRODUCTPRICE", "DISCOUNT")
    )


# The hashed discount in SQL: first 8 hex digits of SHA-256 of '42|order|product'
# as an integer, mod 3001, in hundredths; the amount rounded half up to cents.
HASHED_DISCOUNT_AMOUNTS_SQL = """
WITH o AS (
  SELECT s.ORDERID, s.PRODUCTID, p.PRODUCTPRICE,
         (('0x' || substr(sha256('42|' || s.ORDERID || '|' || s.PRODUCTID), 1, 8))::BIGINT % 3001)::DECIMAL(10, 0)
           * 0.01::DECIMAL(3, 2) AS d
  FROM purchase_snapshot s LEFT JOIN product_snapshot p ON s.PRODUCTID = p.PRODUCTID
)
SELECT ORDERID, PRODUCTID, PRODUCTPRICE, d::DECIMAL(6, 2) AS DISCOUNT,
       round(PRODUCTPRICE * d::DECIMAL(6, 2) / 100, 2)::DECIMAL(12, 2) AS SELLPRICE
FROM o
"""
