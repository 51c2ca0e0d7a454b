"""Sales reports over the current orders: by store and month, and by how long customers stay.

Orders are counted by product or customer and month before anything is joined
or gathered, so a busy store, product or customer is a few rows, not a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.calendar import utc_month
from lakesync.operators.joins import split_hot_left_join
from lakesync.plans.current import CURRENT_ORDER_FACTS_SQL, busy_ids, current_table
from lakesync.plans.tables import PRODUCT, PURCHASE, STORE


def total_sales() -> Column:
    """The exact sum of ``PRODUCTPRICE`` over all ``orders`` of the rows; NULL if no row has a price."""
    return F.sum(F.col("orders").cast("decimal(20,0)") * F.col("PRODUCTPRICE")).cast("decimal(20,2)")


def store_sales(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Number and value of the orders of each store and UTC month: STOREID, STORENAME, month, orders, sales.

    Orders without a known store form a group of their own in each month,
    those without a time have a NULL month; no order is left out.
    """
    counts = orders.groupBy("PRODUCTID", utc_month("PURCHASETIMESTAMP").alias("month")).agg(F.count("*").alias("orders"))
    placed = products.select("PRODUCTID", "PRODUCTPRICE", "STOREID").join(stores.select("STOREID", "STORENAME"), "STOREID", "left")
    return (
        counts.join(placed, "PRODUCTID", "left")
        .groupBy("STOREID", "STORENAME", "month")
        .agg(F.sum("orders").alias("orders"), total_sales().alias("sales"))
    )


def retention(orders: DataFrame, products: DataFrame, hot_products: list | None = None) -> DataFrame:
    """What the customers won in each month order in that and later months: first_month, month, customers, orders, sales.

    Orders without a customer or a time are left out.  ``hot_products`` are
    spread over tasks when prices are looked up; any list gives the same rows.
    """
    known = orders.where("CUSTID IS NOT NULL AND PURCHASETIMESTAMP IS NOT NULL")
    counts = known.groupBy("CUSTID", "PRODUCTID", utc_month("PURCHASETIMESTAMP").alias("month")).agg(F.count("*").alias("orders"))
    priced = split_hot_left_join(counts, products.select("PRODUCTID", "PRODUCTPRICE"), "PRODUCTID", hot=hot_products)
    monthly = priced.groupBy("CUSTID", "month").agg(F.sum("orders").alias("orders"), total_sales().alias("sales"))
    # A customer has at most one row for each month here.
    first = F.min("month").over(Window.partitionBy("CUSTID"))
    return (
        monthly.withColumn("first_month", first)
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("sales").cast("decimal(20,2)").alias("sales"))
    )


def monthly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """``store_sales`` over the current tables derived from ``root``."""
    return store_sales(*[current_table(spark, root, spec) for spec in (PURCHASE, PRODUCT, STORE)])


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """``retention`` over the current tables derived from ``root``."""
    _, hot_products = busy_ids(spark, root)
    return retention(current_table(spark, root, PURCHASE), current_table(spark, root, PRODUCT), hot_products)


MONTHLY_STORE_SALES_SQL = f"""
SELECT STOREID, STORENAME, strftime(PURCHASETIMESTAMP AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS orders, sum(PRODUCTPRICE) AS sales
FROM ({CURRENT_ORDER_FACTS_SQL}) GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH o AS (
  SELECT CUSTID, PRODUCTPRICE, strftime(PURCHASETIMESTAMP AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ({CURRENT_ORDER_FACTS_SQL}) WHERE CUSTID IS NOT NULL AND PURCHASETIMESTAMP IS NOT NULL
), f AS (SELECT CUSTID, min(month) AS first_month FROM o GROUP BY CUSTID)
SELECT first_month, month, count(DISTINCT CUSTID) AS customers, count(*) AS orders, sum(PRODUCTPRICE) AS sales
FROM o JOIN f USING (CUSTID) GROUP BY ALL
"""
