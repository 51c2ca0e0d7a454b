"""Nested order documents: delivery rows, item rows, addresses and repeat customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.plans.tables import read_table

ADDRESS = T.StructType([T.StructField(n, T.StringType()) for n in ("city", "state", "street", "zip")])
ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]
)
ORDER_DOCUMENT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField(
            "delivery_info",
            T.StructType(
                [
                    T.StructField("status", T.StringType()),
                    T.StructField("delivery_time", T.StringType()),
                    T.StructField("address", ADDRESS),
                ]
            ),
        ),
    ]
)


def address_line(address: Column | str = "delivery_info.address") -> Column:
    """``street, city, state, zip`` with missing parts skipped; empty when all are missing."""
    a = F.col(address) if isinstance(address, str) else address
    return F.concat_ws(", ", a["street"], a["city"], a["state"], a["zip"])


def delivery_rows(docs: DataFrame) -> DataFrame:
    """One row per document with its delivery status, time and address parts."""
    return docs.select(
        "transaction_id", "customer_id",
        F.col("delivery_info.address.city").alias("city"),
        F.col("delivery_info.address.state").alias("state"),
        F.col("delivery_info.address.street").alias("street"),
        F.col("delivery_info.address.zip").alias("zip"),
        F.col("delivery_info.status").alias("status"),
        F.col("delivery_info.delivery_time").alias("delivery_time"),
    )


def item_rows(docs: DataFrame) -> DataFrame:
    """One row per ordered item, native types kept; empty or NULL item lists give no row."""
    return docs.select("transaction_id", F.inline("items")).select(
        "transaction_id", "item_id", "price", "product_name", "quantity"
    )


def item_rows_as_text(docs: DataFrame) -> DataFrame:
    """Item rows after a JSON round trip: price and quantity as JSON number text."""
    as_json = item_rows(docs).select(
        "transaction_id", F.to_json(F.struct("item_id", "price", "product_name", "quantity")).alias("_j")
    )
    return as_json.select(
        "transaction_id",
        F.json_tuple("_j", "item_id", "price", "product_name", "quantity").alias(
            "item_id", "price", "product_name", "quantity"
        ),
    )


def address_lines(docs: DataFrame) -> DataFrame:
    return docs.select("transaction_id", address_line().alias("address"))


def addresses_per_customer(docs: DataFrame) -> DataFrame:
    """All address texts of each customer (NULL id is a group), repeats kept, sorted.

    Repeats are counted per (customer, address) first, so the shuffle moves
    one row per distinct address rather than one per document, and a very
    busy customer's list is assembled from counts.
    """
    counted = docs.groupBy("customer_id", address_line().alias("address")).agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy("customer_id").agg(F.collect_list(F.struct("address", "n")).alias("_a"))
    expanded = F.flatten(F.transform("_a", lambda x: F.array_repeat(x["address"], x["n"].cast("int"))))
    return grouped.select("customer_id", F.array_sort(expanded).alias("addresses"))


def repeat_customers(docs: DataFrame) -> DataFrame:
    """Customers with more than one document, and how many (NULL ids not counted)."""
    return (
        docs.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("custcnt"))
        .where(F.col("custcnt") > 1)
    )


def item_pairs(docs: DataFrame) -> DataFrame:
    """How many documents hold both of two items: item_a, item_b (the greater id), documents.

    Documents with the same transaction id are copies and count once, like an
    item that a document lists several times.  NULL ids are ignored.  Pairs
    are made within one document at a time and added up before the shuffle.
    """
    ids = F.array_sort(F.array_distinct(F.filter("items.item_id", lambda item: item.isNotNull())))
    baskets = docs.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.first(ids).alias("_ids"))
    partners = lambda item, at: F.transform(
        F.slice("_ids", at + 2, F.size("_ids")), lambda other: F.struct(item.alias("item_a"), other.alias("item_b"))
    )
    pairs = baskets.select(F.inline(F.flatten(F.transform("_ids", partners))))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("documents"))


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_documents")


def document_address_lines(spark: SparkSession, root: str) -> DataFrame:
    return address_lines(_docs(spark, root))


def customer_address_lists(spark: SparkSession, root: str) -> DataFrame:
    return addresses_per_customer(_docs(spark, root))


def customers_with_repeat_orders(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customers(_docs(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two products appear in one order document, to recommend one with the other."""
    return item_pairs(_docs(spark, root))


ITEM_PAIRS_SQL = """
WITH items AS (
  SELECT DISTINCT transaction_id, i.item_id AS id
  FROM (SELECT transaction_id, unnest(items) AS i FROM order_documents) WHERE i.item_id IS NOT NULL
)
SELECT a.id AS item_a, b.id AS item_b, count(*) AS documents
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.id < b.id
GROUP BY ALL
"""

ADDRESS_LINES_SQL = """
SELECT transaction_id,
       concat_ws(', ', delivery_info.address.street, delivery_info.address.city,
                 delivery_info.address.state, delivery_info.address.zip) AS address
FROM order_documents
"""

CUSTOMER_ADDRESS_LISTS_SQL = f"""
SELECT customer_id, list_sort(list(address)) AS addresses
FROM ({ADDRESS_LINES_SQL.replace('SELECT transaction_id,', 'SELECT customer_id,')})
GROUP BY customer_id
"""

REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS custcnt FROM order_documents
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""
