"""Store and product dimensions from the flat store/product export.

Store key: hash of store name + address.  Product key: hash of product name
+ category (``null`` when missing) + store key.  Both loads insert only keys
the table lacks, so a rerun adds nothing and a later price in the export
never changes an existing product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.keys import surrogate_key
from lakesync.functions.money import price_from_text
from lakesync.operators.joins import insert_if_absent, one_per_key
from lakesync.plans.store import TableStore
from lakesync.plans.tables import read_table
from lakesync.sources.files import scan_csv

STORE_COLUMNS = ("STOREID", "STORENAME", "STOREADD")
PRODUCT_COLUMNS = ("PRODUCTID", "PRODUCTNAME", "PRODCAT", "STOREID", "PRODUCTPRICE")


def store_key() -> F.Column:
    return surrogate_key("storename", "storeaddress")


def product_key() -> F.Column:
    return surrogate_key("productname", "productCategory", store_key(), null_text="null")


def keyed_feed(feed: DataFrame) -> DataFrame:
    """Export lines with their store and product keys."""
    return feed.withColumn("storeid", store_key()).withColumn(
        "productid", surrogate_key("productname", "productCategory", "storeid", null_text="null")
    )


def store_keys(feed: DataFrame) -> DataFrame:
    """Each distinct store of the export with its key."""
    return feed.select("storename", "storeaddress").distinct().withColumn("storeid", store_key())


def product_keys(feed: DataFrame) -> DataFrame:
    """Each distinct product line of the export with its key."""
    lines = feed.select("productname", "productCategory", "storename", "storeaddress").distinct()
    return lines.withColumn("productid", product_key())


def _require_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail the job with a clear message when a hashed key is NULL (a NULL name part)."""
    return df.withColumn(
        key,
        F.when(F.col(key).isNotNull(), F.col(key)).otherwise(
            F.raise_error(F.lit(f"{what} without a key: a hashed column is NULL"))
        ),
    )


def new_stores(feed: DataFrame, stores: DataFrame, dedupe: bool = True) -> DataFrame:
    """Stores of the export not yet in the table, one per key, or one per line without ``dedupe``.

    When different stores share a key, the smaller (name, address) wins.  A
    line with a NULL store name or address has no key and fails the job.
    """
    lines = store_keys(feed) if dedupe else keyed_feed(feed)
    staged = _require_key(lines, "storeid", "export store").select(
        F.col("storeid").alias("STOREID"), F.col("storename").alias("STORENAME"), F.col("storeaddress").alias("STOREADD")
    )
    if dedupe:
        staged = one_per_key(staged, ["STOREID"], ["STORENAME", "STOREADD"])
    return insert_if_absent(stores, staged, ["STOREID"]).select(*STORE_COLUMNS)


def new_products(feed: DataFrame, products: DataFrame, dedupe: bool = True) -> DataFrame:
    """Products of the export not yet in the table, one per key (per line without ``dedupe``), price to cents."""
    staged = _require_key(keyed_feed(feed), "productid", "export product").select(
        F.col("productid").alias("PRODUCTID"),
        F.col("productname").alias("PRODUCTNAME"),
        F.col("productCategory").alias("PRODCAT"),
        F.col("storeid").alias("STOREID"),
        price_from_text(F.col("productprice").cast("string")).alias("PRODUCTPRICE"),
    )
    if dedupe:
        staged = one_per_key(staged, ["PRODUCTID"], ["PRODUCTPRICE"])
    return insert_if_absent(products, staged, ["PRODUCTID"]).select(*PRODUCT_COLUMNS)


def price_conflicts(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Export prices the product load ignores: the product exists with another price."""
    priced = keyed_feed(feed).where(F.col("productprice").isNotNull()).select(
        F.col("productid").alias("PRODUCTID"),
        price_from_text(F.col("productprice").cast("string")).alias("feed_price"),
    ).distinct()
    joined = priced.join(products.select("PRODUCTID", "PRODUCTNAME", "PRODUCTPRICE"), on="PRODUCTID", how="inner")
    return joined.where(~F.col("feed_price").eqNullSafe(F.col("PRODUCTPRICE"))).select(
        "PRODUCTID", "PRODUCTNAME", "PRODUCTPRICE", "feed_price"
    )


def read_export(spark: SparkSession, paths) -> DataFrame:
    """The store/product CSV export, every column as text (keys hash the exact text)."""
    return scan_csv(spark, paths, infer_types=False)


def load_store_dimension(spark: SparkSession, store: TableStore, table: str, export_paths, dedupe: bool = True) -> int | None:
    """Insert the export's new stores into ``table``; returns the new version, None if nothing was new.

    Without ``dedupe`` every line of a new store adds a row, as a plain
    insert from a staging table does.
    """
    new = new_stores(read_export(spark, export_paths), store.read(table), dedupe)
    if new.isEmpty():
        return None
    return store.append(table, new)


def load_product_dimension(spark: SparkSession, store: TableStore, table: str, export_paths, dedupe: bool = True) -> int | None:
    """Insert the export's new products into ``table``; existing products keep row and price."""
    new = new_products(read_export(spark, export_paths), store.read(table), dedupe)
    if new.isEmpty():
        return None
    return store.append(table, new)


def rows_added(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys that ``after`` has and ``before`` lacks, with their number of rows: key_value, rows_added."""
    new = insert_if_absent(before, after.select(key), [key])
    return new.groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("rows_added"))


def export_store_keys(spark: SparkSession, root: str) -> DataFrame:
    return store_keys(read_table(spark, root, "catalog_feed"))


def export_product_keys(spark: SparkSession, root: str) -> DataFrame:
    return product_keys(read_table(spark, root, "catalog_feed"))


def export_price_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return price_conflicts(read_table(spark, root, "catalog_feed"), read_table(spark, root, "product_snapshot"))


# Distinct export stores with their keys: the first ten hex digits of SHA-256.
STORE_KEYS_SQL = """
SELECT storename, storeaddress, substr(sha256(storename || storeaddress), 1, 10) AS storeid
FROM (SELECT DISTINCT storename, storeaddress FROM catalog_feed)
"""

PRODUCT_KEYS_SQL = """
SELECT productname, productCategory, storename, storeaddress,
       substr(sha256(productname || coalesce(productCategory, 'null')
              || substr(sha256(storename || storeaddress), 1, 10)), 1, 10) AS productid
FROM (SELECT DISTINCT productname, productCategory, storename, storeaddress FROM catalog_feed)
"""

# New keys of an export whose every line is inserted, with their number of lines.
EVERY_LINE_SQL = """
WITH s AS (SELECT *, substr(sha256(storename || storeaddress), 1, 10) AS storeid FROM catalog_feed),
p AS (SELECT *, substr(sha256(productname || coalesce(productCategory, 'null') || storeid), 1, 10) AS productid FROM s)
SELECT 'store' AS table_name, storeid AS key_value, count(*) AS rows_added FROM p
WHERE storeid NOT IN (SELECT STOREID FROM store_snapshot) GROUP BY ALL
UNION ALL
SELECT 'product', productid, count(*) FROM p
WHERE productid NOT IN (SELECT PRODUCTID FROM product_snapshot) GROUP BY ALL
"""

PRICE_CONFLICTS_SQL = """
WITH f AS (
  SELECT DISTINCT
    substr(sha256(productname || coalesce(productCategory, 'null')
           || substr(sha256(storename || storeaddress), 1, 10)), 1, 10) AS PRODUCTID,
    round(CAST(productprice AS DECIMAL(38, 10)), 2)::DECIMAL(10, 2) AS feed_price
  FROM catalog_feed WHERE productprice IS NOT NULL
)
SELECT p.PRODUCTID, p.PRODUCTNAME, p.PRODUCTPRICE, f.feed_price
FROM f JOIN product_snapshot p ON f.PRODUCTID = p.PRODUCTID
WHERE f.feed_price IS DISTINCT FROM p.PRODUCTPRICE
"""
