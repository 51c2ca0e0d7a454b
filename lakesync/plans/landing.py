"""Load landed customer rows into the customer table.

``load_landed_customers`` appends every landed row (a rerun appends them
again).  ``load_new_landed_customers`` adds only ids the table lacks, one
row per id from its latest message, so reruns add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.joins import insert_if_absent
from lakesync.plans.store import TableStore
from lakesync.plans.tables import SHOPPER


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every run folder under the landing root, as one table."""
    return spark.read.parquet(landing_root)


def as_customer_rows(landed: DataFrame) -> DataFrame:
    """The first three landed columns renamed by position to the customer columns."""
    return landed.select(*landed.columns[:3]).toDF(*SHOPPER.columns)


def load_landed_customers(spark: SparkSession, store: TableStore, table: str, landing_root: str) -> int:
    """Append all landed rows to ``table``; nothing is updated."""
    return store.append(table, as_customer_rows(read_landed(spark, landing_root)))


def latest_per_customer(landed: DataFrame) -> DataFrame:
    """One landed row per non-NULL CustomerId: the latest message (timestamp, partition, offset)."""
    order = F.struct("timestamp", "partition", "offset")
    picked = (
        landed.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.max_by(F.struct("CustomerName", "CustomerAdd"), order).alias("_p"))
    )
    return picked.select(
        F.col("CustomerId").alias("custid"), F.col("_p.CustomerName").alias("custname"), F.col("_p.CustomerAdd").alias("custadd")
    )


def load_new_landed_customers(spark: SparkSession, store: TableStore, table: str, landing_root: str) -> int | None:
    """Insert landed customers whose id the table lacks; a rerun adds nothing."""
    new = insert_if_absent(store.read(table), latest_per_customer(read_landed(spark, landing_root)), ["custid"])
    if new.isEmpty():
        return None
    return store.append(table, new)
