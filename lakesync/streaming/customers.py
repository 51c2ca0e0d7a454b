"""Keep the customer table current straight from the customer topic.

A customer message is an update whose order is its place in the topic: its
time, then partition and offset.  With that order written as a sortable id,
the change-log merge does the rest: an older message never replaces a newer
one, however the messages arrive and are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesync.operators.cdc import OP, SEQ, UPDATE
from lakesync.operators.filters import keep_rows
from lakesync.plans.customers import parse_customers
from lakesync.plans.store import TableStore
from lakesync.plans.tables import SHOPPER, TableSpec
from lakesync.streaming.cdc import current_rows, merge_stream, state_from_table

CUSTOMER = TableSpec("customer", SHOPPER.keys, SHOPPER.columns, landed=None)


def customer_changes(messages: DataFrame) -> DataFrame:
    """Customer messages as updates of the customer table; those without a customer id are dropped."""
    place = F.concat(
        F.lpad(F.unix_micros("timestamp").cast("string"), 20, "0"),
        F.lpad(F.col("partition").cast("string"), 10, "0"),
        F.lpad(F.col("offset").cast("string"), 20, "0"),
    )
    parsed = keep_rows(parse_customers(messages, ("timestamp", "partition", "offset")), F.col("CustomerId").isNotNull())
    return parsed.select(
        F.lit(UPDATE).alias(OP), place.alias(SEQ),
        F.col("CustomerId").alias("custid"), F.col("CustomerName").alias("custname"), F.col("CustomerAdd").alias("custadd"),
    )


def start_customers(store: TableStore, customers: DataFrame) -> int:
    """Commit ``customers`` as the table that a stream of messages then updates; returns its version."""
    return store.replace(f"{CUSTOMER.name}_state", state_from_table(customers, CUSTOMER), "snapshot", "0")


def stream_customer_upsert(
    spark: SparkSession, messages: DataFrame, store: TableStore, checkpoint: str, available_now: bool = False, trigger_seconds: int | None = None
) -> StreamingQuery:
    """Add new customers and update known ones with every batch of messages.

    Each batch commits a complete new version of the table; ``read_customers``
    reads the latest.
    """
    return merge_stream(spark, customer_changes(messages), store, CUSTOMER, checkpoint, available_now, trigger_seconds)


def read_customers(store: TableStore) -> DataFrame:
    """The customer table as of the last committed batch."""
    return current_rows(store.read(f"{CUSTOMER.name}_state"), CUSTOMER)
