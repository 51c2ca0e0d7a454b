"""Customer messages: cut the JSON out of each message and read three fields.

Messages may carry bytes or log text around the JSON, span lines, wrap it
in an envelope, use other names or not be JSON at all.  A message that
yields no customer id is kept as an all-NULL row by the parser and can be
set aside for review with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.messages import embedded_json, field_text, json_object, quoted_numbers, value_text
from lakesync.plans.current import current_customers
from lakesync.plans.tables import read_table

CUSTOMER_FIELDS = ("CustomerId", "CustomerName", "CustomerAdd")


def parse_customers(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per message: ``keep`` columns plus CustomerId, CustomerName, CustomerAdd.

    A number gives its JSON text as written: ``1.50`` stays ``1.50``.
    """
    text = embedded_json(value_text("value"))
    # The object only says whether the text is valid: it would turn the number 7.0 into 7.
    number = r'"(' + "|".join(CUSTOMER_FIELDS) + r')"\s*:\s*-?[0-9]'
    exact = F.when(text.rlike(number), quoted_numbers(text)).otherwise(text)
    fields = F.from_json(F.when(json_object(text).isNotNull(), exact), ", ".join(f"{f} string" for f in CUSTOMER_FIELDS))
    return messages.select(*keep, fields.alias("_fields")).select(*keep, *[f"_fields.{f}" for f in CUSTOMER_FIELDS])


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages without a customer id, with their text and the reason."""
    text = value_text("value")
    found = embedded_json(text)
    obj = json_object(found)
    return messages.select(
        "partition", "offset", text.alias("value_text"),
        F.when(found == "", F.lit("no_object")).otherwise(F.lit("no_customer_id")).alias("reason"),
        field_text(obj, "CustomerId").alias("_id"),
    ).where(F.col("_id").isNull()).drop("_id")


def unknown_customers(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids seen in messages that the customer table lacks, with message counts."""
    ids = parse_customers(messages).where(F.col("CustomerId").isNotNull())
    counted = ids.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("messages"))
    return counted.join(customers.select(F.col("custid").alias("CustomerId")), on="CustomerId", how="left_anti")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_messages")


def message_json_text(spark: SparkSession, root: str) -> DataFrame:
    """The JSON text cut out of each customer message."""
    return _messages(spark, root).select("partition", "offset", embedded_json(value_text("value")).alias("json_text"))


def parsed_customer_messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_customers(_messages(spark, root))


def quarantined_customer_messages(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(_messages(spark, root))


def customers_missing_from_table(spark: SparkSession, root: str) -> DataFrame:
    return unknown_customers(_messages(spark, root), current_customers(spark, root))


MESSAGE_JSON_TEXT_SQL = """
SELECT "partition", "offset", coalesce(regexp_extract(decode(value), '(?s)\\{.*\\}', 0), '') AS json_text
FROM profile_messages
"""
