"""Live hourly activity of card accounts.

Two kinds of state are kept in the stream's checkpoint: the digest of every
transaction seen, so that a resent message counts once, and the totals of
every account and hour, so that a message counts in its own hour however late
it comes.  Each micro-batch appends the new totals of the hours it changed;
the totals with the highest batch number are the current ones.  A batch that
is repeated after a restart appends the same totals again, which changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesync.functions.calendar import hour_start, iso_time
from lakesync.operators.filters import keep_rows
from lakesync.plans.cards import FRAUD_THRESHOLD, card_records
from lakesync.sources.files import path_exists
from lakesync.streaming.ingest import start_query

ACTIVITY_FIELDS = (("accountNumber", "string"), ("transactionDateTime", "string"), ("transactionAmount", "float"))
ACTIVITY_SCHEMA = "accountNumber string, hour_start timestamp, transactions long, amount double, flagged long, batch long"


def account_activity(messages: DataFrame, threshold: float = FRAUD_THRESHOLD, forget_after: str | None = None) -> DataFrame:
    """Transactions, amount and flagged transactions of each account and clock hour.

    Works on a batch or a stream of card messages.  Messages with equal values
    are resends of one transaction.  Those without an account number or a
    valid time are left out.  ``forget_after`` (``"7 days"``) bounds the state
    of a stream: resends are then told apart only within that span of message
    time.  Without it they are always, and the digests are kept forever.
    """
    sent = messages.select(F.sha2("value", 256).alias("_digest"), "value", *(["timestamp"] if forget_after else []))
    keep = [c for c in sent.columns if c != "value"]
    cards = card_records(sent, keep=keep, fields=ACTIVITY_FIELDS).withColumn("_time", iso_time("transactionDateTime"))
    cards = keep_rows(cards, F.col("accountNumber").isNotNull() & F.col("_time").isNotNull())
    if forget_after:
        cards = cards.withWatermark("timestamp", forget_after).dropDuplicatesWithinWatermark(["_digest"])
    else:
        cards = cards.dropDuplicates(["_digest"])
    amount = F.col("transactionAmount")
    return cards.groupBy("accountNumber", hour_start("_time").alias("hour_start")).agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum(amount.cast("double")), F.lit(0.0)).alias("amount"),
        F.count_if(amount > F.lit(threshold).cast("float")).alias("flagged"),
    )


def stream_account_activity(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Keep hourly account activity current in ``sink``; read it with ``read_account_activity``.

    A new checkpoint counts its batches anew, so it needs a sink of its own.
    """

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(sink)

    writer = account_activity(messages, forget_after=forget_after).writeStream.outputMode("update")
    return start_query(writer.foreachBatch(append).option("checkpointLocation", checkpoint), trigger_seconds, available_now)


def read_account_activity(spark: SparkSession, sink: str) -> DataFrame:
    """The current totals of each account and hour."""
    if not path_exists(spark, sink):  # nothing has arrived yet
        return spark.createDataFrame([], ACTIVITY_SCHEMA).drop("batch")
    totals = ("transactions", "amount", "flagged")
    latest = spark.read.schema(ACTIVITY_SCHEMA).parquet(sink).groupBy("accountNumber", "hour_start").agg(
        F.max(F.struct("batch", *totals)).alias("_last")
    )
    return latest.select("accountNumber", "hour_start", *[f"_last.{c}" for c in totals])
