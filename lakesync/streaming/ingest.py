"""Stateless stream jobs: customer topic landing, fraud flags and auto-ingest.

All sinks are checkpointed, so a restart resumes from the last committed
offsets: file sinks record each batch in their metadata log and messages
are neither lost nor written twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakesync.plans.cards import CARD_FIELDS, FLAG_COLUMNS, card_records, decode_avro_messages, fraud_flags
from lakesync.plans.customers import parse_customers
from lakesync.sinks.files import CSV_DIALECT

# Columns of a landed customer row: the three fields, then where the message came from.
LANDED_CUSTOMER_COLUMNS = ("CustomerId", "CustomerName", "CustomerAdd", "partition", "offset", "timestamp")


def start_query(writer, trigger_seconds: int | None, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run_stamp(moment: datetime | None = None) -> str:
    """``yyyyMMdd_HHmmss`` of a run's start, UTC."""
    moment = moment or datetime.now(timezone.utc)
    return moment.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def land_customers(
    messages: DataFrame,
    sink_root: str,
    checkpoint: str,
    run: str | None = None,
    trigger_seconds: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse each customer message and append it as Parquet under ``sink_root``.

    Rows are partitioned by ``run``, the start time of this run, so every run
    lands in its own folder of one table.  Invalid messages stay as rows
    with NULL fields.
    """
    run = run or run_stamp()
    parsed = parse_customers(messages, keep=("partition", "offset", "timestamp"))
    rows = parsed.select(*LANDED_CUSTOMER_COLUMNS, F.lit(run).alias("run"))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", sink_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy("run")
        .outputMode("append")
    )
    return start_query(writer, trigger_seconds, available_now)


def flag_transactions(
    messages: DataFrame,
    value_format: str = "json",
    columns: Sequence[str] = FLAG_COLUMNS,
) -> DataFrame:
    """Card messages over the fraud threshold, as the flag columns.

    ``value_format`` says how message values are encoded: ``json`` text or
    registry-framed ``avro``.
    """
    if value_format == "json":
        records = card_records(messages.select(F.col("value").cast("string").alias("value")))
    elif value_format == "avro":
        records = decode_avro_messages(messages)
    else:
        raise ValueError(f"unknown value format {value_format!r}; expected 'json' or 'avro'")
    return fraud_flags(records, columns)


def stream_fraud_flags(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    value_format: str = "json",
    sink_format: str = "parquet",
    trigger_seconds: int = 10,
    available_now: bool = False,
    columns: Sequence[str] = FLAG_COLUMNS,
) -> StreamingQuery:
    """Write flagged transactions to ``sink`` (Parquet, or CSV with a header) every trigger.

    Read CSV output back with ``scan_csv``, which keeps NULL and empty text apart.
    """
    flags = flag_transactions(messages, value_format, columns)
    writer = flags.writeStream.format(sink_format).option("path", sink).option("checkpointLocation", checkpoint)
    if sink_format == "csv":
        writer = writer.options(**CSV_DIALECT)
    return start_query(writer.outputMode("append"), trigger_seconds, available_now)


def flag_schema(columns: Sequence[str] = FLAG_COLUMNS) -> T.StructType:
    kinds = dict(CARD_FIELDS)
    spark_type = {"string": T.StringType(), "float": T.FloatType(), "boolean": T.BooleanType()}
    return T.StructType([T.StructField(c, spark_type[kinds[c]]) for c in columns])


def match_columns(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns matched to the target by name, case ignored, cast to its types.

    Target columns the input lacks are NULL; input columns the target lacks
    are left out.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def auto_ingest(
    spark: SparkSession,
    landing: str,
    file_schema: T.StructType,
    target: str,
    target_schema: T.StructType,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Load each new Parquet file in ``landing`` once into the ``target`` table.

    The file source remembers loaded files in the checkpoint, so each file is
    loaded exactly once, also across restarts.
    """
    files = spark.readStream.schema(file_schema).parquet(landing)
    writer = (
        match_columns(files, target_schema)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_query(writer, trigger_seconds, available_now)
