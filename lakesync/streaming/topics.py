"""Message topics as streaming DataFrames.

With the Kafka connector on the classpath, ``format="kafka"`` subscribes to
a topic (from the earliest offset unless told otherwise).  Any file format
can stand in for a topic: a folder where files of landed messages, with the
same columns as the Kafka source, arrive over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def topic_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "kafka",
    starting_offsets: str = "earliest",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages.

    ``source`` is the topic name for Kafka (``options`` carries the brokers
    and security settings) or the landing folder for a file format.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", starting_offsets)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def lines_as_messages(lines: DataFrame) -> DataFrame:
    """One keyless message per text line: value is the line's UTF-8 bytes."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_lines(spark: SparkSession, text_path: str, target: str, fmt: str = "kafka", options: dict | None = None) -> None:
    """Publish every line of the text files at ``text_path`` as one message without a key."""
    publish(lines_as_messages(spark.read.text(text_path)), target, fmt, options)


def publish(messages: DataFrame, target: str, fmt: str = "kafka", options: dict | None = None) -> None:
    """Send ``key``/``value`` rows as messages (a batch write).

    For Kafka, ``target`` is the topic; a failed send fails the job.  Any
    other format appends the messages as files to the ``target`` folder.
    """
    writer = messages.select("key", "value").write
    if fmt == "kafka":
        writer = writer.format("kafka").option("topic", target)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer.mode("append").format(fmt).save(target)
