"""Card transactions: typed records, conformance, Avro framing, fraud flags and scores.

Each card message is one JSON object of 29 fields.  The fraud rule flags
amounts over 500.  Records keep card security codes in clear text, as the
downstream table expects; pass ``columns`` to leave them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.avro import decode_record, encode_record, frame, unframe
from lakesync.functions.messages import value_text, with_typed_fields
from lakesync.operators.filters import keep_rows
from lakesync.operators.totals import totals_above
from lakesync.plans.tables import read_table
from lakesync.session import scratch_dir

# The 29 fields of a card transaction record, in schema order, with their kinds.
CARD_FIELDS: tuple[tuple[str, str], ...] = (
    ("accountNumber", "string"),
    ("customerId", "string"),
    ("creditLimit", "float"),
    ("availableMoney", "float"),
    ("transactionDateTime", "string"),
    ("transactionAmount", "float"),
    ("merchantName", "string"),
    ("acqCountry", "string"),
    ("merchantCountryCode", "string"),
    ("posEntryMode", "string"),
    ("posConditionCode", "string"),
    ("merchantCategoryCode", "string"),
    ("currentExpDate", "string"),
    ("accountOpenDate", "string"),
    ("dateOfLastAddressChange", "string"),
    ("cardCVV", "string"),
    ("enteredCVV", "string"),
    ("cardLast4Digits", "string"),
    ("transactionType", "string"),
    ("echoBuffer", "string"),
    ("currentBalance", "float"),
    ("merchantCity", "string"),
    ("merchantState", "string"),
    ("merchantZip", "string"),
    ("cardPresent", "boolean"),
    ("posOnPremises", "string"),
    ("recurringAuthInd", "string"),
    ("expirationDateKeyInMatch", "boolean"),
    ("isFraud", "boolean"),
)

# The optional field added by the evolved record schema.
EVOLVED_FIELDS = CARD_FIELDS + (("somenewRecord", "string"),)

# The 15 fields the fraud stream keeps, in output order.
FLAG_COLUMNS = (
    "accountNumber", "customerId", "creditLimit", "availableMoney", "transactionAmount",
    "posEntryMode", "posConditionCode", "cardCVV", "enteredCVV", "cardLast4Digits",
    "currentBalance", "cardPresent", "posOnPremises", "recurringAuthInd", "expirationDateKeyInMatch",
)

FRAUD_THRESHOLD = 500.0
REGISTRY_SCHEMA_ID = 1

SPARK_KIND = {"string": T.StringType(), "float": T.FloatType(), "boolean": T.BooleanType()}


def card_schema(fields: Sequence[tuple[str, str]] = CARD_FIELDS) -> T.StructType:
    return T.StructType([T.StructField(n, SPARK_KIND[k]) for n, k in fields])


def card_records(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (), fields=CARD_FIELDS) -> DataFrame:
    """Lenient typed read: absent, null or wrongly typed fields are NULL.

    A line that is not one JSON object gives all NULLs.  Extra fields are ignored.
    """
    typed = with_typed_fields(lines, F.col(text_col).cast("string"), fields, keep)
    return typed.select(*keep, *[n for n, _ in fields])


def conform_cards(lines: DataFrame, text_col: str = "value", fields=CARD_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Strict read: (records with every field present, non-null and of its type; rejected lines).

    Rejected lines keep their text in ``value`` so they can be written apart.
    """
    text = F.col(text_col).cast("string")
    typed = with_typed_fields(lines.select(text.alias("_line")), F.col("_line"), fields, ["_line"])
    ok = F.lit(True)
    for name, _ in fields:
        ok = ok & F.col(name).isNotNull()
    good = keep_rows(typed, ok).select(*[n for n, _ in fields])
    bad = keep_rows(typed, ~ok).select(F.col("_line").alias("value"))
    return good, bad


def require_conforming(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Conformed records; the job fails on the first line that does not conform."""
    ok = F.lit(True)
    for name, _ in CARD_FIELDS:
        ok = ok & F.col(name).isNotNull()
    text = F.col(text_col).cast("string")
    typed = with_typed_fields(lines.select(text.alias("_line")), F.col("_line"), CARD_FIELDS, ["_line"])
    checked = typed.select(
        "*", F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("card line does not conform: "), F.col("_line")))).alias("_ok")
    )
    return keep_rows(checked, F.col("_ok")).select(*[n for n, _ in CARD_FIELDS])


def fraud_flags(records: DataFrame, columns: Sequence[str] = FLAG_COLUMNS, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """Transactions whose amount (as a 32-bit float) is over the threshold; NULL drops out."""
    return keep_rows(records, F.col("transactionAmount") > F.lit(threshold).cast("float")).select(*columns)


def avro_messages(records: DataFrame, schema_id: int = REGISTRY_SCHEMA_ID) -> DataFrame:
    """Keyless messages whose value is the registry-framed Avro record."""
    body = encode_record(CARD_FIELDS)
    return records.select(F.lit(None).cast("binary").alias("key"), frame(body, schema_id).alias("value"))


def decode_avro_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Card records decoded from registry-framed Avro message values."""
    rec = decode_record(unframe(F.col("value")), CARD_FIELDS)
    return messages.select(*keep, rec.alias("_r")).select(*keep, "_r.*")


def publish_avro(lines: DataFrame, fail_on_reject: bool = False) -> tuple[DataFrame, DataFrame]:
    """(framed Avro messages of the conforming lines, rejected lines).

    With ``fail_on_reject`` the job fails instead when any line does not conform.
    """
    if fail_on_reject:
        none = lines.sparkSession.createDataFrame([], "value string")
        return avro_messages(require_conforming(lines)), none
    good, bad = conform_cards(lines)
    return avro_messages(good), bad


def _card_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_messages")


def conform_card_lines(spark: SparkSession, lines: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write records and rejects apart; returns (records, rejects) as written.

    One job writes ``<out_path>/conforming=true`` (the typed records) and
    ``conforming=false`` (the rejected lines' text), so messages are parsed
    a single time however both outputs are used.
    """
    text = F.col("value").cast("string")
    typed = with_typed_fields(lines.select(text.alias("_line")), F.col("_line"), CARD_FIELDS, ["_line"])
    ok = F.lit(True)
    for name, _ in CARD_FIELDS:
        ok = ok & F.col(name).isNotNull()
    names = [n for n, _ in CARD_FIELDS]
    typed.select(
        *names, F.when(~ok, F.col("_line")).alias("rejected_line"), ok.alias("conforming")
    ).write.mode("errorifexists").partitionBy("conforming").parquet(out_path)
    schema = card_schema().add("rejected_line", T.StringType())
    good = spark.read.schema(schema).parquet(f"{out_path}/conforming=true") if _exists(spark, f"{out_path}/conforming=true") else None
    bad = spark.read.schema(schema).parquet(f"{out_path}/conforming=false") if _exists(spark, f"{out_path}/conforming=false") else None
    empty = spark.createDataFrame([], schema)
    return (good or empty).select(*names), (bad or empty).select(F.col("rejected_line").alias("value"))


def _exists(spark: SparkSession, path: str) -> bool:
    from lakesync.sources.files import path_exists

    return path_exists(spark, path)


def conformed_card_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed card records of the conforming messages; the rejected lines are kept apart."""
    lines = _card_lines(spark, root).select("value")
    return conform_card_lines(spark, lines, scratch_dir(spark, "card-conform"))[0]


def evolved_card_records(spark: SparkSession, root: str) -> DataFrame:
    """Old and new card records under the evolved schema; non-objects left out."""
    msgs = _card_lines(spark, root)
    typed = with_typed_fields(msgs, value_text("value"), EVOLVED_FIELDS, ["partition", "offset"])
    return keep_rows(typed, F.col("_obj").isNotNull()).select("partition", "offset", *[n for n, _ in EVOLVED_FIELDS])


def high_amount_cards(spark: SparkSession, root: str) -> DataFrame:
    """Batch fraud rule over the landed card messages: the flag columns of amounts over 500."""
    lines = _card_lines(spark, root).select(value_text("value").alias("value"))
    return fraud_flags(card_records(lines))


def threshold_curve(records: DataFrame) -> DataFrame:
    """What the fraud rule flags and catches at every amount that occurs: threshold, flagged, caught.

    ``flagged`` counts the transactions over the threshold and ``caught`` those
    of them that are labelled as fraud.  Records without an amount or a label
    take no part.
    """
    known = keep_rows(records, F.col("transactionAmount").isNotNull() & F.col("isFraud").isNotNull())
    amounts = known.groupBy(F.col("transactionAmount").alias("threshold")).agg(
        F.count("*").alias("flagged"), F.count_if("isFraud").alias("caught")
    )
    return totals_above(amounts, "threshold", ["flagged", "caught"])


def fraud_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """``threshold_curve`` of the landed card messages, to judge the fixed threshold."""
    fields = [("transactionAmount", "float"), ("isFraud", "boolean")]
    return threshold_curve(card_records(_card_lines(spark, root), fields=fields))


def card_avro_messages(spark: SparkSession, root: str) -> DataFrame:
    """Conforming card messages published as framed Avro; returns what the topic received.

    The topic here is a folder of message files (any Kafka deployment takes
    the same ``publish`` call with ``fmt="kafka"``); rejected lines are kept
    apart in their own folder.
    """
    from lakesync.streaming.topics import publish

    messages, rejects = publish_avro(_card_lines(spark, root).select(value_text("value").alias("value")))
    topic = scratch_dir(spark, "topic-card-avro")
    publish(messages, topic, fmt="parquet")
    rejects.write.text(scratch_dir(spark, "card-avro-rejects"))
    return spark.read.parquet(topic).select("key", "value")
