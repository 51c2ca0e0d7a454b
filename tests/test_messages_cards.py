import struct

from pyspark.sql import functions as F

from lakesync.functions.avro import frame
from lakesync.plans import cards, customers


def _msgs(spark, values):
    rows = [(i % 2, i, v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_customer_message_parsing(spark):
    # Messages made up for the test: framing bytes, envelopes, wrong names, junk.
    values = [
        '{"CustomerId": "1", "CustomerName": "A", "CustomerAdd": "x"}',
        '\x00\x00\x00\x00\x07{"CustomerId": 7, "CustomerName": null}\n',
        '{\n "CustomerId": "2"\n}',
        '{"customerid": "3"}',
        "heartbeat",
        '{"CustomerId": "4", "CustomerName": ',
        "{'CustomerId': '5'}",
    ]
    got = customers.parse_customers(_msgs(spark, values)).orderBy("offset").collect()
    assert [r.CustomerId for r in got] == ["1", "7", "2", None, None, None, None]
    assert got[1].CustomerName is None
    q = customers.quarantine(_msgs(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in q] == [
        (3, "no_customer_id"), (4, "no_object"), (5, "no_object"), (6, "no_customer_id")
    ]


def _card(**over):
    # A card record made up for the test: every field filled with a placeholder.
    base = {n: ("x" if k == "string" else 1.5 if k == "float" else False) for n, k in cards.CARD_FIELDS}
    base.update(over)
    return base


def test_customer_numbers_keep_their_text(spark):
    # Messages made up for the test.
    values = ['{"CustomerId": 7.0, "CustomerName": 70, "CustomerAdd": null}', '{"CustomerId": 7.0} {"CustomerId": 8}']
    first, second = customers.parse_customers(_msgs(spark, values)).orderBy("offset").collect()
    assert (first.CustomerId, first.CustomerName, first.CustomerAdd) == ("7.0", "70", None)
    assert second.CustomerId is None


def test_odd_numbers_and_texts_stay_as_written(spark):
    """Made-up messages in which numbers and texts could be taken for each other."""
    long = "0.12345678901234567890123"
    cases = {
        '{"CustomerId": 1.50, "CustomerName": 1e3, "CustomerAdd": %s}' % long: ("1.50", "1e3", long),
        '{"CustomerId":-0.0,"CustomerName":": 1.50","CustomerAdd":"a\\"b\\": 2.50"}': ("-0.0", ": 1.50", 'a"b": 2.50'),
        '{"x": {"CustomerId": 2.50}, "CustomerId": "1.50", "CustomerName": "\\\\", "CustomerAdd": 12E+2}': ("1.50", "\\", "12E+2"),
        '{"CustomerId": 7, "CustomerName": "%s", "CustomerAdd": "\\u00e9"}' % ("\\n" * 20_000): ("7", "\n" * 20_000, "é"),
        '{"CustomerId": 01.5}': (None, None, None),
    }
    found = customers.parse_customers(_msgs(spark, list(cases))).orderBy("offset").collect()
    assert [(r.CustomerId, r.CustomerName, r.CustomerAdd) for r in found] == list(cases.values())


def test_card_conformance_and_flags(spark):
    import json

    lines = [
        json.dumps(_card(transactionAmount=600.25)),
        json.dumps(_card(transactionAmount="600")),
        json.dumps(_card(transactionAmount=500.00001, somenewRecord="n")),
        json.dumps({k: v for k, v in _card().items() if k != "cardCVV"}),
        json.dumps(_card(customerId=7)),
        "not json",
    ]
    df = spark.createDataFrame([(l,) for l in lines], "value string")
    good, bad = cards.conform_cards(df)
    assert good.count() == 2 and bad.count() == 4
    flags = cards.fraud_flags(cards.card_records(df)).collect()
    assert [r.transactionAmount for r in flags] == [600.25]
    assert list(flags[0].asDict()) == list(cards.FLAG_COLUMNS)


def test_avro_encoding_matches_spec(spark):
    fields = (("s", "string"), ("f", "float"), ("b", "boolean"))
    from lakesync.functions.avro import decode_record, encode_record

    df = spark.createDataFrame([("é", 1.5, True)], "s string, f float, b boolean")
    body = df.select(encode_record(fields, use_spark_avro=False).alias("v")).first().v
    assert bytes(body) == bytes([4]) + "é".encode() + struct.pack("<f", 1.5) + b"\x01"
    framed = df.select(frame(encode_record(fields, use_spark_avro=False), 258).alias("v")).first().v
    assert bytes(framed[:5]) == bytes.fromhex("0000000102")
    back = df.select(decode_record(encode_record(fields, use_spark_avro=False), fields, use_spark_avro=False).alias("r")).first().r
    assert (back.s, back.f, back.b) == ("é", 1.5, True)


def test_card_avro_round_trip(spark, sf001):
    recs = cards.conformed_card_records(spark, sf001)
    back = cards.decode_avro_messages(cards.avro_messages(recs))
    assert recs.exceptAll(back).count() == 0 and back.exceptAll(recs).count() == 0


def test_conform_writes_records_and_rejects_apart(spark, sf001, workdir):
    import os

    lines = spark.read.parquet(f"{sf001}/card_messages.parquet").select("value")
    good, bad = cards.conform_card_lines(spark, lines, os.path.join(workdir, "out"))
    assert good.count() + bad.count() == lines.count()
    texts = {r.value for r in bad.collect()}
    assert all(t is not None for t in texts)
    assert good.where(F.col("transactionAmount").isNull()).count() == 0


def test_publish_can_fail_on_a_bad_line(spark):
    import json

    import pytest

    lines = spark.createDataFrame([(json.dumps(_card()),), ("not json",)], "value string")
    messages, rejects = cards.publish_avro(lines)
    assert messages.count() == 1 and rejects.count() == 1
    strict, none = cards.publish_avro(lines, fail_on_reject=True)
    assert none.count() == 0
    with pytest.raises(Exception, match="does not conform"):
        strict.collect()


def test_old_and_new_card_records_read_together(spark, workdir):
    import json

    # Card records made up for the test: old, new, with the new field NULL or of a wrong type, and no record.
    lines = [_card(), _card(somenewRecord="n"), _card(somenewRecord=None), _card(somenewRecord=5, creditLimit="10"), ["no record"]]
    values = [json.dumps(line) for line in lines] + ["not json"]
    _msgs(spark, values).write.parquet(f"{workdir}/card_messages.parquet")
    found = cards.evolved_card_records(spark, workdir).orderBy("offset").collect()
    assert [r.somenewRecord for r in found] == [None, "n", None, None]
    for row, line in zip(found, lines):
        for name, kind in cards.CARD_FIELDS:
            wrong = name == "creditLimit" and line[name] == "10"
            assert row[name] == (None if wrong else line[name]), name
