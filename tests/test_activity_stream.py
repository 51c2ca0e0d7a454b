"""Hourly account activity from a stream of made-up card messages."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from lakesync.streaming.activity import account_activity, read_account_activity, stream_account_activity
from lakesync.streaming.topics import TOPIC_SCHEMA, topic_stream

START = datetime(2027, 1, 1, tzinfo=timezone.utc)


def messages(rng, n):
    for _ in range(n):
        time = START + timedelta(minutes=rng.randrange(600))
        yield json.dumps(
            {
                "accountNumber": rng.choice(["1", "01", "2", None]),
                "transactionDateTime": rng.choice([time.strftime("%Y-%m-%dT%H:%M:%S")] * 6 + ["2027-13-01T00:00:00", "2027-01-01", None]),
                "transactionAmount": rng.choice([rng.randrange(100_000) / 64, 500, None]),
            }
        )


def land(spark, folder, values, offset):
    rows = [(None, bytearray(v.encode()), "cards", 0, offset + i, START, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(3).write.mode("append").parquet(folder)


def plain_activity(values):
    totals = defaultdict(lambda: [0, 0.0, 0])
    for value in set(values):
        try:
            card = json.loads(value)
            time = datetime.strptime(card["transactionDateTime"], "%Y-%m-%dT%H:%M:%S")
        except (ValueError, TypeError):
            continue
        if card["accountNumber"] is not None:
            amount = card["transactionAmount"]
            entry = totals[card["accountNumber"], time.replace(minute=0, second=0)]
            entry[0] += 1
            entry[1] += amount or 0
            entry[2] += amount is not None and amount > 500
    return {key: tuple(entry) for key, entry in totals.items()}


def rows_of(df):
    rows = df.collect()
    found = {(r.accountNumber, r.hour_start): (r.transactions, r.amount, r.flagged) for r in rows}
    assert len(found) == len(rows)
    return found


def test_restarts_resends_and_late_messages(spark, workdir):
    rng = random.Random(11)
    first, second = list(messages(rng, 300)), list(messages(rng, 200))
    second += rng.sample(first, 60) + ["no json", first[0]]
    topic, sink, checkpoint = (f"{workdir}/{name}" for name in ("topic", "sink", "checkpoint"))

    def run():
        query = stream_account_activity(topic_stream(spark, topic, "parquet", max_files_per_trigger=1), sink, checkpoint, available_now=True)
        query.awaitTermination()
        assert query.exception() is None

    land(spark, topic, first, 0)
    assert read_account_activity(spark, sink).count() == 0
    run()
    assert rows_of(read_account_activity(spark, sink)) == plain_activity(first)
    # After the restart: new messages for old hours, and resends of what came before it.
    land(spark, topic, second, len(first))
    run()
    run()
    assert rows_of(read_account_activity(spark, sink)) == plain_activity(first + second)
    # A batch that is written twice changes nothing.
    again = spark.read.parquet(sink).where("batch = 1").checkpoint()
    again.write.mode("append").parquet(sink)
    assert rows_of(read_account_activity(spark, sink)) == plain_activity(first + second)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_activity_of_a_batch(spark, workdir, zone):
    values = list(messages(random.Random(12), 200))
    land(spark, f"{workdir}/topic", values + values[:9], 0)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = account_activity(spark.read.parquet(f"{workdir}/topic"))
        hours = {(r.accountNumber, r.hour): r.transactions for r in found.selectExpr("*", "unix_timestamp(hour_start) AS hour").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    wanted = plain_activity(values)
    assert hours == {(account, int(hour.replace(tzinfo=timezone.utc).timestamp())): total[0] for (account, hour), total in wanted.items()}
