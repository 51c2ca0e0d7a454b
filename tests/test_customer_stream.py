"""The customer table kept current from a stream of made-up messages."""

import json
import random
from datetime import datetime, timedelta, timezone

from lakesync.plans.store import TableStore
from lakesync.streaming.customers import read_customers, start_customers, stream_customer_upsert
from lakesync.streaming.topics import TOPIC_SCHEMA, topic_stream

START = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_newest_message_wins_across_batches_restarts_and_streams(spark, workdir):
    rng = random.Random(5)
    messages = []
    for offset in range(300):
        card = {"CustomerId": rng.choice(["1", "01", "2", "3", 7, None]), "CustomerName": f"n{offset}", "CustomerAdd": rng.choice(["a", None])}
        value = rng.choice([json.dumps(card)] * 9 + ["no json"])
        messages.append((None, bytearray(value.encode()), "customers", offset % 3, offset, START + timedelta(seconds=rng.randrange(40)), 0))
    wanted = {"1": ("1", "old", "old"), "9": ("9", "stays", None)}
    for _, value, _, partition, offset, time, _ in sorted(messages, key=lambda m: (m[5], m[3], m[4])):
        card = json.loads(value) if value.startswith(b"{") else {}
        if card.get("CustomerId") is not None:
            wanted[str(card["CustomerId"])] = (str(card["CustomerId"]), card["CustomerName"], card["CustomerAdd"])

    store = TableStore(spark, f"{workdir}/store")
    start_customers(store, spark.createDataFrame([("1", "old", "old"), ("9", "stays", None)], "custid string, custname string, custadd string"))

    def run(checkpoint):
        source = topic_stream(spark, f"{workdir}/topic", "parquet", max_files_per_trigger=1)
        query = stream_customer_upsert(spark, source, store, f"{workdir}/{checkpoint}", available_now=True)
        query.awaitTermination()
        assert query.exception() is None

    # Later messages land first; the stream is restarted between the two halves.
    for half in (messages[150:], messages[:150]):
        spark.createDataFrame(half, TOPIC_SCHEMA).repartition(2).write.mode("append").parquet(f"{workdir}/topic")
        run("checkpoint")
    rows = read_customers(store).collect()
    assert len(rows) == len(wanted) and {r.custid: tuple(r) for r in rows} == wanted
    versions = store.head("customer_state")["version"]
    run("checkpoint")
    assert store.head("customer_state")["version"] == versions
    # Another stream over the same messages applies them again, to the same result.
    run("other-checkpoint")
    assert store.head("customer_state")["version"] > versions
    assert {r.custid: tuple(r) for r in read_customers(store).collect()} == wanted
