"""Plan shape checks and a stream restart from its checkpoint."""

import os
import re

from pyspark.sql import functions as F

from lakesync.operators.cdc import filter_after_bookmark, latest_rows_per_key
from lakesync.plans import cards, current
from lakesync.plans.tables import PURCHASE, read_table
from lakesync.streaming.ingest import flag_schema, stream_fraud_flags
from lakesync.streaming.topics import TOPIC_SCHEMA, topic_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bookmark_filter_reaches_the_scan(spark, sf001):
    df = filter_after_bookmark(read_table(spark, sf001, "purchase_log"), "00851000000000000000")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(TRANSACT_ID), GreaterThan(TRANSACT_ID,00851000000000000000)]" in plan


def test_staging_join_spreads_a_busy_key(spark, sf001):
    """Without a broadcast, the log is shuffled on (key, id), not on the key alone."""
    log = read_table(spark, sf001, "purchase_log")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(latest_rows_per_key(log, PURCHASE.keys, PURCHASE.columns))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "SortMergeJoin" in plan and "LeftSemi" in plan
    assert plan.count("hashpartitioning(ORDERID") == 3
    assert len(re.findall(r"hashpartitioning\(ORDERID#\d+, TRANSACT_ID#\d+", plan)) == 2


def test_no_row_at_a_time_python_udf(spark, sf001):
    for df in (
        current.current_order_facts(spark, sf001),
        cards.conformed_card_records(spark, sf001),
        cards.evolved_card_records(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fraud_stream_restarts_from_checkpoint(spark, sf001, workdir):
    msgs = read_table(spark, sf001, "card_messages").select(*TOPIC_SCHEMA.fieldNames())
    landing, sink, ckpt = (os.path.join(workdir, n) for n in ("landing", "sink", "ckpt"))
    first, second = msgs.where(F.col("partition") < 2), msgs.where(F.col("partition") >= 2)
    first.write.parquet(os.path.join(landing, "a"))
    run = stream_fraud_flags(topic_stream(spark, landing + "/*", "parquet"), sink, ckpt, available_now=True)
    run.awaitTermination()
    second.write.parquet(os.path.join(landing, "b"))
    run = stream_fraud_flags(topic_stream(spark, landing + "/*", "parquet"), sink, ckpt, available_now=True)
    run.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(flag_schema()).parquet(sink).collect())
    lines = msgs.select(F.col("value").cast("string").alias("value"))
    want = sorted(tuple(r) for r in cards.fraud_flags(cards.card_records(lines)).collect())
    assert got == want


def test_merge_combines_map_side_before_the_shuffle(spark):
    """A key with a third of the rows is reduced map-side: partial aggregate, then exchange."""
    from lakesync.operators.cdc import change_summary

    hot = [("U", f"{i:05d}", "hot", str(i)) for i in range(300)]
    cold = [("U", f"{i:05d}", f"k{i}", str(i)) for i in range(600)]
    log = spark.createDataFrame(hot + cold, "Op string, TRANSACT_ID string, k string, v string").repartition(8)
    summary = change_summary(log, ["k"], ["v"])
    plan = _plan(summary)
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(k")
    row = summary.where("k = 'hot'").first()
    assert row._n == 300 and row._w._seq == "00299"


def test_split_hot_join_keeps_every_row(spark):
    from lakesync.operators.joins import hot_keys, split_hot_left_join

    # A third of the fact rows share one key; some keys are NULL or unknown.
    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 50}")) for i in range(900)], "id int, k string"
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(40)], "k string, v string")
    assert hot_keys(fact, "k", 0.2) == ["hot"]
    got = sorted(tuple(r) for r in split_hot_left_join(fact, dim, "k", 0.2).select("id", "k", "v").collect())
    want = sorted(tuple(r) for r in fact.join(dim, "k", "left").select("id", "k", "v").collect())
    assert got == want and len(got) == 900


def test_stream_state_tombstones(spark, workdir):
    from datetime import datetime, timezone

    from lakesync.plans.store import TableStore
    from lakesync.plans.tables import TableSpec
    from lakesync.streaming.cdc import apply_batch, current_rows, drop_old_tombstones, state_from_table

    spec = TableSpec("t", ("k",), ("k", "v"))
    t0 = datetime(2027, 1, 1, tzinfo=timezone.utc)
    schema = "Op string, TRANSACT_ID string, k string, v string, landed_at timestamp"
    state = state_from_table(spark.createDataFrame([("a", "a0"), ("b", "b0")], "k string, v string"), spec)
    state = apply_batch(state, spark.createDataFrame([("D", "05", "a", "a0", t0), ("U", "06", "b", "b1", t0)], schema), spec)
    late = spark.createDataFrame([("U", "03", "a", "late", t0), ("U", "04", "b", "late", t0)], schema)
    state = apply_batch(state, late, spec)
    assert sorted(current_rows(state, spec).collect()) == [("b", "b1")]
    store = TableStore(spark, os.path.join(workdir, "store"))
    store.replace("t_state", state, "batch-000000000001", None)
    assert drop_old_tombstones(store, spec, "05") is None
    assert drop_old_tombstones(store, spec, "99") == 2
    assert store.read("t_state").count() == 1


def test_customer_landing_restarts_without_repeats(spark, sf001, workdir):
    from lakesync.plans.customers import parse_customers
    from lakesync.streaming.ingest import land_customers

    msgs = read_table(spark, sf001, "profile_messages").select(*TOPIC_SCHEMA.fieldNames())
    landing, sink, ckpt = (os.path.join(workdir, n) for n in ("landing", "sink", "ckpt"))
    msgs.where(F.col("partition") < 2).write.parquet(os.path.join(landing, "a"))
    land_customers(topic_stream(spark, landing + "/*", "parquet"), sink, ckpt, run="20270101_000000",
                   available_now=True).awaitTermination()
    msgs.where(F.col("partition") >= 2).write.parquet(os.path.join(landing, "b"))
    land_customers(topic_stream(spark, landing + "/*", "parquet"), sink, ckpt, run="20270101_010000",
                   available_now=True).awaitTermination()
    landed = spark.read.parquet(sink)
    assert landed.count() == msgs.count()
    assert landed.select("partition", "offset").distinct().count() == msgs.count()
    assert sorted(r.run for r in landed.select("run").distinct().collect()) == ["20270101_000000", "20270101_010000"]
    want = sorted(tuple(r) for r in parse_customers(msgs).collect())
    got = sorted(tuple(r) for r in landed.select("partition", "offset", "CustomerId", "CustomerName", "CustomerAdd").collect())
    assert got == want
