"""Table store commits, calendar windows and resumable loads over a small built lake."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakesync.functions.calendar import load_window_patterns
from lakesync.plans.store import TableStore
from lakesync.plans.sync import Lake, incremental_load, initial_load, replay_all, sync_table
from lakesync.plans.tables import TableSpec

UTC = timezone.utc
SPEC = TableSpec("thing", ("k",), ("k", "v"))


def test_window_patterns_follow_the_calendar():
    assert load_window_patterns(datetime(2027, 1, 1, 0, 10, tzinfo=UTC), "hourly") == ["2026/12/31/23", "2027/01/01/00"]
    assert load_window_patterns(datetime(2024, 3, 31, tzinfo=UTC), "monthly") == ["2024/02/*/*", "2024/03/*/*"]
    assert load_window_patterns(datetime(2027, 1, 1, tzinfo=UTC), "daily") == ["2026/12/31/*", "2027/01/01/*"]
    assert load_window_patterns(datetime(2027, 1, 1, tzinfo=UTC), "yearly") == ["2026/*/*/*", "2027/*/*/*"]
    long_outage = load_window_patterns(datetime(2027, 3, 2, 5, tzinfo=UTC), "hourly", lookback=24 * 70)
    assert long_outage[0] == "2026/12/22/05" and long_outage[-1] == "2027/03/02/05" and "2027/01/*/*" in long_outage
    with pytest.raises(ValueError):
        load_window_patterns(datetime(2027, 1, 1, tzinfo=UTC), "weekly")


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    folder = path
    for f in os.listdir(folder):
        if f.startswith("part-") and f.endswith(".parquet"):
            return os.path.join(folder, f)


def _lake(spark, root):
    """A two-hour lake: snapshot L*.parquet, changes in hour folders named 2*.parquet."""
    base = os.path.join(root, "thing")
    os.makedirs(base)
    snap = _write(spark, [("a", "a0"), ("b", "b0")], "k string, v string", os.path.join(root, "tmp-snap"))
    os.rename(snap, os.path.join(base, "LOAD0001.parquet"))
    schema = "Op string, TRANSACT_ID string, k string, v string, landed_at timestamp"
    hours = {
        "2027/01/01/10": [("U", "005", "a", "a1", datetime(2027, 1, 1, 10, 5, tzinfo=UTC)),
                          ("I", "006", None, "n", datetime(2027, 1, 1, 10, 6, tzinfo=UTC))],
        "2027/01/01/11": [("D", "007", "b", "b0", datetime(2027, 1, 1, 11, 1, tzinfo=UTC)),
                          ("U", "004", "a", "late", datetime(2027, 1, 1, 11, 2, tzinfo=UTC))],
    }
    for folder, rows in hours.items():
        f = _write(spark, rows, schema, os.path.join(root, "tmp-" + folder.replace("/", "")))
        os.makedirs(os.path.join(base, folder))
        os.rename(f, os.path.join(base, folder, "20270101-0001.parquet"))
    return Lake(root)


def test_initial_then_incremental_and_rerun(spark, workdir):
    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    initial_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 10, tzinfo=UTC), replay=False)
    assert store.bookmark("thing") == "0"
    r = incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 11, 30, tzinfo=UTC), "hourly")
    assert r.last_id == "007" and r.changes == 4
    assert sorted(store.read("thing").collect()) == [("a", "a1")]
    again = incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 11, 30, tzinfo=UTC), "hourly")
    assert again.changes == 0 and again.version == r.version


def test_stop_before_commit_leaves_no_trace(spark, workdir):
    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    initial_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 10, tzinfo=UTC), replay=False)

    def stop(path):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 12, tzinfo=UTC), "hourly", before_commit=stop)
    assert store.bookmark("thing") == "0"
    assert sorted(store.read("thing").collect()) == [("a", "a0"), ("b", "b0")]
    r = incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 12, tzinfo=UTC), "hourly")
    assert r.last_id == "007" and sorted(store.read("thing").collect()) == [("a", "a1")]


def test_missing_folders_are_no_changes(spark, workdir):
    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    sync_table(spark, store, lake, SPEC, datetime(2027, 1, 1, 12, tzinfo=UTC))
    v = store.head("thing")["version"]
    r = sync_table(spark, store, lake, SPEC, datetime(2030, 1, 1, 5, tzinfo=UTC))
    assert r.changes == 0 and store.head("thing")["version"] == v


def test_bucketed_load_rewrites_only_touched_buckets(spark, workdir):
    from lakesync.plans.store import bucket_number

    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    initial_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 10, tzinfo=UTC), replay=False, buckets=4)
    before = store.head("thing")
    r = incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 11, 30, tzinfo=UTC), "hourly")
    after = store.head("thing")
    assert sorted(store.read("thing").collect()) == [("a", "a1")]
    assert after["buckets"] == 4 and r.version == before["version"] + 1
    from lakesync.plans.store import bucket_of

    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    touched = {r[0] for r in keys.select(bucket_of(["k"], 4)).collect()}
    for p in before["paths"]:
        assert (p in after["paths"]) == (bucket_number(p) not in touched)
    assert all(p in before["paths"] or bucket_number(p) in touched for p in after["paths"])


def test_empty_table_keeps_its_schema(spark, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    df = spark.createDataFrame([], "k string, v string")
    store.replace("empty", df, "snapshot", "0")
    assert store.read("empty").schema == df.schema and store.read("empty").count() == 0


def test_commit_conflict_and_history(spark, workdir):
    from lakesync.plans.store import CommitConflict

    store = TableStore(spark, os.path.join(workdir, "store"))
    df = spark.createDataFrame([("a", "1")], "k string, v string")
    store.replace("t", df, "snapshot", "0")
    store.append("t", df, last_id="5")
    assert store.head("t")["version"] == 2 and store.bookmark("t") == "5"
    assert store.read("t").count() == 2
    path = store.write("t", df)
    with pytest.raises(CommitConflict):
        store.commit("t", [path], "changes", "6", expected_version=1)
    other = TableStore(spark, os.path.join(workdir, "store"))
    other.commit("t", [path], "changes", "7", expected_version=2)
    with pytest.raises(CommitConflict):
        store.commit("t", [path], "changes", "6", expected_version=2)
    assert store.bookmark("t") == "7"
    assert sorted(r.version for r in store.audit().collect()) == [1, 2, 3]


def test_initial_load_without_change_files(spark, workdir):
    root = os.path.join(workdir, "lake")
    base = os.path.join(root, "thing")
    os.makedirs(base)
    snap = _write(spark, [("a", "a0")], "k string, v string", os.path.join(workdir, "tmp-snap"))
    os.rename(snap, os.path.join(base, "LOAD0001.parquet"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    r = initial_load(spark, store, Lake(root), SPEC, datetime(2027, 1, 1, tzinfo=UTC))
    assert r.changes == 0 and r.last_id == "0"
    assert store.read("thing").collect() == [("a", "a0")]


def test_load_hooks_shape_snapshot_and_changes(spark, workdir):
    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))

    def shout(df):
        return df.withColumn("v", F.upper("v"))

    def tag(df):
        return df.withColumn("v", F.concat(F.lit("snap-"), "v"))

    initial_load(
        spark, store, lake, SPEC, datetime(2027, 1, 1, 10, tzinfo=UTC), replay=False, snapshot_transform=tag
    )
    assert sorted(store.read("thing").collect()) == [("a", "snap-a0"), ("b", "snap-b0")]
    incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 11, 30, tzinfo=UTC), "hourly", transform=shout)
    assert sorted(store.read("thing").collect()) == [("a", "A1")]


def test_bucketed_row_count_stays_exact(spark, workdir):
    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    initial_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 10, tzinfo=UTC), replay=False, buckets=4)
    incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 11, 30, tzinfo=UTC), "hourly")
    assert store.head("thing")["row_count"] == store.read("thing").count() == 1


def test_catch_up_logs_each_run(spark, workdir):
    from lakesync.plans.sync import catch_up

    lake = _lake(spark, os.path.join(workdir, "lake"))
    store = TableStore(spark, os.path.join(workdir, "store"))
    initial_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 10, tzinfo=UTC), replay=False)
    runs = [datetime(2027, 1, 1, h, tzinfo=UTC) for h in (11, 12, 13)]
    r = catch_up(spark, store, lake, SPEC, runs, "hourly")
    assert r.last_id == "007" and sorted(store.read("thing").collect()) == [("a", "a1")]
    log = spark.read.json(store.head("thing")["run_log"]).orderBy("as_of").collect()
    assert [(x.bookmark_before, x.bookmark_after) for x in log] == [("0", "006"), ("006", "007"), ("007", "007")]


def test_sync_after_a_replay_misses_no_change(spark, workdir):
    root = os.path.join(workdir, "lake")
    lake = _lake(spark, root)
    store = TableStore(spark, os.path.join(workdir, "store"))
    initial_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 11, 30, tzinfo=UTC))
    replay_all(spark, store, lake, SPEC)
    change = [("I", "009", "c", "c0", datetime(2027, 1, 1, 12, 30, tzinfo=UTC))]
    schema = "Op string, TRANSACT_ID string, k string, v string, landed_at timestamp"
    landed = _write(spark, change, schema, os.path.join(root, "tmp-later"))
    os.makedirs(os.path.join(root, "thing", "2027/01/01/12"))
    os.rename(landed, os.path.join(root, "thing", "2027/01/01/12", "20270101-0002.parquet"))
    incremental_load(spark, store, lake, SPEC, datetime(2027, 1, 1, 15, 30, tzinfo=UTC), "hourly")
    assert ("c", "c0") in store.read("thing").collect()
