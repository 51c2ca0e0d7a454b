"""Sync into tables with other column names, and with inserts appended, over a small made-up lake."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from lakesync.plans.store import TableStore
from lakesync.plans.sync import Lake, catch_up, incremental_load, initial_load, replay_all
from lakesync.plans.tables import TableSpec

SPEC = TableSpec("thing", ("k",), ("k", "v"))
LATER = "Op string, TRANSACT_ID string, k string, v string, landed_at timestamp"


def at(hour, minute=0):
    return datetime(2027, 1, 1, hour, minute, tzinfo=timezone.utc)


@pytest.fixture()
def lake(spark, workdir):
    root = f"{workdir}/lake/thing"
    spark.createDataFrame([("a", "a0"), ("b", "b0")], "k string, v string").coalesce(1).write.parquet(f"{root}/LOAD.parquet")
    changes = {
        10: [("I", "001", "a", "a1"), ("I", "002", "c", "c1"), ("I", "002", "c", "c1"), ("U", "003", "d", "d1")],
        11: [("U", "004", "a", "a2"), ("I", "005", "b", "b1"), ("D", "006", "c", "c1"), ("I", "007", None, "x")],
    }
    for hour, rows in changes.items():
        rows = [(*row, at(hour, i)) for i, row in enumerate(rows)]
        spark.createDataFrame(rows, LATER).coalesce(1).write.option("mapreduce.output.basename", "2").parquet(f"{root}/2027/01/01/{hour}")
    return Lake(f"{workdir}/lake")


def renamed(rows):
    return rows.withColumnsRenamed({"k": "key", "v": "value"})


@pytest.mark.parametrize("buckets", [None, 3])
def test_target_columns_have_other_names(spark, lake, workdir, buckets):
    spec = replace(SPEC, target_columns=("key", "value"), target_keys=("key",))
    store = TableStore(spark, f"{workdir}/store")
    initial_load(spark, store, lake, spec, at(11), transform=renamed, buckets=buckets)
    assert sorted(map(tuple, store.read("thing").collect())) == [("a", "a1"), ("b", "b0"), ("c", "c1"), ("d", "d1")]
    incremental_load(spark, store, lake, spec, at(11, 30), transform=renamed)
    assert store.read("thing").columns == ["key", "value"] and store.bookmark("thing") == "007"
    assert sorted(map(tuple, store.read("thing").collect())) == [("a", "a2"), ("b", "b1"), ("d", "d1")]


def test_missing_target_columns_are_named(spark, lake, workdir):
    spec = replace(SPEC, target_columns=("key", "value"), target_keys=("key",))
    store = TableStore(spark, f"{workdir}/store")
    for transform in (None, lambda rows: renamed(rows).drop("value")):
        with pytest.raises(ValueError, match="lacks the columns .*'value'"):
            initial_load(spark, store, lake, spec, at(11), transform=transform)
    assert store.head("thing") is None
    with pytest.raises(ValueError, match="target keys"):
        replace(SPEC, target_columns=("key", "value"))


@pytest.mark.parametrize("buckets", [None, 3])
def test_inserts_are_appended(spark, lake, workdir, buckets):
    spec, store = replace(SPEC, mode="append"), TableStore(spark, f"{workdir}/store")
    initial_load(spark, store, lake, spec, at(11), buckets=buckets)
    first = Counter([("a", "a0"), ("a", "a1"), ("b", "b0"), ("c", "c1"), ("c", "c1"), ("d", "d1")])
    assert Counter(map(tuple, store.read("thing").collect())) == first

    def stop(_paths):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        incremental_load(spark, store, lake, spec, at(11, 30), before_commit=stop)
    assert Counter(map(tuple, store.read("thing").collect())) == first
    # The update reaches both rows of a, the delete both of c; a second run finds nothing new.
    for _ in range(2):
        incremental_load(spark, store, lake, spec, at(11, 30))
        assert Counter(map(tuple, store.read("thing").collect())) == Counter({("a", "a2"): 2, ("b", "b0"): 1, ("b", "b1"): 1, ("d", "d1"): 1})
    for job in (lambda: replay_all(spark, store, lake, spec), lambda: catch_up(spark, store, lake, spec, [at(12)])):
        with pytest.raises(ValueError, match="appends its inserts"):
            job()


def test_appending_merge_reads_no_change_file_again(spark, lake, workdir):
    read = []

    class Watched(TableStore):
        def write(self, table, df, *args):
            read.append([f for f in df.inputFiles() if "/2027/01/01/" in f])
            return super().write(table, df, *args)

    store = Watched(spark, f"{workdir}/store")
    initial_load(spark, store, lake, replace(SPEC, mode="append"), at(11))
    incremental_load(spark, store, lake, replace(SPEC, mode="append"), at(11, 30))
    assert read == [[], []]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_loads_commit_the_rows_that_they_wrote(spark, lake, workdir, mode):
    counted = []

    class Watched(TableStore):
        def commit(self, *args, row_count=None, **kwargs):
            counted.append(row_count)
            return super().commit(*args, row_count=row_count, **kwargs)

    store, spec = Watched(spark, f"{workdir}/store"), replace(SPEC, mode=mode)
    initial_load(spark, store, lake, spec, at(11))
    found = [store.read("thing").count()]
    incremental_load(spark, store, lake, spec, at(11, 30))
    found.append(store.read("thing").count())
    assert counted == found == ([4, 3] if mode == "replace" else [6, 5])


def test_a_load_may_leave_no_rows(spark, workdir):
    root = f"{workdir}/lake/thing"
    spark.createDataFrame([("a", "a0")], "k string, v string").write.parquet(f"{root}/LOAD.parquet")
    gone = spark.createDataFrame([("D", "001", "a", "a0", at(10))], LATER)
    gone.write.option("mapreduce.output.basename", "2").parquet(f"{root}/2027/01/01/10")
    store = TableStore(spark, f"{workdir}/store")
    for as_of, rows in ((at(10), 1), (at(11), 0)):
        initial_load(spark, store, Lake(f"{workdir}/lake"), SPEC, as_of)
        assert store.head("thing")["row_count"] == store.read("thing").count() == rows
