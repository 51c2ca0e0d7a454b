"""Merge semantics: hand-made edge cases, a row-by-row replay, and sync recovery."""

from collections import Counter
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakesync.operators.cdc import (
    high_water_mark,
    latest_rows_per_key,
    merge_changes,
    merge_statements,
)

LOG_SCHEMA = "Op string, TRANSACT_ID string, k string, v string, landed_at timestamp"
T0 = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame([(op, tid, k, v, T0.replace(minute=m)) for op, tid, k, v, m in rows], LOG_SCHEMA)


def _target(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


EDGE_TARGET = [("A", "a0"), ("B", "b0"), ("C", "c0"), ("E", "e0"), ("H", "h0"), ("K", "k0")]
EDGE_LOG = [
    ("U", "01", "A", "a1", 0), ("U", "02", "A", "a2", 0),
    ("D", "03", "B", "b0", 0),
    ("I", "04", "F", "f1", 0), ("U", "05", "F", "f2", 0),
    ("I", "06", "G", "g1", 0), ("D", "07", "G", "g1", 0),
    ("D", "08", "C", "c0", 0), ("I", "09", "C", "c1", 0),
    ("U", "10", "E", None, 0),
    ("U", "11", "H", "h1", 0), ("D", "11", "H", "h1", 0),
    ("I", "12", "J", "j1", 0),
    ("I", "13", None, "n1", 0),
]


def test_merge_edge_cases(spark):
    out = merge_changes(_target(spark, EDGE_TARGET), _log(spark, EDGE_LOG), ["k"], ["k", "v"], landed="landed_at")
    assert sorted(out.collect()) == sorted(
        [("A", "a2"), ("C", "c1"), ("E", None), ("F", "f2"), ("J", "j1"), ("K", "k0")]
    )


def test_staging_keeps_ties_and_bookmark_counts_null_keys(spark):
    log = _log(spark, EDGE_LOG)
    staged = latest_rows_per_key(log, ["k"], ["k", "v"])
    assert staged.count() == 9
    assert sorted(r.Op for r in staged.where(F.col("k") == "H").collect()) == ["D", "U"]
    assert high_water_mark(log).first().last_id == "13"


def test_statements_append_inserts_on_present_keys(spark):
    log = _log(spark, EDGE_LOG)
    staged = latest_rows_per_key(log, ["k"], ["k", "v"])
    out = merge_statements(_target(spark, EDGE_TARGET), staged, ["k"], ["k", "v"]).collect()
    assert sorted(r for r in out if r.k == "C") == [("C", "c0"), ("C", "c1")]
    assert not [r for r in out if r.k in ("B", "G", "H")]


def test_statements_on_repeated_keys_nulls_and_ties(spark):
    target = [("a", "a0"), ("a", "a1"), ("b", "b0"), ("c", "c0"), ("c", "c1"), (None, "n0"), ("z", None)]
    log = [
        ("U", "01", "a", None, 0),                              # reaches both rows, NULL included
        ("I", "02", "b", "b1", 0), ("U", "02", "b", "b2", 1),   # tied: added, then both rows set
        ("D", "03", "c", "c1", 0), ("I", "03", "c", "c2", 0),   # tied: nothing is left
        ("U", "04", "d", "d1", 0), ("U", "04", "d", "d2", 2),   # new key, two tied updates: two rows, the later values
        ("I", "05", "e", "e1", 0), ("I", "05", "e", "e1", 0),
        ("U", "06", None, "n1", 0), ("D", None, "z", None, 0), ("X", "07", "z", "z1", 0),
    ]
    staged = latest_rows_per_key(_log(spark, log), ["k"], ["k", "v", "landed_at"])
    out = merge_statements(_target(spark, target), staged, ["k"], ["k", "v"], landed="landed_at")
    assert Counter(map(tuple, out.collect())) == Counter(
        {("a", None): 2, ("b", "b2"): 2, ("d", "d2"): 2, ("e", "e1"): 2, (None, "n0"): 1, ("z", None): 1}
    )
    # Only the search for new keys takes an anti join: deletes share the join of the updates.
    assert out._jdf.queryExecution().analyzed().toString().count("Join LeftAnti") == 1
    assert merge_statements(_target(spark, target), staged.where("false"), ["k"], ["k", "v"]).count() == len(target)


def _replay(target, log):
    """Row-by-row model: apply changes in (id, D>U>I, landed) order, key by key."""
    state = dict(target)
    best = {}
    rank = {"D": 3, "U": 2, "I": 1}
    for op, tid, k, v, m in log:
        if k is None or tid is None:
            continue
        order = (tid, rank.get(op, 0), m, op, v or "")
        if k not in best or order > best[k][0]:
            best[k] = (order, op, v)
    for k, (_, op, v) in best.items():
        if op in ("I", "U"):
            state[k] = v
        elif op == "D":
            state.pop(k, None)
    return sorted(state.items())


changes = st.lists(
    st.tuples(
        st.sampled_from(["I", "U", "D"]),
        st.one_of(st.none(), st.sampled_from(["01", "02", "03", "04"])),
        st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])),
        st.sampled_from(["x", "y"]),
        st.integers(0, 2),
    ),
    max_size=12,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes)
def test_merge_equals_row_by_row_replay(spark, log):
    target = [("a", "t"), ("b", "t")]
    got = merge_changes(_target(spark, target), _log(spark, log), ["k"], ["k", "v"], landed="landed_at")
    assert sorted(tuple(r) for r in got.collect()) == _replay(target, log)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes)
def test_split_by_id_and_reapply_change_nothing(spark, log):
    target = _target(spark, [("a", "t"), ("b", "t")])
    whole = merge_changes(target, _log(spark, log), ["k"], ["k", "v"], landed="landed_at")
    early = [r for r in log if r[1] is not None and r[1] <= "02"]
    late = [r for r in log if r[1] is not None and r[1] > "02"]
    first = merge_changes(target, _log(spark, early), ["k"], ["k", "v"], landed="landed_at")
    split = merge_changes(first, _log(spark, late), ["k"], ["k", "v"], landed="landed_at")
    twice = merge_changes(whole, _log(spark, log), ["k"], ["k", "v"], landed="landed_at")
    want = sorted(whole.collect())
    assert sorted(split.collect()) == want
    assert sorted(twice.collect()) == want


def test_merge_statements_match_a_row_by_row_model(spark, sf001):
    """The four statements over the whole shopper log, against plain Python."""
    import pyarrow.parquet as pq

    from lakesync.plans.audits import shopper_merge_statements

    snap = [(r["custid"], r["custname"], r["custadd"]) for r in pq.read_table(f"{sf001}/shopper_snapshot.parquet").to_pylist()]
    log = [r for r in pq.read_table(f"{sf001}/shopper_log.parquet").to_pylist() if r["custid"] and r["TRANSACT_ID"]]
    top = {}
    for r in log:
        top[r["custid"]] = max(top.get(r["custid"], ""), r["TRANSACT_ID"])
    staged = [r for r in log if r["TRANSACT_ID"] == top[r["custid"]]]
    table = list(snap) + [(r["custid"], r["custname"], r["custadd"]) for r in staged if r["Op"] == "I"]
    present = {k for k, _, _ in table}
    table += [(r["custid"], r["custname"], r["custadd"]) for r in staged if r["Op"] == "U" and r["custid"] not in present]
    update = {}
    for r in staged:
        if r["Op"] == "U":
            cand = (r["custname"], r["custadd"])
            best = update.get(r["custid"])
            key = lambda v: tuple((x is not None, x or "") for x in v)
            if best is None or key(cand) > key(best):
                update[r["custid"]] = cand
    table = [(k, *update[k]) if k in update else (k, n, a) for k, n, a in table]
    deleted = {r["custid"] for r in staged if r["Op"] == "D"}
    want = sorted((t for t in table if t[0] not in deleted), key=repr)
    got = sorted((tuple(r) for r in shopper_merge_statements(spark, sf001).collect()), key=repr)
    assert got == want
