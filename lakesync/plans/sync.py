"""Resumable sync of a replicated table from its lake folders.

Lake layout below ``<lake>/<table>/``::

    L*.parquet                   full-load snapshot (no Op column)
    yyyy/MM/dd/HH/2*.parquet     change files, by UTC landing hour

The first run loads the snapshot and applies the change log; later runs
read only the folders of the current and previous periods (hourly, daily,
monthly or yearly), keep changes after the bookmark and merge them.  Each
run writes a new table version and commits it together with its bookmark
(see ``TableStore``), so a run that stops before its commit can simply be
run again.
"""

from __future__ import annotations

import json
import uuid

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.calendar import (
    load_window_patterns,
    period_start,
    step_period,
)
from lakesync.operators.cdc import (
    apply_changes,
    change_summary,
    filter_after_bookmark,
    latest_rows_per_key,
    merge_statements,
    winners_from_summary,
    winning_changes,
)
from lakesync.plans.store import TableStore, bucket_number, bucket_of, parse_time
from lakesync.plans.tables import TableSpec
from lakesync.sources.files import expand_paths, scan_existing_paths

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lake:
    """Where the replicated lake lives and how its files are named."""

    root: str
    snapshot_glob: str = "L*.parquet"
    change_glob: str = "2*.parquet"

    def table_root(self, spec: TableSpec) -> str:
        return f"{self.root.rstrip('/')}/{spec.name}"


@dataclass(frozen=True)
class LoadResult:
    table: str
    version: int | None
    last_id: str | None
    changes: int
    phase: str


def change_schema(spec: TableSpec, snapshot_schema: T.StructType) -> T.StructType:
    """Schema of the change files: Op, the id, the lake columns, the landing time."""
    fields = [T.StructField(spec.op, T.StringType()), T.StructField(spec.seq, T.StringType())]
    by_name = {f.name: f for f in snapshot_schema.fields}
    fields += [by_name[c] for c in spec.columns]
    if spec.landed:
        fields.append(T.StructField(spec.landed, T.TimestampType()))
    return T.StructType(fields)


def read_snapshot(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """The full-load files, lake columns only."""
    return spark.read.parquet(f"{lake.table_root(spec)}/{lake.snapshot_glob}").select(*spec.columns)


def read_changes(
    spark: SparkSession,
    lake: Lake,
    spec: TableSpec,
    patterns: Sequence[str] | None,
    as_of: datetime | None,
    table_schema: T.StructType | None = None,
) -> DataFrame:
    """Change rows in the folders matching ``patterns`` that landed before ``as_of``.

    ``patterns=None`` reads the whole log.  Missing folders are skipped; with
    none present the result is empty.  ``table_schema`` (the lake columns'
    types, e.g. from the committed table) saves looking at the snapshot.
    """
    root = lake.table_root(spec)
    base = table_schema if table_schema is not None else read_snapshot(spark, lake, spec).schema
    schema = change_schema(spec, base)
    if patterns is None:
        # The whole log: one recursive listing of the table folder, which the
        # file-name pattern keeps apart from the snapshot files.
        rows = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", lake.change_glob)
            .parquet(root)
        )
    else:
        rows = scan_existing_paths(spark, [f"{root}/{p}" for p in patterns], schema, file_glob=lake.change_glob)
    if as_of is not None and spec.landed:
        rows = rows.where(F.col(spec.landed) < F.lit(as_of))
    return rows


def _to_target(rows: DataFrame, spec: TableSpec, transform: Transform | None, also: Sequence[str] = ()) -> DataFrame:
    """Lake rows as rows of the target table, through the user's transform; ``also`` names other columns to keep."""
    if transform is not None:
        rows = transform(rows)
    missing = [c for c in (*spec.target_columns, *also) if c not in rows.columns]
    if missing:
        source = "the lake" if transform is None else "the transform's result"
        raise ValueError(f"table {spec.name!r}: {source} lacks the columns {missing}; it has {rows.columns}")
    return rows.select(*spec.target_columns, *also)


def _merge(target: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """``staged`` changes, already with the target's columns, merged into ``target`` by the table's mode."""
    if spec.mode == "append":
        return merge_statements(target, staged, spec.target_keys, spec.target_columns, spec.op, spec.landed)
    return apply_changes(target, staged, spec.target_keys, spec.target_columns, op=spec.op)


class _Batch:
    """A change batch summarised once per key, kept for the stats and the merge.

    The summary (one row per changed key) is persisted so the change files
    are scanned once; a lost block is recomputed from the files.  In append
    mode all rows that share a key's highest id take part.  A second scan
    picks these by the summary's ids, and they are persisted too, since the
    merge uses them several times.
    """

    def __init__(self, changes: DataFrame, spec: TableSpec):
        self.spec = spec
        self.summary = change_summary(changes, spec.keys, spec.values, seq=spec.seq, op=spec.op, landed=spec.landed)
        self.kept = [self.summary]
        if spec.mode == "append":
            # The winning rows are not needed here, so only keys and ids are read for the summary.
            self.summary = self.summary.select(*spec.keys, "_max", "_n")
            top = self.summary.select(*spec.keys, F.col("_max").alias(spec.seq))
            self.also = [spec.landed] if spec.landed else []
            self.latest = latest_rows_per_key(
                changes, spec.keys, [*spec.columns, *self.also], seq=spec.seq, op=spec.op, top=top
            )
            self.kept = [self.summary, self.latest]
        for rows in self.kept:
            rows.persist(StorageLevel.MEMORY_AND_DISK)
        row = self.summary.agg(F.max("_max").alias("last_id"), F.sum("_n").alias("n")).first()
        self.last_id, self.rows = row["last_id"], int(row["n"] or 0)

    def staged(self, transform: Transform | None) -> DataFrame:
        """The deciding changes as rows of the target table, with their operation."""
        s = self.spec
        if s.mode == "append":
            return _to_target(self.latest, s, transform, [s.op, *self.also])
        winners = winners_from_summary(self.summary, s.keys, s.values, seq=s.seq, op=s.op, landed=s.landed)
        return _to_target(winners, s, transform, [s.op])

    def release(self) -> None:
        for rows in reversed(self.kept):
            rows.unpersist()


def _commit(store, spec, merged, phase, last_id, as_of, expected, before_commit, buckets=None) -> int:
    """Write a whole new version (split by key hash when ``buckets``) and commit it."""
    rows = None
    if buckets:
        paths = store.write_buckets(spec.name, merged, spec.target_keys, buckets)
    else:
        path, rows = store.write_counted(spec.name, merged)
        paths = [path]
    if before_commit is not None:
        before_commit(paths)
    return store.commit(
        spec.name, paths, phase, last_id, as_of, row_count=rows,
        expected_version=expected, schema=merged.schema, buckets=buckets,
    )


def _commit_changes(store, spec, head, staged, last_id, as_of, before_commit, run_log=None) -> int:
    """Merge staged changes into the committed table and commit the result.

    A bucketed table only rewrites the buckets holding a changed key; the
    other buckets' files carry over to the new version untouched, so an
    hourly load costs in proportion to its changes, not to the table.
    """
    buckets = head.get("buckets")
    if not buckets:
        merged = _merge(store.read(spec.name, head), staged, spec)
        path, rows = store.write_counted(spec.name, merged)
        if before_commit is not None:
            before_commit([path])
        return store.commit(
            spec.name, [path], "changes", last_id, as_of, row_count=rows, expected_version=head["version"],
            schema=merged.schema, run_log=run_log,
        )
    # At most ``buckets`` numbers come back to the driver.
    touched = {r[0] for r in staged.select(bucket_of(spec.target_keys, buckets)).distinct().collect()}
    old = store.read(spec.name, head, buckets=touched)
    merged = _merge(old, staged, spec)
    new_paths = store.write_buckets(spec.name, merged, spec.target_keys, buckets)
    kept = [p for p in head["paths"] if bucket_number(p) not in touched]
    replaced = [p for p in head["paths"] if bucket_number(p) in touched]
    if before_commit is not None:
        before_commit(new_paths)
    return store.commit(
        spec.name, kept + new_paths, "changes", last_id, as_of,
        row_count=store.rows_after_swap(head, replaced, new_paths),
        expected_version=head["version"], schema=merged.schema, buckets=buckets, run_log=run_log,
    )


def initial_load(
    spark: SparkSession,
    store: TableStore,
    lake: Lake,
    spec: TableSpec,
    as_of: datetime,
    replay: bool = True,
    transform: Transform | None = None,
    snapshot_transform: Transform | None = None,
    before_commit: Callable[[list[str]], None] | None = None,
    buckets: int | None = None,
) -> LoadResult:
    """Load the snapshot and, with ``replay``, every change landed before ``as_of``.

    A snapshot-only load commits bookmark ``'0'``.  With ``replay`` the
    snapshot and the whole log are merged in one pass and committed once,
    with the highest id read as the bookmark.  ``buckets`` splits the table
    by key hash so later loads rewrite only the buckets they change.

    ``transform`` turns lake rows into rows of the target table, here and in
    later loads: it gets the snapshot (unless ``snapshot_transform`` is given)
    and the changes with their operation column, which it must keep.
    """
    head = store.head(spec.name)
    lake_rows = read_snapshot(spark, lake, spec)
    snapshot = _to_target(lake_rows, spec, snapshot_transform or transform)
    if not replay:
        version = _commit(store, spec, snapshot, "snapshot", "0", as_of, head and head["version"], before_commit, buckets)
        return LoadResult(spec.name, version, "0", 0, "snapshot")
    batch = _Batch(read_changes(spark, lake, spec, None, as_of, lake_rows.schema), spec)
    try:
        merged = _merge(snapshot, batch.staged(transform), spec)
        last = batch.last_id if batch.last_id is not None else "0"
        version = _commit(store, spec, merged, "changes", last, as_of, head and head["version"], before_commit, buckets)
    finally:
        batch.release()
    return LoadResult(spec.name, version, last, batch.rows, "changes")


def _head_schema(head: dict, spec: TableSpec) -> T.StructType | None:
    """The committed table's schema when it still holds the lake's columns under their own names."""
    if not head.get("schema"):
        return None
    schema = T.StructType.fromJson(json.loads(head["schema"]))
    same = spec.target_columns == spec.columns and set(spec.columns) <= set(schema.fieldNames())
    return schema if same else None


def _periods_between(earlier: datetime, later: datetime, cadence: str) -> int:
    start, end = period_start(earlier, cadence), period_start(later, cadence)
    n = 0
    while step_period(start, cadence, n) < end:
        n += 1
    return n


def incremental_load(
    spark: SparkSession,
    store: TableStore,
    lake: Lake,
    spec: TableSpec,
    as_of: datetime,
    cadence: str = "hourly",
    lookback: int = 1,
    transform: Transform | None = None,
    before_commit: Callable[[list[str]], None] | None = None,
) -> LoadResult:
    """Apply changes after the bookmark from the current and earlier periods.

    The window covers ``lookback`` earlier periods, widened back to the
    period of the last committed run so an outage does not skip folders.
    With no files or no new changes the run succeeds and writes nothing.
    """
    head = store.head(spec.name)
    if head is None:
        raise ValueError(f"table {spec.name!r} has no committed version; run initial_load first")
    if head["as_of"] is not None:
        lookback = max(lookback, _periods_between(parse_time(head["as_of"]), as_of, cadence))
    patterns = load_window_patterns(as_of, cadence, lookback)
    changes = filter_after_bookmark(
        read_changes(spark, lake, spec, patterns, as_of, _head_schema(head, spec)), head["last_id"], spec.seq
    )
    batch = _Batch(changes, spec)
    try:
        if batch.rows == 0:
            return LoadResult(spec.name, head["version"], head["last_id"], 0, head["phase"])
        version = _commit_changes(store, spec, head, batch.staged(transform), batch.last_id, as_of, before_commit)
    finally:
        batch.release()
    return LoadResult(spec.name, version, batch.last_id, batch.rows, "changes")


def sync_table(
    spark: SparkSession,
    store: TableStore,
    lake: Lake,
    spec: TableSpec,
    as_of: datetime,
    cadence: str = "hourly",
    lookback: int = 1,
    transform: Transform | None = None,
    snapshot_transform: Transform | None = None,
    before_commit: Callable[[list[str]], None] | None = None,
    buckets: int | None = None,
) -> LoadResult:
    """One scheduled run: the initial load when no bookmark exists, else an incremental load.

    ``buckets`` applies to the initial load; later loads follow the table.
    """
    if store.head(spec.name) is None:
        return initial_load(
            spark, store, lake, spec, as_of, transform=transform,
            snapshot_transform=snapshot_transform, before_commit=before_commit, buckets=buckets,
        )
    return incremental_load(spark, store, lake, spec, as_of, cadence, lookback, transform, before_commit)


def replay_all(
    spark: SparkSession,
    store: TableStore,
    lake: Lake,
    spec: TableSpec,
    as_of: datetime | None = None,
    transform: Transform | None = None,
) -> LoadResult:
    """Re-apply the whole change log to the current table, whatever its bookmark.

    Reapplying changes already applied changes nothing, so the result equals
    merging the whole log into the snapshot.  The bookmark becomes the log's
    highest id.  Without ``as_of`` the table keeps the time of its last load,
    so the next sync still reads every folder since then.  A table in append
    mode cannot be replayed: its inserts would be added again.
    """
    if spec.mode == "append":
        raise ValueError(f"table {spec.name!r} appends its inserts; replaying them would add them again")
    head = store.head(spec.name)
    if head is None:
        raise ValueError(f"table {spec.name!r} has no committed version; run initial_load first")
    batch = _Batch(read_changes(spark, lake, spec, None, as_of, _head_schema(head, spec)), spec)
    try:
        known = [x for x in (batch.last_id, head["last_id"]) if x is not None]
        last = max(known) if known else None
        loaded = as_of or (parse_time(head["as_of"]) if head["as_of"] else None)
        version = _commit_changes(store, spec, head, batch.staged(transform), last, loaded, None)
    finally:
        batch.release()
    return LoadResult(spec.name, version, last, batch.rows, "changes")


def sync_all(
    spark: SparkSession,
    store: TableStore,
    lake: Lake,
    specs: Sequence[TableSpec],
    as_of: datetime,
    cadence: str = "hourly",
    parallel: int = 4,
) -> dict[str, LoadResult | Exception]:
    """Sync several tables in one job; a failure in one keeps the others' commits.

    Up to ``parallel`` tables run at once (Spark schedules their jobs side
    by side, so a small table does not wait behind a large one).  Each table
    commits on its own.
    """

    def one(spec: TableSpec) -> LoadResult | Exception:
        try:
            return sync_table(spark, store, lake, spec, as_of, cadence)
        except Exception as exc:  # reported per table; the others still commit
            return exc

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        outcomes = list(pool.map(one, specs))
    return {spec.name: outcome for spec, outcome in zip(specs, outcomes)}


def _folder_period(folder, cadence: str):
    """Whole periods since the epoch for an hour folder label ``yyyy/MM/dd/HH`` (UTC).

    Read from the label's digits, so the session time zone plays no part.
    """
    year = F.substring(folder, 1, 4).cast("long")
    month = F.substring(folder, 6, 2).cast("long")
    seconds = F.unix_timestamp(F.concat(folder, F.lit(" +0000")), "yyyy/MM/dd/HH Z")
    if cadence == "hourly":
        return F.floor(seconds / 3600).cast("long")
    if cadence == "daily":
        return F.floor(seconds / 86400).cast("long")
    if cadence == "monthly":
        return year * 12 + month - 1
    if cadence == "yearly":
        return year
    raise ValueError(f"unknown cadence {cadence!r}")


def _period_number(moment: datetime, cadence: str) -> int:
    start = period_start(moment, cadence)
    if cadence == "hourly":
        return int(start.timestamp()) // 3600
    if cadence == "daily":
        return int(start.timestamp()) // 86400
    if cadence == "monthly":
        return start.year * 12 + start.month - 1
    return start.year


def _folder_of_period(period: int, cadence: str) -> str:
    """The lake folder that holds a period; for hours, the folder of their day."""
    if cadence in ("hourly", "daily"):
        seconds = period * (3600 if cadence == "hourly" else 86400)
        return f"{datetime.fromtimestamp(seconds, timezone.utc):%Y/%m/%d}"
    return f"{period // 12:04}/{period % 12 + 1:02}" if cadence == "monthly" else f"{period:04}"


def catch_up(
    spark: SparkSession,
    store: TableStore,
    lake: Lake,
    spec: TableSpec,
    run_times: Sequence[datetime],
    cadence: str = "hourly",
    lookback: int = 1,
    transform: Transform | None = None,
) -> LoadResult:
    """The result of running ``incremental_load`` at each of ``run_times`` in order, in one pass.

    Run ``j`` reads the folders of its window, keeps rows landed before its
    time with an id above bookmark ``b[j-1]``, and moves the bookmark to the
    highest id it read.  Since every id a run applies is above all ids
    applied before, applying the runs' batches one after another equals
    applying their union at once.  So the job: tags each change row with the
    runs whose window holds its folder (an equi-join on the folder's period,
    at most ``lookback + 1`` runs per row), takes each run's highest id (one
    small row per run), derives the bookmarks in schedule order, keeps the
    rows each run would apply and merges them in one write.  One commit
    records the final bookmark; its ``run_log`` folder lists every run with
    its bookmark before and after.  Tables in append mode are not supported,
    since there the order of the runs matters.
    """
    if spec.mode == "append":
        raise ValueError(f"table {spec.name!r} appends its inserts; run its loads one by one")
    head = store.head(spec.name)
    if head is None:
        raise ValueError(f"table {spec.name!r} has no committed version; run initial_load first")
    runs = sorted(run_times)
    if not runs:
        return LoadResult(spec.name, head["version"], head["last_id"], 0, head["phase"])

    windows = []
    previous = parse_time(head["as_of"])
    for j, as_of in enumerate(runs):
        span = lookback if previous is None else max(lookback, _periods_between(previous, as_of, cadence))
        current = _period_number(as_of, cadence)
        windows += [(j, current - n, as_of) for n in range(span + 1)]
        previous = as_of
    window_df = spark.createDataFrame(
        windows, T.StructType([
            T.StructField("_run", T.IntegerType()), T.StructField("_period", T.LongType()),
            T.StructField("_cutoff", T.TimestampType()),
        ])
    )

    root = lake.table_root(spec)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}/\d{2}/\d{2}/\d{2})/[^/]*$", 1)
    # Only folders of the schedule's windows are listed and read; the join below keeps exact hours.
    folders = sorted({_folder_of_period(period, cadence) for _, period, _ in windows})
    if not expand_paths(spark, [f"{root}/{f}" for f in folders]):
        return LoadResult(spec.name, head["version"], head["last_id"], 0, head["phase"])
    changes = read_changes(spark, lake, spec, folders, None, _head_schema(head, spec))
    tagged = changes.withColumn("_period", _folder_period(folder, cadence))
    # The window table has (lookback + 1) rows per scheduled run, built on
    # the driver from the schedule: its size is known before the join, so it
    # is broadcast and the change rows are never shuffled for this join.
    read = tagged.join(F.broadcast(window_df), on="_period", how="inner")
    if spec.landed:
        read = read.where(F.col(spec.landed) < F.col("_cutoff"))

    # One row per scheduled run comes back to the driver (partial aggregates first).
    per_run = {r["_run"]: r["_max"] for r in read.groupBy("_run").agg(F.max(spec.seq).alias("_max")).collect()}
    bookmark, before = head["last_id"], []
    for j in range(len(runs)):
        before.append((j, bookmark))
        top = per_run.get(j)
        if top is not None and (bookmark is None or top > bookmark):
            bookmark = top
    if bookmark == head["last_id"]:
        return LoadResult(spec.name, head["version"], head["last_id"], 0, head["phase"])
    marks = spark.createDataFrame(before, "_run int, _before string")
    applied = (
        read.join(F.broadcast(marks), on="_run", how="inner")
        .where(F.col(spec.seq).isNotNull() & (F.col("_before").isNull() | (F.col(spec.seq) > F.col("_before"))))
        .select(*changes.columns)
    )
    # One row per scheduled run: what it read and how it moved the bookmark.
    log_rows, mark = [], head["last_id"]
    for j, as_of in enumerate(runs):
        top = per_run.get(j)
        after = top if top is not None and (mark is None or top > mark) else mark
        log_rows.append((as_of, mark, top, after))
        mark = after
    run_log = f"{store.root}/{spec.name}/runs-{uuid.uuid4().hex}"
    spark.createDataFrame(
        log_rows, "as_of timestamp, bookmark_before string, highest_read string, bookmark_after string"
    ).coalesce(1).write.json(run_log)
    winners = winning_changes(applied, spec.keys, spec.values, seq=spec.seq, op=spec.op, landed=spec.landed)
    staged = _to_target(winners, spec, transform, [spec.op])
    version = _commit_changes(store, spec, head, staged, bookmark, runs[-1], None, run_log)
    return LoadResult(spec.name, version, bookmark, -1, "changes")
