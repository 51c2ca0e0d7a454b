"""Audits of change logs: volume, repeats, ties, orphans and late arrivals.

Every audit is an aggregate over the log (partial aggregation before the
shuffle) or a join against a small per-hour summary; none gathers a key's
rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakesync.functions.calendar import hour_folder, utc_wall_clock
from lakesync.operators.cdc import DELETE, INSERT, OP, SEQ, UPDATE, latest_rows_per_key, usable_changes


def volume_per_folder(log: DataFrame, landed: str = "landed_at", op: str = OP) -> DataFrame:
    """Rows per landing-hour folder and operation, every row counted."""
    return log.groupBy(hour_folder(landed).alias("folder"), F.col(op)).agg(F.count(F.lit(1)).alias("changes"))


def repeated_changes(
    log: DataFrame, key: str, landed: str = "landed_at", seq: str = SEQ, op: str = OP
) -> DataFrame:
    """Changes delivered more than once: rows equal in every column but ``landed``.

    NULL equals NULL in the grouping.  One row per group of two or more.
    """
    cols = [c for c in log.columns if c != landed]
    return (
        log.groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(landed).alias("first_landed"),
            F.max(landed).alias("last_landed"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col(op), F.col(seq), F.col(key).alias("key_value"),
            "copies", "first_landed", "last_landed",
        )
    )


def tie_conflicts(
    log: DataFrame, key: str, landed: str = "landed_at", seq: str = SEQ, op: str = OP
) -> DataFrame:
    """Keys whose highest id is carried by rows that differ, and the winning operation.

    Rows differing only in ``landed`` are copies, not conflicts.  ``ops`` lists
    the distinct operation letters in alphabetical order; the winner is the
    delete if any, else the update, else the insert.
    """
    cols = [c for c in log.columns if c != landed]
    top = latest_rows_per_key(log, [key], cols, seq=seq, op=op)
    ops = F.array_sort(F.collect_set(op))
    row = F.struct(F.col(op), *[F.col(c) for c in cols if c != op])
    grouped = top.groupBy(key, seq).agg(
        (F.min(row) != F.max(row)).alias("_differ"),
        ops.alias("_ops"),
    )
    winner = (
        F.when(F.array_contains("_ops", DELETE), F.lit(DELETE))
        .when(F.array_contains("_ops", UPDATE), F.lit(UPDATE))
        .otherwise(F.lit(INSERT))
    )
    return grouped.where(F.col("_differ")).select(
        F.col(key).alias("key_value"), F.col(seq), F.array_join("_ops", "").alias("ops"), winner.alias("winner")
    )


def orphan_changes(log: DataFrame, snapshot: DataFrame, key: str, seq: str = SEQ, op: str = OP) -> DataFrame:
    """Keys changed by the log that the snapshot lacks and no insert ever created."""
    per_key = (
        usable_changes(log, [key], seq)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.min(seq).alias("first_id"),
            F.max(seq).alias("last_id"),
            F.max((F.col(op) == INSERT).cast("int")).alias("_inserted"),
        )
        .where(F.col("_inserted") == 0)
    )
    return per_key.join(snapshot.select(key), on=key, how="left_anti").select(key, "changes", "first_id", "last_id")


def _with_bookmarks(log: DataFrame, key: str, landed: str, seq: str, period: str = "hour") -> DataFrame:
    """Usable changes with ``bookmark``: the highest id landed in an earlier UTC hour or other ``period``.

    The maxima form a small table -- one row per landing period, bounded by
    the time span, not the row count -- whose running maximum is joined back
    to the log on the period.
    """
    start = F.date_trunc(period, utc_wall_clock(landed))
    highest = log.groupBy(start.alias("_period")).agg(F.max(seq).alias("_max"))
    before = Window.orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    marks = highest.select("_period", F.max("_max").over(before).alias("bookmark"))
    rows = usable_changes(log, [key], seq).withColumn("_period", start)
    return rows.join(marks, on="_period", how="inner").drop("_period")


def late_changes(log: DataFrame, key: str, landed: str = "landed_at", seq: str = SEQ, period: str = "hour") -> DataFrame:
    """Changes that a bookmark schedule drops: id at most the highest id of an earlier ``period`` (hour, day, month).

    Rows with a NULL key count towards that maximum; rows of the first
    landing period are never late.
    """
    marked = _with_bookmarks(log, key, landed, seq, period)
    return marked.where(F.col("bookmark").isNotNull() & (F.col(seq) <= F.col("bookmark")))


def late_change_summary(log: DataFrame, key: str, landed: str = "landed_at", seq: str = SEQ) -> DataFrame:
    """One row: ``usable`` changes and how many of them are ``late``."""
    marked = _with_bookmarks(log, key, landed, seq)
    is_late = F.col("bookmark").isNotNull() & (F.col(seq) <= F.col("bookmark"))
    return marked.agg(
        F.count(F.lit(1)).alias("usable"), F.coalesce(F.sum(is_late.cast("long")), F.lit(0)).alias("late")
    )


def union_tables(parts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Tag each part with ``table_name`` and stack them."""
    out = None
    for name, df in parts:
        tagged = df.select(F.lit(name).alias("table_name"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out
