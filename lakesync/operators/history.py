"""Row versions and as-of lookups over change logs.

Both need the changes of a key in order of their ids.  A window over a key
does that, but a busy key would put its whole history into one task.  So the
ids of busy keys are cut into spans of about the same number of changes, a
window runs over each span, and what a span must know of the others (the
next change after it, the last one before it) comes from one row for each
busy key and span.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.operators.cdc import DELETE, KNOWN_OPS, OP, SEQ, op_precedence, usable_changes
from lakesync.operators.joins import hot_keys

#: The id of snapshot rows: sorts before the fixed-width ids of all changes.
SNAPSHOT_ID = "0"
#: Spans that the ids of busy keys are cut into, and ids looked at for each cut.
SPANS = 64
IDS_PER_SPAN = 50


@dataclass(frozen=True)
class Spans:
    """Busy keys and the ids at which their histories are cut; any choice gives the same results."""

    busy: tuple = ()
    cuts: tuple[str, ...] = ()

    def is_busy(self, key: str) -> Column:
        return F.coalesce(F.col(key).isin(*self.busy), F.lit(False)) if self.busy else F.lit(False)

    def of(self, key: str, seq: str) -> Column:
        """The span of an id: 0 for ordinary keys, 0 to ``SPANS`` - 1 for busy ones."""
        if not self.busy or not self.cuts:
            return F.lit(0)
        passed = F.size(F.filter(F.array(*map(F.lit, self.cuts)), lambda cut: cut <= F.col(seq)))
        return F.when(self.is_busy(key), passed).otherwise(0)


def plan_spans(log: DataFrame, key: str, seq: str = SEQ, share: float = 0.01) -> Spans:
    """Spans for keys with at least ``share`` of the log's rows, so for ``1 / share`` keys at most.

    The cuts are quantiles of the ids with the least hashes, whose number is
    fixed.
    """
    busy = hot_keys(log, key, share)
    if not busy:
        return Spans()
    ids = log.where(F.col(key).isin(busy) & F.col(seq).isNotNull()).select(seq).distinct()
    seen = sorted(r[0] for r in ids.orderBy(F.xxhash64(seq), seq).limit(SPANS * IDS_PER_SPAN).collect())
    cuts = sorted({seen[len(seen) * i // SPANS] for i in range(1, SPANS)}) if seen else []
    return Spans(tuple(busy), tuple(cuts))


def row_events(
    snapshot: DataFrame, log: DataFrame, key: str, values: Sequence[str], seq: str = SEQ, op: str = OP, landed: str | None = None
) -> DataFrame:
    """One row for each snapshot row and each change: key, id, deleted, values.

    Log rows that share key and id are one change: a delete beats an update
    beats an insert, then the later landing time wins.  Rows with a NULL key or
    id and rows with an unknown operation are left out.
    """
    order = [op_precedence(op).alias("_rank"), *([F.col(landed).alias("_landed")] if landed else [])]
    payload = [(F.col(op) == DELETE).alias("deleted"), *values]
    changes = (
        usable_changes(log, [key], seq).where(F.col(op).isin(*KNOWN_OPS))
        .groupBy(key, F.col(seq).alias("id")).agg(F.max(F.struct(*order, *payload)).alias("_w"))
        .select(key, "id", "_w.deleted", *[f"_w.{c}" for c in values])
    )
    return snapshot.select(key, F.lit(SNAPSHOT_ID).alias("id"), F.lit(False).alias("deleted"), *values).unionByName(changes)


def row_versions(events: DataFrame, key: str, values: Sequence[str], spans: Spans = Spans()) -> DataFrame:
    """Every version each row has had: key, values, from_id, to_id (NULL while it is current)."""
    events = events.withColumn("_span", spans.of(key, "id"))
    following = F.lead("id").over(Window.partitionBy(key, "_span").orderBy("id"))
    ended = events.withColumn("_next", following)
    if spans.busy:
        # At most one row for each busy key and span, so the join is a small broadcast.
        first = events.where(spans.is_busy(key)).groupBy(key, "_span").agg(F.min("id").alias("_first"))
        later = F.lead("_first").over(Window.partitionBy(key).orderBy("_span"))
        after = first.select(key, "_span", later.alias("_later"))
        ended = ended.join(F.broadcast(after), [key, "_span"], "left").withColumn("_next", F.coalesce("_next", "_later"))
    return ended.where(~F.col("deleted")).select(key, *values, F.col("id").alias("from_id"), F.col("_next").alias("to_id"))


def values_as_of(
    rows: DataFrame, events: DataFrame, key: str, at: str, values: Sequence[str], spans: Spans = Spans()
) -> DataFrame:
    """``rows`` with the ``values`` that their ``key`` had when change ``at`` was made.

    A NULL ``at`` means the time of the snapshot.  The values are NULL where
    the key is NULL, has no row at that time or is deleted.  No row is dropped
    or repeated.  Rows of busy keys are placed by their span, those without a
    change id and those without a key by a hash of the row.
    """
    columns = rows.columns
    dealt = F.pmod(F.xxhash64(*columns), F.lit(SPANS)).cast("int")
    rows = rows.withColumn("_id", F.coalesce(at, F.lit(SNAPSHOT_ID)))
    # Groups: the spans, then as many for rows of busy keys at the time of the snapshot.
    group = (
        F.when(F.col(key).isNull(), dealt)
        .when(spans.is_busy(key) & F.col(at).isNull(), dealt + SPANS)
        .otherwise(spans.of(key, "_id"))
    )
    asked = rows.select(key, group.alias("_group"), "_id", F.lit(1).alias("_kind"), F.struct(*columns).alias("_row"))

    known = F.when(~F.col("deleted"), F.struct(*values)).alias("_values")
    told = events.select(key, spans.of(key, "id").alias("_group"), F.col("id").alias("_id"), F.struct(known).alias("_told"))
    if spans.busy:
        busy = told.where(spans.is_busy(key))
        last = busy.groupBy(key, "_group").agg(F.max(F.struct("_id", "_told")).alias("_last"))
        groups = lambda first, end: F.explode(F.filter(F.sequence(F.lit(0), F.lit(end - 1)), lambda g: g >= first)).alias("_to")
        # What held when a span began, and what the snapshot says for the rows that ask for it.
        before = last.select(key, "_last", groups(F.col("_group") + 1, SPANS)).groupBy(key, "_to").agg(F.max("_last").alias("_last"))
        initial = busy.where(F.col("_id") == SNAPSHOT_ID).select(key, F.struct("_id", "_told").alias("_last"), groups(F.lit(SPANS), 2 * SPANS))
        carried = before.unionByName(initial)
        told = told.unionByName(carried.select(key, F.col("_to").alias("_group"), F.col("_last._id").alias("_id"), "_last._told"))

    events_first = Window.partitionBy(key, "_group").orderBy("_id", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(told.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    found = both.withColumn("_told", F.last("_told", ignorenulls=True).over(events_first)).where(F.col("_kind") == 1)
    return found.select("_row.*", *[F.col(f"_told._values.{c}").alias(c) for c in values])
