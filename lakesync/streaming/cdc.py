"""Apply a change log arriving as a stream of files to a current table.

Change files may arrive out of order, so the table keeps, for every key,
the order of the change that set it -- id, operation rank, landing time --
and deleted keys stay as tombstones.  A micro-batch's winning change per key
replaces the kept row only if it is newer, so a late file never overwrites
a newer change and the final table equals applying the whole log at once.

Each micro-batch writes a new table version and commits it together with
the batch id; a batch already committed is skipped on restart, so replays
after a failure apply nothing twice.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesync.operators.cdc import DELETE, KNOWN_OPS, op_precedence, usable_changes, winning_changes
from lakesync.plans.store import TableStore, bucket_number, bucket_of
from lakesync.plans.tables import TableSpec

ORDER = ("_seq", "_prec", "_landed", "_op")


def state_from_table(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Initial state: every row of the table, older than any change."""
    return table.select(
        *spec.columns,
        F.lit(None).cast("string").alias("_seq"),
        F.lit(None).cast("int").alias("_prec"),
        F.lit(None).cast("timestamp").alias("_landed"),
        F.lit(None).cast("string").alias("_op"),
    )


def apply_batch(state: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """State with a batch of changes applied; newer change per key wins, tombstones kept."""
    winners = winning_changes(batch, spec.keys, spec.values, seq=spec.seq, op=spec.op, landed=spec.landed)
    winners = winners.where(F.col(spec.op).isin(*KNOWN_OPS)).select(
        *spec.keys,
        F.struct(
            F.col(spec.seq).alias("_seq"),
            op_precedence(spec.op).alias("_prec"),
            (F.col(spec.landed) if spec.landed else F.lit(None).cast("timestamp")).alias("_landed"),
            F.col(spec.op).alias("_op"),
            *[F.col(c) for c in spec.values],
        ).alias("_new"),
    )
    old = state.select(*spec.keys, F.struct(*ORDER, *spec.values).alias("_old"))
    joined = old.join(winners, on=list(spec.keys), how="full_outer")
    best = F.greatest(F.col("_old"), F.col("_new"))
    return joined.select(*spec.keys, best.alias("_b")).select(
        *spec.keys, *[F.col(f"_b.{c}").alias(c) for c in spec.values], *[F.col(f"_b.{c}").alias(c) for c in ORDER]
    ).select(*spec.columns, *ORDER)


def current_rows(state: DataFrame, spec: TableSpec) -> DataFrame:
    """The table without tombstones."""
    return state.where(F.col("_op").isNull() | (F.col("_op") != DELETE)).select(*spec.columns)


def merge_stream(
    spark: SparkSession,
    changes: DataFrame,
    store: TableStore,
    spec: TableSpec,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Keep ``store``'s ``<spec.name>_state`` table current with a stream of changes.

    The state table must exist (see ``state_from_table``); when it was
    committed with buckets, each micro-batch rewrites only the buckets its
    keys fall in.  A batch repeated after a restart is applied once; a stream
    with a new checkpoint counts its batches anew.
    """
    state_table = f"{spec.name}_state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        head = store.head(state_table)
        # Spark names a stream in its checkpoint, and a new checkpoint is a new stream.
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        stamp = f"batch-{stream}-{batch_id:012d}"
        if head["phase"] >= stamp and head["phase"].startswith(f"batch-{stream}-"):
            return  # committed before a restart
        buckets = head.get("buckets")
        row_count = None
        if not buckets:
            new_state = apply_batch(store.read(state_table, head), batch, spec)
            paths = [store.write(state_table, new_state)]
        else:
            # Only the buckets holding a key of this batch are read and rewritten.
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            touched = {
                r[0] for r in usable_changes(batch, spec.keys, spec.seq)
                .select(bucket_of(spec.keys, buckets)).distinct().collect()
            }
            new_state = apply_batch(store.read(state_table, head, buckets=touched), batch, spec)
            added = store.write_buckets(state_table, new_state, spec.keys, buckets)
            replaced = [p for p in head["paths"] if bucket_number(p) in touched]
            paths = [p for p in head["paths"] if bucket_number(p) not in touched] + added
            row_count = store.rows_after_swap(head, replaced, added)
        store.commit(
            state_table, paths, stamp, head["last_id"], row_count=row_count,
            expected_version=head["version"], buckets=buckets,
        )
        batch.unpersist()

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def drop_old_tombstones(store: TableStore, spec: TableSpec, older_than: str) -> int | None:
    """Remove tombstones of deletes with an id below ``older_than``.

    A tombstone only guards against a change older than the delete landing
    later.  Once no change with an id below ``older_than`` can still arrive
    (past the lake's late-arrival window), those tombstones are dead weight.
    Returns the new version, or None when there was nothing to drop.
    """
    state_table = f"{spec.name}_state"
    head = store.head(state_table)
    state = store.read(state_table, head)
    stale = (F.col("_op") == DELETE) & (F.col("_seq") < F.lit(older_than))
    if state.where(stale).isEmpty():
        return None
    kept = state.where(~stale | F.col("_op").isNull())
    buckets = head.get("buckets")
    if buckets:
        paths = store.write_buckets(state_table, kept, spec.keys, buckets)
    else:
        paths = [store.write(state_table, kept)]
    return store.commit(
        state_table, paths, head["phase"], head["last_id"], expected_version=head["version"], buckets=buckets
    )
