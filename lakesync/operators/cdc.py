"""Change-data-capture transforms: from a change log to a current table.

A change log row carries an operation code (``I`` insert, ``U`` update,
``D`` delete), a sequence id that rises with source commit time, and the row
after the change (for ``D``, the row that was deleted).  Sequence ids are
fixed-width digit strings, so text order is numeric order.

Everything here is a plain DataFrame transform.  The per-key reductions are
aggregates (map-side partial aggregation first), never a window over a whole
key, so a key holding a large share of the log does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OP = "Op"
SEQ = "TRANSACT_ID"

INSERT, UPDATE, DELETE = "I", "U", "D"
KNOWN_OPS = (INSERT, UPDATE, DELETE)


def op_precedence(op: Column | str = OP) -> Column:
    """Rank of an operation among changes tied on one sequence id.

    A delete beats an update, which beats an insert; unknown codes rank lowest.
    """
    op = F.col(op) if isinstance(op, str) else op
    return F.when(op == DELETE, 3).when(op == UPDATE, 2).when(op == INSERT, 1).otherwise(0)


def usable_changes(log: DataFrame, keys: Sequence[str], seq: str = SEQ) -> DataFrame:
    """Rows that can take part in a merge: a key and a sequence id are present."""
    cond = F.col(seq).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return log.where(cond)


def filter_after_bookmark(log: DataFrame, bookmark: str | None, seq: str = SEQ) -> DataFrame:
    """Changes strictly after ``bookmark``; rows without a sequence id drop out.

    The comparison is on the column's own type, so it is pushed down to the
    Parquet scan as a row-group filter.
    """
    if bookmark is None:
        return log.where(F.col(seq).isNotNull())
    return log.where(F.col(seq) > F.lit(bookmark))


def high_water_mark(log: DataFrame, seq: str = SEQ) -> DataFrame:
    """One row, one column ``last_id``: the highest sequence id (NULL if none)."""
    return log.agg(F.max(seq).alias("last_id"))


def latest_rows_per_key(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seq: str = SEQ,
    op: str = OP,
    top: DataFrame | None = None,
) -> DataFrame:
    """The staging table of a load: every row carrying its key's highest id.

    Rows tied on that id are all kept, identical copies included.  Rows with a
    NULL key or id take no part.  The maximum per key is a partial aggregate;
    the join back is on (key, id), so a key with many changes spreads over
    many tasks instead of one.  Pass ``top`` (the keys and their highest id,
    under the log's names) if it is known already; that saves a scan of the log.
    """
    clean = usable_changes(log, keys, seq)
    if top is None:
        top = clean.groupBy(*keys).agg(F.max(seq).alias(seq))
    return clean.join(top, on=[*keys, seq], how="left_semi").select(op, *columns)


def winning_changes(
    log: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    seq: str = SEQ,
    op: str = OP,
    landed: str | None = None,
) -> DataFrame:
    """One row per key: the change that decides the key's final state.

    The winner has the highest sequence id; among rows tied there a delete
    beats an update beats an insert, then the later ``landed`` time, then the
    greater values (so identical copies count once and the pick is
    repeatable).  Output: the keys, ``Op``, the sequence id, ``landed`` when
    given, and the value columns.
    """
    clean = usable_changes(log, keys, seq)
    order = [F.col(seq).alias("_seq"), op_precedence(op).alias("_prec")]
    if landed:
        order.append(F.col(landed).alias("_landed"))
    payload = [F.col(op).alias("_op"), *[F.col(c).alias(c) for c in value_columns]]
    best = clean.groupBy(*keys).agg(F.max(F.struct(*order, *payload)).alias("_w"))
    out = [*[F.col(k) for k in keys], F.col("_w._op").alias(op), F.col("_w._seq").alias(seq)]
    if landed:
        out.append(F.col("_w._landed").alias(landed))
    out += [F.col(f"_w.{c}").alias(c) for c in value_columns]
    return best.select(*out)


def change_summary(
    log: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    seq: str = SEQ,
    op: str = OP,
    landed: str | None = None,
) -> DataFrame:
    """One pass over a change log: per key, its winning change, highest id and row count.

    Unlike ``winning_changes`` no row is dropped first: rows with a NULL key
    form one group and rows with a NULL id count, so the summary also yields
    the batch's bookmark (the highest id of all rows) and size without a
    second scan.  Columns: the keys, ``_w`` (the winner: ``_seq``, ``_prec``,
    [``_landed``,] ``_op`` and the values), ``_max`` and ``_n``.
    """
    order = [F.col(seq).alias("_seq"), op_precedence(op).alias("_prec")]
    if landed:
        order.append(F.col(landed).alias("_landed"))
    payload = [F.col(op).alias("_op"), *[F.col(c).alias(c) for c in value_columns]]
    return log.groupBy(*keys).agg(
        F.max(F.struct(*order, *payload)).alias("_w"),
        F.max(seq).alias("_max"),
        F.count(F.lit(1)).alias("_n"),
    )


def winners_from_summary(
    summary: DataFrame, keys: Sequence[str], value_columns: Sequence[str], seq: str = SEQ, op: str = OP,
    landed: str | None = None,
) -> DataFrame:
    """The ``winning_changes`` rows of a ``change_summary``: NULL keys and ids left out."""
    usable = F.col("_w._seq").isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    out = [*[F.col(k) for k in keys], F.col("_w._op").alias(op), F.col("_w._seq").alias(seq)]
    if landed:
        out.append(F.col("_w._landed").alias(landed))
    out += [F.col(f"_w.{c}").alias(c) for c in value_columns]
    return summary.where(usable).select(*out)


def apply_changes(
    target: DataFrame,
    winners: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    op: str = OP,
) -> DataFrame:
    """Merge one winning change per key into a table with unique keys.

    Latest ``I`` or ``U``: the key's row takes the change's values, NULLs
    included, whether or not the key was present.  Latest ``D``: the key has
    no row.  Keys without a decisive change keep their row.  One full outer
    join on the key: both sides are unique per key, so the join never fans
    out, and the table is rewritten rather than updated in place.
    """
    values = [c for c in columns if c not in keys]
    old = target.select(*keys, F.struct(*values).alias("_old"), F.lit(True).alias("_present"))
    new = winners.where(F.col(op).isin(*KNOWN_OPS)).select(
        *keys, F.col(op).alias("_op"), F.struct(*values).alias("_new")
    )
    joined = old.join(new, on=list(keys), how="full_outer")
    upsert = F.col("_op").isin(INSERT, UPDATE)
    keep = upsert | (F.col("_op").isNull() & F.col("_present").isNotNull())
    merged = joined.where(keep).select(
        *keys,
        *[F.when(upsert, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in values],
    )
    return merged.select(*columns)


def merge_changes(
    target: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seq: str = SEQ,
    op: str = OP,
    landed: str | None = None,
) -> DataFrame:
    """``apply_changes`` over the winners of a whole change log."""
    values = [c for c in columns if c not in keys]
    winners = winning_changes(log, keys, values, seq=seq, op=op, landed=landed)
    return apply_changes(target, winners, keys, columns, op=op)


def merge_statements(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    op: str = OP,
    landed: str | None = None,
) -> DataFrame:
    """The four merge statements of a warehouse load, applied in order.

    ``staged`` holds every row tied on its key's highest id (see
    ``latest_rows_per_key``).  Works on any target, repeated keys included:

    1. append every staged ``I`` row, without looking at the key;
    2. append each staged ``U`` row whose key has no row after step 1;
    3. set the non-key columns of every row of a key with a staged ``U`` row
       to that row's values (if tied rows differ, the one with the latest
       ``landed`` time, when given);
    4. remove every row of a key with a staged ``D`` row.

    An insert on a key already present therefore leaves two rows.  Steps 3 and
    4 share one join: each key's update and whether it is deleted are grouped
    together first.
    """
    values = [c for c in columns if c not in keys]
    step1 = target.select(*columns).unionByName(staged.where(F.col(op) == INSERT).select(*columns))
    updates = staged.where(F.col(op) == UPDATE).select(*columns)
    step2 = step1.unionByName(updates.join(step1.select(*keys), on=list(keys), how="left_anti"))
    latest = F.struct(*([F.col(landed).alias("_landed")] if landed else []), *values)
    decided = (
        staged.where(F.col(op).isin(UPDATE, DELETE))
        .groupBy(*keys)
        .agg(F.max(F.when(F.col(op) == UPDATE, latest)).alias("_u"), F.bool_or(F.col(op) == DELETE).alias("_deleted"))
    )
    joined = step2.join(decided, on=list(keys), how="left").where(F.col("_deleted").isNull() | ~F.col("_deleted"))
    merged = joined.select(
        *keys,
        *[F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )
    return merged.select(*columns)
