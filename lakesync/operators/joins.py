"""Key-difference joins: insert-if-absent and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staged rows whose key the target lacks; existing rows are never updated.

    Staged rows should already be one per key.  The anti join shuffles only
    the target's key columns.
    """
    return staged.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")


def missing_from_target(source: DataFrame, target: DataFrame, source_keys: Sequence[str], target_keys: Sequence[str]) -> DataFrame:
    """Source rows whose key equals no target key; a NULL key always counts as missing."""
    cond = None
    for s, t in zip(source_keys, target_keys):
        c = source[s] == target[t]
        cond = c if cond is None else cond & c
    return source.join(target.select(*target_keys), on=cond, how="left_anti")


def one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per key: the one with the smallest (or largest) ``prefer`` values.

    A partial aggregate, so a key with very many rows is combined map-side.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[F.col(c) for c in prefer], *[F.col(c).alias(f"_v_{c}") for c in rest])
    agg = F.max(ordered) if largest else F.min(ordered)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(
        *keys, *[F.col(f"_pick._v_{c}").alias(c) for c in rest]
    ).select(*df.columns)


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Values of ``key`` holding at least ``share`` of the rows (NULL excluded).

    One partial-aggregate pass.  At most ``1 / share`` values can qualify, so
    the list returned to the driver is bounded by the parameter, not the data.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    if total == 0:
        return []
    limit = max(1, int(share * total))
    return [r[0] for r in counts.where(F.col("_n") >= limit).select(key).collect()]


def split_hot_left_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    share: float = 0.01,
    hot: list | None = None,
    also: Sequence[str] = (),
    spread: int = 64,
) -> DataFrame:
    """``fact LEFT JOIN dim USING (key, *also)`` with the rows of busy keys spread over many tasks.

    ``dim`` must have unique keys.  Fact rows of hot keys (each holding at
    least ``share`` of the rows, found with ``hot_keys`` unless given) and of
    NULL keys are dealt to ``spread`` groups by a hash of the row; only the
    hot keys' dimension rows are repeated, once for each group.  Both inputs
    are read once.  No fact row is dropped or duplicated.
    """
    hot = hot_keys(fact, key, share) if hot is None else hot
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    group = F.when(F.col(key).isNull() | is_hot, F.pmod(F.xxhash64(*fact.columns), F.lit(spread)).cast("int"))
    groups = F.when(is_hot, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    dealt = fact.withColumn("_group", F.coalesce(group, F.lit(0)))
    repeated = dim.withColumn("_group", F.explode(groups))
    return dealt.join(repeated, on=[key, *also, "_group"], how="left").drop("_group")
