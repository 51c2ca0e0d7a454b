"""Uniform shuffle of a table into shards of exact size.

Every row gets a number of its own, and all draws depend on that number, never
on what the row holds, so copies of a row spread like any other rows.  Rows are
dealt to about sqrt(N) parts by hash.  How many rows each part sends
to each cell of the output is a row of a random matrix with fixed margins,
drawn from the hypergeometric law, so every cell gets exactly its size and
every order of the rows is equally likely.  Each part permutes its rows and
cuts them by its counts; the rows are exchanged; each cell permutes what it
received.  A shard is a run of cells.

No task need hold a whole part or cell in memory: both permutations are
sorts, which can spill.  All draws follow from the seed, so a repeated task
repeats them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.session import scratch_dir


def split_cells(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows go to each cell, when ``room`` rows are still to be placed in all.

    The law is hypergeometric, for any number of rows: each place is taken or
    not by a coin of its own; then places drawn at random are taken back or
    added until the number is right.
    """
    taken = rng.binomial(room, rows / max(1, int(room.sum())))
    excess = int(taken.sum()) - rows
    pool = np.cumsum(taken if excess > 0 else room - taken)
    moved = rng.choice(int(pool[-1]), abs(excess), replace=False, shuffle=False)
    return taken - np.sign(excess) * np.bincount(np.searchsorted(pool, moved, side="right"), minlength=len(room))


def counts_of_part(seed: int, part_rows: np.ndarray, cell_rows: np.ndarray, part: int) -> np.ndarray:
    """Row ``part`` of the communication matrix, without building the others.

    Parts are split in halves again and again; each split has its own random
    stream, so all parts that share it see the same draw.
    """
    low, high, room = 0, len(part_rows), cell_rows
    while high - low > 1:
        middle = (low + high) // 2
        taken = split_cells(np.random.default_rng([seed, low, high]), room, int(part_rows[low:middle].sum()))
        if part < middle:
            high, room = middle, taken
        else:
            low, room = middle, room - taken
    return room


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) in a uniformly random order.

    Shard sizes differ by one row at most.  Rows may hold NULLs and repeat;
    equal rows get places of their own.  Existing columns named ``shard`` or
    ``slot`` are replaced.  The rows are stored once with their numbers, so
    that a repeated task finds the same number at the same row.
    """
    rows = rows.drop("shard", "slot")
    path = scratch_dir(rows.sparkSession, "numbered-rows")
    rows.select(F.struct("*").alias("_columns"), F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    numbered = rows.sparkSession.read.parquet(path)
    total = numbered.count()
    parts = max(1, math.isqrt(total))
    dealt = numbered.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), "_row"), F.lit(parts)))
    part_rows = np.zeros(parts, np.int64)
    for part, n in dealt.groupBy("_part").count().collect():
        part_rows[part] = n

    shard_rows = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    cells = max(1, parts // shards)
    cell_rows = np.concatenate([np.full(cells, n // cells) + (np.arange(cells) < n % cells) for n in shard_rows])

    @F.pandas_udf("long")
    def cell_of(part: pd.Series, rank: pd.Series) -> pd.Series:
        cell = np.zeros(len(part), np.int64)
        for number, at in part.groupby(part).indices.items():
            ends = np.cumsum(counts_of_part(seed, part_rows, cell_rows, int(number)))
            cell[at] = np.searchsorted(ends, rank.to_numpy()[at])
        return pd.Series(cell)

    def rank_in(group: str, salt: int) -> Column:
        order = F.xxhash64(F.lit(seed + salt), "_row")
        return F.row_number().over(Window.partitionBy(group).orderBy(order, "_row")).cast("long")

    # Only part and rank go to Python; the rows themselves stay in the JVM.
    sent = dealt.withColumn("_rank", rank_in("_part", 1)).withColumn("_cell", cell_of("_part", "_rank"))
    placed = sent.drop("_part", "_rank").withColumn("_rank", rank_in("_cell", 2))

    shard = F.floor(F.col("_cell") / cells)
    size = F.lit(total // shards) + (shard < total % shards).cast("long")
    place = F.col("_cell") % cells
    first = place * F.floor(size / cells) + F.least(place, size % cells)
    return placed.select("_columns.*", shard.cast("int").alias("shard"), (first + F.col("_rank") - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size and checksum for the writer of the shards."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = shuffle_into_shards(sized, shards)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
