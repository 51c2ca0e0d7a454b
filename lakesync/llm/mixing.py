"""Mix the sources of a corpus to target weights.

The words of each source form one stream, in a pseudorandom order of its
documents, cut into blocks of fixed length.  The mix is a list of slots in
output shards.  Each shard draws how many slots each source fills; the n-th
slot of a source takes the n-th block of a pseudorandom permutation of the
source's blocks, and starts a new permutation when all blocks are used.  So
no block is used once more before every other block of its source is.

Every step is a DataFrame expression.  The draws are hashes of the seed and
the slot, so repeated tasks and reruns give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.selection import sized
from lakesync.session import scratch_dir

BLOCK_WORDS = 64
SHARD_SLOTS = 10_000
MOST_REPEATS = 3
ROUNDS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def unit(*keys: Column | str) -> Column:
    """A uniform number from 0 to below 1 that depends on ``keys`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add the ``target`` words of each source (source_size, weight).

    The targets share the corpus size by weight.  None exceeds ``repeats``
    times its source; the excess is shared out again among the others.
    Filling sources in order of size per weight, the level at which the rest
    can take its full share is the largest of the levels tried.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * repeats
    level = (F.sum("source_size").over(everything) - capped) / F.sum("weight").over(onwards)
    full = F.col("source_size") * F.lit(float(repeats))
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(full, F.max("_level").over(everything) * F.col("weight")))
        .drop("_level")
    )


def permuted(index: Column, size: Column, *keys: Column | str) -> Column:
    """The place of ``index`` (0 to below ``size``) in a pseudorandom permutation chosen by ``keys``.

    Swap-or-not shuffle: each round pairs every index with another and swaps
    the pair or not, so the result is a permutation of any size.
    """

    def swap_or_not(at: Column, step: Column) -> Column:
        partner = F.pmod(F.xxhash64(step, *keys) % size - at, size)
        swap = F.xxhash64(step, F.greatest(at, partner), *keys) % 2 == 0
        return F.when(swap, partner).otherwise(at)

    steps = F.array(*[F.lit(step) for step in range(ROUNDS)])
    return F.coalesce(F.aggregate(steps, index, swap_or_not), F.lit(0).cast("long"))


def draw_slots(sources: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: a row per slot (shard, source_no, block), for sources (source_no, source_size, target).

    In each shard a source gets the whole part of its expected slots; the
    slots left over are a multinomial draw by the remaining fractions.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    # The last block of a source may be short, so slots are counted in its average blocks.
    shares = sources.where("target > 0").select(
        "source_no", blocks.alias("blocks"), (F.col("target") * blocks / F.col("source_size")).alias("slots")
    )
    everything, upto = Window.partitionBy(), Window.orderBy("source_no")
    shards = F.greatest(F.ceil(F.sum("slots").over(everything) / SHARD_SLOTS), F.lit(1))
    expected = (
        shares.withColumn("shards", shards)
        .withColumn("expected", F.col("slots") / F.col("shards"))
        .withColumn("rest", F.col("expected") % 1)
        .withColumn("rest_end", F.sum("rest").over(upto))
        .withColumn("rest_all", F.round(F.sum("rest").over(everything)))
    )
    per_shard = expected.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    # Draw r of a shard falls to the source whose stretch of the remaining fractions holds it.
    scale = F.col("rest_all") / F.nullif(F.sum("rest").over(Window.partitionBy("shard")), F.lit(0.0))
    draws = F.when(F.col("rest_all") >= 1, F.sequence(F.lit(1), F.col("rest_all").cast("int"))).otherwise(F.array().cast("array<int>"))
    point = lambda r: unit(F.lit(seed), F.col("shard"), r) * F.col("rest_all")
    held = lambda r: (point(r) >= F.col("from")) & (point(r) < F.col("to"))
    counts = (
        per_shard.withColumn("scale", scale)
        .withColumn("from", (F.col("rest_end") - F.col("rest")) * F.col("scale"))
        .withColumn("to", F.col("rest_end") * F.col("scale"))
        .withColumn("n", F.floor("expected") + F.size(F.filter(draws, held)))
    )
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .where("n > 0")
        # A few rows become all slots here, so they are spread over a fixed number of tasks first.
        .repartition(tasks, "shard", "source_no")
        .select("shard", "source_no", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
        .where(F.col("draw") < MOST_REPEATS * F.col("blocks"))
        .withColumn("pass", F.floor(F.col("draw") / F.col("blocks")))
        .withColumn("block", permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), "source_no", "pass"))
        .select("shard", "source_no", "block")
    )


def stream_starts(docs: DataFrame, parts: int, seed: int = 0) -> DataFrame:
    """Add ``start``, the words before each document in its source's stream.

    Documents of a source are summed in ``parts`` hashed groups, then the
    groups are, so a source that holds most documents is no single task's work.
    """
    hashed = docs.withColumn("_place", F.xxhash64(F.lit(seed), "doc_id")).withColumn("_part", F.pmod("_place", F.lit(parts)))
    group = ["source_no", "_part"]
    before = Window.partitionBy("source_no").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy(*group).agg(F.sum("size").alias("_sum"))
    offsets = offsets.select(*group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group).orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hashed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, group)
        .withColumn("start", F.col("_offset") + F.col("_inside"))
        .drop("_place", "_part", "_inside", "_offset")
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of each document (doc_id, source, size) the mix takes, repeats counted.

    Returns doc_id, size, source_size, target and taken.  Sources in order
    of code points, NULL last, weigh 1, 2, 3 and so on in turn.  Their
    number must be moderate: their totals are sorted in one task.  Documents
    without words take part with nothing taken.
    """
    sized = docs.select("doc_id", "source", "size").checkpoint()
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", in_turn)
    sources = source_targets(sources.withColumn("weight", (F.col("source_no") - 1) % 3 + 1)).checkpoint()

    same = sized["source"].eqNullSafe(sources["source"])
    known = sized.join(sources, same).select("doc_id", "size", "source_no", "source_size", "target")
    placed = stream_starts(known.where("size > 0"), max(1, math.isqrt(sized.count())), seed)
    spans = placed.withColumn(
        "block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))
    )
    # Spark takes the slots for as few as the sources they are made from and would broadcast them.
    uses = draw_slots(sources, seed).groupBy("source_no", "block").agg(F.count("*").alias("uses")).hint("merge")
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    words = ends - F.greatest("start", F.col("block") * BLOCK_WORDS)
    columns = ["doc_id", "size", "source_size", "target"]
    taken = (
        spans.join(uses, ["source_no", "block"], "left")
        .groupBy("source_no", "start", *columns)
        .agg(F.sum(words * F.coalesce("uses", F.lit(0))).alias("taken"))
    )
    empty = known.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    return taken.select(*columns, "taken").unionByName(empty)


def repeat_by_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as whole documents: each appears as often as the mix takes its words.

    A document taken one and a half times appears once or twice, by a hash of
    its row, so that sources keep their targets.  Repeated rows keep their
    doc_id; rows without one and rows that share one are mixed like any others.
    """
    # Rows are told apart by a number of their own, which must not change when a task is repeated.
    path = scratch_dir(docs.sparkSession, "mixed-rows")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    taken = mix_documents(rows.select(F.col("row").alias("doc_id"), "doc.source", word_count(F.col("doc.text")).alias("size")), seed)
    times = F.floor(F.try_divide("taken", "size") + unit(F.lit(seed), "doc_id")).cast("int")
    wanted = taken.where("taken > 0").select(F.col("doc_id").alias("row"), times.alias("times")).where("times > 0")
    repeated = rows.join(sized(wanted), "row").withColumn("time", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select("doc.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix over all documents: words of each and how many of them are taken."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_documents(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
