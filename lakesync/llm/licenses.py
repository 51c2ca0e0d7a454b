"""Find licenses in documents, by their notices, titles and texts.

Texts and notices are cut into shingles of two words, and windows of eight
shingles over both.  A text's windows overlap by half; a notice has one at
every shingle.  Eight MinHash values of a window, in four bands of two,
retrieve the notices.  Twelve words of a notice in a row hold a whole window of
the text, which meets its equal with certainty; a window with one word changed
still meets it five times in six, and a license text has dozens of windows.
Notices below twelve words are retrieved by windows of two shingles, where the
least and the greatest hash are the whole window.

A retrieved notice counts if the text around the window contains its
shingles: all of a short notice, most of a long one.  Licenses share much
wording, so at each place only the closest one counts.

All work is done by Spark's own functions, without Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.license_texts import license_notices

CONTAINED = 0.8
#: Shingles from one window of a text to the next; a window has twice as many.
STEP = 4
BANDS = 4
#: Notices with fewer shingles are short.
LONG_NOTICE = 3 * STEP - 1
#: Each mask puts the shingle hashes in another order, whose least one is a MinHash value.
MASKS = np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, 2 * BANDS).tolist()


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of all pairs of neighbouring words, lower-cased; empty for NULL.

    Each step is a column of its own, so that Spark computes it once.
    """
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^0-9a-z\x{80}-\x{10FFFF}]+")
    following = F.slice("words", 2, F.size("words"))
    # The last word has no next one.
    pairs = F.zip_with("words", following, lambda a, b: F.xxhash64(a, b))
    return (
        texts.withColumn("words", F.array_remove(split, ""))
        .withColumn("pairs", pairs)
        .withColumn("shingles", F.slice("pairs", 1, F.greatest(F.size("pairs") - 1, F.lit(0))))
        .drop("text", "words", "pairs")
    )


def short_keys(shingles: Column) -> Column:
    """A key for each window of two shingles; the last shingle is a window of its own."""
    following = F.slice(shingles, 2, F.size(shingles) + 1)
    return F.zip_with(shingles, following, lambda a, b: F.xxhash64(F.least(a, b), F.greatest(a, b)))


def with_long_keys(texts: DataFrame) -> DataFrame:
    """Add ``long_keys``: the ``BANDS`` keys of each window of ``2 * STEP`` shingles, beginning at every ``STEP``-th."""
    whole = F.floor(F.size("shingles") / STEP).cast("int")
    steps = F.transform(F.sequence(F.lit(0), whole), lambda i: F.slice("shingles", i * STEP + 1, STEP))
    least = lambda step, mask: F.array_min(F.transform(step, lambda s: s.bitwiseXOR(F.lit(mask))))
    both = lambda a, b, k: F.least(F.get(a, F.lit(k)), F.get(b, F.lit(k)))
    bands = lambda a, b: F.array(*[F.xxhash64(F.lit(k), both(a, b, 2 * k), both(a, b, 2 * k + 1)) for k in range(BANDS)])
    windows = F.zip_with("least", F.slice("least", 2, F.size("least")), bands)
    return (
        texts.withColumn("least", F.transform(steps, lambda step: F.array(*[least(step, mask) for mask in MASKS])))
        .withColumn("long_keys", F.flatten(F.slice(windows, 1, F.greatest(whole - 1, F.lit(0)))))
        .drop("least")
    )


def notice_tables(spark: SparkSession, notices: Mapping[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """The notices (notice_no, license, notice, length) and the keys of their windows (key, notice_no, offset)."""
    rows = [(number, *row) for number, row in enumerate((name, text) for name, texts in notices.items() for text in texts)]
    table = with_shingles(spark.createDataFrame(rows, "notice_no int, license string, text string"))
    length = F.size("shingles")
    short = table.where(length < LONG_NOTICE).select("notice_no", F.posexplode(short_keys(F.col("shingles"))).alias("offset", "key"))
    # Text windows begin at every STEP-th shingle, those of notices at every one.
    shifted = table.where(length >= LONG_NOTICE).withColumn("shift", F.explode(F.array(*map(F.lit, range(STEP)))))
    shifted = with_long_keys(shifted.withColumn("shingles", F.slice("shingles", F.col("shift") + 1, length)))
    long = shifted.select("notice_no", "shift", F.posexplode("long_keys").alias("at", "key"))
    long = long.select("notice_no", (F.col("shift") + F.floor(F.col("at") / BANDS) * STEP).cast("int").alias("offset"), "key")
    listed = table.select("notice_no", "license", F.array_distinct("shingles").alias("notice"), length.alias("length"))
    return listed, short.unionByName(long).distinct()


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] | None = None, contained: float = CONTAINED) -> DataFrame:
    """Licenses that ``docs`` (doc_id, text) name or contain: doc_id, license, containment.

    A row for each license of a row of ``docs``, so repeated rows give repeated
    results, with the largest share of a notice's shingles found together.  NULL
    and empty texts have none.  ``notices`` maps licenses to wordings of three
    words or more, by default those of ``license_notices``; their windows are
    sent to every task, so they should hold a million words at most.
    """
    listed, keys = notice_tables(docs.sparkSession, notices or license_notices())
    # The row number tells repeated rows apart.
    hashed = with_long_keys(with_shingles(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))))
    windows = hashed.select("row", "doc_id", "shingles", F.posexplode(F.concat(short_keys(F.col("shingles")), "long_keys")).alias("at", "key"))
    past = F.col("at") - F.size("shingles")
    place = F.when(past < 0, F.col("at")).otherwise((F.floor(past / BANDS) * STEP).cast("int"))
    met = windows.join(F.broadcast(keys), "key").withColumn("place", place).join(F.broadcast(listed), "notice_no")

    # Where the notice would begin, with room for words put in or left out.
    room = F.floor(F.col("length") / 4).cast("int") * (F.col("length") >= LONG_NOTICE).cast("int")
    begin = F.greatest(F.col("place") - F.col("offset") - room, F.lit(0))
    end = F.greatest(F.col("place") - F.col("offset") + F.col("length") + room, begin)
    shared = F.size(F.array_intersect("notice", F.slice("shingles", begin + 1, end - begin)))
    needed = F.when(F.col("length") >= LONG_NOTICE, contained).otherwise(1.0)
    found = (
        met.withColumn("begin", F.col("place") - F.col("offset"))
        .select("row", "doc_id", "license", "notice_no", "begin", "length", shared.alias("shared"), F.size("notice").alias("size"))
        .where(F.col("shared") / F.col("size") >= needed)
        .groupBy("row", "doc_id", "license", "notice_no", "begin", "length", "size")
        .agg(F.max("shared").alias("shared"))
    )
    # Notices compete for the shingles they cover; those that a notice has and the text lacks count double against it.
    covered = found.withColumn("place", F.explode(F.expr("sequence(begin, begin + length - 1)")))
    closeness = F.struct(3 * F.col("shared") - 2 * F.col("size"), "license")
    closest = F.max(closeness).over(Window.partitionBy("row", "place"))["license"]
    return (
        covered.withColumn("wins", (F.col("license") == closest).cast("int"))
        .groupBy("row", "doc_id", "license", "notice_no", "begin")
        .agg(F.avg("wins").alias("wins"), F.max(F.col("shared") / F.col("size")).alias("containment"))
        .where("wins >= 0.5")
        .groupBy("row", "doc_id", "license")
        .agg(F.max("containment").alias("containment"))
        .drop("row")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses in all texts of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
