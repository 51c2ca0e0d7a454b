"""Find benchmark items that leaked into documents.

An item leaks where a document holds one of its windows (ten words in a row)
word for word.  The search is a prefix-filtered set join.  A window is the
set of its five-word shingles, ordered by how rare they are in the documents.
A document that holds the whole window must hold its rarest shingle, so only
that one is joined.  Its place gives the place of the window, which must fit
into the document; then the words of the whole window are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.arrow import small_slices, text_bytes
from lakesync.llm.selection import without
from lakesync.llm.words import WordHasher

WINDOW = 10
SHINGLE = 5
#: Size of the bitmap that tells tasks which shingles may matter: 2 MB, whatever the number of items.
BITS = 1 << 24


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """A row for each shingle of each window: item_id, window, words, at (offset), size and shingle.

    An item shorter than a window is one window; one without words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in small_slices(whole):
                words = hasher(text_bytes(batch))
                rows = []
                shingles = {size: dict(zip(*reversed(words.shingles(size)))) for size in range(1, SHINGLE + 1)}
                for item, first, end in zip(batch.column("item_id").to_pylist(), words.first, words.first[1:]):
                    length = min(window, end - first)
                    size = min(SHINGLE, length)
                    for begin in range(first, end - length + 1 if length else first):
                        text = words.span(begin, begin + length)
                        for at in range(length - size + 1):
                            rows.append((item, text, length, at, size, shingles[size][begin + at].astype(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
                        ["item_id", "window", "words", "at", "size", "shingle"],
                    )

    columns = "item_id string, window string, words int, at int, size int, shingle long"
    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(run, columns)


class ShingleFilter:
    """Which shingles of documents may be among those of a table, by a bitmap of fixed size."""

    def __init__(self, shingles: DataFrame) -> None:
        places = shingles.select("size", F.pmod("shingle", F.lit(BITS)).cast("int").alias("place")).distinct().toPandas()
        self.sizes = sorted(int(size) for size in places["size"].unique())
        bits = np.zeros(BITS, bool)
        bits[places["place"]] = True
        self.bitmap = shingles.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def matcher(self):
        """Returns a function that gives the shingles of a batch of texts that pass: hashes and first words."""
        bits = np.unpackbits(self.bitmap.value).view(bool)

        def match(words) -> tuple[np.ndarray, np.ndarray]:
            found = []
            for size in self.sizes:
                hashes, at = words.shingles(size)
                passed = bits[hashes & np.uint64(BITS - 1)]
                found.append((hashes[passed].view(np.int64), at[passed]))
            hashes, at = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
            return np.concatenate(hashes), np.concatenate(at)

        return match


def count_shingles(docs: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """How often the documents hold each shingle that passes the filter: shingle, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, match = WordHasher(), wanted.matcher()
        for whole in batches:
            for batch in small_slices(whole):
                hashes, _ = match(hasher(text_bytes(batch)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(hashes, return_counts=True)], ["shingle", "n"])

    return docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_candidates(docs: DataFrame, wanted: ShingleFilter, window: int = WINDOW) -> DataFrame:
    """A row for each document, and one for each place where a shingle passes the filter.

    Both carry ``row`` (unique for each input row), doc_id and n_words; the
    second kind also shingle, place, and the words around it (``before`` of
    them ahead of the shingle), enough for any window that holds it.
    """
    doc_type = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, match = WordHasher(), wanted.matcher()
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in small_slices(whole):
                words = hasher(text_bytes(batch))
                hashes, at = match(words)
                doc = np.searchsorted(words.first, at, side="right") - 1
                first, end = words.first[doc], words.first[doc + 1]
                begin, stop = np.maximum(at - window + 1, first), np.minimum(at + window, end)
                n = batch.num_rows
                index = np.concatenate([np.arange(n), doc])
                blank = [None] * n
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + index),
                        batch.column("doc_id").take(pa.array(index)),
                        pa.array(words.counts[index]),
                        pa.array(blank + hashes.tolist(), pa.int64()),
                        pa.array(blank + (at - first).tolist(), pa.int64()),
                        pa.array(blank + (at - begin).tolist(), pa.int32()),
                        pa.array(blank + [words.span(b, s) for b, s in zip(begin, stop)], pa.string()),
                    ],
                    ["row", "doc_id", "n_words", "shingle", "place", "before", "around"],
                )
                row += n

    columns = f"row long, doc_id {doc_type.simpleString()}, n_words long, shingle long, place long, before int, around string"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Items that leaked into each document.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns one row
    for each row of ``docs``: doc_id, n_words, n_hit (words inside a leaked
    window) and items (ids as strings, sorted).  Repeated doc_ids keep rows
    of their own.  NULL and empty texts have no words and no leaks.
    """
    parts = item_windows(items, window).checkpoint()
    rarity = count_shingles(docs, ShingleFilter(parts))
    ranked = parts.join(rarity, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    prefixes = (
        ranked.groupBy("window", "words")
        .agg(F.min(F.struct("n", "shingle", "at", "size")).alias("rarest"))
        .select("window", "words", "rarest.shingle", "rarest.at", "rarest.size")
        .checkpoint()
    )
    found = find_candidates(docs, ShingleFilter(prefixes), window).checkpoint()

    begin = F.col("place") - F.col("at")
    fits = (begin >= 0) & (begin + F.col("words") <= F.col("n_words"))
    same = F.array_join(F.slice(F.split("around", " "), F.col("before") - F.col("at") + 1, F.col("words")), " ") == F.col("window")
    hits = (
        found.where(F.col("shingle").isNotNull())
        .join(prefixes.drop("size"), "shingle")
        .where(fits)
        .where(same)
        .select("row", "window", begin.alias("begin"), (begin + F.col("words")).alias("end"))
    )
    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.col("begin")))
    hit_words = hits.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    hit_items = (
        hits.select("row", "window").distinct()
        .join(parts.select("window", "item_id").distinct(), "window")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return (
        found.where(F.col("shingle").isNull())
        .select("row", "doc_id", "n_words")
        .join(hit_words.join(hit_items, "row"), "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def drop_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop the documents that hold any window of an item."""
    return without(docs, find_leaks(docs, items, window).where("n_hit > 0"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Leaks of the ``benchmark`` table in every document, with a checksum of the leaked items."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
