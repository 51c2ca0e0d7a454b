"""What each text filter removes on its own, after others and in every order.

The word filters work on a sparse document-term matrix.  Tasks count the words
of a block of documents against a dictionary of their own; all blocks'
dictionaries are merged, bucket by bucket, into one that covers the corpus, and
each block's columns are renumbered by it.  A block is then a CSR shard: rows, where
each ends, and the word numbers and counts of all rows.  A row's counts add up
to its words, and its entries are its distinct words.

The other filters add a flag for each document.  Documents with the same flags
act alike in every filter order, so they are counted first and the 120 orders
are applied to the counts.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.llm.arrow import small_slices
from lakesync.session import scratch_dir

#: Text of one matrix shard, in bytes; a longer text is a shard of its own.
#: A task holds a few shards at a time, so this bounds its memory.
SHARD_BYTES = 6_000_000
#: Long texts are cut into words in pieces of about this many bytes.
PIECE_BYTES = 1_000_000
#: The corpus dictionary is numbered in this many buckets side by side.
BUCKETS = 4_096

#: Failure conditions: short, repetitive, shouting, markup, copy.
FILTERS = "ABCDE"


def text_pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces that end at white space, so that no word is cut."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        ends = [at for at in (text.find(space, start + PIECE_BYTES) for space in (b" ", b"\n")) if at >= 0]
        end = min(ends, default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def new_numbers() -> dict[bytes, int]:
    """A dictionary that gives each new word the next number."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def count_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """CSR rows of some texts: their own dictionary, row ends, word numbers, counts.

    The dictionary has an item for each bucket: its words with spaces between
    them.  Word numbers are places in the dictionary as a whole.
    """
    numbers = new_numbers()
    ends, words, counts = array("i"), array("i"), array("i")
    for value in texts.cast(pa.binary()):
        row = Counter()
        for piece in text_pieces(value.as_py() or b""):
            row.update(piece.split())  # splits bytes at ASCII white space only
        words.extend(map(numbers.__getitem__, row))
        counts.extend(row.values())
        ends.append(len(words))

    buckets = np.fromiter(map(crc32, numbers), np.uint32, len(numbers)) % BUCKETS
    order = np.argsort(buckets, kind="stable")
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    found = list(numbers)
    edges = np.searchsorted(buckets[order], np.arange(BUCKETS + 1)).tolist()
    dictionary = [b" ".join([found[i] for i in order[start:end]]) for start, end in zip(edges, edges[1:])]
    return dictionary, np.frombuffer(ends, np.int32), places[np.frombuffer(words, np.int32)], np.frombuffer(counts, np.int32)


def term_matrix(docs: DataFrame) -> DataFrame:
    """The document-term matrix of ``docs`` in CSR shards: shard, rows, ends, words, counts.

    ``docs`` has ``text`` and any other columns, which ``rows`` keeps for each
    matrix row.  Row ``i`` has the entries from ``ends[i - 1]`` to ``ends[i]``
    of ``words`` (numbers in the corpus dictionary) and ``counts``.  A NULL
    text has no words.  Words are runs of anything but ASCII white space.
    """
    spark = docs.sparkSession
    keys = T.StructType([f for f in docs.schema if f.name != "text"])
    # Numbers are kept as the bytes of 32-bit integers: Spark moves them whole, not one by one.
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("rows", T.ArrayType(keys)),
            *[T.StructField(name, T.BinaryType()) for name in ("ends", "local", "counts")],
            T.StructField("dictionary", T.ArrayType(T.BinaryType())),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, made = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in small_slices(whole, limit=SHARD_BYTES):
                dictionary, *entries = count_words(batch.column("text"))
                rows = pa.StructArray.from_arrays([batch.column(f.name) for f in keys], names=keys.names)
                rows, dictionary = (pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (rows, pa.array(dictionary, pa.binary())))
                values = [pa.array([v.tobytes()], pa.binary()) for v in entries]
                yield pa.RecordBatch.from_arrays([pa.array([(task << 32) + made]), rows, *values, dictionary], names=schema.names)
                made += 1
            whole = batch = None  # else these texts stay in memory while the next ones arrive

    # Stored once: a shard's name and its dictionary's order must not change when a task is repeated.
    path = scratch_dir(spark, "term-blocks")
    docs.select(*keys.names, "text").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(schema).parquet(path)

    words = blocks.select("shard", F.posexplode("dictionary").alias("bucket", "words")).where(F.length("words") > 0)
    numbers = number_words(words).groupBy("shard").agg(F.collect_list(F.struct("bucket", "ranks")).alias("numbers"))

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one shard at a time
                ends, local, counts = (np.frombuffer(batch.column(name)[i].as_buffer(), np.int32) for name in ("ends", "local", "counts"))
                words = corpus_numbers(batch.column("numbers")[i])[local]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in (ends, words, counts)]
                yield pa.RecordBatch.from_arrays([*(batch.column(name).slice(i, 1) for name in ("shard", "rows")), *lists], names=matrix.names)

    integers = T.ArrayType(T.IntegerType())
    matrix = T.StructType([schema["shard"], schema["rows"]]).add("ends", integers).add("words", T.ArrayType(T.LongType())).add("counts", integers)
    # Shards are large rows: hashing the numbers of a few shards saves sorting them.
    return blocks.drop("dictionary").join(numbers.hint("shuffle_hash"), "shard", "left").mapInArrow(renumber, matrix)


def number_words(words: DataFrame) -> DataFrame:
    """The corpus dictionary: ``ranks`` in place of ``words``, the same for equal words of a bucket and different for others.

    ``words`` has a row for each shard and bucket, with the words that the
    shard has there.  So even the commonest word spreads as thinly as shards
    do, and a task holds the different words of one bucket at a time.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers = None, new_numbers()
        for batch in batches:
            ranks = []
            for bucket, found in zip(batch.column("bucket").to_pylist(), batch.column("words")):
                if bucket != current:
                    current, numbers = bucket, new_numbers()
                ranks.append(array("i", map(numbers.__getitem__, found.as_py().split())).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("bucket"), pa.array(ranks, pa.binary())], names=["shard", "bucket", "ranks"])

    # Sorted by shard too, so that a repeated task gives the same ranks.
    return words.repartition("bucket").sortWithinPartitions("bucket", "shard").mapInArrow(rank, "shard long, bucket int, ranks binary")


def corpus_numbers(numbers: pa.ListScalar) -> np.ndarray:
    """The corpus-wide number of each word in a shard's dictionary, from the ranks of each of its buckets."""
    if not numbers.is_valid:
        return np.empty(0, np.int64)
    buckets, ranks = (numbers.values.field(name) for name in ("bucket", "ranks"))
    buckets = buckets.to_numpy()
    return np.concatenate([np.frombuffer(ranks[i].as_buffer(), np.int32) * np.int64(BUCKETS) + buckets[i] for i in np.argsort(buckets).tolist()])


def row_sizes(matrix: DataFrame) -> DataFrame:
    """The matrix rows' own columns with ``n_words`` (sum of a row) and ``n_distinct`` (entries of a row)."""
    row = lambda i: F.get("rows", i)
    start = lambda i: F.coalesce(F.get("ends", i - 1), F.lit(0))
    length = lambda i: F.get("ends", i) - start(i)
    n_words = lambda i: F.aggregate(F.slice("counts", start(i) + 1, length(i)), F.lit(0).cast("long"), lambda total, n: total + n)
    keys = matrix.schema["rows"].dataType.elementType.names
    sizes = F.transform(
        F.sequence(F.lit(0), F.size("rows") - 1),
        lambda i: F.struct(*[row(i)[k].alias(k) for k in keys], n_words(i).alias("n_words"), length(i).cast("long").alias("n_distinct")),
    )
    return matrix.select(F.inline(sizes))


def filter_failures(docs: DataFrame) -> DataFrame:
    """Which filters each document fails: doc_id, part and the columns A to E.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more
    than 3% of the characters are A-Z.  D: holds one of ``#$%&*|``.  E: a
    smaller doc_id has the same text.  A NULL text counts as empty, a NULL lang
    as the part ''.  Rows with the same doc_id are not copies of each other,
    and a row without a doc_id is nobody's copy.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    matrix = term_matrix(
        docs.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            (capitals.cast("long") * 100 > F.length(text).cast("long") * 3).alias("C"),
            text.rlike(r"[#$%&*|]").alias("D"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            "text",
        )
    )
    sizes = row_sizes(matrix).checkpoint()
    first = sizes.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined on the text and the id, so that copies of one text do not meet in one task.
    joined = sizes.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    return joined.select(
        "doc_id",
        "part",
        (F.col("n_words") < 200).alias("A"),
        (100 * F.col("n_distinct") < 50 * F.col("n_words")).alias("B"),
        "C",
        "D",
        (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
    )


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``failures`` has one row per document: part, a boolean column for each
    filter, and ``good`` and ``toxic`` (NULL counts as false).  Returns part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost and shapley; steps that remove nothing are there too.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    failed = sum((F.col(name).cast("int") * bit for name, bit in bits.items()), F.lit(0))
    # At most 2 ** len(filters) * 4 rows a part remain; the orders are applied to these.
    groups = failures.groupBy(
        "part", failed.alias("failed"), F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    ).agg(F.count("*").alias("n"))

    orders = ["".join(order) for order in permutations(filters)]
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    ordered = groups.select("*", F.explode(F.array(*map(F.lit, orders))).alias("filter_order")).select("*", steps)
    bit_of = F.create_map(*[F.lit(x) for pair in bits.items() for x in pair])
    letter = lambda at: bit_of[F.substring("filter_order", at, 1)]
    before = sum((F.when(F.col("step") > i, letter(i)).otherwise(0) for i in range(1, len(filters))), F.lit(0))
    ordered = ordered.withColumn("own", bit_of[F.substr("filter_order", "step", F.lit(1))]).withColumn("before", before)

    def total(condition: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    passed = F.col("failed").bitwiseAND(F.col("before")) == 0
    # Of a document's failing filters each comes first in the same share of all orders.
    share = F.expr(f"n * {len(orders)} div bit_count(failed)")
    return ordered.groupBy("part", "filter_order", "step").agg(
        total(passed & ~fails).alias("kept"),
        total(passed & fails).alias("removed"),
        total(~passed & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(passed & fails & F.col("good")).alias("good_lost"),
        total(passed & fails & F.col("toxic")).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The effect of five text filters on ``documents``, by language and filter order, with good and toxic documents lost."""
    failures = filter_failures(spark.read.parquet(f"{root}/documents.parquet"))
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id")
    flags = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(failures.join(flags, "doc_id", "left"))
