"""Classes of near-duplicate documents by weighted Jaccard similarity.

A text is the multiset of its five-word shingles.  BagMinHash signatures
stand for these multisets: each shingle throws points in time over its
weight, ever thinner, and each signature component keeps its first point.
Two texts agree in a component with a probability equal to their weighted
Jaccard similarity.  Texts that agree in all components of a band are
compared exactly.

A band's group may be large, so its texts do not all meet.  Each meets the
leader of the group, the text that meets the most others; in a group of edited
copies that is the one nearest to their common original.  Two texts that are
not both like their leader can be alike only if they differ from it in the same
shingles.  So an exact set join on these differences, filtered by their rarest
ones, finds all other pairs of the group.  What all texts of a group share, such
as the template of a site, is no difference and costs nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.arrow import small_slices, text_bytes, with_columns
from lakesync.llm.graph import connected_components
from lakesync.llm.selection import packed, sized, without
from lakesync.llm.words import WordHasher, Words, mix

SHINGLE = 5
SIMILAR = 0.8
#: A pair of similarity 0.8 shares no band of 4 with probability (1 - 0.8^4)^32, 5 in 100 million.
BANDS, BAND = 32, 4
#: Keeps rounding errors from making a filter too strict.
SLACK = 1e-6


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a slice: text number, shingle (48 bits) and weight."""
    hashes, at = words.shingles(SHINGLE)
    low = np.uint64(48)
    keys = words.text_of_word[at].astype(np.uint64) << low | hashes >> np.uint64(16)
    keys, weights = np.unique(keys, return_counts=True)
    return (keys >> low).astype(np.int64), keys & np.uint64((1 << 48) - 1), weights


def bag_signatures(texts: int, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """BagMinHash signatures (text, component) of weighted sets; infinite for empty sets.

    The weight axis is cut at 1, 2, 4 and so on.  Each piece below a weight
    has a Poisson process of its own whose rate is the piece's length, so
    that equal shingles of two texts share all points below the lesser
    weight.  Points beyond the weight are thinned out.  A process stops once
    it is later than all components of its text.
    """
    size = BANDS * BAND
    signature = np.full(texts * size, np.inf)
    pieces = np.ceil(np.log2(weight)).astype(np.int64) + 1
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text, shingle, weight = (np.repeat(x, pieces) for x in (text, shingle, weight))
    length = np.where(piece < 2, 1, 1 << np.maximum(piece - 1, 0))
    start = np.where(piece < 1, 0, length)
    state = mix(shingle * np.uint64(64) + piece.astype(np.uint64))
    time = np.zeros(len(text))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / length
        choice = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        level = start + ((choice >> np.uint64(32)).astype(np.int64) * length >> 32)
        kept = level < weight
        np.minimum.at(signature, (text * size + (choice & np.uint64(size - 1)).astype(np.int64))[kept], time[kept])
        alive, place = np.unique(text, return_inverse=True)
        latest = signature.reshape(texts, size)[alive].max(axis=1)
        going = time < latest[place]
        text, weight, length, start, state, time = (x[going] for x in (text, weight, length, start, state, time))
    return signature.reshape(texts, size)


def sign_documents(docs: DataFrame) -> DataFrame:
    """Add ``content``, equal for texts of the same words, and ``bands``, the keys under which texts meet.

    Texts of fewer than five words have no bands; they match copies only.
    A text without words is matched as it stands, NULL with nothing.
    """

    def make():
        hasher = WordHasher()

        def sign(batch: pa.RecordBatch) -> list:
            texts = text_bytes(batch)
            words = hasher(texts)
            content = []
            for i, (text, first, end) in enumerate(zip(texts, words.first, words.first[1:])):
                raw = words.hashes[first:end].tobytes() if end > first else b"text " + text
                if not batch.column("text")[i].is_valid:
                    raw = f"null {batch.column('doc_id')[i]}".encode()
                content.append(hashlib.blake2b(raw, digest_size=16).hexdigest())
            text, shingle, weight = weighted_shingles(words)
            parts = bag_signatures(len(texts), text, shingle, weight).view(np.uint64).reshape(len(texts), BANDS, BAND)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
            for i in range(BAND):
                keys = mix(keys ^ parts[:, :, i])
            filled = np.isin(np.arange(len(texts)), text)
            return [content, pa.array([row if ok else [] for row, ok in zip(keys.view(np.int64).tolist(), filled)], pa.list_(pa.int64()))]

        return sign

    return with_columns(docs.select("doc_id", "text"), "content string, bands array<long>", make).drop("text")


def compare_pairs(pairs: DataFrame, docs: DataFrame, differences: bool = False) -> DataFrame:
    """How far the texts of each pair (a, b) of doc_ids are apart.

    Returns a, b, size_a, size_b (shingles with repeats), apart (how many of
    these only one text has) and, if asked for, a hash of each of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in small_slices(whole, "text_a"):
                n = batch.num_rows
                text, shingle, weight = weighted_shingles(hasher(text_bytes(batch, "text_a") + text_bytes(batch, "text_b")))
                edges = np.searchsorted(text, np.arange(2 * n + 1))
                sizes = np.diff(np.concatenate([[0], np.cumsum(weight)])[edges])
                apart, hashes = [], []
                for i in range(n):
                    a, b = slice(edges[i], edges[i + 1]), slice(edges[n + i], edges[n + i + 1])
                    keys, place = np.unique(np.concatenate([shingle[a], shingle[b]]), return_inverse=True)
                    in_a, in_b = np.zeros((2, len(keys)), np.int64)
                    in_a[place[: a.stop - a.start]], in_b[place[a.stop - a.start :]] = weight[a], weight[b]
                    more = np.abs(in_a - in_b)
                    apart.append(int(more.sum()))
                    if differences:
                        # The copies of a shingle are numbered, so that each is an element of a plain set.
                        copy = np.arange(apart[-1]) - np.repeat(np.cumsum(more) - more - np.minimum(in_a, in_b), more)
                        hashes.append(mix(mix(np.repeat(keys, more)) + copy.astype(np.uint64)).view(np.int64))
                    else:
                        hashes.append(None)
                columns = [pa.array(sizes[:n]), pa.array(sizes[n:]), pa.array(apart, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], names)

    names = ["a", "b", "size_a", "size_b", "apart", "differences"]
    pairs = packed(pairs)
    ids = sized(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(run, "a long, b long, size_a long, size_b long, apart long, differences array<long>")


def alike(size_a: Column, size_b: Column, apart: Column, similar: float) -> Column:
    """Whether two multisets reach the similarity."""
    shared = (size_a + size_b - apart) / 2
    return (shared > 0) & (shared >= F.lit(similar) * (size_a + size_b - shared))


def join_differences(met: DataFrame, classes: DataFrame, similar: float) -> DataFrame:
    """All pairs (a, b) of similar texts that met the same leader and are in different classes.

    ``met`` has the comparison of each text (a) with its leaders (b), with
    differences.  Let x and y be the numbers of differences of two texts
    from their leader.  They share c of them and are x + y - 2c apart, which
    for similar texts is at most ``part`` of their sizes.  That bounds c from
    below, above zero unless both texts are like the leader, and so tells how
    many of its rarest differences a text must show to meet every partner.
    """
    part = (1 - similar) / (1 + similar)
    each = met.select(F.col("b").alias("leader"), F.col("a").alias("node"), F.explode("differences").alias("item"))
    shared = each.groupBy("leader", "item").agg(F.count("*").alias("n")).where("n > 1")
    items = each.join(shared, ["leader", "item"]).groupBy("leader", "node").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))
    texts = (
        met.select(
            F.col("b").alias("leader"), F.col("a").alias("node"), "apart", F.col("size_a").alias("size"), F.col("size_b").alias("led"),
            alike(F.col("size_a"), F.col("size_b"), F.col("apart"), similar).alias("like"),
        )
        .join(items, ["leader", "node"])
        .join(classes, "node", "left")
        .select("leader", "node", F.coalesce("root", "node").alias("root"), "apart", "size", "led", "like", F.col("items.item").alias("items"))
        .checkpoint()
    )

    def shown(rows: DataFrame, partner_size: Column, side: str) -> DataFrame:
        # Differences that no other text has are the rarest; they match nothing and are only counted.
        alone = F.col("apart") - F.size("items")
        length = F.floor((F.col("apart") + part * (F.col("size") + partner_size)) / 2 + SLACK) + 1
        first = F.slice("items", F.lit(1), F.greatest(length - alone, F.lit(0)).cast("int"))
        rows = rows.select("leader", "node", "root", "apart", "size", alone.alias("alone"), F.posexplode(first).alias("at", "item"))
        left = F.col("apart") - F.col("alone") - F.col("at")
        return rows.select(
            "leader", "item", *(F.col(name).alias(f"{name}_{side}") for name in ("node", "root", "apart", "size")), left.alias(f"left_{side}")
        )

    unlike, like = texts.where("not like"), texts.where("like")
    least = (F.col("apart_a") + F.col("apart_b") - part * (F.col("size_a") + F.col("size_b"))) / 2 - SLACK
    fits = (F.col("root_a") != F.col("root_b")) & (F.least("left_a", "left_b") >= least)
    among = shown(unlike, -F.col("led"), "a").join(shown(unlike, -F.col("led"), "b"), ["leader", "item"]).where(fits & (F.col("node_a") < F.col("node_b")))
    across = shown(unlike, F.col("led"), "a").join(shown(like, -F.col("led"), "b"), ["leader", "item"]).where(fits)
    pairs = among.union(across).groupBy("node_a", "node_b").agg(F.min("leader").alias("leader"))
    for side in "ab":
        named = texts.select("leader", *(F.col(name).alias(f"{name}_{side}") for name in ("node", "apart", "size", "items")))
        pairs = pairs.join(named, ["leader", f"node_{side}"])
    apart = F.col("apart_a") + F.col("apart_b") - 2 * F.size(F.array_intersect("items_a", "items_b"))
    return pairs.where(alike(F.col("size_a"), F.col("size_b"), apart, similar)).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def find_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The class of each document (doc_id, text): doc_id, class_id, the least doc_id of its class.

    Documents in one class are joined by a chain of copies and pairs of
    ``similar`` weighted Jaccard similarity.  Rows that repeat a doc_id count
    as one document; rows without a doc_id are a class of their own each,
    with a NULL class_id.
    """
    signed = sign_documents(docs).checkpoint()
    named = signed.where(F.col("doc_id").isNotNull())
    nodes = named.groupBy("content").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # A text has at most one row for each band, so this window holds few rows.
    central = F.sum("size").over(Window.partitionBy("node"))
    met = banded.join(groups, "band").select("band", "node", central.alias("met")).checkpoint()

    # Most copies match the most central text that they meet, so each text tries that one first.
    near = alike(F.col("size_a"), F.col("size_b"), F.col("apart"), similar)
    central = F.max(F.struct("met", "node")).alias("leader")
    first = met.join(met.groupBy("band").agg(central), "band").groupBy("node").agg(F.max("leader").alias("leader")).where("leader.node <> node")
    links = compare_pairs(first.select(F.col("node").alias("a"), F.col("leader.node").alias("b")), docs).where(near).select("a", "b")
    classes = connected_components(links)

    # Groups that still hold several classes are searched in full.
    met = met.join(classes, "node", "left").select("band", "node", "met", F.coalesce("root", "node").alias("root"))
    leaders = met.groupBy("band").agg(central, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    led = met.join(leaders.select("band", F.col("leader.node").alias("leader")), "band").where("node <> leader")
    compared = compare_pairs(led.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), docs, differences=True).checkpoint()
    classes = connected_components(classes.union(compared.where(near).select("a", "b")))
    classes = connected_components(classes.union(join_differences(compared, classes, similar)))

    known = named.select("doc_id", "content").join(nodes.select("content", "node"), "content").join(classes, "node", "left")
    found = known.groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("class_id"))
    return signed.select("doc_id").join(found, "doc_id", "left")


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Keep of each class the document with the least doc_id."""
    return without(docs, find_classes(docs, similar).where("doc_id <> class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table, and whether it stands for its class."""
    classes = find_classes(spark.read.parquet(f"{root}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
