"""How far the sources of a language differ in the words they use, and by which words.

Terms are counted in numpy, a few megabytes of text at a time.  Terms of up to
8 bytes are packed into one 64-bit word and terms of up to 16 bytes into two;
these are radix-sorted by 16-bit digits and counted as runs.  Longer terms are
sorted as bytes, in buckets of similar length.  Spark adds up the counts,
keeps the terms that enough documents of a language use, and compares each
source's smoothed frequencies with every other source's and with those of the
whole language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.arrow import small_slices, text_bytes
from lakesync.session import scratch_dir

#: A term counts if at least this many documents of its language use it.
LEAST_DOCUMENTS = 10
#: Frequencies are whole numbers of this fraction.
SCALE = 1_000_000_000
TOP_TERMS = 10
#: Text of one numpy batch in bytes, and frequencies (sources times terms) in one comparison task.
SLICE_BYTES = 4_000_000
CELLS = 2_000_000

LETTERS = bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Maps A-Z to a-z and every byte outside a term to a space.
FOLD = bytes(b if b in LETTERS else 0x20 for b in bytes(range(256)).lower())
#: Keeps the first n bytes of a big-endian 64-bit word.
KEEP = np.array([0, *((~np.uint64(0)) << np.uint64(64 - 8 * n) for n in range(1, 9))], np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit ``words``, the first one most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.size and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]  # numpy sorts 16-bit keys by radix
    return order


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any of ``columns``."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def count_terms(texts: list[bytes], groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Terms of ``texts`` with their group, occurrences and documents.

    ``groups`` has the group of each text and must be sorted.
    """
    folded = b" ".join([b"", *texts, bytes(16)]).translate(FOLD)
    data = np.frombuffer(folded, np.uint8)
    inside = data != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    document = np.searchsorted(begins, starts, side="right") - 1
    # Eight bytes from every place of the text, as one number.
    window = np.ndarray(len(data) - 7, ">u8", folded, strides=(1,))

    found: tuple[list, list, list, list] = ([], [], [], [])

    def add_runs(at: np.ndarray, keys: list[np.ndarray]) -> None:
        """Count runs of equal terms; ``at`` are terms sorted by ``keys``, then in the order of the text."""
        owner, doc = groups[document[at]], document[at]
        new = run_starts(owner, *keys)
        first = np.flatnonzero(new)
        found[0].extend(folded[s : s + n] for s, n in zip(starts[at[first]].tolist(), lengths[at[first]].tolist()))
        found[1].append(owner[first])
        found[2].append(np.diff(np.append(first, len(at))))
        found[3].append(np.add.reduceat((new | run_starts(doc)).astype(np.int64), first))

    for low, high in ((1, 8), (9, 16)):
        at = np.flatnonzero((lengths >= low) & (lengths <= high))
        if at.size:
            keys = [window[starts[at]].astype(np.uint64)]
            if high == 8:
                keys[0] &= KEEP[lengths[at]]
            else:
                keys.append(window[starts[at] + 8].astype(np.uint64) & KEEP[lengths[at] - 8])
            order = radix_order(keys)
            add_runs(at[order], [key[order] for key in keys])
    size = 16
    while size < lengths.max(initial=0):
        at = np.flatnonzero((lengths > size) & (lengths <= 2 * size))
        size *= 2
        if at.size:
            terms = np.array([folded[s : s + n] for s, n in zip(starts[at].tolist(), lengths[at].tolist())], f"S{size}")
            order = np.argsort(terms, kind="stable")
            add_runs(at[order], [terms[order]])
    return found[0], *(np.concatenate([np.empty(0, np.int64), *part]) for part in found[1:])


def count_long_text(text: bytes) -> dict[bytes, int]:
    """Occurrences of each term in one text, counted in pieces that cut no term."""
    total: dict[bytes, int] = {}
    start = 0
    while start < len(text):
        end = start + SLICE_BYTES
        while end < len(text) and FOLD[text[end]] != 0x20:
            end += 1
        terms, _, counts, _ = count_terms([text[start:end]], np.zeros(1, np.int64))
        for term, n in zip(terms, counts.tolist()):
            total[term] = total.get(term, 0) + n
        start = end
    return total


def count_source_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by lang and source: lang, source, term, n, docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_slices(whole, limit=SLICE_BYTES):
                batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
                langs, sources, texts = batch.column("lang"), batch.column("source"), text_bytes(batch)
                names = list(zip(langs.to_pylist(), sources.to_pylist()))
                groups = np.cumsum([0, *(a != b for a, b in zip(names, names[1:]))])[: len(names)]
                if len(texts) == 1 and len(texts[0]) > SLICE_BYTES:
                    counted = count_long_text(texts[0])
                    terms, n = list(counted), np.array(list(counted.values()), np.int64)
                    owner, used = np.zeros(len(n), np.int64), np.ones(len(n), np.int64)
                else:
                    terms, owner, n, used = count_terms(texts, groups)
                row = pa.array(np.searchsorted(groups, owner))
                columns = [langs.take(row), sources.take(row), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n), pa.array(used)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    counted = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(count: Column, total: str = "total", terms: str = "terms") -> Column:
    """Smoothed frequency of a term in parts of ``SCALE``, rounded down, plus 1; exact for any count."""
    share = F.call_function("div", (count + 2).cast("decimal(20,0)") * SCALE, F.col(total) + 2 * F.col(terms))
    return share + 1


def divergence(p: Column, q: Column) -> Column:
    """(p - q)² / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(docs: DataFrame) -> DataFrame:
    """Sources of each language compared with one another and with the language.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the
    item is another source of the language and the value how far the two
    differ over all kept terms.  In part ``term`` it is one of the ten terms
    that tell the source most from its language.  NULL text, lang and source
    count as empty; a source without terms still has its pairs.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    in_language = Window.partitionBy("lang", "term")
    path = scratch_dir(spark, "source-terms")
    (
        count_source_terms(docs)
        .withColumn("docs", F.sum("docs").over(in_language))
        .where(F.col("docs") >= LEAST_DOCUMENTS)
        .withColumn("in_lang", F.sum("n").over(in_language))
        .drop("docs")
        .write.parquet(path)
    )
    kept = spark.read.schema("lang string, source string, term string, n long, in_lang long").parquet(path)

    # One row for each language, and one for each of its sources.
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
        .withColumn("blocks", F.ceil(F.col("terms") * F.col("sources") / CELLS) + 1)
        .withColumn("unused", F.when(F.col("terms") > 0, frequency(F.lit(0))).otherwise(1))
        .checkpoint()
    )
    rated = kept.join(sources, ["lang", "source"]).withColumn("p", frequency(F.col("n")))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        rated.withColumn("q", frequency(F.col("in_lang"), "lang_total"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= TOP_TERMS)
    )

    used = rated.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p")
    everywhere = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", "unused")
    pairs = (
        used.groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInPandas(compare_block, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(best))
    )
    return pairs.union(terms)


def compare_block(used: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of sources over one block of a language's terms.

    ``used`` has the frequency ``p`` of each term in the sources that use it,
    ``sources`` every source with the frequency of terms that it does not use.
    """
    sources = sources.sort_values("source", ignore_index=True)
    column, terms = pd.factorize(used["term"])
    p = np.repeat(sources["unused"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    p[pd.Index(sources["source"]).get_indexer(used["source"]), column] = used["p"]
    names, out = sources["source"].to_numpy(), []
    for i, own in enumerate(p):
        value = ((own - p) ** 2 // (own + p)).sum(axis=1)
        others = np.arange(len(names)) != i
        out.append(pd.DataFrame({"source": names[i], "item": names[others], "value": value[others]}))
    return pd.concat(out).assign(lang=sources["lang"].iloc[0])[["lang", "source", "item", "value"]]


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, by language."""
    return compare_sources(spark.read.parquet(f"{root}/documents.parquet"))
