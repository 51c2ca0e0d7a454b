"""Document fingerprints from the content words that follow common words.

Running text is full of common words (articles, prepositions), while menus,
tables and other page furniture hardly have any.  Each common word anchors a
chain of the next content words, and the set of these chains is the
fingerprint: it follows the prose of a page and ignores what surrounds it.

Two fingerprints are compared by Jaccard similarity.  Sets whose sizes differ
too much cannot be similar, so each fingerprint comes with the class of its set
size: similar ones lie in the same or in neighbouring classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.arrow import CHUNK_BYTES, text_bytes
from lakesync.llm.words import WordHasher, mix

#: Words that anchor chains: the most common ones of English, German, French and Spanish prose.
ANCHORS = (
    "a an and are as at be by for from had has he in is it of on or that the this to was were with "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les pas pour qui sur un une "
    "al como con de del el es las los no para por que se su y"
).split()
CHAIN = 3
SIMILAR = 0.8
COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, size_class int"
)


def chain_signatures(texts: list[bytes], hasher: WordHasher, anchors: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct 32-bit chain hashes of each text.

    A text in which no chain can begin (no common word, or too few content
    words after it) takes each word alone, and one without words its
    characters, so that only empty texts have empty sets.
    """
    words = hasher(texts)
    common = np.isin(words.hashes, anchors)
    content = np.flatnonzero(~common)
    chained = words.hashes[content]
    # Chains of one text: the last content word must lie before the text's end.
    heads = np.flatnonzero(common)
    begin = np.searchsorted(content, heads)
    last = begin + CHAIN - 1
    owner = words.text_of_word[heads]
    whole = last < len(content)
    whole[whole] = content[last[whole]] < words.first[owner[whole] + 1]
    heads, begin, owner = heads[whole], begin[whole], owner[whole]
    total = words.hashes[heads]
    for k in range(CHAIN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + chained[begin + k]
    values = (mix(total) >> np.uint64(32)).astype(np.uint32)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = []
    for i, text in enumerate(texts):
        own = values[edges[i] : edges[i + 1]]
        if not len(own):
            own = (words.hashes[words.first[i] : words.first[i + 1]] >> np.uint64(32)).astype(np.uint32)
        if not len(own):
            own = np.frombuffer(text, np.uint8).astype(np.uint32)
        found.append(np.unique(own))
    return found


def size_class(size: int, similar: float = SIMILAR) -> int:
    """Class of a set size; sets of ``similar`` Jaccard similarity lie in the same or neighbouring classes."""
    return int(math.log(size, 1 / similar)) + 1 if size else 0


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; two empty sets are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared)


def as_text(signatures: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each chain, in order."""
    return signatures.astype(">u4").tobytes().hex()


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` into ranges of doc_id so that every row's successor lies in its partition.

    Rows come sorted by range.  The first row of each range also appears as
    a guest at the end of the range before it, that of the first range at
    the end of the last.  Ranges are cut at approximate quantiles, about
    sqrt(N) of them, so none is large.  A NULL doc_id comes before all others.
    """
    keyed = docs.withColumn("_id", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    parts = math.isqrt(keyed.count())
    if not parts:
        return keyed.withColumns({"_part": F.lit(0), "_guest": F.lit(False)})
    quantiles = F.percentile_approx("_id", [i / parts for i in range(parts)], max(10_000, 20 * parts))
    lowest, cuts = keyed.agg(F.min("_id"), quantiles).first()
    # Each cut is an id of the table, so it is the first one of its range.
    firsts = docs.sparkSession.sparkContext.broadcast(np.unique([lowest, *cuts]))

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(firsts.value, ids.to_numpy(), side="right") - 1
        begins = firsts.value[part] == ids.to_numpy()
        before = (part - 1) % len(firsts.value)
        return pd.Series([[p, b] if first else [p] for p, b, first in zip(part, before, begins)])

    dealt = keyed.select("*", F.posexplode(ranges("_id")).alias("_copy", "_part")).withColumn("_guest", F.col("_copy") == 1)
    return dealt.repartition("_part").sortWithinPartitions("_part", "_guest", "_id", F.xxhash64("text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare it with that one and the next document.

    The edited text has its last half replaced by the beginning of the next
    document by doc_id (the first follows the last).  NULL reads as empty;
    an empty text has an empty fingerprint, which equals only another one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        anchors = hasher([" ".join(ANCHORS).encode()]).hashes

        def compare(rows: list[tuple]) -> pa.RecordBatch:
            texts = [row[1].decode() for row in rows]
            halves = [len(text) // 2 for text in texts[:-1]]
            edited = [(a[: len(a) - half] + b[:half]).encode() for a, b, half in zip(texts, texts[1:], halves)]
            own = chain_signatures([row[1] for row in rows], hasher, anchors)
            changed = chain_signatures(edited, hasher, anchors)
            found = [
                (
                    rows[i][0], len(texts[i]), hashlib.sha256(edited[i]).hexdigest(), as_text(own[i]), as_text(changed[i]),
                    jaccard(own[i], changed[i]), jaccard(own[i], own[i + 1]), size_class(len(own[i])),
                )
                for i in range(len(edited))
                if not rows[i][2]
            ]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32())
        schema = pa.schema([(column.split()[0], kind) for column, kind in zip(COLUMNS.split(", "), kinds)])
        held, size = [], 0
        for batch in batches:
            for row in zip(batch.column("doc_id").to_pylist(), text_bytes(batch), batch.column("_guest").to_pylist()):
                held.append(row)
                size += len(row[1])
                if size > CHUNK_BYTES and len(held) > 1:
                    yield compare(held)
                    held, size = held[-1:], len(row[1])
        if len(held) > 1:
            yield compare(held)

    return beside_next(docs.select("doc_id", "text")).select("doc_id", "text", "_guest").mapInArrow(run, COLUMNS)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, with how well they tell an edited copy from another text."""
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
