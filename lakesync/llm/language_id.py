"""Language identification of documents that may mix languages.

Each learned language is a distribution over letter trigrams.  A document is
a mixture: every span of trigrams comes from one language, and
expectation-maximisation finds the proportions that explain the spans best.
A document starts with its best single language; the next likeliest one joins
only while it raises the likelihood by more than the cost of a further
parameter, so a few foreign names do not make a document bilingual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.arrow import small_slices, text_bytes, with_columns

#: Trigrams are hashed into this many cells, which bounds the model: one row of cells a language.
CELLS = 1 << 15
SPAN = 48
UNKNOWN = "und"
LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in bytes(range(256)).lower())
COLUMNS = "lang_pred string, score double, languages array<string>, proportions array<double>"


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the letter trigrams of all texts in order, and how many each text has.

    A trigram may begin or end at a word boundary but never spans one.
    """
    folded = b"  ".join([b"", *texts, b""]).translate(LETTERS)
    data = np.frombuffer(folded, np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    at = np.flatnonzero(data[1:-1] != 0x20)
    cells = (codes[at] * np.uint32(0x9E3779B1)) >> np.uint32(17)
    begins = np.cumsum([1, *(len(text) + 2 for text in texts)])
    return cells, np.diff(np.searchsorted(at, begins))


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Trigram counts (lang, cell, n) of all documents with a text and a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in small_slices(whole):
                langs = np.array(batch.column("lang").to_pylist(), object)
                cells, counts = trigrams(text_bytes(batch))
                owner = np.repeat(langs, counts)
                for lang in set(langs):
                    found = np.bincount(cells[owner == lang], minlength=CELLS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(total[cells])], ["lang", "cell", "n"]
            )

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", F.lower("text").alias("text"))
    counted = known.mapInArrow(run, "lang string, cell long, n long")
    return counted.groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` in order, and a (cell, language) table of log-probabilities.

    The driver gets one row per language and used cell: 32,768 rows a
    language at most, whatever the number of documents.
    """
    rows = count_trigrams(docs).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((CELLS, len(languages)), 0.5)
    counts[rows["cell"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def fit_mixtures(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each document, by expectation-maximisation.

    ``likelihood`` holds one row a span (log-likelihood in each language),
    ``first`` each document's first span, ``allowed`` the languages each may use.
    """
    counts = np.diff([*first, len(likelihood)])
    top = likelihood.max(axis=1)
    weight = np.exp(likelihood - top[:, None])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for step in range(steps + 1):
        joint = np.repeat(share, counts, axis=0) * weight + 1e-300
        total = joint.sum(axis=1)
        if step == steps:
            return share, np.add.reduceat(np.log(total) + top, first)
        share = np.add.reduceat(joint / total[:, None], first, axis=0) / counts[:, None]
        share *= allowed


def select_languages(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions of each document over its best set of languages by penalised likelihood."""
    docs, languages = len(first), likelihood.shape[1]
    counts = np.diff([*first, len(likelihood)])
    single = np.add.reduceat(likelihood, first, axis=0)
    best = np.zeros((docs, languages))
    best[np.arange(docs), single.argmax(axis=1)] = 1
    if languages == 1:
        return best
    reached = single.max(axis=1)
    penalty = np.log(counts + 1) + 3
    everything, _ = fit_mixtures(likelihood, first, np.ones((docs, languages)))
    open_docs = np.flatnonzero(everything.max(axis=1) < 0.999)
    while len(open_docs):
        rest = np.where(best[open_docs] > 0, -1, everything[open_docs])
        trial = (best[open_docs] > 0).astype(float)
        trial[np.arange(len(open_docs)), rest.argmax(axis=1)] = 1
        spans = np.repeat(np.isin(np.arange(docs), open_docs), counts)
        begins = np.cumsum([0, *counts[open_docs][:-1]])
        share, reach = fit_mixtures(likelihood[spans], begins, trial)
        better = reach > reached[open_docs] + penalty[open_docs]
        open_docs, share, reach = open_docs[better], share[better], reach[better]
        best[open_docs], reached[open_docs] = share, reach
        open_docs = open_docs[(best[open_docs] > 0).sum(axis=1) < languages]
    return best


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Add each document's main language, its score, and all its languages with their proportions.

    ``score`` is the main language's proportion times its probability
    against the other languages.  A text that is NULL or has no letter, or
    any text when no language was learned, gives ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def make() -> Callable[[pa.RecordBatch], list]:
        def identify(batch: pa.RecordBatch) -> list:
            cells, counts = trigrams(text_bytes(batch, "_lower"))
            found = [(UNKNOWN, 0.0, [], [])] * len(counts)
            rows = np.flatnonzero(counts * batch.column("_letters").to_numpy(zero_copy_only=False))
            if len(rows) and languages:
                used = np.repeat(np.isin(np.arange(len(counts)), rows), counts)
                cells, sizes = cells[used], counts[rows]
                spans = -(-sizes // SPAN)
                first = np.cumsum([0, *spans[:-1]])
                inside = np.arange(spans.sum()) - np.repeat(first, spans)
                begins = np.repeat(np.cumsum([0, *sizes[:-1]]), spans) + inside * SPAN
                likelihood = np.add.reduceat(shared.value[cells], begins, axis=0).astype(float)
                shares = select_languages(likelihood, first)
                # Neighbouring trigrams overlap, so a third of the evidence counts.
                total = np.add.reduceat(likelihood, first, axis=0) / 3
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                sure = odds / odds.sum(axis=1, keepdims=True)
                for row, share, certain in zip(rows, shares, sure):
                    order = np.argsort(-share, kind="stable")[: np.count_nonzero(share)]
                    main = order[0]
                    score = share[main] * (certain[main] if len(order) == 1 else 1)
                    found[row] = (languages[main], float(score), [languages[i] for i in order], share[order].tolist())
            return [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())))]

        return identify

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    ready = docs.withColumns({"_lower": F.lower("text"), "_letters": letters})
    return with_columns(ready, COLUMNS, make, "_lower").drop("_lower", "_letters")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of their id: never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn_from_labelled(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from the labelled documents outside the held-out fifth."""
    return learn_languages(docs.where(~held_out()))


def keep_identified(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """Drop documents whose language is unknown or scores below ``least``; set ``lang`` of the others.

    Learns from the labelled part of ``docs`` itself.  All other columns stay,
    whatever their names.
    """
    own = {name: f"_own_{i}" for i, name in enumerate(docs.columns) if name != "text"}
    found = identify_languages(docs.withColumnsRenamed(own), *learn_from_labelled(docs))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return kept.select(*[F.col("lang_pred" if name == "lang" else own.get(name, name)).alias(name) for name in docs.columns])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), *learn_from_labelled(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages", "proportions")
