"""Quality classifier trained by co-training on two views of a document.

One logistic model sees the text content (which words and character patterns
occur), the other what is known about the page (source, language, length and
layout).  Few documents are labelled, so in each round either model labels
the unlabelled documents it is surest of for the other one.  Both are then
calibrated and combined on labelled documents that neither was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.arrow import text_bytes, with_columns
from lakesync.llm.words import WordHasher, mix

CELLS = 1 << 18
#: Training takes at most this many labelled documents.
SAMPLE = 4_000
#: In each round a model labels this many documents for the other one; every round reads the whole corpus.
SHARED = 1_000
ROUNDS = 2
#: Letters, digits and symbols of a text; words are left to the hashes of whole words.
SHAPES = bytes(0x41 if 0x41 <= b <= 0x5A else 0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x30 if 0x30 <= b <= 0x39 else b for b in range(256))
PAGE_FIELDS = ("source", "lang")


@dataclass
class Features:
    """Sets of feature cells: row ``i`` has the cells ``first[i]:first[i + 1]``."""

    cells: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(rows: np.ndarray, values: np.ndarray, n: int) -> Features:
        """Distinct hashed values of each of ``n`` rows."""
        keys = np.unique(rows.astype(np.uint64) << np.uint64(18) | mix(values.astype(np.uint64)) >> np.uint64(46))
        return Features((keys & np.uint64(CELLS - 1)).astype(np.int64), np.searchsorted(keys >> np.uint64(18), np.arange(n + 1)))

    def __add__(self, other: Features) -> Features:
        return Features(np.concatenate([self.cells, other.cells]), np.concatenate([self.first, other.first[1:] + self.first[-1]]))

    def take(self, rows: np.ndarray) -> Features:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        return Features(self.cells[np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)], first)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each row's cells."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.cells])])
        return total[self.first[1:]] - total[self.first[:-1]]


def extract_features(batch: pa.RecordBatch, hasher: WordHasher) -> tuple[Features, Features]:
    """The text view and the page view of a batch of documents."""
    texts = text_bytes(batch)
    n = len(texts)
    words = hasher(texts)
    of_word = words.text_of_word
    again = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    repeats = np.bincount(of_word[1:][again], minlength=n) / np.maximum(words.counts, 1)

    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(SHAPES), np.uint8)
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    codes = data[:-2].astype(np.uint64) << np.uint64(16) | data[1:-1].astype(np.uint64) << np.uint64(8) | data[2:]
    changes = np.flatnonzero(codes[1:] != codes[:-1]) + 1
    shape_rows = np.searchsorted(begins, changes, side="right") - 1
    inside = (shape_rows >= 0) & (shape_rows < n)
    text_view = Features.of(
        np.concatenate([of_word, shape_rows[inside], np.arange(n)]),
        np.concatenate([words.hashes, codes[changes][inside], (repeats * 20).astype(np.uint64) + np.uint64(1 << 40)]),
        n,
    )

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[begins[1:] - 1] - total[begins[:-1]]) / np.maximum(np.diff(begins) - 1, 1)

    letters = (data == 0x61) | (data == 0x41)
    numbers = [
        np.log2(np.diff(begins)) * 2, share(data == 0x0A) * 400, share(data == 0x41) * 40, share(data == 0x30) * 40,
        share(~letters & (data != 0x20)) * 60, words.counts / np.maximum(np.diff(begins), 1) * 40,
    ]
    values = [np.floor(x).astype(np.uint64) + np.uint64((k + 1) << 32) for k, x in enumerate(numbers)]
    for k, name in enumerate(PAGE_FIELDS):
        names = hasher([str(value).encode() for value in batch.column(name).to_pylist()])
        owner = np.bincount(names.text_of_word, weights=(names.hashes >> np.uint64(20)).astype(float), minlength=n)
        values.append(mix(owner.astype(np.uint64) + np.uint64(k)))
    return text_view, Features.of(np.tile(np.arange(n), len(values)), np.concatenate(values), n)


def fit_logistic(features: Features, good: np.ndarray, steps: int = 150, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model on cell sets, by gradient steps scaled per cell; the last weight is the bias."""
    rate = np.clip(good.mean(), 0.01, 0.99)
    weights = np.zeros(CELLS + 1)
    weights[-1] = np.log(rate / (1 - rate))
    rows = np.repeat(np.arange(len(good)), np.diff(features.first))
    # Each step moves all cells of a row at once, so its length is set by the largest row's share.
    scale = 4 / (np.bincount(features.cells, minlength=CELLS) + ridge) / np.sqrt(max(np.diff(features.first).mean(), 1))
    speed = np.zeros(CELLS)
    for _ in range(steps):
        error = good - 1 / (1 + np.exp(-np.clip(features.sums(weights) + weights[-1], -30, 30)))
        gradient = np.bincount(features.cells, weights=error[rows], minlength=CELLS) - ridge * weights[:-1]
        speed = 0.8 * speed + scale * gradient
        weights[:-1] += speed
        weights[-1] += error.mean()
    return weights


def calibrate(logits: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Platt scaling of both views together: bias and a weight for each, by Newton steps."""
    x = np.column_stack([np.ones(len(good)), *logits])
    blend = np.array([0.0, 0.5, 0.5])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ blend, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        blend += np.linalg.solve(curve, x.T @ (good - p) - 0.1 * (blend - [0, 0.5, 0.5]))
    return blend


def fetch_features(docs: DataFrame, chosen: DataFrame) -> tuple[tuple[Features, Features], np.ndarray]:
    """Both views and the labels of ``chosen`` documents (doc_id, good), whose number is bounded."""
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", *PAGE_FIELDS, "good")
    hasher, good = WordHasher(), []
    views = tuple(Features(np.empty(0, np.int64), np.zeros(1, np.int64)) for _ in range(2))
    for batch in rows.toArrow().to_batches(max_chunksize=500):
        views = tuple(a + b for a, b in zip(views, extract_features(batch, hasher)))
        good += batch.column("good").to_pylist()
    return views, np.array(good, float)


def score_views(docs: DataFrame, models: list[np.ndarray]) -> DataFrame:
    """Add ``text_logit`` and ``page_logit``, how sure each view's model is that a document is good."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        hasher = WordHasher()
        return lambda batch: [view.sums(model) + model[-1] for view, model in zip(extract_features(batch, hasher), shared.value)]

    return with_columns(docs, "text_logit double, page_logit double", make)


def surest(scores: DataFrame, logit: str, count: int, rate: float) -> DataFrame:
    """The ``count`` documents that one view is surest of, good and bad in the proportion ``rate``, as labels."""
    bad = int(count * (1 - rate))
    ends = ((F.col(logit), bad, 0), (-F.col(logit), count - bad, 1))
    first, last = (
        scores.orderBy(order, F.xxhash64("doc_id")).limit(n).select("doc_id", F.lit(good).alias("good")) for order, n, good in ends
    )
    return first.union(last)


def learn_quality(
    docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, sample: int = SAMPLE, shared: int = SHARED
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Train on documents (doc_id, text, source, lang) and labels (doc_id, good); None without labels of both kinds.

    At most ``sample`` labelled documents are used, a third of them to
    calibrate.  In every round both models score the whole corpus, and each
    hands the other the ``shared`` unlabelled documents that it is surest of
    (a tenth of them at most).  Rows without a doc_id or a label are not
    trained on; a NULL text counts as empty.
    """
    labels = labels.where(F.col("good").isNotNull()).select("doc_id", "good")
    docs = docs.select("doc_id", "text", *PAGE_FIELDS)
    # Ids are chosen before any text is touched.
    chosen = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(sample)
    views, good = fetch_features(docs, chosen)
    if not {0, 1} <= set(good.tolist()):
        return None
    aside = np.arange(len(good)) % 3 == 0
    train, aside = np.flatnonzero(~aside), np.flatnonzero(aside)
    data = [(view.take(train), good[train]) for view in views]
    given = [None, None]
    for turn in range(rounds + 1):
        models = []
        for (view, own), more in zip(data, given):
            models.append(fit_logistic(view, own) if more is None else fit_logistic(view + more[0], np.append(own, more[1])))
        if turn == rounds:
            break
        # Copies get equal scores; one of them is enough to learn from.
        scores = score_views(docs, models).select("doc_id", "text_logit", "page_logit").join(labels, "doc_id", "left_anti")
        scores = scores.dropDuplicates(["text_logit", "page_logit"]).checkpoint()
        count = min(shared, scores.count() // 10)
        for taker, logit in ((1, "text_logit"), (0, "page_logit")):
            found, known = fetch_features(docs, surest(scores, logit, count, good.mean()))
            given[taker] = (found[taker], known)
    logits = [view.take(aside).sums(model) + model[-1] for view, model in zip(views, models)]
    return *models, calibrate(logits, good[aside])


def score_quality(docs: DataFrame, models: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> DataFrame:
    """Add ``quality``, the probability that a document is good, from both views; 0.5 without a model."""
    if models is None:
        return docs.withColumn("quality", F.lit(0.5))
    *views, blend = models
    names = docs.columns
    value = F.lit(float(blend[0])) + float(blend[1]) * F.col("text_logit") + float(blend[2]) * F.col("page_logit")
    scored = score_views(docs, views).withColumn("quality", 1 / (1 + F.exp(-F.greatest(F.least(value, F.lit(30.0)), F.lit(-30.0)))))
    return scored.select(*[c for c in names if c != "quality"], "quality")


def document_quality(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep.

    A labelled document is good when its quality label is 1 and it is not toxic.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *PAGE_FIELDS)
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", good.alias("good"))
    scored = score_quality(docs, learn_quality(docs, labels)).select("doc_id", "quality")
    return scored.withColumn("kept", F.col("quality") >= least)
