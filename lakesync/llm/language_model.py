"""Score documents by a masked language model trained on the corpus.

The model predicts each token from the tokens on both sides of it, never from
itself.  The sum of the log-probabilities of a document's tokens is its
pseudo-log-likelihood: fluent text scores high, word salad and debris low.

The network predicts classes: each of the most common words is one, all other
words fall into hashed ones.  How likely a word is within its class comes from
its count in the corpus, so the vocabulary grows with the corpus and rare words
cost more than usual ones.  The network is small (embeddings of the window, one
hidden layer), so that every token of every document can be trained on and
scored.  It is trained where the data lies: each task trains its own copy on
all its documents, and the copies are averaged by the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.arrow import small_slices, text_bytes, with_columns
from lakesync.llm.words import WordHasher

COMMON_WORDS = 191
TOKENS = 256
#: Before and after a text.
EDGE = TOKENS - 1
#: Classes of all other words, a power of two.
CLASSES = EDGE - COMMON_WORDS
#: Words are counted in slots, about one for each word; beyond this number (4 MB) words share slots.
MOST_SLOTS = 1 << 20
OFFSETS = (-3, -2, -1, 1, 2, 3)
EMBEDDING, HIDDEN = 16, 48
BATCH = 512
#: Each pass trains on its share of the tokens of every document; together they take all of them.
PASSES = 2

Model = dict[str, np.ndarray]


@dataclass
class Vocabulary:
    """Sorted hashes of the common words, and the log-probability of each slot within its class."""

    common: np.ndarray
    slots: np.ndarray


def count_words(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all documents; every word counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in small_slices(whole):
                hashes, counts = np.unique(hasher(text_bytes(batch)).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    common = [row.word for row in counted.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    size = CLASSES
    while size < min(counted.count(), MOST_SLOTS):
        size *= 2
    slot = F.col("word").bitwiseAND(F.lit(size - 1)).cast("int")
    used = counted.where(~F.col("word").isin(common)).groupBy(slot.alias("slot")).agg(F.sum("n").alias("n")).toArrow()
    # One more than counted, so that words of other texts have a probability too.
    counts = np.ones(size)
    counts[used["slot"].to_numpy()] += used["n"].to_numpy()
    # Slots with the same last bits make up a class.
    by_class = counts.reshape(-1, CLASSES)
    return Vocabulary(np.sort(np.array(common, np.int64).view(np.uint64)), np.log(by_class / by_class.sum(axis=0)).astype(np.float32).ravel())


def tokenize(texts: list[bytes], hasher: WordHasher, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all texts' words with edge tokens between them, where the words are, how many each text has, and their log-probability in their class."""
    found = hasher(texts)
    slots = (found.hashes & np.uint64(len(words.slots) - 1)).astype(np.int64)
    tokens, within = COMMON_WORDS + slots % CLASSES, words.slots[slots]
    if len(words.common):
        place = np.minimum(np.searchsorted(words.common, found.hashes), len(words.common) - 1)
        usual = words.common[place] == found.hashes
        tokens, within = np.where(usual, place, tokens), np.where(usual, 0, within)
    reach = max(OFFSETS)
    places = np.arange(len(tokens)) + reach * (found.text_of_word + 1)
    padded = np.full(len(tokens) + reach * (len(texts) + 1), EDGE, np.int64)
    padded[places] = tokens
    return padded, places, found.counts, within


def new_model() -> Model:
    rng = np.random.default_rng(0)
    shapes = {"embedding": (TOKENS, EMBEDDING), "inner": (len(OFFSETS) * EMBEDDING, HIDDEN), "outer": (HIDDEN, TOKENS)}
    model = {name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    return model | {"inner_bias": np.zeros(HIDDEN, np.float32), "outer_bias": np.zeros(TOKENS, np.float32)}


def predict(model: Model, tokens: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Context tokens, input, hidden layer, probabilities of every class at the given places, and the log-probability of the right one."""
    context = tokens[places[:, None] + np.array(OFFSETS)]
    inputs = model["embedding"][context].reshape(len(places), -1)
    hidden = np.maximum(inputs @ model["inner"] + model["inner_bias"], 0)
    logits = hidden @ model["outer"]
    logits += model["outer_bias"]
    logits -= logits.max(axis=1, keepdims=True)
    right = logits[np.arange(len(places)), tokens[places]]
    chances = np.exp(logits, out=logits)
    total = chances @ np.ones(TOKENS, np.float32)
    chances /= total[:, None]
    return context, inputs, hidden, chances, right - np.log(total)


def train_step(model: Model, speed: Model, tokens: np.ndarray, places: np.ndarray, rate: float = 0.05) -> None:
    """One AdaGrad step on the masked tokens at ``places``."""
    context, inputs, hidden, error, _ = predict(model, tokens, places)
    # AdaGrad steps do not depend on the scale of the error, so it stays a sum over the batch.
    error[np.arange(len(places)), tokens[places]] -= 1
    back = error @ model["outer"].T * (hidden > 0)
    # Each context token pulls on its own row of the embedding.
    cells = context.reshape(-1, 1) * EMBEDDING + np.arange(EMBEDDING)
    spread = np.bincount(cells.ravel(), (back @ model["inner"].T).ravel(), TOKENS * EMBEDDING).astype(np.float32).reshape(TOKENS, EMBEDDING)
    steps = {
        "outer": hidden.T @ error, "outer_bias": error.sum(axis=0), "inner": inputs.T @ back, "inner_bias": back.sum(axis=0), "embedding": spread,
    }
    for name, step in steps.items():
        speed[name] += step * step
        model[name] -= rate * step / (np.sqrt(speed[name]) + 1e-6)


def train_model(docs: DataFrame, words: Vocabulary, passes: int = PASSES) -> Model:
    """Train once on every token of all documents; a model that never trained predicts at random."""
    context = docs.sparkSession.sparkContext
    model, known = new_model(), context.broadcast(words)
    names = list(model)
    for turn in range(passes):
        shared = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            own = {name: values.copy() for name, values in shared.value.items()}
            speed = {name: np.zeros_like(values) for name, values in own.items()}
            seen = 0
            for whole in batches:
                for batch in small_slices(whole):
                    tokens, places, *_ = tokenize(text_bytes(batch), hasher, known.value)
                    places = np.random.default_rng(turn).permutation(places[turn::passes])
                    for start in range(0, len(places), BATCH):
                        train_step(own, speed, tokens, places[start : start + BATCH])
                    seen += len(places)
            if seen:
                flat = np.concatenate([own[name].ravel() for name in names]).astype(float) * seen
                rows = flat.reshape(-1, 16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(rows))), pa.array(rows.tolist()), pa.array(np.full(len(rows), seen))], ["part", "total", "n"]
                )

        trained = docs.select("text").mapInArrow(run, "part long, total array<double>, n long")
        sums = [F.sum(F.col("total")[k]).alias(f"s{k}") for k in range(16)]
        rows = trained.groupBy("part").agg(F.sum("n").alias("n"), *sums).orderBy("part").toPandas()
        if rows.empty:
            break
        flat = (rows[[f"s{k}" for k in range(16)]].to_numpy() / rows[["n"]].to_numpy()).ravel().astype(np.float32)
        cuts = np.cumsum([model[name].size for name in names])[:-1]
        model = {name: part.reshape(model[name].shape) for name, part in zip(names, np.split(flat, cuts))}
    return model


def score_documents(docs: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (the sum over all tokens) and ``per_token`` (NULL without tokens).

    NULL and empty texts have no tokens and a sum of 0.  Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, model))

    def make():
        hasher = WordHasher()
        words, model = shared.value

        def score(batch: pa.RecordBatch) -> list:
            tokens, places, counts, within = tokenize(text_bytes(batch), hasher, words)
            found = np.zeros(len(places) + 1)
            for start in range(0, len(places), BATCH):
                part = places[start : start + BATCH]
                found[start + 1 : start + 1 + len(part)] = predict(model, tokens, part)[4]
            found[1:] += within
            sums = np.cumsum(found)
            ends = np.cumsum(counts)
            total = sums[ends] - sums[ends - counts]
            return [counts, total, pa.array(total / np.maximum(counts, 1), mask=counts == 0)]

        return score

    return with_columns(docs, "n_tokens long, log_likelihood double, per_token double", make)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model trained on all of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    words = count_words(docs)
    return score_documents(docs, words, train_model(docs, words)).drop("text")
