"""Pipeline stages one after another on a small made-up corpus with odd rows and clashing column names."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lakesync.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, _row int, row string, shard_size int"
WORDS = {
    "en": "the river and its old stone bridge were quiet that morning when we walked home through fields of tall wheat under grey clouds".split(),
    "de": "der alte Fluss und seine steinerne Brücke waren an diesem Morgen still als wir durch hohe Felder nach Hause gingen".split(),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """One source only; NULL ids and texts, copies, a repeated row, a leak and a very long text."""
    rng = random.Random(21)
    item = " ".join(f"leak{i}" for i in range(14))
    texts = [(" ".join(rng.choices(WORDS[lang], k=rng.randint(40, 120))), lang) for lang in ("en", "de") for _ in range(60)]
    copies = [(texts[i][0] + " end", texts[i][1]) for i in range(5)]
    others = [(None, "en"), ("", "de"), ("12 34 !!", None), (f"{texts[70][0]} {item} {texts[71][0]}", "de")]
    others += [(" ".join(rng.choices(WORDS["en"], k=400_000)), "en")]
    rows = [(i, text, lang, "only", 1, "own", 7, "r", 3) for i, (text, lang) in enumerate(texts + copies + others)]
    rows += [rows[30], *[(None, " ".join(rng.choices(WORDS["en"], k=90)), "en", "only", 1, "own", 7, "r", 3) for _ in range(3)]]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows


def test_each_stage_keeps_and_drops_what_it_should(spark, corpus):
    root, rows = corpus
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        seen[name] = docs.collect()
        assert docs.columns[: len(rows[0])] == SCHEMA.replace(",", "").split()[::2]
        assert {(r.score, r["_row"], r["row"], r.shard_size) for r in seen[name]} == {("own", 7, "r", 3)}
    texts = {name: Counter(r.text for r in found) for name, found in seen.items()}

    # Texts without letters go; every other row stays, also without an id.
    assert texts["language id"] == Counter(row[1] for row in rows if any(c.isalpha() for c in row[1] or ""))
    assert all(r.lang in ("en", "de") for r in seen["language id"])
    for i in range(5):
        pair = texts["near duplicates"][rows[i][1]] + texts["near duplicates"][rows[i][1] + " end"]
        assert pair == 1
    assert sum(r.doc_id is None for r in seen["near duplicates"]) == 3
    leaks = {text for text in texts["near duplicates"] if "leak3" in text}
    assert len(leaks) == 1 and texts["benchmark leaks"].keys() == texts["near duplicates"].keys() - leaks

    # With one source the mix takes each word about once; the last stage only places rows.
    size = lambda counts: sum(len((text or "").split()) * n for text, n in counts.items())
    assert abs(size(texts["source mix"]) / size(texts["benchmark leaks"]) - 1) < 0.1
    assert any(r.doc_id is None for r in seen["source mix"])
    assert texts["shards"] == texts["source mix"]
    places = Counter(r.shard for r in seen["shards"])
    assert max(places.values()) - min(places.values()) <= 1
    assert sorted(r.slot for r in seen["shards"] if r.shard == 0) == list(range(places[0]))


def test_mix_of_one_source_takes_everything_once(spark):
    docs = spark.createDataFrame([(i, "only", 64) for i in range(300)], "doc_id long, source string, size long")
    taken = [r.taken for r in mixing.mix_documents(docs).collect()]
    assert sum(taken) == 300 * 64 and len(taken) == 300
