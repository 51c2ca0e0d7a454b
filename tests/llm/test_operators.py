"""Corpus operators on small made-up texts with odd rows, and against plain versions on given tables."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from lakesync.llm import (
    decontamination, language_id, language_model, mixing, near_duplicates, quality, sharding, spot_signatures, url_reputation,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string"


def words_of(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: random words, near copies, NULL and empty texts, a repeated row and a clashing column."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([4, 40, 200]))) for _ in range(60)]
    texts += [texts[i] + " extra" for i in range(0, 20, 2)] + [texts[1].upper(), "!!!", "", None, None, "word " * 5_000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 9 == 0 else f"s{i % 4}", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_leaks_equal_a_plain_search(spark, docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect()}
    parts = [" ".join(words_of(texts[i])[5:30]) for i in range(6)] + [" ".join(words_of(texts[7])[:3]), "", None]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(parts)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(docs, items).collect()}
    for doc, text in texts.items():
        own, hit, leaked = words_of(text), set(), set()
        for item, part in enumerate(parts):
            words = words_of(part)
            size = min(10, len(words))
            windows = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()
            for i in range(len(own) - size + 1 if size else 0):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    leaked.add(str(item))
        assert found[doc] == (len(own), len(hit), sorted(leaked))
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_leaks_with_spaces_beyond_ascii(spark):
    """Made-up texts in which such a space is part of a word, inside a leaked window or just before it."""
    item = "one two three four\u00a0! five six seven eight nine ten"
    texts = {0: f"so {item} end", 1: f"a \u00a0 b\u202fc \u2009 {item.upper()}", 2: item.replace("\u00a0", "")}
    found = decontamination.find_leaks(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    )
    assert {r.doc_id: (r.n_words, r.n_hit) for r in found.collect()} == {0: (12, 10), 1: (14, 10), 2: (10, 0)}


def test_near_duplicates_equal_all_pairs(docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect()}
    shingles = {i: collections.Counter(zip(*[words_of(t)[k:] for k in range(5)])) for i, t in texts.items()}
    classes = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    for a in texts:
        for b in texts:
            shared = sum((shingles[a] & shingles[b]).values())
            total = sum((shingles[a] | shingles[b]).values())
            if total:
                assert (classes[a] == classes[b]) == (shared >= 0.8 * total), (a, b)
    assert near_duplicates.find_classes(empty).count() == 0


def test_near_duplicates_inside_a_large_group_of_one_template(spark):
    """Made-up pages of one site: 0.75 alike by their template, some pairs 0.8 or more."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, pages = words(154), []
    for i in range(700):
        own = words(25)
        pages.append(template + own)
        if i < 150:
            pages.append(template + own[: rng.choice([6, 7, 8])] + words(18))
    shingles = [set(zip(*[page[k:] for k in range(5)])) for page in pages]
    rows = [(i, " ".join(page)) for i, page in enumerate(pages)]
    classes = dict(near_duplicates.find_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    links = lost = wrong = 0
    for a, b in itertools.combinations(range(len(pages)), 2):
        shared = len(shingles[a] & shingles[b])
        similar = shared >= 0.8 * (len(shingles[a]) + len(shingles[b]) - shared)
        links += similar
        lost += similar and classes[a] != classes[b]
        wrong += not similar and classes[a] == classes[b]
    assert links >= 100 and (lost, wrong) == (0, 0)


def test_languages_of_held_out_documents(spark, sf001, docs, empty):
    found = language_id.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right > 0.97 * total
    model = language_id.learn_languages(docs)
    odd = {r.text: r for r in language_id.identify_languages(docs, *model).collect()}
    assert odd[None].lang_pred == odd[""].lang_pred == odd["!!!"].lang_pred == "und"
    assert language_id.identify_languages(docs, *language_id.learn_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_mix_meets_targets_and_repeats(spark, sf001, empty):
    rows = mixing.document_mix(spark, sf001).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert abs(rows["taken"].sum() / rows["size"].sum() - 1) < 0.01
    by_source = rows.groupby("target").agg({"taken": "sum", "doc_id": "count"})
    assert len(by_source) >= 3
    again = mixing.document_mix(spark, sf001).toPandas()
    assert rows.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert mixing.repeat_by_mix(empty).count() == 0


def test_capped_targets_share_out_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 1_000, 1), ("c", 990, 2)], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found["a"] == 30 and found["b"] == pytest.approx(1970 / 3) and found["c"] == pytest.approx(2 * 1970 / 3)


def test_shards_are_exact_and_gapless(docs, empty):
    rows = sharding.shuffle_into_shards(docs, 7).toPandas()
    assert len(rows) == docs.count()
    sizes = rows.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shuffle_into_shards(empty, 7).count() == 0


def test_copies_of_a_row_spread_over_shards(spark):
    rows = spark.range(3_000).selectExpr("if(id < 1000, -1, id) as doc_id", "'same' as text")
    copies = sharding.shuffle_into_shards(rows, 8).where("doc_id = -1").toPandas()
    counts = copies.groupby("shard").size()
    assert len(counts) == 8 and counts.min() > 80 and counts.max() < 170
    slots = copies.sort_values(["shard", "slot"]).groupby("shard")["slot"].diff()
    assert 0.25 < (slots == 1).mean() < 0.42


def test_cells_are_drawn_alike_for_any_number_of_rows():
    rng = np.random.default_rng(1)
    for scale in (1, 10**4, 10**9):
        room = np.array([10, 0, 30, 60]) * scale
        draws = np.array([sharding.split_cells(rng, room, 40 * scale) for _ in range(2_000 if scale < 10**9 else 200)])
        assert (draws.sum(axis=1) == 40 * scale).all() and (draws >= 0).all() and (draws <= room).all()
        spread = np.sqrt(40 * scale * 0.6 * 0.4 * 60 * scale / (100 * scale - 1))
        assert abs(draws[:, 3].mean() / scale - 24) < 0.3 and 0.8 < draws[:, 3].std() / spread < 1.2


def test_edited_texts_follow_the_next_document(docs, empty):
    distinct = docs.dropDuplicates(["doc_id"]).checkpoint()
    texts = {r.doc_id: r.text or "" for r in distinct.collect()}
    found = {r.doc_id: r for r in spot_signatures.compare_with_edits(distinct).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(doc + 1) % len(texts)][:half]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, following = (
            set(re.findall("." * 8, text)) for text in (found[doc].fingerprint, found[doc].edited_fingerprint, found[(doc + 1) % len(texts)].fingerprint)
        )
        for likeness, other in ((found[doc].near_edited, changed), (found[doc].near_next, following)):
            assert likeness == (len(own & other) / len(own | other) if own | other else 1)
    assert spot_signatures.compare_with_edits(empty).count() == 0


def test_url_rules_and_reputation(spark):
    bad = "bad.site.org"
    urls = {
        "http://x.COM/a": "com/", "http://a.example.com/en/1?q": "example.com/en/", "http://www.example.com/en/1": "www.example.com/en/",
        "http://a.net/es/": "net/es/", f"http://{bad}/1": None, "http://good.site.org/1": None, "no url": None, None: None,
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    outcomes = spark.createDataFrame([(bad, 1)] * 40 + [("good.site.org", 0)] * 40, "host string, bad int")
    found = {r.url: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert {u: r.rule for u, r in found.items()} == urls
    assert found[f"http://{bad}/1"].verdict == "block" and found["http://good.site.org/1"].verdict == "allow"
    assert found[None].host == found["no url"].path == ""
    assert url_reputation.judge_urls(pages, outcomes.limit(0)).where("rule is null and verdict = 'block'").count() == 0


def test_quality_of_documents_without_labels_in_training(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality as good")
    model = quality.learn_quality(docs, labels.where("doc_id % 4 <> 0"))
    scored = quality.score_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    good, bad = (scored[scored["good"] == k]["quality"].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert quality.learn_quality(docs, labels.limit(0)) is None


def test_language_model_prefers_text_in_order(docs, empty):
    words = language_model.count_words(docs)
    model = language_model.train_model(docs, words)
    rows = language_model.score_documents(docs, words, model).collect()
    assert all((r.per_token is None) == (r.n_tokens == 0) and r.log_likelihood <= 0 for r in rows)
    repeated = next(r for r in rows if r.n_tokens == 5_000)
    assert repeated.per_token > max(r.per_token for r in rows if 100 < r.n_tokens < 5_000)
    none = language_model.count_words(empty)
    assert language_model.score_documents(empty, none, language_model.train_model(empty, words)).count() == 0


def test_rare_words_score_below_usual_ones_of_their_class(spark):
    """Made-up words, far more than the network has classes; scores equal a plain sum over the tokens."""
    rng = random.Random(8)
    usual, rare = [f"usual{i}" for i in range(600)], [f"rare{i}" for i in range(3_000)]
    texts = [" ".join(rng.choices(usual, k=200)) for _ in range(150)] + [" ".join(rare[i : i + 100]) for i in range(0, 3_000, 100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = language_model.count_words(rows)
    assert len(words.slots) == 4_096
    assert np.allclose(np.exp(words.slots).reshape(-1, language_model.CLASSES).sum(axis=0), 1, atol=1e-3)
    model = language_model.train_model(rows, words)
    found = {r.doc_id: r for r in language_model.score_documents(rows, words, model).collect()}
    assert max(found[i].per_token for i in range(150, 180)) < min(found[i].per_token for i in range(150)) - 1
    for doc in (0, 179):
        tokens, places, _, within = language_model.tokenize([texts[doc].encode()], language_model.WordHasher(), words)
        plain = sum(language_model.predict(model, tokens, np.array([at]))[4][0] for at in places) + within.sum()
        assert found[doc].log_likelihood == pytest.approx(plain, rel=1e-4)
