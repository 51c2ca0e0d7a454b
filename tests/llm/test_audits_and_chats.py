"""Filter audit, source divergence and chat formatting against plain versions, on small made-up rows with odd ones among them."""

import collections
import hashlib
import itertools
import json
import random
import re

import numpy as np
import pytest

from lakesync.llm import chat_format, filter_audit, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n string, words int, rows int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: some repeated, NULL, empty, long or with capitals and marks; columns with clashing names."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéßXY", k=rng.choice([1, 3, 8, 9, 16, 17, 40]))) for _ in range(60)]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.choices(vocabulary, k=rng.choice([3, 90, 250]))) for _ in range(80)]
    texts += texts[:9] + ["", "", None, "A& B", "\t\x0b ", "12 34", " ".join(map(str, range(250))), "x" * 70 + " y" * 300]
    rows = [(i, t, [None, "en", "de"][i % 3 if i % 11 else 0], None if i % 7 == 0 else f"s{i % 4}", "n", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[0], "en", "s1", None, None, None), (900, "12", "zz", "a", "", 0, 0), (901, None, "zz", "b", "", 0, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def plain_failures(rows):
    first = {}
    for row in rows:
        if row.doc_id is not None:
            first[row.text or ""] = min(first.get(row.text or "", row.doc_id), row.doc_id)
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield row, (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            row.doc_id is not None and row.doc_id > first[text],
        )


def test_filter_failures_equal_a_plain_version(docs, monkeypatch):
    # Small pieces, so that these texts are cut as very long ones are.
    monkeypatch.setattr(filter_audit, "PIECE_BYTES", 500)
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 4_000)
    found = collections.Counter(tuple(r) for r in filter_audit.filter_failures(docs).collect())
    wanted = collections.Counter((row.doc_id, row.lang or "", *failed) for row, failed in plain_failures(docs.collect()))
    assert found == wanted
    assert all({key[i] for key in wanted} == {True, False} for i in range(2, 7))


def test_term_matrix_counts_each_word_under_one_number(docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 4_000)
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {row.doc_id: row.text or "" for row in rows.collect()}
    shards = filter_audit.term_matrix(rows.select("doc_id", "text")).collect()
    found, total = collections.defaultdict(set), 0
    for shard in shards:
        ends = [0, *shard.ends]
        for row, start, end in zip(shard["rows"], ends, ends[1:]):
            counts = dict(zip(shard.words[start:end], shard.counts[start:end]))
            words = collections.Counter(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id]))
            assert sorted(counts.values()) == sorted(words.values())
            total += 1
            for number in counts:
                found[number].add(row.doc_id)
    # The documents of a number are those of one word.
    wanted = collections.defaultdict(set)
    for doc, text in texts.items():
        for word in re.findall(r"[^\x20\x09-\x0D]+", text):
            wanted[word].add(doc)
    assert total == len(texts) and len(shards) > 3
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_matrix_shards_stay_small(spark):
    # Made-up texts of 1 MB in one partition: a task must not hold them all in one shard.
    docs = spark.range(13, numPartitions=1).selectExpr("id doc_id", "repeat(concat('word', id, ' of '), 111111) text")
    shards = filter_audit.term_matrix(docs).selectExpr("rows.doc_id ids", "aggregate(counts, 0, (total, n) -> total + n) n", "words").collect()
    assert sorted(i for shard in shards for i in shard.ids) == list(range(13))
    assert sum(shard.n for shard in shards) == 13 * 222_222
    assert max(len(shard.ids) for shard in shards) <= 7
    assert len({number for shard in shards for number in shard.words}) == 14


def test_filter_orders_equal_a_plain_version(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["en", ""]), *[rng.random() < 0.4 for _ in "ABC"], rng.choice([True, False, None]), None) for _ in range(200)]
    failures = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, good boolean, toxic boolean")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_orders(failures, "ABC").collect()}
    assert len(found) == 2 * 6 * 3
    shapley = collections.Counter()
    for part in ("en", ""):
        for order in map("".join, itertools.permutations("ABC")):
            left = [row for row in rows if row[0] == part]
            failing = lambda row, name: row[1 + "ABC".index(name)]
            for step, name in enumerate(order, 1):
                removed = [row for row in left if failing(row, name)]
                mine = found[part, order, step]
                everywhere = [row for row in rows if row[0] == part and failing(row, name)]
                left = [row for row in left if not failing(row, name)]
                shapley[part, name] += len(removed)
                assert (mine.kept, mine.removed, mine.redundant) == (len(left), len(removed), len(everywhere) - len(removed))
                assert mine.unique_fails == sum(sum(row[1:4]) == 1 for row in everywhere)
                assert (mine.good_lost, mine.toxic_lost) == (sum(row[4] is True for row in removed), 0)
    assert all(row.shapley == shapley[row.part, row.filter_order[row.step - 1]] for row in found.values())


def test_audits_of_empty_tables(docs):
    assert filter_audit.filter_failures(docs.limit(0)).count() == 0
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


def plain_divergence(rows, least):
    used, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        counts[lang, source].update(terms)
        used[lang].update(set(terms))
    out = set()
    for lang, documents in used.items():
        kept = [term for term, n in documents.items() if n >= least]
        sources = [source for owner, source in counts if owner == lang]

        def frequencies(count):
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return [1 + 10**9 * (count[term] + 2) // total for term in kept]

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        p = {source: frequencies(counts[lang, source]) for source in sources}
        q = frequencies(sum((counts[lang, source] for source in sources), collections.Counter()))
        for source in sources:
            pairs = [(-sum(map(differ, p[source], p[other])), other.encode()) for other in sources if other != source]
            terms = [(-differ(a, b), t.encode()) for t, a, b in zip(kept, p[source], q) if counts[lang, source][t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("slice_bytes, cells", [(4_000_000, 2_000_000), (700, 50)])
def test_source_divergence_equals_a_plain_version(docs, monkeypatch, slice_bytes, cells):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    found = source_divergence.compare_sources(docs).collect()
    wanted = plain_divergence(docs.collect(), 10)
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert {r.part for r in found} == {"pair", "term"}


def test_radix_order_is_stable_and_right():
    rng = np.random.default_rng(2)
    high, low = rng.integers(0, 5, 1_000).astype(np.uint64) << np.uint64(60), rng.integers(0, 2**63, 1_000).astype(np.uint64) // np.uint64(2**61)
    assert (source_divergence.radix_order([high, low]) == np.lexsort([np.arange(1_000), low, high])).all()


#: Made-up chat turns, some with text that looks like a marker.
TURNS = [
    ("system", "Be kind."), ("user", r"\### Assistant: </turn> ok"), ("assistant", r"<\turn x>" + "\n</turn>\n<"), ("user", ""),
    ("assistant", r"<\\/turn> \n <turn user>"), ("a>\nb", "é"),
]


def test_chats_of_every_layout_are_read_back(spark):
    pair = [("user", TURNS[1][1]), ("assistant", TURNS[2][1])]
    q, a = pair[0][1], pair[1][1]
    records = [
        ({"response": a, "prompt": q}, "prompt", pair),
        ({"question": q, "answer": a}, "question", pair),
        ({"instruction": "Be kind.", "input": q, "output": a}, "instruction-input", [TURNS[0], *pair]),
        ({"instruction": q, "output": a}, "instruction", pair),
        ({"messages": [{"content": t, "role": r} for r, t in TURNS]}, "messages", TURNS),
        ({"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in TURNS]}, "conversations", TURNS),
        ({"data": {"turns": [{"speaker": {"role": r}, "text": t} for r, t in TURNS]}}, "nested", TURNS),
        ({"messages": [{"content": "x " * 500_000, "role": "user"}, {"content": None, "role": "assistant"}]}, "messages", [("user", "x " * 500_000), ("assistant", "")]),
        ({"prompt": q}, None, None),
        ({"messages": "none"}, None, None),
    ]
    rows = [(i, json.dumps(record), "own") for i, (record, _, _) in enumerate(records)] + [(90, None, "own"), (91, "{", "own"), (92, "", "own")]
    table = spark.createDataFrame(rows, "conv_id long, record string, turns string")
    chats = {r.conv_id: r for r in chat_format.format_chats(table).collect()}
    digests = {r.conv_id: r for r in chat_format.chat_digests(table).collect()}
    assert len(chats) == len(digests) == len(rows)
    for i, (_, layout, turns) in enumerate(records):
        assert chats[i].layout == layout
        if turns is None:
            assert chats[i].segments is None
            continue
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (digests[i].n_turns, digests[i].turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (digests[i].loss_chars, digests[i].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert sum(s.text.count("</turn>") for s in chats[i].segments) == len(turns)
    assert all(chats[i].layout is None and chats[i].segments is None for i in (90, 91, 92))
    assert chat_format.format_chats(table.limit(0)).count() == 0
