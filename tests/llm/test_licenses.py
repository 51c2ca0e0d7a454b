"""License scan on made-up texts that quote, reword and bury the usual notices."""

import random
import re

import pytest

from lakesync.llm import license_texts
from lakesync.llm.licenses import scan_licenses

NOTICES = {
    "a b. Released under the MIT License. c": {"MIT"},
    "Licensed under the MIT License": {"MIT"},
    "// SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
    "Released under the Apache License 2.0.": {"Apache-2.0"},
    "licensed under cc by-nc 4.0": {"CC-BY-NC-4.0"},
    "This work is under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
    "This work is under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
    "Shared under the GNU General Public License.": {"GPL"},
    "Shared under the GNU Lesser General Public License, version 3": {"LGPL-3.0"},
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License, or any later version.""": {"GPL-3.0"},
    "(c) 2020 A. Nobody. All rights reserved": {"proprietary"},
    "the license of the club, under the terms of the lease": set(),
    "": set(),
    None: set(),
}


def words_of(text):
    return re.findall(r"[0-9a-z]+", text.lower())


def found_in(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for row in scan_licenses(rows).collect():
        found[row.doc_id].add(row.license)
    return list(found.values())


def test_usual_notices(spark):
    assert found_in(spark, list(NOTICES)) == list(NOTICES.values())
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string, license string, row int")).count() == 0


@pytest.mark.parametrize("name, text", [("MIT", license_texts.MIT), ("BSD-2-Clause", license_texts.BSD_2), ("BSD-3-Clause", license_texts.BSD_3)])
def test_reworded_license_texts_inside_long_ones(spark, name, text):
    """One word in twenty-five is changed, at random places; other words surround the license."""
    rng = random.Random(3)
    noise = lambda n: [f"w{rng.randrange(5_000)}" for _ in range(n)]
    texts = []
    for size in [0, 1, 2, 3, 50, 400, 401, 402, 403, 60_000]:
        words = words_of(text)
        for at in rng.sample(range(len(words)), len(words) // 25):
            words[at] = "changed"
        texts.append(" ".join(noise(size) + words + noise(size)))
    assert found_in(spark, [*texts, " ".join(noise(9_000))]) == [{name}] * len(texts) + [set()]


def test_containment_equals_a_plain_search(spark):
    """Every text with a random part of one notice, against sets of word pairs at all places."""
    rng = random.Random(4)
    notice = words_of(license_texts.ISC)
    pairs = lambda words: set(zip(words, words[1:]))
    texts = []
    for kept in range(12, len(notice) + 1):
        begin = rng.randrange(len(notice) - kept + 1)
        texts.append(["start"] * rng.randrange(9) + notice[begin : begin + kept] + ["end"] * 5)
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.containment for row in scan_licenses(rows, {"ISC": [license_texts.ISC]}).collect()}
    shares = {i: len(pairs(words) & pairs(notice)) / len(pairs(notice)) for i, words in enumerate(texts)}
    assert found == {i: share for i, share in shares.items() if share >= 0.8}
