"""Operators that look at one text at a time, against plain versions of the same rule."""

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brigade.llm import decontamination, document_fingerprints, language_id, license_scan, segmentation, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "İstanbul ΑΣ \x85x", "漢字 𐍈 é", "x" * 5000, "it's <|endoftext|>y", "  two  gaps \t"]


def documents(spark, texts, **extra):
    """Made-up documents with ids 0, 1, ... and columns whose names operators also use."""
    rows = [(i, t, "en", "web", "taken") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, found string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def hits(text, items):
    words = WORD.findall(lower(text or ""))
    inside, found = set(), set()
    for name, item in items:
        wanted = WORD.findall(lower(item or ""))
        n = min(10, len(wanted))
        windows = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                inside |= set(range(i, i + n))
                found.add(str(name))
    return len(words), len(inside), sorted(found)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_text_is_found_exactly(spark, block_bytes):
    rng = np.random.default_rng(1)
    vocabulary = np.array(["ka", "Lo", "mi", "é9", "x"])
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, text(n)) for i, n in enumerate([14, 10, 30, 3, 1, 0, 9])] + [(7, None), (None, "ka ka"), (2, text(12))]
    texts = [text(n) for n in rng.integers(0, 60, 30)]
    texts += [texts[0] + "-" + items[0][1].upper(), items[1][1], items[2][1] + ", " + items[2][1], *ODD_TEXTS]
    docs = documents(spark, texts)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_text(docs, bench, block_bytes=block_bytes)
    named = [(n, t) for n, t in items if n is not None]
    rows = found.select("doc_id", "found", decontamination.hit_words().alias("n")).collect()
    for row in rows:
        assert (row.found.n_words, row.n, row.found["items"]) == hits(texts[row.doc_id], named)
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.found["items"]}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(texts)


def test_repetitive_text_takes_time_in_proportion_to_its_length(spark):
    items = [(1, "so " * 3000), (2, "la di " * 900), (3, "so " * 400 + "end of it " + "so " * 5)]
    texts = ["so " * 60_000, "a so " * 2000, "la di " * 9000 + "so so so", "x " + "so " * 500 + "end of it so so so " + "y " * 9]
    started = time.monotonic()
    found = decontamination.find_benchmark_text(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    rows = found.select("doc_id", "found", decontamination.hit_words().alias("n")).orderBy("doc_id").collect()
    assert time.monotonic() - started < 60
    assert [(r.found.n_words, r.n, r.found["items"]) for r in rows[1:]] == [hits(t, items) for t in texts[1:]]
    assert (rows[0].n, rows[0].found["items"]) == (60_000, ["1", "3"])


def test_fingerprints_follow_edits(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefghij"), rng.integers(2, 9)))
    long, other = (" ".join(word() for _ in range(3000)) for _ in range(2))
    texts = [long, long, long[:9000] + other[:len(long) - 9000], other, *ODD_TEXTS]
    rows = documents(spark, texts).select("doc_id", document_fingerprints.fingerprint("text").alias("f")).orderBy("doc_id").collect()
    prints = [r.f for r in rows]
    assert prints[0] == prints[1] != prints[2]
    assert document_fingerprints.likeness_of(prints[0], prints[2]) > 0.3
    assert document_fingerprints.likeness_of(prints[0], prints[3]) < 0.15
    assert prints[4] == prints[5] == "0::"
    assert document_fingerprints.likeness_of(prints[4], prints[0]) == 0
    assert document_fingerprints.likeness_of(None, prints[0]) is None


def test_common_pieces_is_the_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = (["aA", "bB", "cC"][i] for i in rng.integers(0, 3, 9)), (["aA", "bB", "cC"][i] for i in rng.integers(0, 3, 7))
        a, b = list(a), list(b)
        table = np.zeros((10, 8), int)
        for i in range(9):
            for j in range(7):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert document_fingerprints._common("".join(a), "".join(b)) == table[9, 7]


def test_language_of_unseen_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    learned = language_id.training_rows(docs)
    model = language_id.train(docs.where(learned))
    rows = language_id.predict(docs.where(~learned), model).select("lang", "language").collect()
    assert np.mean([r.lang == r.language.lang for r in rows]) > 0.97
    assert all(0 <= r.language.score <= 1 for r in rows)
    odd = language_id.predict(documents(spark, [None, "", "12 !!", "le des que"]), model).orderBy("doc_id").collect()
    assert [r.language.lang for r in odd] == ["und", "und", "und", "fr"]
    nothing = language_id.train(docs.limit(0))
    assert {r.language.lang for r in language_id.predict(documents(spark, ["le", None]), nothing).collect()} == {"und"}


def plain_bucket(gram):
    h = len(gram)
    for c in gram:
        h = (h ^ ord(c)) * 0x01000193 % 2 ** 32
    return (h ^ (h >> 15)) * 0x85EBCA6B % 2 ** 32 >> 16


def test_language_score_depends_on_the_text_alone(spark):
    """Weights are random, so that any n-gram that a text gains or loses shows."""
    rng = np.random.default_rng(12)
    model = language_id.Model(["a", "b"], np.log([0.5, 0.5]), rng.normal(0, 0.3, (2, language_id.BUCKETS)).astype(np.float32))
    texts = [lead + "".join(rng.choice(list("abcé .1"), rng.integers(0, 12))) for lead in ("", " ", ".", "1", "x") for _ in range(30)]
    alone = [language_id.score([t], model)[:2] for t in texts]
    best, sure, _ = language_id.score(texts, model)
    assert best.tolist() == [int(b[0]) for b, _ in alone]
    assert np.allclose(sure, [s[0] for _, s in alone])
    for text, b, s in zip(texts, best, sure):
        letters = re.sub(" +", " ", "".join(c.lower() if c.isalpha() else " " for c in text)).lstrip(" ")
        if letters:
            total = model.prior + sum(model.weights[:, plain_bucket(letters[i:i + n])]
                                      for n in language_id.ORDERS for i in range(len(letters) - n + 1))
            assert b == total.argmax() and abs(s - 1 / np.exp(total - total.max()).sum()) < 1e-5


def test_language_filter_keeps_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    # Letters that form no language are made up for the test.
    junk = ["123 ?", "xqzjk vwpqx zzkqj " * 20, "ЖЩЪ ъыьэ ЮФХЦ щшчъ " * 9]
    extra = docs.limit(1).withColumn("text", F.explode(F.array(*map(F.lit, junk)))).withColumn("lang", F.lit(None))
    kept = language_id.drop_unidentified(docs.unionByName(extra))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_language_filter_without_labels_keeps_texts_with_a_letter(spark):
    docs = documents(spark, ["one text", "12 !!", None, "", "漢字", "é"]).withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 4, 5}


def test_token_counts_equal_the_tokenizer(spark, sf01):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = token_counts._tokenizer(open(file, encoding="utf-8").read())
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(50).collect()]
    counted = documents(spark, texts).select("doc_id", token_counts.token_count(spark, file).alias("n")).collect()
    for row in counted:
        assert row.n == len(tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_segmentations_are_distinct_and_decode_to_the_text(spark):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = ODD_TEXTS + ["the cat sat on the mat\nand slept"]
    docs = documents(spark, texts)
    drawn = docs.withColumn("s", segmentation.sample_segmentations(spark, file, "text", "doc_id", samples=3)).cache()
    for row in drawn.collect():
        if row.text is None:
            assert row.s is None
            continue
        assert 1 <= len(row.s) <= 3 and len({tuple(x.ids) for x in row.s}) == len(row.s)
        assert all(0 < x.inclusion <= 1 and x.log_prob <= 1e-9 for x in row.s)
    each = drawn.select("text", F.explode("s.ids").alias("ids")).withColumn("back", segmentation.decode(file, "ids"))
    assert each.where("back != text").count() == 0
    again = docs.repartition(5).withColumn("s", segmentation.sample_segmentations(spark, file, "text", "doc_id", samples=3))
    assert sorted(map(str, again.collect())) == sorted(map(str, drawn.collect()))


def test_segmentations_are_drawn_by_their_probability():
    vocab = segmentation.load_vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    n = 20_000
    first, either, chance = Counter(), Counter(), {}
    for drawn in segmentation.segment(pa.array(["the cat"] * n), segmentation.mix(np.arange(n)), vocab, 2):
        first[tuple(drawn[0][0])] += 1
        for ids, log, _ in drawn:
            either[tuple(ids)] += 1
            chance[tuple(ids)] = np.exp(log)
    for one, p in chance.items():
        both = p + sum(q * p / (1 - q) for other, q in chance.items() if other != one)
        assert abs(first[one] / n - p) < 0.015 and abs(either[one] / n - both) < 0.015


def test_licence_notices_are_named(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").cache()
    scanner = license_scan.train(docs)
    named = {"MIT License": "mit", "Apache License": "apache-2.0", "GNU General Public": "gpl", "CC BY-NC": "cc-by-nc"}
    right = total = 0
    for row in docs.join(license_scan.scan(docs, scanner), "doc_id").collect():
        wanted = {family for words, family in named.items() if words in (row.text or "")}
        total += 1
        right += wanted == {n.family for n in row.notices}
    assert right / total > 0.99
    made_up = documents(spark, ["intro\nReleased under the MIT License.", "the MIT students released a film",
                               "\r\n\n" + "é word " * 9000 + "\n \nLicensed under CC BY-NC 4.0.\n", *ODD_TEXTS])
    found = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in license_scan.scan(made_up, scanner).collect()}
    assert found == {0: [(1, "mit")], 1: [], 2: [(4, "cc-by-nc")]} | {3 + i: [] for i in range(len(ODD_TEXTS))}
    nothing = license_scan.train(made_up.limit(0))
    assert [r.notices for r in license_scan.scan(made_up.limit(1), nothing).collect()] == [[]]


WRAPPED = {
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla
Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc-by-sa": """This work is licensed under a Creative Commons
Attribution-ShareAlike 4.0 International License.""",
}


def test_wrapped_licence_notices_are_found_once(spark, sf01):
    scanner = license_scan.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    comment = lambda text: "\n".join(" * " + line for line in text.split("\n"))
    texts = [form(text) for text in WRAPPED.values() for form in (str, comment, lambda t: "A tool.\n\n" + t + "\n\nimport os")]
    parted = WRAPPED["bsd"].replace("\n", "\n\n")
    found = license_scan.scan(documents(spark, [*texts, parted, *texts[:1] * 2]), scanner).orderBy("doc_id").collect()
    got = [[(n.paragraph, n.family) for n in r.notices] for r in found]
    assert got == [[(at, family)] for family in WRAPPED for at in (0, 0, 2)] + [[]] + [[(0, "gpl")]] * 2


RELATED = {
    "This library is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
    "This work is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Licensed under CC BY-ND 4.0.": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Licensed under CC BY 4.0.": "cc-by",
    "Not released under the MIT License.": None,
    "It is no longer licensed under the Apache License, Version 2.0.": None,
}


def test_related_licences_keep_their_own_names(spark, sf01):
    scanner = license_scan.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    found = license_scan.scan(documents(spark, list(RELATED)), scanner).orderBy("doc_id").collect()
    assert [[n.family for n in r.notices] for r in found] == [[f] if f else [] for f in RELATED.values()]


@pytest.mark.parametrize("copies", [1, 20, 200])
def test_notices_are_found_in_tables_of_any_size(spark, copies):
    docs = documents(spark, ["Released under the MIT License."] * copies)
    found = license_scan.scan(docs, license_scan.train(docs)).collect()
    assert [[n.family for n in r.notices] for r in found] == [["mit"]] * copies
