"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over hashed word pairs and single words names the licence
family of each paragraph or says ``unknown``. It learns from the notices below,
damaged and set between other words in many ways, against ordinary paragraphs
of the corpus and scraps of notices too small to tell anything. The score from
which a family is believed is set on rows held back from training. A believed
paragraph must also hold most words of one of its family's notices, the same
words that tell related licences apart ("lesser", "nc") and no denial ("not
released under"). How much text there is to learn from changes nothing in what
can be found: every notice gives training rows of its own.

Every line is a paragraph. A notice wrapped over several lines is found by its
words: runs of neighbouring lines that together hold most of a notice's words
are scored like a paragraph.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.llm.arrays import utf8_slices
from brigade.llm.words import Words, gram_hashes, hash_words

# Customary short notices of each licence family.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": [
        "Released under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
# Words that change which licence a notice names, and words that turn a grant into its opposite.
TELLING = ("affero", "lesser", "nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike")
DENIALS = ("not", "never", "longer")
GRANTS = ("licensed", "released")
UNKNOWN = "unknown"
VARIANTS = 24
TRAINING_PARAGRAPHS = 6000
# The few training rows are fitted in this many tasks, for each of the fit's many passes starts all of them anew.
FITTING_TASKS = 4
WIDTH_BITS = 13
WIDTH = 1 << WIDTH_BITS
MOST_FALSE = 0.002
LEAST_SHARE = 0.7
WORD_GAP = r"[^\p{L}\p{N}]+"
NEWLINE = 10


class Scanner(NamedTuple):
    """``weights`` has a row per feature and a column per family; it is None if there was nothing to learn from."""

    families: list[str]
    weights: np.ndarray | None
    intercept: np.ndarray | None
    threshold: float


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_GAP), lambda w: w != "")


def paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The non-blank lines of each text as (doc_id, paragraph, body)."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "body"))
    return lines.where(F.trim("body") != "")


def hashed_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """The distinct words and word pairs of each line as (line, feature), and the lines' words.

    Line ``i`` is ``data[starts[i]:starts[i + 1]]``. Pairs take the upper half of the features.
    """
    found = hash_words(data, starts)
    line = np.repeat(np.arange(len(starts) - 1), np.diff(found.first))
    bucket = lambda hashes: (hashes >> np.uint64(64 - WIDTH_BITS)).astype(np.int64)
    single = line * 2 * WIDTH + bucket(found.hashes)
    double = line[:-1] * 2 * WIDTH + WIDTH + bucket(gram_hashes(found.hashes, 2))
    keys = np.unique(np.concatenate([single, double[line[1:] == line[:-1]]]))
    return keys // (2 * WIDTH), keys % (2 * WIDTH), found


def as_bytes(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


@F.udf(VectorUDT())
def feature_vector(body):
    features = hashed_features(*as_bytes(body))[1]
    return SparseVector(2 * WIDTH, features, np.ones(len(features)))


def sampled_lines(lines: DataFrame, size: int) -> DataFrame:
    """The different texts among ``size`` lines, those whose text and place have the smallest hashes.

    The hashes alone are ranked, so long lines are never gathered.
    """
    lines = lines.withColumn("order", F.xxhash64("body", "doc_id", "paragraph"))
    last = lines.select("order").orderBy("order").limit(size).agg(F.max("order")).first()[0]
    return lines.where(F.col("order") <= F.lit(last)).select("body").distinct()


def training_rows(lines: DataFrame, size: int) -> DataFrame:
    """Labelled paragraphs made from a sample of ``size`` lines of the corpus and the notices.

    One line in two stays as it is and counts as unknown. The others get a
    notice that lost some words, or most of them and with that its family.
    Besides, each notice gives ``VARIANTS`` rows without any other text.
    """
    spark = lines.sparkSession
    notices = [(i, family, text) for i, (family, text) in enumerate((f, t) for f, all_of in NOTICES.items() for t in all_of)]
    table = spark.createDataFrame(notices, "pick int, family string, notice string")
    draw = lambda seed, *of: F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1000)) / 1000
    chosen = sampled_lines(lines, size).withColumn("pick", F.pmod(F.xxhash64("body"), F.lit(2 * len(notices))).cast("int"))
    alone = spark.range(VARIANTS * len(notices)).select(F.concat(F.lit("#"), "id").alias("body"), F.pmod("id", F.lit(len(notices))).cast("int").alias("pick"))
    chosen = chosen.withColumn("context", F.col("body")).unionByName(alone.withColumn("context", F.lit("")))
    loss = F.when(draw(1, "body") < 0.2, 0.75).otherwise(0.15 * draw(2, "body"))
    some = chosen.join(F.broadcast(table), "pick", "left").withColumn("loss", loss)
    left = F.filter(words(F.col("notice")), lambda w, i: draw(3, F.col("body"), i) >= F.col("loss"))
    around = F.slice(words(F.col("context")), 1, (draw(4, "body") * 12).cast("int"))
    label = F.when(F.col("family").isNull() | (F.col("loss") > 0.5), UNKNOWN).otherwise(F.col("family"))
    body = F.when(F.col("family").isNull(), F.col("body")).otherwise(F.array_join(F.concat(around, left), " "))
    known = words(F.col("body"))
    plain = F.col("family").isNotNull() | ~F.exists(F.array(*[F.array(*[F.lit(w) for w in cue]) for cue in (
        ("licensed", "under"), ("released", "under"), ("licensed", "license"), ("license", "license"))]),
        lambda cue: F.size(F.array_except(cue, known)) == 0)
    return some.where(plain).select(body.alias("body"), label.alias("family"), (draw(5, "body") < 0.25).alias("held_back"))


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = TRAINING_PARAGRAPHS) -> Scanner:
    """Fit on at most ``size`` paragraphs; a corpus without any gives a scanner that finds nothing."""
    families, lines = [UNKNOWN, *NOTICES], paragraphs(docs, doc_id, text)
    if lines.isEmpty():
        return Scanner(families, None, None, 1.0)
    rows = training_rows(lines, size).select(
        "held_back", (F.array_position(F.lit(families), F.col("family")) - 1).cast("double").alias("label"),
        feature_vector("body").alias("features")).coalesce(FITTING_TASKS).cache()
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-3).fit(rows.where("NOT held_back"))
    false = model.transform(rows.where("held_back AND label = 0"))
    edge = false.agg(F.percentile(1 - vector_to_array("probability")[0], F.lit(1 - MOST_FALSE))).first()[0]
    rows.unpersist()
    weights = np.ascontiguousarray(model.coefficientMatrix.toArray().T, np.float32)
    return Scanner(families, weights, model.interceptVector.toArray(), max(0.5, edge or 0.5))


def family_chances(line: np.ndarray, feature: np.ndarray, n_lines: int, scanner: Scanner) -> np.ndarray:
    """The probability of each family for each line."""
    raw = np.tile(scanner.intercept, (n_lines, 1))
    if len(line):
        first = np.flatnonzero(np.diff(line, prepend=-1))
        raw[line[first]] += np.add.reduceat(scanner.weights[feature], first, axis=0, dtype=np.float64)
    odds = np.exp(raw - raw.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


class Wanted(NamedTuple):
    """The words of all notices: ``words`` sorted, and the bits that each has in every notice's mask.

    ``telling`` has a bit for each word that tells related licences apart, ``told`` those of every notice.
    """

    words: np.ndarray
    bits: np.ndarray
    telling: np.ndarray
    told: np.ndarray
    sizes: np.ndarray
    families: np.ndarray


def word_hashes(some: tuple[str, ...]) -> np.ndarray:
    return hash_words(*as_bytes(" ".join(some))).hashes


def wanted_words() -> Wanted:
    notices = [(family, np.unique(hash_words(*as_bytes(t)).hashes)) for family, all_of in NOTICES.items() for t in all_of]
    known = np.unique(np.concatenate([words for _, words in notices]))
    bits = np.zeros((len(known), len(notices)), np.uint64)
    for i, (_, words) in enumerate(notices):
        bits[np.searchsorted(known, words), i] = np.uint64(1) << np.arange(len(words), dtype=np.uint64)
    telling = np.zeros(len(known), np.uint64)
    telling[np.searchsorted(known, word_hashes(TELLING))] = np.uint64(1) << np.arange(len(TELLING), dtype=np.uint64)
    told = np.array([np.bitwise_or.reduce(telling[np.searchsorted(known, words)]) for _, words in notices])
    return Wanted(known, bits, telling, told, np.array([len(words) for _, words in notices]), np.array([family for family, _ in notices]))


def notice_masks(found: Words, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
    """For each line and notice, which of the notice's words the line holds; and each line's telling words."""
    masks = np.zeros((len(found.first) - 1, len(wanted.sizes)), np.uint64)
    telling = np.zeros(len(masks), np.uint64)
    at = np.minimum(np.searchsorted(wanted.words, found.hashes), len(wanted.words) - 1)
    hit = np.flatnonzero(wanted.words[at] == found.hashes)
    if len(hit):
        line = np.searchsorted(found.first, hit, "right") - 1
        first = np.flatnonzero(np.diff(line, prepend=-1))
        masks[line[first]] = np.bitwise_or.reduceat(wanted.bits[at[hit]], first, axis=0)
        telling[line[first]] = np.bitwise_or.reduceat(wanted.telling[at[hit]], first)
    return masks, telling


def denied(words: np.ndarray) -> bool:
    """True if a paragraph says that something is not licensed."""
    return bool((np.isin(words[:-1], word_hashes(DENIALS)) & np.isin(words[1:], word_hashes(GRANTS))).any())


def wrapped_runs(masks: np.ndarray, n_words: np.ndarray, text_of: np.ndarray, taken: np.ndarray, wanted: Wanted) -> np.ndarray:
    """Runs (first line, last line) that hold most words of a notice, and fewer without either end.

    A run stays in one text and has no line without words and none that is ``taken``. The
    lines between its ends hold at most twice as many words as the notice.
    """
    share = lambda of: np.bitwise_count(of) / wanted.sizes
    usable = (n_words > 0) & ~taken
    first = np.flatnonzero(usable & masks.any(axis=1))
    held, inner, inside = masks[first], np.zeros_like(masks[first]), np.zeros(len(first), np.int64)
    runs, last = [], first
    while len(first):
        following = last + 1
        on = following < len(masks)
        on[on] = usable[following[on]] & (text_of[following[on]] == text_of[first[on]])
        on &= inside <= 2 * wanted.sizes.max()
        first, last, held, inner, inside = first[on], following[on], held[on], inner[on], inside[on]
        longer, tail = held | masks[last], inner | masks[last]
        whole = (share(longer) >= LEAST_SHARE) & (longer != held) & (longer != tail) & (inside[:, None] <= 2 * wanted.sizes)
        some = whole.any(axis=1)
        runs.append(np.stack([first[some], last[some]], axis=1))
        held, inner, inside = longer, tail, inside + n_words[last]
    return np.concatenate(runs) if runs else np.zeros((0, 2), np.int64)


def judged(data: np.ndarray, starts: np.ndarray, scanner: Scanner, wanted: Wanted) -> tuple[np.ndarray, ...]:
    """For each line its family's place, its score, the share of a notice's words (0 if not believed), its masks and word count.

    Of the families whose notice a believed line repeats, the likeliest counts.
    """
    line, feature, found = hashed_features(data, starts)
    chances = family_chances(line, feature, len(starts) - 1, scanner)
    (masks, telling), n_words = notice_masks(found, wanted), np.diff(found.first)
    place = np.array([scanner.families.index(name) for name in wanted.families])
    family, score, share = 1 + chances[:, 1:].argmax(axis=1), 1 - chances[:, 0], np.zeros(len(chances))
    for i in np.flatnonzero((score >= scanner.threshold) & (n_words > 0)):
        shares = np.where(wanted.told == telling[i], np.bitwise_count(masks[i]) / wanted.sizes, 0)
        if shares.max() >= LEAST_SHARE and not denied(found.hashes[found.first[i]:found.first[i + 1]]):
            best = np.where(shares >= LEAST_SHARE, chances[i, place], -1).argmax()
            family[i] = place[best]
            share[i] = shares[place == place[best]].max()
    return family, score, share, masks, n_words


def find_notices(data: np.ndarray, offsets: np.ndarray, scanner: Scanner, wanted: Wanted) -> list[list[dict]]:
    """The notices of each text, in order."""
    out = [[] for _ in offsets[1:]]
    starts = np.unique(np.concatenate([offsets, np.flatnonzero(data == NEWLINE) + 1]))
    text_of = np.searchsorted(offsets, starts[:-1], "right") - 1
    family, score, share, masks, n_words = judged(data, starts, scanner, wanted)
    taken = share >= LEAST_SHARE
    found = [(int(i), int(family[i]), float(score[i]), float(share[i])) for i in np.flatnonzero(taken)]
    runs = wrapped_runs(masks, n_words, text_of, taken, wanted)
    if len(runs):
        parts = [data[starts[a]:starts[b + 1]] for a, b in runs.tolist()]
        edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        family, score, share, _, _ = judged(np.concatenate(parts), edges, scanner, wanted)
        for i in np.lexsort([runs[:, 1] - runs[:, 0], -share]).tolist():
            a, b = runs[i].tolist()
            if share[i] >= LEAST_SHARE and not taken[a:b + 1].any():
                taken[a:b + 1] = True
                found.append((a, int(family[i]), float(score[i]), float(share[i])))
    for i, which, sure, part in sorted(found):
        paragraph = int(i - np.searchsorted(starts, offsets[text_of[i]]))
        out[text_of[i]].append({"paragraph": paragraph, "family": scanner.families[which], "score": sure, "share": part})
    return out


def scan(docs: DataFrame, scanner: Scanner, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id`` and ``notices``: paragraph number, family, score and share of a notice's words, in order.

    A notice over several lines has the number of its first line. Documents without a notice, null and empty texts get an empty list. Every
    row is scanned by itself, also if rows share an id.
    """
    kind = "array<struct<paragraph: int, family: string, score: double, share: double>>"
    if scanner.weights is None:
        return docs.select(F.col(doc_id).alias("doc_id"), F.expr(f"CAST(array() AS {kind})").alias("notices"))
    shared = docs.sparkSession.sparkContext.broadcast((scanner, wanted_words()))
    arrow_kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("score", pa.float64()), ("share", pa.float64())]))

    @F.arrow_udf(kind)
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in utf8_slices(texts) for found in find_notices(*part, *shared.value)], arrow_kind)

    return docs.select(F.col(doc_id).alias("doc_id"), notices(F.col(text)).alias("notices"))
