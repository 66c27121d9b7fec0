"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of every labelled text inside the tasks and adds the
counts up by language and bucket. The resulting matrix of log-probabilities,
one row per language and ``BUCKETS`` columns, has a fixed width whatever the
number of texts and is broadcast. Scoring looks up the n-grams that a text
has, for a slice of texts at a time, and adds them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.llm.arrays import SLICE_BYTES, lists

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
LANGUAGES_HELD = 64
UNKNOWN = "und"
# A text is in no known language if its n-grams are far less likely than those of the least likely hundredth of labelled
# texts: by more than three times the distance from there to the median.
LOWEST = 0.01
SPREADS = 3


class Model(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@cache
def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_buckets(texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hashed n-grams of letters and single spaces for all texts together.

    Returns, for each n, the buckets in text order and how many each text has; and which texts have a letter.
    """
    codes = letter_codes()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    kept = codes != 32
    lettered = np.zeros(len(texts), bool)
    lettered[of[kept]] = True
    kept[1:] |= (codes[:-1] != 32) & (of[1:] == of[:-1])
    codes, of = codes[kept], of[kept]
    out = []
    for n in ORDERS:
        size = max(0, len(codes) - n + 1)
        h = np.full(size, n, np.uint32)
        for j in range(n):
            h = (h ^ codes[j:j + size]) * np.uint32(0x01000193)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16)
        whole = of[:size] == of[n - 1:]
        out.append((h[whole], np.bincount(of[:size][whole], minlength=len(texts))))
    return out, lettered


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    held, size = [], 0
    for t in texts:
        held.append(t or "")
        size += len(held[-1])
        if size >= SLICE_BYTES // 4:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts (language, buckets, counts, texts) of one task, a few rows per language."""
    held: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang], pa.string()), lists(pa.array(some, pa.int64()), np.array([len(some)])),
                lists(pa.array(counts[some], pa.int64()), np.array([len(some)]))], ["lang", "bucket", "n"])
        held.clear()

    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        texts = np.array([t or "" for t in batch.column(1).to_pylist()], object)
        for lang in dict.fromkeys(langs.tolist()):
            if lang not in held and len(held) >= LANGUAGES_HELD:
                yield from flush()
            counts = held.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            for some in _slices(texts[langs == lang].tolist()):
                grams, lettered = ngram_buckets(some)
                for buckets, _ in grams:
                    counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                counts[BUCKETS] += int(lettered.sum())
    yield from flush()


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Fit on all rows that have a label and a text; no such rows give a model without languages."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    parts = rows.mapInArrow(_count, "lang string, bucket array<bigint>, n array<bigint>")
    cells = parts.select("lang", F.explode(F.arrays_zip("bucket", "n")).alias("c")).groupBy(
        "lang", "c.bucket").agg(F.sum("c.n").alias("n"))
    table = cells.toArrow()
    names = table["lang"].to_pylist()
    languages = sorted(set(names))
    row = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[[row[x] for x in names], table["bucket"].to_numpy()] = table["n"].to_numpy()
    grams, texts = counts[:, :BUCKETS] + SMOOTHING, counts[:, BUCKETS] + 1
    return Model(languages, np.log(texts / texts.sum()),
                 np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def score(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the place of the likeliest language, its posterior probability, and how likely it makes an n-gram on average.

    Without a letter these are -1, 0 and 0. The last is a logarithm.
    """
    grams, lettered = ngram_buckets(texts)
    best, sure, fit = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
    if not model.languages or not lettered.any():
        return best, sure, fit
    total = np.tile(model.prior, (len(texts), 1))
    for buckets, counts in grams:
        some = np.flatnonzero(counts)
        if len(some):
            starts = (np.cumsum(counts) - counts)[some]
            for lang, weights in enumerate(model.weights):
                total[some, lang] += np.add.reduceat(weights[buckets], starts, dtype=np.float64)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best[lettered] = total.argmax(axis=1)[lettered]
    sure[lettered] = 1 / odds.sum(axis=1)[lettered]
    fit[lettered] = (total.max(axis=1) - model.prior[total.argmax(axis=1)])[lettered] / sum(counts for _, counts in grams)[lettered]
    return best, sure, fit


def predict(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``into``: ``lang``, its probability ``score``, and ``fit``, the mean log-probability of the text's n-grams.

    A null text or one without a letter gives ``und``, 0 and 0. Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, fit: double>")
    def of(column: pa.Array) -> pa.Array:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        found = [score(some, shared.value) for some in _slices(column.to_pylist())]
        best, sure, fit = (np.concatenate(x) for x in zip(*found))
        return pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(sure), pa.array(fit)],
                                          names=["lang", "score", "fit"])

    return docs.withColumn(into, of.asNondeterministic()(F.col(text)))


def training_rows(docs: DataFrame, doc_id: str = "doc_id") -> Column:
    """True for the three quarters of the documents, by a checksum of their id, that models may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def least_fit(labelled: DataFrame, model: Model, text: str = "text") -> float:
    """The fit under which a text is in none of the languages: far below nearly all of these texts in a known language."""
    fit = predict(labelled, model, text, into="_language").where(F.col("_language.lang") != UNKNOWN).select("_language.fit")
    middle, low = fit.agg(F.percentile("fit", F.lit(0.5)), F.percentile("fit", F.lit(LOWEST))).first()
    return -np.inf if low is None else float(low - SPREADS * (middle - low))


def drop_unidentified(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """The documents in one of the languages that the labelled ones have, columns unchanged.

    Texts without a letter go, and those far less likely in every language than labelled texts that the model hasn't
    seen. If no text has a label to learn from, no language can be told, and every document with a letter stays.
    """
    learned = training_rows(docs, doc_id)
    model = train(docs.where(learned), text, lang)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    least = least_fit(docs.where(~learned & F.col(lang).isNotNull()), model, text)
    found = predict(docs, model, text, into="_language")
    return found.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.fit") >= least)).drop("_language")
