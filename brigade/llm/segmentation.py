"""Sample distinct SentencePiece segmentations of whole texts, and decode them.

All ways to cut a text into vocabulary pieces form a lattice. Pieces weigh by
their merge rank (frequencies of ranked pieces fall off about as 1 / rank), and
one backward pass turns the weights into the probability of each next piece, so
the probability of a whole segmentation is the product along its path.

Samples without replacement are the segmentations with the largest
Gumbel-perturbed log-probabilities. They are found best first without listing
the others: the best path is a plain sample. All other paths fall into regions
that leave it at one step each, and the largest perturbed value of a region
needs only the region's total probability. The next sample is drawn from the
region with the largest value, which is divided in turn. The first value left
over is the threshold that gives every sample its inclusion probability.

Every draw is a hash of the row's seed and the place in its text, so a row has
the same samples in whatever task or batch it is processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from brigade.llm.arrays import lists, mix
from brigade.llm.words import MULTIPLIER

SPACE = "▁"
SAMPLES = 2
BYTES_AT_ONCE = 2 << 20
SIEVE_BITS = 20
SEGMENTATIONS = "array<struct<ids: array<int>, log_prob: double, inclusion: double>>"


class Vocabulary(NamedTuple):
    """Pieces by the sorted hash of their characters; ``byte_ids`` stand for characters that no piece covers."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    sieve: np.ndarray
    longest: int
    byte_ids: np.ndarray
    rare: float


class Lattice(NamedTuple):
    """Piece choices at every character of the distinct words; those at character ``i`` start at ``first[i]``.

    ``running`` sums the choices' probabilities at one character, and the last is above any draw.
    """

    first: np.ndarray
    place: np.ndarray
    length: np.ndarray
    ids: np.ndarray
    log: np.ndarray
    running: np.ndarray


class Path(NamedTuple):
    """A segmentation step by step: place in the text, the choice taken and its log-probability."""

    places: np.ndarray
    choices: np.ndarray
    logs: np.ndarray


def _longer(h: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Extend the hashes of character runs by one more character each."""
    return (h + codes + np.uint64(1)) * np.uint64(MULTIPLIER)


def load_vocabulary(model_file: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    total = model.get_piece_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    plain = [i for i in range(total) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in plain]
    longest = max(map(len, pieces))
    sizes = np.array([len(p) for p in pieces])
    codes = np.array([[ord(c) for c in p.ljust(longest)] for p in pieces], np.uint64)
    hashes = np.zeros(len(pieces), np.uint64)
    for n in range(longest):
        hashes = np.where(sizes > n, _longer(hashes, codes[:, n]), hashes)
    hashes = mix(hashes)
    order = np.argsort(hashes)
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[hashes >> np.uint64(64 - SIEVE_BITS)] = True
    rank = np.minimum([-model.get_score(i) for i in plain], total)
    return Vocabulary(hashes[order], np.array(plain, np.int32)[order], -np.log(rank + 2)[order], sieve, longest,
                      byte_ids, -float(np.log(total + 2)))


def build_lattice(words: list[str], vocab: Vocabulary) -> Lattice:
    """Next-piece probabilities at every character of ``words``, which are laid end to end."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) for w in words], np.int64)
    n = len(codes)
    to_end = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    at, h, filled = np.arange(n), np.zeros(n, np.uint64), np.zeros(n, np.int32)
    parts = []

    def choices(place: np.ndarray, length: int, ids: np.ndarray, weights: np.ndarray) -> None:
        parts.append((place, filled[place], np.full(len(place), length, np.uint8), ids, weights))
        filled[place] += 1

    for length in range(1, vocab.longest + 1):
        inside = to_end[at] >= length
        at = at[inside]
        h = _longer(h[inside], codes[at + length - 1])
        mixed = mix(h)
        likely = np.flatnonzero(vocab.sieve[mixed >> np.uint64(64 - SIEVE_BITS)])
        found = np.minimum(np.searchsorted(vocab.hashes, mixed[likely]), len(vocab.hashes) - 1)
        same = vocab.hashes[found] == mixed[likely]
        choices(at[likely[same]], length, vocab.ids[found[same]], vocab.weights[found[same]])
        if length == 1:
            bare = np.flatnonzero(filled == 0)
            code = codes[bare].astype(np.int64)
            spelled = np.where(code < 128, vocab.byte_ids[np.minimum(code, 127)], -2 - code).astype(np.int32)
            choices(bare, 1, spelled, vocab.rare * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))
    order = np.argsort(to_end.astype(np.uint16) if len(to_end) and to_end.max() < 1 << 16 else to_end, kind="stable")
    counts = filled[order]
    heads = np.cumsum(counts) - counts
    first = np.zeros(n, np.int64)
    first[order] = heads
    total = int(counts.sum())
    place, length, ids, weight = (np.empty(total, kind) for kind in (np.int32, np.uint8, np.int32, np.float64))
    for at, rank, *values in parts:
        slot = first[at] + rank
        place[slot] = at
        length[slot], ids[slot], weight[slot] = values
    after, log = np.zeros(n + 1), weight
    tops = np.searchsorted(to_end[order], np.arange(1, to_end.max(initial=0) + 2))
    for left, (a, b) in enumerate(zip(tops, tops[1:]), 1):
        low, high = heads[a], heads[b] if b < len(heads) else len(place)
        total = weight[low:high] + np.where(length[low:high] == left, 0, after[place[low:high] + length[low:high]])
        inner = heads[a:b] - low
        top = np.maximum.reduceat(total, inner)
        mass = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, counts[a:b])), inner))
        after[order[a:b]] = mass
        log[low:high] = total - np.repeat(mass, counts[a:b])
    running = np.cumsum(np.exp(log))
    running -= np.repeat(np.concatenate([[0], running])[heads], counts)
    running[heads + counts - 1] = 2
    return Lattice(first, place, length, ids, log, running)


def uniform(seed, place, stream: int) -> np.ndarray:
    """Draws in (0, 1) that depend only on the row's seed, the place in its text and the stream."""
    with np.errstate(over="ignore"):
        key = np.asarray(seed, np.uint64) + mix(np.asarray(place, np.uint64) * np.uint64(64) + np.uint64(stream))
    return ((mix(key) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def draw_paths(lattice: Lattice, rows: np.ndarray, places: np.ndarray, sizes: np.ndarray, seeds: np.ndarray,
               starts: np.ndarray, stream: int) -> Path:
    """One sample for every word occurrence, all words a step at a time; ``starts`` are their texts' first places."""
    taken = np.full(int(places[-1] + sizes[-1]) if len(places) else 0, -1, np.int32)
    left = sizes
    while len(rows):
        draw = uniform(seeds, places - starts, stream)
        choice = lattice.first[rows]
        behind = np.flatnonzero(lattice.running[choice] <= draw)
        while len(behind):
            choice[behind] += 1
            behind = behind[lattice.running[choice[behind]] <= draw[behind]]
        taken[places] = choice
        length = lattice.length[choice].astype(np.int64)
        more = np.flatnonzero(left > length)
        length = length[more]
        rows, places, left = rows[more] + length, places[more] + length, left[more] - length
        seeds, starts = seeds[more], starts[more]
    at = np.flatnonzero(taken >= 0)
    return Path(at, taken[at], lattice.log[taken[at]])


def _region_values(path: Path, first: int, barred: float, bound: float, seed: int, stream: int) -> np.ndarray:
    """Largest perturbed log-probability among the paths that leave ``path`` at each step from ``first`` on.

    ``barred`` is the probability of the pieces already used up at step ``first``; no value exceeds ``bound``.
    """
    used = np.exp(path.logs)
    used[first] += barred
    with np.errstate(divide="ignore"):
        mass = np.cumsum(path.logs) - path.logs + np.log(np.where(used > 1 - 1e-12, 0, 1 - used))
    values = -np.logaddexp(-bound, np.log(-np.log(uniform(seed, path.places, stream))) - mass)
    values[:first] = -np.inf
    values[~np.isfinite(mass)] = -np.inf
    return values


class Search:
    """Best-first search for the distinct samples of one text."""

    def __init__(self, lattice: Lattice, word_ends: np.ndarray, seed: int):
        self.lattice, self.word_ends, self.seed = lattice, word_ends, seed
        self.bound = -np.log(-np.log(float(uniform(seed, 0, 60))))
        self.paths: list[Path] = []
        self.regions: list[tuple[Path, int, list[int], np.ndarray]] = []
        self.step, self.used = 0, []

    def add(self, path: Path) -> None:
        """Take ``path`` as the next sample and choose the region that holds the one after it."""
        self.paths.append(path)
        barred = float(np.exp(self.lattice.log[self.used]).sum()) if self.used else 0.0
        values = _region_values(path, self.step, barred, self.bound, self.seed, 30 + len(self.paths))
        self.regions.append((path, self.step, self.used, values))
        self.base, began, used, values = max(self.regions, key=lambda r: r[3].max())
        self.step = int(values.argmax())
        self.bound = float(values[self.step])
        values[self.step] = -np.inf
        self.used = [int(self.base.choices[self.step]), *(used if self.step == began else [])]

    def free_from(self) -> int:
        """Where the word ends in which the next sample leaves its base."""
        return int(self.word_ends[np.searchsorted(self.word_ends, self.base.places[self.step], "right")])

    def leave(self, fresh: Path) -> Path:
        """The next sample: its base up to a step, none of the used pieces there, and ``fresh`` after that word."""
        lattice, place, end = self.lattice, int(self.base.places[self.step]), self.free_from()
        row = int(lattice.place[self.base.choices[self.step]])
        steps = []
        while place < end:
            low = high = int(lattice.first[row])
            while lattice.running[high] < 2:
                high += 1
            chance = np.exp(lattice.log[low:high + 1])
            if not steps:
                chance[np.array(self.used) - low] = 0
            running = np.cumsum(chance)
            choice = low + int((running <= float(uniform(self.seed, place, len(self.paths))) * running[-1]).sum())
            steps.append((place, choice, float(lattice.log[choice])))
            place, row = place + int(lattice.length[choice]), row + int(lattice.length[choice])
        middle = map(np.array, zip(*steps))
        return Path(*(np.concatenate([a[:self.step], b, c]) for a, b, c in zip(self.base, middle, fresh)))

    def scored(self) -> Iterator[tuple[Path, float, float]]:
        for path in self.paths:
            log = float(path.logs.sum())
            yield path, log, float(-np.expm1(-np.exp(min(log - self.bound, 700.0))))


def piece_ids(lattice: Lattice, path: Path, vocab: Vocabulary) -> np.ndarray:
    ids = lattice.ids[path.choices]
    spelled = np.flatnonzero(ids < 0)
    if not len(spelled):
        return ids
    parts, at = [], 0
    for i in spelled.tolist():
        raw = chr(-2 - int(ids[i])).encode("utf-8", "replace")
        parts += [ids[at:i], vocab.byte_ids[np.frombuffer(raw, np.uint8)]]
        at = i + 1
    return np.concatenate([*parts, ids[at:]])


def segment(texts: pa.Array, seeds: np.ndarray, vocab: Vocabulary, k: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` samples (ids, log-probability, inclusion probability); the empty text has one."""
    words = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    flat = words.flatten().dictionary_encode()
    distinct, which = [SPACE + w for w in flat.dictionary.to_pylist()], flat.indices.to_numpy()
    lattice = build_lattice(distinct, vocab)
    sizes = np.array([len(w) for w in distinct], np.int64)
    rows = (np.cumsum(sizes) - sizes)[which]
    sizes = sizes[which]
    ends = np.cumsum(sizes)
    word_first = np.concatenate([[0], np.cumsum(counts)])
    text_first = np.concatenate([[0], ends])[word_first]
    starts, seed_of = np.repeat(text_first[:-1], counts), np.repeat(seeds, counts)
    places, needed = ends - sizes, np.zeros(len(texts), np.int64)
    searches = [Search(lattice, ends[a:b] - base, int(seed)) for a, b, base, seed in
                zip(word_first, word_first[1:], text_first, seeds)]
    blank = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    open_texts = np.flatnonzero(~blank).tolist()
    for stream in range(k):
        some = np.flatnonzero(places >= np.repeat(needed, counts))
        path = draw_paths(lattice, rows[some], places[some], sizes[some], seed_of[some], starts[some], stream)
        cuts = np.searchsorted(path.places, text_first)
        needed[:] = text_first[-1]
        going = []
        for i in open_texts:
            low, high = cuts[i], cuts[i + 1]
            fresh = Path(path.places[low:high] - text_first[i], path.choices[low:high], path.logs[low:high])
            search = searches[i]
            search.add(search.leave(fresh) if stream else fresh)
            if search.bound > -np.inf:
                needed[i] = text_first[i] + search.free_from()
                going.append(i)
        open_texts = going
    for i, search in enumerate(searches):
        yield [(np.zeros(0, np.int32), 0.0, 1.0)] if blank[i] else [
            (piece_ids(lattice, path, vocab), log, kept) for path, log, kept in search.scored()]


def as_arrow(found: Iterator[list[tuple[np.ndarray, float, float]]]) -> pa.Array:
    found = list(found)
    flat = [x for some in found for x in some]
    ids = lists(pa.array(np.concatenate([x[0] for x in flat]), pa.int32()), np.array([len(x[0]) for x in flat]))
    rows = pa.StructArray.from_arrays([ids, pa.array([x[1] for x in flat]), pa.array([x[2] for x in flat])],
                                      names=["ids", "log_prob", "inclusion"])
    return lists(rows, np.array([len(x) for x in found]))


def sample_segmentations(spark: SparkSession, model_file: str, text: str, key: str, samples: int = SAMPLES, seed: int = 0) -> Column:
    """Up to ``samples`` distinct segmentations of a text: piece ``ids``, ``log_prob`` and ``inclusion``.

    Largest perturbed value first; fewer if the text has no more. An empty text
    has one, without pieces; a null text gives null. Rows equal in ``key`` and
    text have equal samples. Every segmentation decodes to the exact text, for
    models that keep white space and don't normalise. Words, each with the space before it, are
    segmented apart. The model file is read on the driver and shipped.
    """
    vocab = spark.sparkContext.broadcast(load_vocabulary(model_file))

    @F.arrow_udf(SEGMENTATIONS)
    def sample(column: pa.Array, keys: pa.Array) -> pa.Array:
        texts = column.fill_null("")
        seeds = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        step = -(-len(texts) // (1 + texts.nbytes // BYTES_AT_ONCE))
        return pa.concat_arrays([as_arrow(segment(texts.slice(at, step), seeds[at:at + step], vocab.value, samples))
                                 for at in range(0, len(texts), step)])

    drawn = sample(F.col(text), F.xxhash64(F.lit(seed), F.col(key).cast("string")))
    return F.when(F.col(text).isNotNull(), drawn)


def decode(model_file: str, ids: str) -> Column:
    """The text that piece ids stand for; null gives null."""
    with open(model_file, "rb") as f:
        definition = f.read()

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return pa.array([None if x is None else model.decode(x) for x in column.to_pylist()], pa.string())

    return text(F.col(ids))
