"""Periodic runs, conversation repair and near-duplicate embeddings, against brute force on small made-up inputs."""

from functools import cache

import numpy as np
import pytest

from brigade.llm import conversation_repair, embedding_dedup, periodic_runs


def plain_runs(w):
    out = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            n = j + q - i
            if n >= max(6, 4 * q) and not any(w[i:i + n - p] == w[i + p:i + n] for p in range(1, q)):
                out.append((i, n, q))
            i = max(j, i + 1)
    return sorted(out)


def test_runs_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        n = int(rng.integers(0, 90))
        words = rng.integers(0, rng.choice([1, 2, 3, 6]), n)
        if n > 10 and rng.random() < 0.7:
            at = int(rng.integers(0, n))
            period = 1 + int(rng.integers(0, (n - at) // 3 + 1))
            words[at:] = np.resize(words[at:at + period], n - at)
        assert periodic_runs.find_runs(words) == plain_runs(words.tolist())


def test_looping_texts_collapse_to_one_period(spark):
    texts = ["so a b c a b c a\tb c a b c end", "x " * 5, "x " * 6, None, "", " \n", "é É é É é É é É", "w " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "runs int, text string")
    rows = periodic_runs.collapse_runs(docs).orderBy("runs").collect()
    assert [r.collapsed.text for r in rows] == ["so a b c end", "x x x x x", "x", None, "", "", "é É", "w"]
    assert [[tuple(x) for x in r.collapsed.runs] for r in rows] == [[(1, 12, 3)], [], [(0, 6, 1)], [], [], [], [(0, 8, 2)], [(0, 200_000, 1)]]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


KEEPS = {("s", "start"): "s", ("u", "start"): "u", ("u", "s"): "u", ("u", "a"): "u", ("a", "u"): "a"}


def plain_plan(turns):
    """The cheapest edits and, of equally cheap ones, the first in the alphabet, by trying all."""
    @cache
    def best(i, last, inserted):
        out = [(0, "")] if i == len(turns) and last in ("start", "a") else []
        turn_to = "a" if last == "u" else "u"
        if i < len(turns):
            role, fault = turns[i]
            steps = [("D", 3, last)]
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                steps += [("R", 2 + more, turn_to)] + ([("K", more, KEEPS[role, last])] if (role, last) in KEEPS else [])
            for edit, cost, to in steps:
                total, rest = best(i + 1, to, 0)
                out.append((total + cost, edit + rest))
        if inserted < 3:
            total, rest = best(i, turn_to, inserted + 1)
            out.append((total + 2, "I" + rest))
        return min(out, default=(1 << 30, ""))

    return best(0, "start", 0)


def test_repairs_are_the_cheapest():
    rng = np.random.default_rng(2)
    pick = lambda some: some[int(rng.integers(0, len(some)))]
    for _ in range(800):
        pool = [(pick("suaua") if rng.random() < 0.9 else "", pick(["", "", "truncated", "blank", "duplicate"])) for _ in range(pick([2, 3, 9]))]
        turns = tuple(pick(pool) for _ in range(int(rng.integers(0, 12))))
        cost, steps = conversation_repair.plan(turns)
        assert (cost, "".join(e for e, _ in steps)) == plain_plan(turns)


def test_conversations_are_repaired(spark):
    """The chat turns are made up for the test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."),
            (2, 1, "assistant", "Yes!"), (3, None, None, None), (None, 1, "user", "cut off"), (None, 2, "assistant", "Right.")]
    rows += [(4, i, "user", f"again {i}.") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(table).collect()}
    brief = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert brief[1] == (2, 0, 1, 0, 1, 3, "KKKD") and brief[2] == (0, 0, 0, 0, 0, 2, "IK")
    assert brief[3] == (0, 1, 0, 0, 0, 3, "D") and brief[None] == (0, 0, 0, 1, 0, 1, "KK")
    assert brief[4][5:] == (3000, "KR" * 1500) and len(found[4].turns) == 3000
    assert [(t.role, t.text) for t in found[2].turns] == [("user", ""), ("assistant", "Yes!")] and found[3].turns == []
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [64, 2048])
def test_near_vectors_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(embedding_dedup, "SHARD", shard)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(260, 16))
    x[100:180] = x[5] + rng.normal(scale=0.14, size=(80, 16))
    x[180:200] = x[180]
    x[200:215] = x[20:35] * 3
    labels = [int(i) for i in rng.integers(0, 2, 260)]
    labels[100:200] = [1] * 100
    rows = [(i, [float(np.float32(v)) for v in e], label, "clash") for i, (e, label) in enumerate(zip(x, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, None] * 8, [1.0]]
    rows += [(300 + i, e, 1, "clash") for i, e in enumerate(odd)] + [(400, rows[0][1], None, "clash")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, node string")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    v = np.array([r[1] for r in rows[:260]])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = (v @ v.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(260, dtype=bool)
    low = np.arange(260)
    for _ in range(260):
        low = np.minimum(low, np.where(near, low, 999).min(axis=1))
    assert len(found) == len(rows) and near.sum() > 500
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in range(260)] == \
        [(int(near[i].sum()), int(low[i]), bool(low[i] == i)) for i in range(260)]
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in found.items() if i >= 300)
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0
