"""Operators that compare or arrange the rows of a table, against brute force on small made-up tables."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from brigade.llm import revisits, sharding, simhash_dedup, substring_dedup
from brigade.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, component string, cut string"


def table(spark, rows):
    """Made-up documents from (id, text) pairs, with columns whose names operators also use."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", None, "a", "b") for i, t in rows], SCHEMA)


def plain_simhash(text):
    words = lower_ascii(text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choice(words, 200)) for _ in range(20)]
    texts = base + [b + " extra" for b in base] + [b.upper() for b in base[:5]] + [None, "", " \t", "one", "one two", "É ß"]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[1])]
    prints = [plain_simhash(t) for _, t in rows]
    label = {i: i for i, _ in rows if i is not None}
    for _ in range(len(rows)):
        for (i, _), p in zip(rows, prints):
            for (j, _), q in zip(rows, prints):
                if i is not None and j is not None and (p ^ q).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    found = simhash_dedup.near_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.component_id == label[1 if row.doc_id is None else row.doc_id]
        assert row.bits & (2 ** 64 - 1) == plain_simhash(texts[1 if row.doc_id is None else row.doc_id])
    kept = simhash_dedup.drop_near_duplicates(table(spark, rows))
    assert {r.doc_id for r in kept.collect()} - {None} == set(label.values())
    assert simhash_dedup.near_duplicates(table(spark, [])).count() == 0


def test_trie_join_finds_every_near_pair(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = [np.uint64(0)] + [np.uint64(1) << np.uint64(b) for b in rng.integers(0, 64, 12)]
    values = np.unique([s ^ a ^ b for s in seeds for a in flips for b in flips[:4]])
    i, j = simhash_dedup.trie_join(values, None, 2)
    near = np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 2, 1)
    assert sorted(zip(i.tolist(), j.tolist())) == sorted(map(tuple, np.argwhere(near).tolist()))
    prints = spark.createDataFrame([(int(v.astype(np.int64)), k) for k, v in enumerate(values)], "bits bigint, member bigint")
    links = simhash_dedup.near_links(prints, node_size=8).collect()
    root = simhash_dedup.spanning_forest(np.array([x.a for x in links]), np.array([x.b for x in links]), len(values))
    assert (root == simhash_dedup.spanning_forest(i, j, len(values))).all()


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, 51), (51, 50)]
    edges = spark.createDataFrame(links, "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 50: 50, 51: 50}
    assert connected_components(edges.limit(0)).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = np.random.default_rng(6)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdeé"), rng.integers(2, 9))) for _ in range(n))
    passage = prose(60)
    own = [prose(80) for _ in range(12)]
    texts = [own[i] + "\n" + passage + "\n" + own[i + 1] if i % 2 else own[i] for i in range(0, 11)]
    rows = list(enumerate(texts)) + [(20, texts[1]), (21, None), (22, ""), (23, "short"), (None, texts[3]), (0, texts[0])]
    found = substring_dedup.remove_repeated_passages(table(spark, rows).select("doc_id", "text", "cut")).collect()
    assert len(found) == len(rows)
    first = True
    for row in sorted((r for r in found if r.doc_id is not None and r.doc_id < 20), key=lambda r: r.doc_id):
        middle = passage[60:-60]
        holds = middle in row.text
        assert holds if middle in row.cut.text else True
        if holds:
            assert (middle in row.cut.text) == first
            first = False
        else:
            assert row.cut.text == row.text or row.doc_id % 2 == 0
    by_id = {r.doc_id: r.cut for r in found}
    assert len(by_id[20].text) < 60 and by_id[21].text is None and by_id[22].text == "" and by_id[23].text == "short"
    for row in found:
        if row.text is not None:
            assert len(row.text.encode()) == len(row.cut.text.encode()) + row.cut.removed_bytes
    cleaned = substring_dedup.drop_repeated_passages(table(spark, rows))
    assert cleaned.columns == table(spark, []).columns and cleaned.count() == len(rows)


def test_short_repeated_passages_go_up_to_their_ends(spark):
    rng = np.random.default_rng(9)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(3, 8))) for _ in range(n))
    passages = [prose(51) for _ in range(100)]
    rows = [(i + 100 * copy, prose(40) + "\n" + p + "\n" + prose(40)) for copy in range(2) for i, p in enumerate(passages)]
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table(spark, rows)).collect()}
    assert all(found[i].cut.text == found[i].text for i in range(100))
    gone = [[x.strip() for x in found[100 + i].cut.passages] == [p] for i, p in enumerate(passages)]
    assert sum(gone) >= 98


def test_each_removed_passage_stands_whole_in_an_earlier_text(spark):
    """Texts are put together from few short pieces, so that most chunks repeat but long passages rarely do."""
    rng = np.random.default_rng(10)
    pieces = [" ".join("".join(rng.choice(list("abcdé"), rng.integers(2, 9))) for _ in range(rng.integers(4, 14))) for _ in range(120)]
    texts = [" ".join(rng.choice(pieces, rng.integers(1, 40))) for _ in range(200)]
    texts += [texts[i][100:900] + " own " + texts[i + 1][50:700] for i in range(0, 40, 2)]
    found = substring_dedup.remove_repeated_passages(table(spark, list(enumerate(texts)))).collect()
    gone = [(r.doc_id, p) for r in found for p in r.cut.passages]
    assert len(gone) > 40
    for i, p in gone:
        assert any(p in t for t in texts[:i]) or texts[i].count(p) > 1 or texts[i].find(p) != texts[i].rfind(p), (i, p)


def test_cuts_move_with_an_insertion():
    rng = np.random.default_rng(7)
    text = rng.integers(97, 123, 5000).astype(np.uint8)
    moved = np.concatenate([text[:1000], np.frombuffer(b"inserted", np.uint8), text[1000:]])
    cuts = lambda t: substring_dedup.chunk_starts(t, np.array([0, len(t)]))
    digest = lambda t: set(substring_dedup.digests(t, cuts(t)).tolist())
    assert len(digest(text) - digest(moved)) <= 3
    assert np.diff(cuts(np.full(1000, 97, np.uint8))).max() <= substring_dedup.LONGEST


def test_a_text_has_the_same_cuts_after_any_other_text():
    rng = np.random.default_rng(8)
    texts = [rng.integers(97, 123, n).astype(np.uint8) for n in rng.integers(0, 400, 300)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    together = substring_dedup.chunk_starts(np.concatenate(texts), offsets)
    alone = [substring_dedup.chunk_starts(t, np.array([0, len(t)])) + at for t, at in zip(texts, offsets) if len(t)]
    assert together.tolist() == np.concatenate(alone).tolist()


def test_shards_have_equal_counts_and_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 30}") for i in range(2000)] + [(5, None), (5, None), (None, "big")]
    docs = spark.createDataFrame(rows, "id bigint, source string")
    placed = sharding.assign_shards(docs, "source", "id", shards=7, keep={"name": F.col("source")}).collect()
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    assert Counter((r.key, r.name) for r in placed) == Counter(rows)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for some in shards.values():
        assert sorted(r.slot for r in some) == list(range(len(some)))
    sources = Counter(s for _, s in rows)
    for name, n in sources.items():
        slack = 1 + len(sources) * n / len(rows)
        assert all(abs(sum(r.name == name for r in some) - n / 7) <= slack for some in shards.values())
    few = sharding.assign_shards(docs.limit(3), "source", "id", shards=7).collect()
    assert sorted(r.slot for r in few) == [0, 0, 0] and sharding.assign_shards(docs.limit(0), "source", "id").count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    """The crawl records are made up for the test."""
    rng = np.random.default_rng(8)
    at = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(hours=int(n))
    urls = ["http://WWW.a.org:80/x/?b=1&a=2#top", "https://a.org/x?a=2&b=1", "http://b.org", None]
    pages = [0, 0, 1, None]
    rows = []
    for i in range(300):
        u, full, tag = int(rng.integers(0, 4)), bool(rng.random() < 0.4), str(rng.integers(0, 2))
        rows.append((i, urls[u], at(rng.integers(0, 80)), 200 if full else 304, {"ETag": tag, "Date": str(i), "X-Own": str(i)},
                     f"body {i}" if full else None, "clash"))
    records = spark.createDataFrame(
        rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>, body string, state string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == 304}
    for r in (r for r in rows if r[3] == 304):
        page = pages[urls.index(r[1])]
        earlier = [s for s in rows if s[3] == 200 and page is not None and pages[urls.index(s[1])] == page and s[2] < r[2]]
        got = found[r[0]]
        if not earlier:
            assert got.state == "no_response" and got.body is None
            continue
        source = max(earlier, key=lambda s: (s[2], s[0]))
        assert got.source_id == source[0]
        assert got.state == ("resolved" if source[4]["ETag"] == r[4]["ETag"] else "changed")
        if got.state == "resolved":
            assert got.body == source[5] and got.headers == {"etag": r[4]["ETag"], "date": r[4]["Date"], "x-own": source[4]["X-Own"]}
    twice = revisits.resolve_revisits(records.union(records.where("status = 200")))
    assert sorted(map(str, twice.collect())) == sorted(map(str, found.values()))
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
