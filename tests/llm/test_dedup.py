"""Duplicate operators against brute force on small made-up corpora with odd rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from smogline.llm import exact_dedup, simhash_dedup, substring_dedup
from smogline.operators.components import connected_components

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def corpus():
    """Random texts, copies of them with other white space, near copies and shared passages."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 200))) for _ in range(60)]
    passage = " ".join(word() for _ in range(30))
    rows = [*texts, *(t.replace(" ", " \n", 3) for t in texts[:15]), *(t + " " + word() for t in texts[20:30])]
    rows += [f"{word()} {passage} {word()}" for _ in range(12)] + [passage + " " + passage, "a " * 400, None, "", " \t", "one", "One"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def frame(spark, rows):
    """The rows with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(3)


def test_exact_duplicates(spark, corpus):
    index = exact_dedup.new_index(spark)
    got = {r.doc_id: r for r in index.add(frame(spark, corpus)).collect()}
    groups = {}
    for i, t in corpus:
        bare = (t or "").translate(str.maketrans("", "", SPACE))
        groups.setdefault(hashlib.sha256(bare.encode()).digest(), []).append((-len(t or ""), i))
    for digest, members in groups.items():
        for _, i in members:
            r = got[i]
            assert (bytes(r.digest), r.keep_id, r.group_size, r.kept) == (digest, min(members)[1], len(members), i == min(members)[1])
    assert len(got) == len(corpus)


def test_index_remembers_earlier_deliveries(spark):
    index = exact_dedup.new_index(spark)
    index.add(frame(spark, [(5, "a b"), (6, "c")]))
    later = {r.doc_id: (r.keep_id, r.kept) for r in index.add(frame(spark, [(1, "ab  "), (2, "d"), (5, "a b")])).collect()}
    assert later == {1: (5, False), 2: (2, True), 5: (5, True)}


def test_exact_duplicates_of_rows_without_ids(spark):
    got = exact_dedup.new_index(spark).add(frame(spark, [(None, "a"), (3, "a"), (None, "b"), (4, "c"), (4, "c")])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.kept) for r in got if r.keep_id) == [
        (False, 3, 3, True), (False, 4, 4, True), (False, 4, 4, True), (True, 0, 3, False)
    ]
    assert exact_dedup.new_index(spark).add(frame(spark, [])).count() == 0


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, near):
    label = list(range(n))
    for _ in range(n):
        new = [min(label[j] for j in range(n) if j == i or near(i, j)) for i in range(n)]
        if new == label:
            return label
        label = new


def test_near_duplicates(spark, corpus, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARD_SIZE", 10)
    marks = [plain_simhash(t or "") for _, t in corpus]
    for bits in (2, 12):
        want = components(len(marks), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= bits)
        got = simhash_dedup.near_duplicates(frame(spark, corpus), max_bits=bits).collect()
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == dict(enumerate(zip(marks, want)))
    assert simhash_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_rows_without_an_id_link_others(spark, monkeypatch):
    marks = {"a": 0, "b": 3, "c": 15, "d": 255}
    monkeypatch.setattr(simhash_dedup, "fingerprints", lambda documents, **_: documents.selectExpr("doc_id", "n AS fingerprint"))
    rows = spark.createDataFrame([(7, marks["a"]), (None, marks["b"]), (5, marks["c"]), (2, marks["d"]), (None, 7 << 50)], "doc_id long, n long")
    got = simhash_dedup.near_duplicates(rows, max_bits=2).collect()
    assert {r.fingerprint: r.component_id for r in got} == {0: 5, 3: 5, 15: 5, 255: 2, 7 << 50: None}


@pytest.mark.parametrize("at_once", [1000, 100_000])
def test_dense_groups(monkeypatch, at_once):
    monkeypatch.setattr(simhash_dedup, "AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 19, (5000, 3)).astype(np.uint64)
    points = np.unique((np.uint64(1) << bits).sum(axis=1) ^ (rng.integers(0, 4, 5000).astype(np.uint64) << np.uint64(40)))
    a, b = simhash_dedup.links_of_dense(points)
    assert (np.bitwise_count(points[a] ^ points[b]) <= 2).all()
    near = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    root = list(range(len(points)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(a.tolist(), b.tolist()):
        root[find(i)] = find(j)
    assert len(near) > len(points) and all(find(i) == find(j) for i, j in near.tolist())


def test_vantage_tree_parts_no_near_pair():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**64, 1500, np.uint64)
    points = np.unique(np.concatenate([points, points ^ np.uint64(5), points ^ np.uint64(1 << 40)]))
    tree = simhash_dedup.VantageTree(points[::3], 2, 50)
    assert tree.n_leaves > 8
    shards = [set(rows.tolist()) for _, rows in tree.shards(points)]
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert all(any(a in s and b in s for s in shards) for a, b in near[near[:, 0] < near[:, 1]][:300].tolist())


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (149, 99)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 99 for i in range(99, 150)}


def test_repeated_passages(spark, corpus, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", 64)
    words, first = {i: (t or "").encode().split() for i, t in corpus}, {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(frame(spark, corpus)).collect()}
    texts = dict(corpus)
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text.encode().split() == [x for k, x in enumerate(w) if k not in gone]
        assert gone or got[i].text == (texts[i] or "")
    assert sum(r.n_removed for r in got.values()) > 300


def test_repeats_of_rows_without_ids(spark):
    text = " ".join(map(str, range(20)))
    got = substring_dedup.remove_repeats(frame(spark, [(None, text), (2, text), (2, text), (9, text + " x")])).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in got) == [(2, 0), (2, 0), (9, 20), (99, 20)]
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0
