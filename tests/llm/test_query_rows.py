"""Every column of the corpus queries on a small made-up folder, against plain Python."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
from test_dedup import components, plain_simhash
from tokenizers import Tokenizer

from smogline.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdeé#") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(20))
    texts = [" ".join(word() for _ in range(rng.randint(0, 90))) for _ in range(40)]
    texts += [f"{word()} {passage}\n{word()}" for _ in range(5)] + [texts[3] + " ", texts[3], None, "", " \t", "the end " * 1200]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(path / "documents.parquet"))
    pages = [(i, f"http://x/{i}", html) for i, html in enumerate(["<p>é</p>" * 300, "<p>x</p>", "<p>é</p>" * 300, None, "<p>x</p>", "<p>y</p>" * 200])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(path / "pages.parquet"))
    return str(path), [t or "" for t in texts], [(i, (html or "").encode()) for i, _, html in pages]


def by_id(df):
    return {r[0]: tuple(r) for r in df.collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(spark, folder):
    path, texts, _ = folder
    marks = [plain_simhash(t) for t in texts]
    groups = components(len(marks), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 2)
    assert by_id(queries.near_duplicates(spark, path)) == {i: (i, f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, groups))}


def test_repeated_passages(spark, folder):
    path, texts, _ = folder
    first, want = {}, {}
    for i, text in enumerate(texts):
        words = WORDS.findall(text)
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {k for j, w in enumerate(windows) if first.get(w, i) < i for k in range(j, j + 13)}
        for w in windows:
            first.setdefault(w, i)
        want[i] = (i, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert by_id(queries.repeated_passages(spark, path)) == want and any(r[2] for r in want.values())


def test_packed_sequences(spark, folder):
    path, texts, _ = folder
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, path).collect()
    for i, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and (len(pieces) == 1 or len(ids) > 1024)
        for r in pieces:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    for places in ([(r.offset, r.length) for r in rows if r.sequence_id == s] for s in {r.sequence_id for r in rows}):
        assert sorted(places)[0][0] == 0 and sum(n for _, n in places) == max(o + n for o, n in places) <= 1024


def test_encoded_texts(spark, folder):
    path, texts, _ = folder
    library, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = (i, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))
    assert by_id(queries.encoded_texts(spark, path)) == want


def test_archived_pages(spark, folder):
    path, _, pages = folder
    kept, want = {body: i for i, body in pages if len(body) >= 1000}, {}
    for i, body in pages:
        other = kept.get(body, i)
        kind = ("response", None) if other == i else ("revisit", other)
        want[i] = (i, len(body), hashlib.sha1(body).hexdigest(), *kind, None)
    assert by_id(queries.archived_pages(spark, path)) == want and want[0][4] == 2


def test_each_quality_rule_can_reject(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    plain = [w for _ in range(40) for w in ("the", word(), "of", word())]
    texts = [" ".join(plain), " ".join(plain[:15]), " ".join(plain[:20] * 8), " ".join(w + "#" for w in plain), "\n".join([*plain[:8], *["the same line"] * 60])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.quality_verdicts(spark, str(tmp_path)).collect()}
    assert [got[i].kept for i in range(5)] == [True, False, False, False, False]
    assert [got[i].base_failed for i in range(4)] == [False, True, True, False] and got[3].n_symbols == len(plain)
    assert got[4].n_dup_lines == 59 + sum(n - 1 for n in Counter(plain[:8]).values())
