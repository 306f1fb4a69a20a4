"""Alignment of two vocabularies against the tokenizers' own libraries and brute-force counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tiktoken

from smogline.llm import packing, token_alignment

ODD = "aab bcdeéßtheing'’sStT12½Ⅷ<|>s/0x4\x1c\x85\xa0　\n\t\r ;);\r\n  é한字🙂##.,-_\x00"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(texts):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = packing.ChunkIds(f.read()).encode  # compared with the tokenizers library in its own test
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    of_piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    rows, links = [], []
    for text in texts:
        a, b = (encode(" " + text), pieces.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [encode.__self__.decode_single_token_bytes(i) for i in a], [of_piece(i) for i in b]
        if b"".join(b_bytes) != (" " + (text or "")).encode():
            a = b = []
        a_ends, b_ends = ({e: k for k, e in enumerate(accumulate(map(len, x)), 1)} for x in (a_bytes, b_bytes))
        shared = sorted(a_ends.keys() & b_ends.keys()) if a else []
        cuts = [(0, 0), *((a_ends[e], b_ends[e]) for e in shared)]
        groups = ";".join(
            ",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])) for (i, j), (k, m) in zip(cuts, cuts[1:])
        )
        links.append([(a[k - 1], b[m - 1]) for k, m in cuts[1:]])
        rows.append([len(a), len(b), len(shared), len(shared), groups])
    counts = Counter(p for found in links for p in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*r, sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found)) for r, found in zip(rows, links)]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CHUNKS": 300}, {"MAX_CHUNKS": 200}])
def test_alignment(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    rng = random.Random(9)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randint(1, 80))) for _ in range(300)]
    texts += [" ".join(rng.choice(["the", "Theory", "of", "wordings", "naïve"]) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "  ", " a ", "\n", "\r", "a▁b", "<s> </s> <|endoftext|> <0x41>", "a" * 3000, "the end " * 900, "x;\r\n\r\ny", texts[5], texts[5]]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    got = {r.doc_id: r for r in token_alignment.align(rows, *files).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == want, repr(texts[i])
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.n_a else "")
    digests = token_alignment.align(rows, *files, with_groups=False)
    assert "groups" not in digests.columns and digests.where("n_a = 0 and groups_sha256 = ''").count() >= 3
    assert token_alignment.align(rows.where("doc_id < 0"), *files).count() == 0
