"""Packing and encoding against the tokenizers library."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from smogline.llm import bpe, packing

ODD = "aab bcdeéßΣσςİıǅ'’sStTlL1²½Ⅷ٣<|>endofstartoftext\x1c\x1f\x85\xa0​　\n\t é한글漢字🙂🏽!!##.,-_/\\</w>"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(ODD) for _ in range(rng.randint(1, 60))) for _ in range(600)]
    return [*made, None, "", "a" * 5000, "the end " * 900, "<|endoftext|> is <|startoftext|>", *("a" * k for k in range(1, 20))]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding(spark, texts):
    file = vocabulary("word_bpe_49k.json")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(rows, file), file).collect()}
    library = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].token_ids, got[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_packing(spark, texts):
    file = vocabulary("byte_bpe_50k.json")
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    got = packing.pack(packing.token_pieces(rows, file, capacity=64), capacity=64).collect()
    library, documents, sequences = Tokenizer.from_file(file), {}, {}
    for r in got:
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, array("I", r.token_ids).tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(documents[i])
        assert sum((p[3] for p in pieces), []) == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(p[2] == 64 for p in pieces[1:]) and [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:k]) for k in range(len(pieces))]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1


def test_open_sequences_are_bounded_and_the_fullest_closes():
    space = packing.OpenSequences(10, 2, 0)
    assert [space.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # opening 2 closes 1
    assert space.n_open == 2 and space.place(3) == (0, 6) and space.place(2) == (2, 8)
    with pytest.raises(ValueError):
        space.place(11)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(rows, vocabulary("byte_bpe_50k.json"))).count() == 0
    assert bpe.encode(rows, vocabulary("word_bpe_49k.json")).count() == 0
