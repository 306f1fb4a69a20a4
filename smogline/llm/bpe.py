"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank gives every prefix of a word exactly one encoding, which ends in
one token.  So a word is encoded from left to right: an automaton lists the tokens that end at
each position, and the one that the pair rules allow after the last token before it is stored.
Following the stored tokens back from the end gives the ids, exactly those of the merge rules.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm.packing import byte_alphabet

#: Runs without white space; the separators \x1c to \x1f are white space to Python only.
CHUNKS = re.compile(r"[\S\x1c-\x1f]+").findall
#: How the vocabulary splits a chunk into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Chunks and token pairs a worker remembers; a table starts afresh when full.
MAX_CHUNKS, MAX_PAIRS = 800_000, 500_000
#: Stands for the end-of-word mark; no byte has this character.
END = "\n"


class Merges(dict):
    """The merge rules of a vocabulary: which token may follow which.

    As a dict it remembers, for pairs (left, right), whether their texts together are encoded
    as just these two tokens.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {(vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(pairs)}
        self.edges: dict[int, tuple[tuple[int, float], ...]] = {}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(pairs)}
        self.text = {i: t[0] + (END if t[1:] == suffix else "") for t, i in vocabulary.items() if i not in self.parts}
        for a, b in pairs:
            self.text[vocabulary[a + b]] = self.text[vocabulary[a]] + self.text[vocabulary[b]]

    def _edge(self, token: int, side: int) -> tuple[tuple[int, float], ...]:
        """The tokens inside ``token`` that stand at one edge while it is built up, each with the rank that ends it."""
        key = 2 * token + side
        if key not in self.edges:
            inner = self.parts.get(token)
            self.edges[key] = inner and ((inner[side], self.rank[inner]), *self._edge(inner[side], side)) or ()
        return self.edges[key]

    def _merge_across(self, left: int, right: int, until: float) -> bool:
        """Whether a merge joins the two texts before ``until``; of equal ranks the leftmost goes first."""
        rank_of, starts = self.rank.get, ((right, until), *self._edge(right, 0))
        for a, a_until in ((left, until), *self._edge(left, 1)):
            for b, b_until in starts:
                rank = rank_of((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return True
        return False

    def whole(self, token: int) -> bool:
        """Whether the token's text is encoded as the token itself."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return not self._merge_across(left, right, self.rank[left, right]) and self.whole(left) and self.whole(right)

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        fits = self[pair] = not self._merge_across(*pair, inf)
        return fits


class Encoder(dict):
    """Encodes texts; as a dict it remembers the ids of chunks as 32-bit bytes."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.suffix = END if model["end_of_word_suffix"] else ""
        self.words, self.letters = regex.compile(WORDS).findall, byte_alphabet()
        self.automaton = ahocorasick.Automaton()
        for token, text in self.merges.text.items():
            if self.merges.whole(token):
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()

    def word(self, word: str) -> list[int]:
        text = "".join([self.letters[b] for b in word.encode()]) + self.suffix
        last: list[int | None] = [None] * len(text)  # the one token that ends the prefix up to each character
        start = last.copy()
        fits = self.merges
        for end, (token, size) in self.automaton.iter(text):
            if last[end] is None:
                before = end - size
                if before < 0 or ((left := last[before]) is not None and fits[left, token]):
                    last[end], start[end] = token, before
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MAX_CHUNKS:
            self.clear()
        words = self.words(chunk)
        # A word on its own is a chunk too, so its ids serve all chunks that hold it.
        ids = array("i", self.word(words[0])).tobytes() if len(words) == 1 else b"".join([self[w] for w in words])
        self[chunk] = ids
        return ids

    def plain(self, text: str) -> bytes:
        # Letters are lower-cased one by one, so a capital sigma has one small form wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, CHUNKS(text)))

    def ids(self, text: str) -> bytes:
        """Ids of a text as native 32-bit bytes; the vocabulary's added tokens are recognised in it."""
        if self.added and any(t in text for t in self.added):
            parts = self.split_added(text)
            return b"".join(array("i", [self.added[p]]).tobytes() if p in self.added else self.plain(p) for p in parts)
        return self.plain(text)


_ENCODERS: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


def encode(documents: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, token_ids array<int>) of every whole text.

    The vocabulary must be byte-level BPE that composes characters, lower-cases and drops white
    space, as its file says.  A null or empty text has no tokens; null ids and repeated rows are
    encoded like any other row; further columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())
    chosen = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([chosen.schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(tokenizer.value).ids
        for batch in batches:
            found, first, size = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                found.append(ids_of(text.as_py()))
                size += len(found[-1])
                if size > 4_000_000 or row == len(batch):
                    ends = np.cumsum([0, *map(len, found)]) // 4
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, row - first), lists], names=schema.names)
                    found, first, size = [], row, 0

    return chosen.mapInArrow(encoded, schema)


def decode(tokens: DataFrame, tokenizer_file: str, *, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """All columns and ``text_col``: the tokens' texts joined by spaces, as a vocabulary without a decoder says.

    Null ids give an empty text; an id outside the vocabulary is an error.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    words = tokens.sparkSession.sparkContext.broadcast({i: t for t, i in vocabulary.items()})
    kept = [f for f in tokens.schema if f.name != text_col]
    schema = T.StructType([*kept, T.StructField(text_col, T.StringType())])
    at = [f.name for f in kept].index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = words.value.__getitem__
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [" ".join(map(word, ids or ())) for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return tokens.select([f.name for f in kept]).mapInArrow(decoded, schema)
