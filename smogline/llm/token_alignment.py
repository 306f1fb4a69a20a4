"""How the tokens of two vocabularies line up, and which pairs of tokens usually end together.

Both vocabularies cut the same bytes.  Where tokens of both end at one byte, a text falls into
groups that hold whole tokens of either side, and the two tokens that end there are linked.
How good a link is depends on the corpus: how often the pair is linked at all, and whether the
second token has a more frequent partner.

Texts are encoded once.  Each block of documents sorts its (pair, document) records into runs,
one for each radix part of the second side's ids, and stores them compressed.  Only the runs'
pairs and totals travel: a heap merges all runs of a part, ordered by the second side first, so
a pair's count and a token's maximum are known as soon as the merge has passed them and flow
back to every run in its own order.  The block then adds them up for its documents.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm.packing import ChunkIds
from smogline.session import written

#: White space and the word after it.  No token of either vocabulary spans the end of such a
#: chunk, but for those that join a word to a carriage return.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+(?:\r[^\S\x1c-\x1f]*[\S\x1c-\x1f]*)*|[^\S\x1c-\x1f]+").findall
JOINED = re.compile(r"[\S\x1c-\x1f][^\S\x1c-\x1f\r]")

#: Chunks a worker remembers, and how many of them the documents of one block may hold.
MAX_CHUNKS, BLOCK_CHUNKS = 300_000, 6_000_000
#: Text for each radix part, and entries of a run that are unpacked at a time.
PART_BYTES, SLICE = 100_000_000, 1 << 16


class Aligner(dict):
    """Numbers of text chunks, whose aligned groups and linked pairs are worked out once per distinct chunk."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        import sentencepiece

        self.encode = ChunkIds(byte_tokenizer).encode
        encoding = self.encode.__self__
        self.token_bytes = [encoding.decode_single_token_bytes(i) for i in range(encoding.max_token_value + 1)]
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)
        ]
        for p in names:
            if JOINED.search(p.replace("▁", " ")) or re.match("▁[^\\S\\x1c-\\x1f\r]", p):
                raise ValueError(f"piece {p!r} spans the end of a word, so words can't be aligned apart")
        self.sizes_of = [np.array(list(map(len, x))) for x in (self.token_bytes, self.piece_bytes)]
        # Each id as text, followed by what can come after it in a list of groups.
        self.words = [f"{i}{end}" for ids, ends in ((self.token_bytes, ",|"), (self.piece_bytes, ",;\n")) for end in ends for i in range(len(ids))]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.waiting: list[str] = []
        self.groups: list[str] = []
        self.sizes, self.first, self.pairs = np.empty((0, 3), np.int64), np.zeros(1, np.int64), np.empty(0, np.int64)
        self.broken: set[int] = set()

    def __missing__(self, chunk: str) -> int:
        self.waiting.append(chunk)
        number = self[chunk] = len(self)
        return number

    def align_waiting(self) -> None:
        """Align the chunks numbered since the last call."""
        sizes, pairs = [self.sizes], [self.pairs]
        for at in range(0, len(self.waiting), 4096):
            self._align(self.waiting[at : at + 4096], sizes, pairs)
        self.waiting = []
        self.sizes, self.pairs = np.concatenate(sizes), np.concatenate(pairs)
        self.first = np.append(0, np.cumsum(self.sizes[:, 2]))

    def _align(self, chunks: list[str], sizes: list, pairs: list) -> None:
        """Encode chunks as one text: each starts with white space, so no token spans two of them
        unless one ends with white space as well."""
        text = "".join(chunks)
        a, b = self.encode(text), self._pieces(text)
        data = text.encode()
        if b"".join(map(self.token_bytes.__getitem__, a)) == b"".join(map(self.piece_bytes.__getitem__, b)) == data:
            a, b = np.array(a), np.array(b)
            a_ends, b_ends = np.cumsum(self.sizes_of[0][a]), np.cumsum(self.sizes_of[1][b])
            ends = np.cumsum([len(c.encode()) for c in chunks])
            shared, a_at, b_at = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
            last = np.searchsorted(shared, ends)
            if (shared[np.minimum(last, len(shared) - 1)] == ends).all():
                counts = np.stack([np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, shared)], axis=1)
                sizes.append(np.diff(counts, axis=0, prepend=0))
                pairs.append(b[b_at] << 32 | a[a_at])
                # Codes into ``words``: an id of either side with the mark that follows it.
                a_codes, b_codes = a.copy(), b + 2 * len(self.token_bytes)
                a_codes[a_at] += len(self.token_bytes)
                b_codes[b_at] += len(self.piece_bytes)
                b_codes[b_at[last]] += len(self.piece_bytes)
                order = np.lexsort((
                    np.repeat([0, 1], [len(a), len(b)]),
                    np.concatenate([np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)]),
                ))
                codes = np.concatenate([a_codes, b_codes])[order]
                self.groups += "".join(map(self.words.__getitem__, codes.tolist())).split("\n")[:-1]
                return
        if len(chunks) == 1:
            self.broken.add(len(self.groups))
            self.groups.append("")
            sizes.append(np.zeros((1, 3), np.int64))
        else:
            half = len(chunks) // 2
            self._align(chunks[:half], sizes, pairs)
            self._align(chunks[half:], sizes, pairs)

    def _pieces(self, text: str) -> list[int]:
        """Piece ids of exactly ``text``; the library puts a space before what it encodes."""
        if text[0] == " ":
            return self.pieces.encode(text[1:]) or [self.pieces.piece_to_id("▁")]
        return self.pieces.encode(text)[1:]


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(files: tuple[str, bytes]) -> Aligner:
    """The worker's chunk tables, kept between tasks."""
    key = hash(files)
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*files)
    return _ALIGNERS[key]


def _pack(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def pair_records(aligner: Aligner, chunks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, document, times) for the chunk numbers of each document, ordered by pair and document."""
    n_chunks = len(aligner)
    document = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
    keys, times = np.unique(document * n_chunks + np.concatenate([*chunks, np.empty(0, np.int64)]), return_counts=True)
    document, chunk = np.divmod(keys, max(n_chunks, 1))
    n = aligner.sizes[chunk, 2]
    of = np.repeat(np.arange(len(chunk)), n)
    pairs = aligner.pairs[np.arange(len(of)) + np.repeat(aligner.first[chunk] - np.cumsum(n) + n, n)]
    document, times = document[of], times[of]
    order = np.argsort(pairs, kind="stable")  # documents stay in order
    pairs, document, times = pairs[order], document[order], times[order]
    new = np.flatnonzero(np.append(True, (np.diff(pairs) != 0) | (np.diff(document) != 0))[: len(pairs)])
    return pairs[new], document[new], np.add.reduceat(times, new) if len(new) else times


def runs_of(pairs: np.ndarray, document: np.ndarray, times: np.ndarray, n_parts: int) -> Iterator[dict]:
    """The records of each radix part as a compressed run: its pairs and totals, and their documents."""
    part = (pairs >> 32) % n_parts
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        at = order[a:b]
        first = np.flatnonzero(np.append(True, np.diff(pairs[at]) != 0))
        yield {
            "part": number,
            "pairs": _pack(pairs[at][first], np.int64),
            "totals": _pack(np.add.reduceat(times[at], first), np.int64),
            "lengths": _pack(np.diff(first, append=len(at)), np.uint32),
            "documents": _pack(document[at], np.uint32),
            "times": _pack(times[at], np.uint32),
        }


def _entries(run: int, pairs: bytes, totals: bytes) -> Iterator[tuple[int, int, int]]:
    """(pair, run, total) of one run, unpacked slice by slice."""
    with zstandard.ZstdDecompressor().stream_reader(pairs) as p, zstandard.ZstdDecompressor().stream_reader(totals) as t:
        while data := p.read(8 * SLICE):
            for pair, total in zip(np.frombuffer(data, np.int64).tolist(), np.frombuffer(t.read(len(data)), np.int64).tolist()):
                yield pair, run, total


def count_pairs(part: pa.Table) -> pa.Table:
    """For each run of a part the corpus-wide count of its pairs, and the highest of each second token."""
    runs = zip(part.column("pairs"), part.column("totals"))
    merged = heapq.merge(*(_entries(k, p.as_py(), t.as_py()) for k, (p, t) in enumerate(runs)))
    counts, highest = [[] for _ in range(len(part))], [[] for _ in range(len(part))]
    for _, of_token in groupby(merged, lambda entry: entry[0] >> 32):
        most, holders = 0, set()
        for _, same in groupby(of_token, itemgetter(0)):
            same = list(same)
            count = sum(map(itemgetter(2), same))
            most = max(most, count)
            for _, run, _ in same:
                counts[run].append(count)
                holders.add(run)
        for run in holders:
            highest[run].append(most)
    return pa.table({
        "block": part.column("block"), "part": part.column("part"),
        "counts": pa.array([_pack(np.array(c), np.int64) for c in counts], pa.binary()),
        "highest": pa.array([_pack(np.array(c), np.int64) for c in highest], pa.binary()),
    })


def align(
    documents: DataFrame, byte_tokenizer_file: str, piece_model_file: str, *,
    id_col: str = "doc_id", text_col: str = "text", with_groups: bool = True,
) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B) in every whole text.

    Returns (``id_col``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, groups), one row
    for each document.  A encodes a space and the text, as B does by itself; special tokens count
    as plain text.  ``groups`` lists the ids of both sides between shared token ends, as in
    ``a1,a2|b1;a3|b2,b3``; without ``with_groups`` only its SHA-256 is returned.  A pair's count
    is how many links the corpus has of it: ``count_sum`` adds the counts of a document's links,
    and ``n_best`` counts the links whose B token has no partner with a higher count.

    A text that is null or empty, or whose bytes a vocabulary can't give back, has no tokens: all
    numbers are 0 and groups and digest are empty.  Null ids and repeated rows are documents like
    any other; further columns are ignored.
    """
    spark = documents.sparkSession
    with open(byte_tokenizer_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    chosen = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n_bytes = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 << int(max(2 * spark.sparkContext.defaultParallelism, n_bytes // PART_BYTES)).bit_length()

    longs = ["n_a", "n_b", "n_groups", "n_links"]
    stored = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("place", T.IntegerType()), chosen.schema["id"],
        *(T.StructField(c, T.LongType()) for c in longs),
        T.StructField("groups_sha256", T.StringType()), T.StructField("groups", T.StringType()),
        T.StructField("part", T.IntegerType()),
        *(T.StructField(c, T.BinaryType()) for c in ("pairs", "totals", "lengths", "documents", "times")),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(files.value), TaskContext.get().partitionId() << 32
        schema, chunks, n_held = None, [], 0

        def flush() -> pa.RecordBatch:
            runs = list(runs_of(*pair_records(aligner, chunks), n_parts))
            return pa.RecordBatch.from_pylist([{"block": block, **run} for run in runs], schema)

        for batch in batches:
            schema = schema or pa.schema([
                ("block", pa.int64()), ("place", pa.int32()), ("id", batch.schema.field(0).type), *((c, pa.int64()) for c in longs),
                ("groups_sha256", pa.string()), ("groups", pa.string()), ("part", pa.int32()),
                *((c, pa.binary()) for c in ("pairs", "totals", "lengths", "documents", "times")),
            ])
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [np.fromiter(map(aligner.__getitem__, CHUNKS(" " + t) if t else []), np.int64) for t in part.column(1).to_pylist()]
                aligner.align_waiting()
                if aligner.broken:
                    found = [f if aligner.broken.isdisjoint(f.tolist()) else f[:0] for f in found]
                groups = [";".join(map(aligner.groups.__getitem__, f.tolist())) for f in found]
                n_a, n_b, n_groups = np.stack([aligner.sizes[f].sum(axis=0) for f in found]).T
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                known = {
                    "block": np.full(len(part), block), "place": np.arange(len(part)) + len(chunks), "id": part.column(0),
                    "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_groups, "groups_sha256": digests,
                } | ({"groups": groups} if with_groups else {})
                empty = pa.nulls(len(part))
                yield pa.RecordBatch.from_arrays([
                    known["id"] if f.name == "id" else pa.array(known[f.name], f.type) if f.name in known else empty.cast(f.type) for f in schema
                ], schema=schema)
                chunks += found
                n_held += sum(map(len, found))
                if n_held >= BLOCK_CHUNKS or len(aligner) >= MAX_CHUNKS:
                    yield flush()
                    block, chunks, n_held = block + 1, [], 0
                    if len(aligner) >= MAX_CHUNKS:
                        aligner.forget()
        if chunks:
            yield flush()

    encoded = written(chosen.mapInArrow(encode, stored), "aligned-texts")
    runs = encoded.where("part is not null")
    counted = runs.select("block", "part", "pairs", "totals").groupBy("part").applyInArrow(
        count_pairs, "block long, part int, counts binary, highest binary"
    )

    def add_up(block: pa.Table, counted: pa.Table) -> pa.Table:
        is_run = block.column("part").is_valid()
        texts, runs = block.filter(pa.compute.invert(is_run)), block.filter(is_run)
        best, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        answers = {r["part"]: r for r in counted.to_pylist()}
        for run in runs.select(["part", "pairs", "lengths", "documents", "times"]).to_pylist():
            second = _unpack(run["pairs"], np.int64) >> 32
            counts, highest = (_unpack(answers[run["part"]][c], np.int64) for c in ("counts", "highest"))
            is_best = counts == highest[np.cumsum(np.diff(second, prepend=second[0]) != 0)]
            lengths, document, times = (_unpack(run[c], np.uint32) for c in ("lengths", "documents", "times"))
            np.add.at(total, document, times * np.repeat(counts, lengths))
            np.add.at(best, document, times * np.repeat(is_best, lengths))
        place = texts.column("place").to_numpy()
        out = {c: texts.column(c) for c in ["id", *longs]}
        return pa.table(out | {
            "n_best": pa.array(best[place]), "count_sum": pa.array(total[place]),
            "groups_sha256": texts.column("groups_sha256"), "groups": texts.column("groups"),
        })

    done = T.StructType([
        chosen.schema["id"], *(T.StructField(c, T.LongType()) for c in [*longs, "n_best", "count_sum"]),
        T.StructField("groups_sha256", T.StringType()), T.StructField("groups", T.StringType()),
    ])
    summed = encoded.drop("totals").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(add_up, done)
    summed = summed.withColumnRenamed("id", id_col)
    return summed if with_groups else summed.drop("groups")
