"""Pack tokenised documents into fixed-length training sequences.

``token_pieces`` turns documents into pieces of at most ``capacity`` token ids, and ``pack``
places pieces into sequences by bounded-space best fit: a fixed number of sequences stays open,
indexed by free space in a bitset, a piece goes where it leaves the least room, and when too
many are open the fullest closes first.

Every task packs its own share of the pieces, so nothing is gathered; the sequences it leaves
partly filled are the only loss against one global packing.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split rule of byte-level BPE vocabularies of this kind, as their format defines it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space and the word after it.  No token spans the end of such a chunk, so chunks can be
#: encoded apart.  The four separators \x1c to \x1f are white space to Python only.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+").findall

#: Chunks a worker remembers; the table starts afresh when full, so its memory is bounded.
MAX_CHUNKS = 1_000_000


class ChunkIds(dict):
    """Token ids of text chunks as little-endian 32-bit bytes, worked out once per distinct chunk."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.whole = Tokenizer.from_str(tokenizer_json)
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        vocabulary = {w: i for w, i in spec["model"]["vocab"].items() if w not in self.added}
        ranks = {bytes(byte_of[c] for c in w): i for w, i in vocabulary.items()}
        self.encode = tiktoken.Encoding(
            "chunks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MAX_CHUNKS:
            self.clear()
        ids = self[chunk] = _as_bytes(self.encode(chunk))
        return ids

    def of(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return _as_bytes(self.whole.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, CHUNKS(text)))


def _as_bytes(ids: list[int]) -> bytes:
    out = array("I", ids)
    if array("I", [1]).tobytes()[0] != 1:
        out.byteswap()
    return out.tobytes()


def _narrowed(ids: bytes, id_bytes: int) -> bytes:
    """32-bit ids in ``id_bytes`` bytes each; an id that doesn't fit is an error."""
    if id_bytes == 4:
        return ids
    wide = np.frombuffer(ids, "<u4")
    if wide.max(initial=0) >= 1 << 8 * id_bytes:
        raise ValueError(f"token id {wide.max()} needs more than {id_bytes} bytes")
    return wide.astype(f"<u{id_bytes}").tobytes()


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, those from 256 on for the other 68 values, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


_CHUNKS_OF: dict[int, ChunkIds] = {}


def _chunk_ids(tokenizer_json: str) -> ChunkIds:
    """The worker's chunk table, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _CHUNKS_OF:
        _CHUNKS_OF[key] = ChunkIds(tokenizer_json)
    return _CHUNKS_OF[key]


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    id_bytes: int = 4,
) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``capacity`` ids.

    Returns (``id_col``, piece int, start long, length long, ids_crc32 long, token_ids binary),
    the ids as little-endian unsigned integers of ``id_bytes`` bytes: 4, 2 for vocabularies of up
    to 65,536 entries, or 0 to leave them out where only the layout is planned.  The checksum is
    always of 32-bit ids.  A document is its text's ids and then ``end_id``.
    Only documents over ``capacity`` are cut; their first piece takes the remainder, so all
    later ones are full.  A null or empty text is a document of ``end_id`` alone; null ids and
    repeated rows are packed like any other row; further columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())
    end = _as_bytes([end_id])
    if id_bytes not in (0, 2, 4):
        raise ValueError("token ids take 2 or 4 bytes, or 0 to leave them out")
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["id"].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("token_ids", T.BinaryType())] if id_bytes else []),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _chunk_ids(tokenizer.value)
        for batch in batches:
            rows, piece, start, length, checksum, data, size = [], [], [], [], [], [], 0
            ids, texts = batch.column(0), batch.column(1)

            def flush() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(checksum, pa.int64()), *([pa.array(data, pa.binary())] if id_bytes else [])],
                    names=schema.names,
                )

            for row, text in enumerate(texts):
                tokens = ids_of.of(text.as_py() or "") + end
                n = len(tokens) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    checksum.append(crc32(tokens[4 * a : 4 * b]))
                    if id_bytes:
                        data.append(_narrowed(tokens[4 * a : 4 * b], id_bytes))
                size += len(tokens) if id_bytes else 0
                if size > 8_000_000:
                    yield flush()
                    rows, piece, start, length, checksum, data, size = [], [], [], [], [], [], 0
            if rows:
                yield flush()

    return chosen.mapInArrow(cut, schema)


class OpenSequences:
    """Sequences that still take pieces, found by free space."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.sizes = 0  # bit f is set while a sequence with f free places is open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest open sequence that has room, else a new one."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens can't go into a sequence of {self.capacity}")
        fitting = self.sizes >> length
        if fitting:
            free = length + _lowest_bit(fitting)
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if free > length:
            if self.n_open == self.most:
                self._take(_lowest_bit(self.sizes))
            self.by_free[free - length].append(sequence)
            self.sizes |= 1 << (free - length)
            self.n_open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.sizes ^= 1 << free
        self.n_open -= 1
        return sequence


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack(
    pieces: DataFrame,
    *,
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
    length_col: str = "length",
    capacity: int = 1024,
    open_sequences: int = 8192,
) -> DataFrame:
    """Place pieces into sequences of ``capacity``: all columns plus sequence_id and offset.

    Pieces are dealt out by a hash of ``key_cols`` into partitions that adaptive execution sizes
    by volume, then packed in the order they arrive, each Arrow batch from long to short, which
    leaves small pieces to fill the gaps.  Rows with equal keys are packed each on its own.
    Lengths must be 1 to ``capacity``; an empty input gives an empty result.
    """
    schema = T.StructType([
        *[f for f in pieces.schema if f.name not in ("sequence_id", "offset")],
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    kept = [f.name for f in schema][:-2]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            order = pa.compute.sort_indices(batch, sort_keys=[(length_col, "descending")])
            batch = batch.take(order)
            places = [space.place(n) for n in batch.column(length_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
                names=schema.names,
            )

    dealt = pieces.select(*kept).repartition(*[F.col(c) for c in key_cols])
    # A fixed order within each partition makes a repeated task give the same sequences.
    ordered = dealt.sortWithinPartitions(F.xxhash64(*key_cols), *key_cols)
    return ordered.mapInArrow(fill, schema)
