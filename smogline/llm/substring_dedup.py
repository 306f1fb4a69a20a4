"""Remove passages that repeat across documents, whatever their position.

A passage repeats when ``window`` consecutive words also occur in a document with a smaller
id.  Finding them by hashing every window would move a digest for every word of the corpus.
Instead short anchors are hashed only where the word position modulo ``PERIOD`` is in a
difference cover: for any two positions some shift under ``PERIOD`` brings both into the cover,
so two equal windows always share an anchor at covered positions.  Only windows around anchors
that two blocks of documents share are then compared by their own digests.

The corpus is copied once into a table bucketed by block; each step reads it there without
moving the texts again and exchanges compact arrays of hashes, in which a passage counts once
for each block, however many documents hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.session import scratch_path, table_name

#: {0, 1, 3} is a difference cover of the integers modulo 7: every remainder is a difference of two members.
PERIOD, COVER = 7, (0, 1, 3)
#: Text that one block of documents should hold.
BLOCK_BYTES = 10_000_000
#: Text for each share of the hashes: about 8 million anchors of 4 bytes.
SHARE_BYTES = 100_000_000
#: Bytes whose words are hashed at a time; a slice ends with a word.
SLICE_BYTES = 1 << 20

NO_ID = np.iinfo(np.int64).max
SPACE = re.compile(rb"[\x20\x09-\x0d]")
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: A random number for each byte value, and the odd base of the polynomial over a word's bytes.
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, base, np.uint64))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word: its bytes' values times powers of a base, summed modulo 2**64.

    Sums over all bytes of a slice give the words' sums as differences, so no word is visited
    on its own; dividing by the power at its start makes the hash independent of the place.
    """
    starts, hashes, at = [], [], 0
    while at < len(data):
        space = SPACE.search(data, at + SLICE_BYTES)
        end = space.start() if space else len(data)
        part = np.frombuffer(data, np.uint8, end - at, at)
        size = 1 << max(20, int(len(part)).bit_length())  # few sizes, so that powers are kept
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * _powers(BASE, size)[: len(part)], out=sums[1:])
        edges = np.flatnonzero(np.diff(IS_SPACE[part], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        value = (sums[last] - sums[first]) * _powers(pow(BASE, -1, 2**64), size)[first]
        starts.append(first + at)
        hashes.append((value ^ (value >> np.uint64(31))) * np.uint64(0x94D049BB133111EB))
        at = end
    return np.concatenate([*starts, np.empty(0, np.int64)]), np.concatenate([*hashes, np.empty(0, np.uint64)])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        # Each place has its own odd factor, so the order of the words counts.
        out += words[k : k + n] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64))
        out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


class Block:
    """The documents of one block as arrays over all their words, smallest id first."""

    def __init__(self, documents: pa.Table, window: int):
        ids = documents.column("id").fill_null(NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.documents, self.ids, self.window = documents.take(pa.array(order)), ids[order], window
        texts = [t.as_py() for t in self.documents.column("text")]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])  # of each text when joined by spaces
        starts, self.words = word_hashes(b" ".join(texts))
        self.ends = np.searchsorted(starts, begins[1:])
        self.n_words = np.diff(self.ends, prepend=0)
        self.document = np.repeat(np.arange(len(texts)), self.n_words)  # of each word
        self.starts_at = starts - begins[self.document]  # of each word in its text
        self.place = np.arange(len(self.words)) - (self.ends - self.n_words)[self.document]

    def left_of(self, document: int, gone: np.ndarray) -> bytes:
        """A text without the words marked in ``gone`` and the white space after them."""
        text, words = self.documents.column("text")[document].as_py(), slice(self.ends[document] - self.n_words[document], self.ends[document])
        cuts = np.append(self.starts_at[words], len(text))
        changes = np.flatnonzero(np.diff(gone[words], prepend=True, append=True))
        return b"".join(text[cuts[a] : cuts[b]] for a, b in zip(changes[::2], changes[1::2]))

    def starts(self, width: int) -> np.ndarray:
        """Positions at which ``width`` words of one document begin."""
        return np.flatnonzero(self.place + width <= self.n_words[self.document])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors at covered positions."""
        width = self.window - PERIOD + 1
        at = self.starts(width)
        at = at[np.isin(self.place[at] % PERIOD, COVER)]
        return at, window_hashes(self.words, width)[at] if len(at) else np.empty(0, np.uint64)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        at = self.starts(self.window)
        return at, window_hashes(self.words, self.window)[at] if len(at) else np.empty(0, np.uint64)

    def windows_around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those windows that hold one of the anchors at the given positions."""
        change = np.zeros(len(self.words) + 1, np.int64)
        first = np.maximum(anchors - PERIOD + 1, anchors - self.place[anchors])
        np.add.at(change, first, 1)
        np.add.at(change, anchors + 1, -1)
        near = np.cumsum(change) > 0
        at, hashes = self.windows()
        return at[near[at]], hashes[near[at]]


def _shares(hashes: np.ndarray, n: int) -> np.ndarray:
    """The share, 0 to n - 1, that compares each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _split(shares: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in an ordered array."""
    cuts = np.flatnonzero(np.diff(shares)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shares)]):
        if b > a:
            yield int(shares[a]), slice(a, b)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in column] or [np.empty(0, kind)])


def shared_anchors(share: pa.Table) -> pa.Table:
    """For each block, its anchor hashes that another block has too."""
    parts = [np.frombuffer(x.as_py(), np.uint32) for x in share.column("hashes")]
    ordered = np.sort(np.concatenate(parts))
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = [p[_within(p, repeated)] for p in parts]
    return pa.table({
        "block": share.column("block"),
        "share": share.column("share"),
        "hashes": pa.array([f.tobytes() for f in found], pa.binary()),
    }).filter(pa.array([len(f) > 0 for f in found]))


def earlier_windows(share: pa.Table) -> pa.Table:
    """For each block, the window digests that a document with a smaller id has in another block."""
    digests, ids = _joined(share.column("hashes"), np.uint64), _joined(share.column("ids"), np.int64)
    order = np.lexsort((ids, digests))
    first = np.ones(len(order), bool)
    first[1:] = digests[order][1:] != digests[order][:-1]
    smallest = np.empty_like(ids)
    smallest[order] = ids[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
    later = smallest < ids
    ends = np.cumsum([len(x.as_py()) // 8 for x in share.column("hashes")])
    found = [digests[a:b][later[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
    return pa.table({"block": share.column("block"), "hashes": pa.array(found, pa.binary())}).filter(
        pa.array([len(f) > 0 for f in found])
    )


def remove_repeats(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 13, carried_col: str | None = None
) -> DataFrame:
    """(``id_col``, text, n_words long, n_removed long): each whole text without repeated passages.

    A column named by ``carried_col``, which may be a struct, follows as it is.

    Words are runs of anything but ASCII white space.  A word goes if one of the windows of
    ``window`` words over it also starts in a document with a smaller id; all windows are judged
    on the texts as given.  Words that stay keep the white space after them, and a text that
    loses nothing stays as it is.  ids must be integers.  A null id counts as larger than any
    other; rows with equal ids don't take from each other.  A null text is empty.  Further
    columns are ignored.

    Windows are compared by 64-bit digests, and only where a second, independent hash of an
    anchor inside them agreed as well.
    """
    if window < PERIOD:
        raise ValueError(f"a window must have at least {PERIOD} words")
    spark = documents.sparkSession
    chosen = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        *([F.col(carried_col).alias("carried")] if carried_col else []),
    )
    n_bytes = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    n_blocks = max(2 * cores, n_bytes // BLOCK_BYTES)
    n_buckets = int(min(n_blocks, 50_000))
    n_shares = int(max(2 * cores, n_bytes // SHARE_BYTES))

    path = scratch_path(spark, "text-blocks")
    name = table_name(path)
    # Rows without an id are spread by their text.
    block = F.pmod(F.hash(F.coalesce("id", F.xxhash64("text"))), F.lit(n_blocks)).alias("block")
    (
        chosen.select("*", block).repartition(n_buckets, "block")
        .write.format("parquet").option("compression", "zstd").option("path", path)
        .bucketBy(n_buckets, "block").saveAsTable(name)
    )
    blocks = spark.table(name).select("id", "text", "block").groupBy("block")

    def send_anchors(documents: pa.Table) -> pa.Table:
        hashes = np.unique(Block(documents, window).anchors()[1])
        parts = list(_split(_shares(hashes, n_shares)))
        return pa.table({
            "share": pa.array([s for s, _ in parts], pa.int32()),
            "block": pa.array([documents.column("block")[0].as_py()] * len(parts), pa.int32()),
            "hashes": pa.array([np.unique(hashes[at].astype(np.uint32)).tobytes() for _, at in parts], pa.binary()),
        })

    def send_windows(documents: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"share": [], "hashes": [], "ids": []}
        if len(documents) and len(anchors):
            block = Block(documents, window)
            at, hashes = block.anchors()
            shared = [
                (np.uint64(s) << np.uint64(32)) | np.frombuffer(h, np.uint32).astype(np.uint64)
                for s, h in zip(anchors.column("share").to_pylist(), anchors.column("hashes").to_pylist())
            ]
            keys = (_shares(hashes, n_shares) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
            at, digests = block.windows_around(at[_within(keys, np.sort(np.concatenate(shared)))])
            digests, first = np.unique(digests, return_index=True)  # the first has the smallest id
            ids = block.ids[block.document[at[first]]]
            for share, part in _split(_shares(digests, n_shares)):
                out["share"].append(share)
                out["hashes"].append(digests[part].tobytes())
                out["ids"].append(ids[part].tobytes())
        number = documents.column("block")[0].as_py() if len(documents) else None
        return pa.table({
            "share": pa.array(out["share"], pa.int32()),
            "block": pa.array([number] * len(out["share"]), pa.int32()),
            "hashes": pa.array(out["hashes"], pa.binary()),
            "ids": pa.array(out["ids"], pa.binary()),
        })

    def cut(documents: pa.Table, earlier: pa.Table) -> pa.Table:
        block = Block(documents, window)
        at, digests = block.windows()
        _, first, which = np.unique(digests, return_index=True, return_inverse=True)
        ids = block.ids[block.document[at]]
        repeated = at[(ids[first][which] < ids) | _within(digests, np.sort(_joined(earlier.column("hashes"), np.uint64)))]
        change = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        n_removed = np.bincount(block.document[gone], minlength=len(block.ids))
        texts = [
            block.left_of(at, gone) if n else text.as_py() for at, (text, n) in enumerate(zip(block.documents.column("text"), n_removed))
        ]
        out = {
            "id": block.documents.column("id"),
            "text": pa.array(texts, pa.binary()),
            "n_words": pa.array(block.n_words),
            "n_removed": pa.array(n_removed.astype(np.int64)),
        }
        return pa.table(out | ({"carried": block.documents.column("carried")} if carried_col else {}))

    sent = blocks.applyInArrow(send_anchors, "share int, block int, hashes binary")
    shared = sent.groupBy("share").applyInArrow(shared_anchors, "block int, share int, hashes binary")
    windows = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        send_windows, "share int, block int, hashes binary, ids binary"
    )
    earlier = windows.groupBy("share").applyInArrow(earlier_windows, "block int, hashes binary")
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("text", T.BinaryType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        *(f for f in spark.table(name).schema if f.name == "carried"),  # as stored: all fields may be null
    ])
    whole = spark.table(name).groupBy("block")
    done = whole.cogroup(earlier.groupBy("block")).applyInArrow(cut, schema)
    return done.select(
        F.col("id").alias(id_col), F.col("text").cast("string").alias("text"), "n_words", "n_removed",
        *([F.col("carried").alias(carried_col)] if carried_col else []),
    )
