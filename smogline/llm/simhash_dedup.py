"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Documents whose 64-bit fingerprints differ in few bits are linked, directly or in chains.  A
vantage-point tree over a bounded sample splits the space of fingerprints into shards: each
node keeps a point and a radius, and a fingerprint goes inside or outside by its Hamming
distance to the point.  By the triangle inequality two fingerprints within ``reach`` bits can
only be parted when the inner one lies within ``reach`` of the radius, so just those are sent
to both sides, and every pair meets in some shard.  Inside a shard the same rule narrows the
search down to small blocks, which are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.operators.components import connected_components
from smogline.session import written

#: Distinct fingerprints that one shard should hold.
SHARD_SIZE = 20_000
#: The tree on the driver has at most so many shards; beyond that shards grow, at 16 bytes a row.
MAX_SHARDS = 8192
#: Sampled fingerprints for each shard when the tree is built.
SAMPLE_PER_SHARD = 40
#: Blocks of so many fingerprints are compared in full.
BLOCK = 192
#: From this size on, a block that no split makes smaller is linked through its fingerprints' neighbours.
DENSE = 2048
#: The neighbours of so many fingerprints are held at a time.
AT_ONCE = 250_000


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half the XXH64 of its shingles.

    A-Z are lower-cased and words split at ASCII white space.  A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, n, 65_536):
        part = words[at : at + 65_536 + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(``id_col``, fingerprint long) of every whole text; the long holds the 64 bits, so it may be negative."""
    chosen = documents.select(F.col(id_col), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    schema = T.StructType([chosen.schema[0], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return chosen.mapInArrow(hashed, schema)


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def best_split(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that leave the smaller larger side, or None if no split helps.

    Fingerprints at a distance under the radius lie inside; those from ``radius - reach`` on
    are needed outside.
    """
    best, least = None, 0.9 * len(points)
    for point in rng.choice(points, min(8, len(points)), replace=False):
        upto = np.cumsum(np.bincount(distances(points, point), minlength=65))
        for radius in range(1, 65):
            inside = upto[radius - 1]
            outside = len(points) - (upto[radius - reach - 1] if radius > reach else 0)
            if max(inside, outside) < least:
                best, least = (point, radius), max(inside, outside)
    return best


class VantageTree:
    """Splits fingerprints into shards so that any two within ``reach`` bits share one."""

    def __init__(self, sample: np.ndarray, reach: int, leaf_size: int, seed: int = 7):
        self.reach, self.n_leaves = reach, 0
        self.rng = np.random.default_rng(seed)
        self.root = self._grow(sample, leaf_size)
        del self.rng

    def _grow(self, points: np.ndarray, leaf_size: int):
        split = best_split(points, self.reach, self.rng) if len(points) > leaf_size else None
        if split is None:
            self.n_leaves += 1
            return self.n_leaves - 1
        d = distances(points, split[0])
        inside, outside = points[d < split[1]], points[d >= split[1] - self.reach]
        return (*split, self._grow(inside, leaf_size), self._grow(outside, leaf_size))

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that some points reach, with their positions."""
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            point, radius, inside, outside = node
            d = distances(points[rows], point)
            waiting += [(inside, rows[d < radius]), (outside, rows[d >= radius - self.reach])]


def nearest_labels(points: np.ndarray, reach: int) -> np.ndarray:
    """For each point the first position in its chain of neighbours within ``reach`` bits."""
    labels = np.arange(len(points))
    while True:
        before = labels
        labels = np.empty_like(before)
        for at in range(0, len(points), 1024):
            near = np.bitwise_count(points[at : at + 1024, None] ^ points[None, :]) <= reach
            labels[at : at + 1024] = np.where(near, before, len(points)).min(axis=1)
        if (labels == before).all():
            return labels


def links_of_dense(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) that join all distinct points within two bits, directly or in chains.

    Two such points share a neighbour at a distance of at most one bit from both, so it is enough
    to join the points around each neighbour: 65 for each point, however dense the block is.
    """
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    a, b = [], []
    passes = 1 + len(points) // AT_ONCE  # neighbours are dealt out by their hash, so memory is bounded
    for k in range(passes):
        found = [(points ^ f, np.arange(len(points))) for f in flips]
        if passes > 1:
            chosen = [(n * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(passes) == k for n, _ in found]
            found = [(n[c], at[c]) for (n, at), c in zip(found, chosen)]
        near, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(near, kind="stable")
        near, at = near[order], at[order]
        same = np.flatnonzero(near[1:] == near[:-1])
        a.append(at[same])
        b.append(at[same + 1])
    links = np.unique(np.sort(np.stack([np.concatenate(a), np.concatenate(b)]), axis=0), axis=1)
    return links[1], links[0]


def links_within(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) that join all distinct points within ``reach`` bits, directly or in chains.

    Few links are given for each point, however many neighbours it has.
    """
    a, b = [], []
    for _, rows in VantageTree(points, reach, BLOCK).shards(points):
        if len(rows) >= DENSE and reach == 2:
            first, second = links_of_dense(points[rows])
            a.append(rows[first])
            b.append(rows[second])
            continue
        first = rows[nearest_labels(points[rows], reach)]
        linked = first != rows
        a.append(rows[linked])
        b.append(first[linked])
    return np.concatenate([*a, np.empty(0, np.int64)]), np.concatenate([*b, np.empty(0, np.int64)])


def near_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(``id_col``, fingerprint long, component_id): one row for each document.

    component_id is the smallest id reachable over links of at most ``max_bits`` differing
    bits, the document's own included.  Texts without words share fingerprint 0 and are linked
    like any others.  Rows with equal ids or a null id are grouped by their text like the rest;
    a component without any id has a null component_id.  Further columns are ignored.
    """
    marks = written(fingerprints(documents, id_col=id_col, text_col=text_col, shingle_words=shingle_words), "fingerprints")
    # From here on each distinct fingerprint counts once, so copies of a text cost nothing.
    distinct = written(marks.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    components = connected_components(_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = written(distinct.join(components, "fingerprint"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    alone = distinct.join(components, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    named = written(linked.join(smallest, "component").select("fingerprint", "component_id").unionByName(alone), "fingerprint-components")
    return marks.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits``."""
    n = distinct.count()
    n_shards = min(MAX_SHARDS, 1 + n // SHARD_SIZE)
    share = min(1.0, n_shards * SAMPLE_PER_SHARD / max(n, 1))
    sample = distinct.sample(share, seed=11).select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64)
    size = max(1, len(sample) // n_shards) if n_shards > 1 else len(sample) + 1
    tree = distinct.sparkSession.sparkContext.broadcast(VantageTree(sample.view(np.uint64), max_bits, size))

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for shard, rows in tree.value.shards(points):
                part = [pa.array(np.full(len(rows), shard, np.int32)), batch.column("fingerprint").take(pa.array(rows))]
                yield pa.RecordBatch.from_arrays(part, names=["shard", "fingerprint"])

    def linked(shard: pa.Table) -> pa.Table:
        points = shard.column("fingerprint").to_numpy().view(np.uint64)
        a, b = links_within(points, max_bits)
        return pa.table({"a": pa.array(points[a].view(np.int64)), "b": pa.array(points[b].view(np.int64))})

    sharded = distinct.select("fingerprint").mapInArrow(to_shards, "shard int, fingerprint long")
    return sharded.groupBy("shard").applyInArrow(linked, "a long, b long")
