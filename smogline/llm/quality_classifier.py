"""Text quality voted by the labelled texts that are nearest in a latent-semantic space.

A text is described by how its words begin and end, letter case and punctuation included.  Latent-semantic analysis of a labelled sample turns these terms into a few
dimensions, in which every text is compared with every labelled one by the cosine of their
angle, in blocks.  The labels of the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Terms are hashed to so many places.
SIZE = 4096
#: Distinct terms a worker remembers; the table starts afresh when full, so its memory is bounded.
MAX_TERMS = 500_000
#: Texts that are compared with the labelled ones at a time.
BLOCK = 256


class Model(NamedTuple):
    """Weight of each term, the latent axes, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


class Places(dict):
    """The place of each term of one kind, hashed once per distinct term."""

    def __init__(self, kind: int):
        self.kind = kind

    def __missing__(self, term: str) -> int:
        if len(self) >= MAX_TERMS:
            self.clear()
        place = self[term] = xxhash.xxh32_intdigest(term, self.kind) % SIZE
        return place


STARTS, ENDS, OTHERS = Places(1), Places(2), Places(3)


def term_shares(texts: list[str]) -> np.ndarray:
    """For each text, the share of its words that have each term.

    A word's terms are its first three and its last two characters, and whether it repeats the
    word before it.
    """
    out = np.empty((len(texts), SIZE), np.float32)
    for row, text in enumerate(texts):
        words = text.split()
        places = [*map(STARTS.__getitem__, [w[:3] for w in words]), *map(ENDS.__getitem__, [w[-2:] for w in words])]
        found = np.bincount(np.array(places or [OTHERS["no words"]]), minlength=SIZE)
        found[OTHERS["repeated"]] += sum(map(eq, words, islice(words, 1, None)))
        out[row] = found / max(len(words), 1)
    return out


def latent(shares: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Vectors of length one along the latent axes."""
    found = np.sqrt(shares) * weights @ axes
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def fit(shares: np.ndarray, labels: np.ndarray, dimensions: int = 48, rounds: int = 4, seed: int = 3) -> Model:
    """Find the latent axes of labelled texts by subspace iteration."""
    weights = (np.log((1 + len(shares)) / (1 + np.count_nonzero(shares, axis=0))) + 1).astype(np.float32)
    rows = np.sqrt(shares) * weights
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    axes = np.random.default_rng(seed).normal(size=(SIZE, dimensions + 8)).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turned = np.linalg.svd(rows @ axes, full_matrices=False)
    axes = np.ascontiguousarray((axes @ turned.T)[:, :dimensions], np.float32)
    return Model(weights, axes, latent(shares, weights, axes), labels.astype(np.float32))


def train(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_labelled: int = 6000,
) -> Model:
    """Fit the space to at most ``max_labelled`` labelled documents, which are also the voters.

    They are drawn by a hash of their id, so the sample repeats and doesn't depend on the order
    of rows.  Null ids and labels are left out; of repeated labels of an id the smallest counts.
    Without any labelled document every text gets the score 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    drawn = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                shares = term_shares(part.column("text").to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.array([s.tobytes() for s in shares], pa.binary())], names=["id", "label", "shares"]
                )

    # The sample has a fixed most number of rows, so it may be broadcast and collected.
    sample = texts.join(F.broadcast(drawn), "id").select("id", "label", "text")
    id_type = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(described, f"id {id_type}, label double, shares binary").orderBy("id").toArrow()
    if not len(rows):
        return Model(np.ones(SIZE, np.float32), np.zeros((SIZE, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32))
    shares = np.stack([np.frombuffer(s.as_py(), np.float16) for s in rows.column("shares")]).astype(np.float32)
    return fit(shares, rows.column("label").to_numpy())


def vote(vectors: np.ndarray, model: Model, neighbours: int) -> np.ndarray:
    """Mean label of the nearest labelled vectors, weighted by their cosine.

    A text that is like none of them gets their mean label.
    """
    cosines = vectors @ model.vectors.T
    k = min(neighbours, len(model.labels))
    nearest = np.argpartition(cosines, len(model.labels) - k, axis=1)[:, -k:]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0)
    total = weights.sum(axis=1)
    votes = (weights * model.labels[nearest]).sum(axis=1)
    return np.where(total > 1e-6, votes / np.maximum(total, 1e-6), model.labels.mean())


def score(documents: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text", neighbours: int = 15) -> DataFrame:
    """(``id_col``, score double): how likely each whole text has label 1.

    Every text is compared with all labelled ones.  A null or empty text is compared as a text
    without words.  Rows with a null or repeated id are scored each on its own; further columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    chosen = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([chosen.schema[0], T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = latent(term_shares(part.column(1).to_pylist()), known.weights, known.axes)
                votes = vote(vectors, known, neighbours)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.clip(votes, 0, 1), pa.float64())], names=schema.names)

    return chosen.mapInArrow(scored, schema)
