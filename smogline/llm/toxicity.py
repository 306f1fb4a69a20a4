"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Confirmed clean texts are scarce in practice, so the classifier is trained with the
non-negative positive-unlabelled risk: the share of toxic texts hidden among the unlabelled
ones is known from the class prior and subtracted from their loss, never below zero.

A text is the average of its tokens, and a token is its words and their first letters, hashed.
The score is linear in that average, so a worker looks each distinct token up once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = re.compile(r"[^\W\d_]+").findall
SIZE = 1 << 18
#: Token averages are small; this brings them to the order of one.
SCALE = 50.0
MAX_TOKENS = 500_000
#: Features in fewer texts of the sample are left out of the model.
LEAST_TEXTS = 5


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def token_features(token: str) -> list[int]:
    """Positions of a lower-case token's features: each word in it, and its first four letters."""
    return [xxhash.xxh32_intdigest(p) % SIZE for w in WORDS(token) for p in (w, w[:4] + "*")]


def text_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature positions and their scaled averages over a text's tokens."""
    tokens = text.lower().split()
    counts: Counter[int] = Counter()
    for token, n in Counter(tokens).items():
        for at in token_features(token):
            counts[at] += n
    values = np.fromiter(counts.values(), np.float32, len(counts)) * np.float32(SCALE / max(len(tokens), 1))
    return np.fromiter(counts, np.int32, len(counts)), values


def fit(
    rows: np.ndarray, positions: np.ndarray, values: np.ndarray, positive: np.ndarray, prior: float,
    *, steps: int = 120, rate: float = 0.1, decay: float = 2e-4,
) -> Model:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam.

    ``rows``, ``positions`` and ``values`` are a sparse matrix; ``positive`` says of each row
    whether it is confirmed, all others being unlabelled; ``prior`` is the share of positives
    among the unlabelled.
    """
    known = np.flatnonzero(np.bincount(positions, minlength=SIZE) >= LEAST_TEXTS)
    place = np.full(SIZE, -1, np.int32)
    place[known] = np.arange(len(known))
    used = place[positions]
    rows, values, used = rows[used >= 0], values[used >= 0], used[used >= 0]
    # Sums run over slices, so the memory they take doesn't grow with the sample.
    slices = [slice(at, at + 1_000_000) for at in range(0, len(rows), 1_000_000)]
    n, n_positive = len(positive), max(int(positive.sum()), 1)
    n_unlabelled = max(n - n_positive, 1)
    w, b = np.zeros(len(known)), float(np.log(prior / (1 - prior)))
    m, v, mean = np.zeros(len(known) + 1), np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(sum(np.bincount(rows[s], values[s] * w[used[s]], n) for s in slices) + b, -30, 30)))
        # Losses of calling a row negative; their slope by the score is p.
        as_negative = -np.log1p(-np.minimum(p, 1 - 1e-12))
        hidden = as_negative[~positive].sum() / n_unlabelled - prior * as_negative[positive].sum() / n_positive
        slope = np.where(positive, prior * (p - 1) / n_positive, 0.0)
        negative = np.where(positive, -prior * p / n_positive, p / n_unlabelled)
        # A negative estimate means that positives are being learned by heart: step back.
        slope = slope + negative if hidden >= 0 else -negative
        by_feature = sum(np.bincount(used[s], values[s] * slope[rows[s]], len(known)) for s in slices)
        gradient = np.append(by_feature + decay * w, slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
        if 2 * step > steps:  # steps back make single states uneven, so the later half is averaged
            mean += np.append(w, b) / (steps - steps // 2)
    weights = np.zeros(SIZE, np.float32)
    weights[known] = mean[:-1]
    return Model(weights, float(mean[-1]))


def train(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_positive: int = 4000, max_unlabelled: int = 15_000,
) -> Model:
    """Train on at most ``max_positive`` toxic documents and ``max_unlabelled`` unlabelled ones.

    ``labels`` gives the confirmed toxic ids and, by its mean, the class prior.  The unlabelled
    texts are drawn from all its ids whatever their label, since the prior holds for that
    population.  Both are picked by a hash of the id, so the sample repeats.  Null ids are
    left out.  Without a toxic label the model gives every text the score 0.01.
    """
    prior = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0
    order = F.xxhash64("id")
    toxic = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).dropna().distinct()
    toxic = toxic.orderBy(order).limit(max_positive).withColumn("positive", F.lit(True))
    others = labels.select(F.col(id_col).alias("id")).dropna().distinct().orderBy(order).limit(max_unlabelled)
    # Both sides have a fixed most number of rows, so they may be broadcast.
    picked = F.broadcast(toxic.unionByName(others.withColumn("positive", F.lit(False))))
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(picked, "id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_vector(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), pa.array([a.tobytes() for a, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary())],
                names=["positive", "positions", "counts"],
            )

    sample = texts.select("positive", "text").mapInArrow(vectors, "positive boolean, positions binary, counts binary").toArrow()
    positive = sample.column("positive").to_numpy().astype(bool)
    if not positive.any() or not 0 < prior < 1:
        return Model(np.zeros(SIZE, np.float32), float(np.log(0.99 / 0.01)) * (1 if prior == 1 else -1))
    joined = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in sample.column(name)), kind)
    lengths = [len(x.as_py()) // 4 for x in sample.column("positions")]
    positions, values = joined("positions", np.int32), joined("counts", np.float32)
    del sample, joined  # as large as the matrix made from it
    return fit(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), positions, values, positive, prior)


class TokenScores(dict):
    """What each token adds to the score of a text, worked out once."""

    def __init__(self, model: Model):
        self.weights = model.weights

    def __missing__(self, token: str) -> float:
        if len(self) >= MAX_TOKENS:
            self.clear()
        value = self[token] = float(sum(self.weights[at] for at in token_features(token)))
        return value


def score(documents: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, score double): the probability that each whole text is toxic.

    A null or empty text gets the score of a text without known words.  Rows with a null or
    repeated id are scored each on its own; further columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    chosen = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([chosen.schema[0], T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, bias = TokenScores(shared.value), shared.value.bias
        for batch in batches:
            sums = []
            for text in batch.column(1):
                tokens = text.as_py().lower().split()
                sums.append(SCALE * sum(map(of.__getitem__, tokens)) / max(len(tokens), 1))
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=schema.names)

    return chosen.mapInArrow(scored, schema)
