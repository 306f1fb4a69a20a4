"""Hard negatives for contrastive training, found by scanning vectors one dimension at a time.

For an anchor and one of its positives, a hard negative is a vector with another label that
scores almost as well as the positive.  The vectors are dealt into blocks that hold them by
dimension, and every anchor visits every block.  There its largest dimensions are read first,
since they decide most of an inner product; what the dimensions still to come can add lies
between the products with their smallest and largest values in the block.  These bounds strike
out candidates that can reach neither the best places nor any of the positives' score windows,
so the last dimensions are read for few of them.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.session import written

#: Vectors that one block should hold, and anchors that visit it at a time.
BLOCK_ROWS, ANCHORS = 250_000, 250_000
#: Dimensions that are read between two looks at the bounds.
STEP = 16


def whole_numbers(vector: Column, scale: float) -> Column:
    """Components multiplied by ``scale`` and rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def _complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row for each dimension; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((int(lengths.max(initial=0)), len(lengths)), np.int64)
    of = np.repeat(np.arange(len(lengths)), lengths)
    out[np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths), of] = lists.flatten().to_numpy()
    return out


class Columns:
    """Vectors stored by dimension, with the smallest and largest value of each."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low, self.high = values.min(axis=1, initial=0), values.max(axis=1, initial=0)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of those candidates (a bitmap) that stay possible to the end.

        ``possible(least, most)`` says which rows can still matter, given bounds of their scores.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        rest = ends.sum(axis=1, keepdims=True) - np.cumsum(ends, axis=1)
        rows, values, scores = None, self.values, np.zeros(len(self.ids), self.values.dtype)
        for at in range(0, len(order), STEP):
            for d in order[at : at + STEP]:
                scores += values[d] * anchor[d]
            least, most = rest[:, min(at + STEP, len(order)) - 1]
            alive = possible(scores + least, scores + most) & (candidates if rows is None else True)
            if 2 * np.count_nonzero(alive) < len(alive) or at + STEP >= len(order):
                found = np.flatnonzero(alive)
                rows = found if rows is None else rows[found]
                scores = scores[found]
                if at + STEP < len(order):
                    values = values[:, found]
        return (np.flatnonzero(candidates), scores[candidates]) if rows is None else (rows, scores)


def _kth(values: np.ndarray, k: int) -> int | None:
    """The ``k``-th largest value, if there are so many."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, the first of equal ones before the others."""
    last = _kth(scores, k)
    if last is not None:
        above = np.flatnonzero(scores > last)
        found = np.concatenate([above, np.flatnonzero(scores == last)[: k - len(above)]])
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((found, -scores[found]))]


def highest(k: int) -> Callable:
    """Rows that can be among the ``k`` best."""

    def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        last = _kth(least, k)
        return np.ones(len(least), bool) if last is None else most >= last

    return possible


def within(windows: list[tuple[int, int]], k: int, candidates: np.ndarray) -> Callable:
    """Rows that can be among the ``k`` best scores inside one of the ``windows`` (lowest, highest)."""

    def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        alive = np.zeros(len(least), bool)
        valid = candidates if len(candidates) == len(least) else True
        for low, high in windows:
            last = _kth(least[valid & (least >= low) & (most <= high)], k)
            alive |= (most >= (low if last is None else last)) & (least <= high)
        return alive

    return possible


def _groups(labels: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of equal labels."""
    order = np.argsort(labels, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(labels[order])) + 1) if len(order) else ()


def _cell(block: pa.Table, anchors: pa.Table) -> tuple[Columns, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block ordered by id, its labels, and ids, labels and vectors of the anchors that visit it."""
    order = np.argsort(block.column("id").to_numpy(), kind="stable")
    values, sought = _matrix(block.column("vector")), _matrix(anchors.column("vector"))
    n = max(len(values), len(sought))
    values, sought = (np.pad(m, ((0, n - len(m)), (0, 0))) for m in (values, sought))
    # 32 bits are twice as fast; they are enough unless components are large.
    top = float(np.abs(values).max(initial=0)) * float(np.abs(sought).max(initial=0)) * n
    kind = np.int32 if top < 2**30 else np.int64
    columns = Columns(block.column("id").to_numpy()[order], np.ascontiguousarray(values[:, order].astype(kind)))
    return columns, block.column("label").to_numpy()[order], anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), sought.T.astype(kind)


def mine(
    vectors: DataFrame,
    anchors: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """Hard negatives of every row for which ``anchors`` is true.

    Returns (anchor_id, positive_id, rank int, negative_id, positive_score long, negative_score long).
    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of
    two such vectors; of equal scores the smaller id comes first.  An anchor's positives are the
    ``n_positives`` best other rows of its label.  For each, the ``n_negatives`` best rows of other
    labels are given whose score is ``least_percent`` to 100 percent of the positive's, ranked from 1.

    Rows without an id, label or vector and those with a null or non-finite component take no
    part.  Of rows that repeat an id, the one with the smallest label and vector counts.  Shorter
    vectors are continued with zeros.  Anchors without positives, and positives without
    negatives in their window, give no rows.  Ids and labels must be integers and scores must
    fit 64 bits.  Further columns are ignored.
    """
    spark = vectors.sparkSession
    chosen = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & _complete(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(
            F.col(label_col).cast("long").alias("label"), whole_numbers(F.col(vector_col), scale).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    rows = written(chosen.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_blocks = max(2 * spark.sparkContext.defaultParallelism, n // BLOCK_ROWS)
    n_parts = 1 + n_anchors // ANCHORS

    def part(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(n_parts)).cast("int")

    # Each cell is one block with one part of the anchors, so neither side grows with the corpus.
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(int(count) - 1)))
    blocks = rows.select("id", "label", "vector", F.pmod(F.hash("id"), F.lit(n_blocks)).cast("int").alias("block"))
    blocks = blocks.withColumn("part", every(n_parts) if n_parts > 1 else F.lit(0))
    sought = rows.where("is_anchor").select("id", "label", "vector", part(F.col("id")).alias("part"))

    def near(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(block) and len(anchors):
            columns, labels, ids, own, wanted = _cell(block, anchors)
            for group in _groups(own):
                same = np.flatnonzero(labels == own[group[0]])
                alike = Columns(columns.ids[same], columns.values[:, same])
                for a in group:
                    at, scores = alike.scan(wanted[a], alike.ids != ids[a], highest(n_positives + 1))
                    first = best(scores, n_positives)
                    out["anchor_id"] += [ids[a]] * len(first)
                    out["positive_id"] += alike.ids[at[first]].tolist()
                    out["positive_score"] += scores[first].tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    def first_of(df: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def visit(anchors: DataFrame, look: Callable, schema: str) -> DataFrame:
        everywhere = anchors.withColumn("block", every(n_blocks)).groupBy("block", "part")
        return blocks.groupBy("block", "part").cogroup(everywhere).applyInArrow(look, schema)

    found = visit(sought, near, "anchor_id long, positive_id long, positive_score long")
    positives = first_of(found, ["anchor_id"], "positive_score", "positive_id", n_positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    known = written(sought.join(positives, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")

    def hard(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(block) and len(anchors):
            columns, labels, ids, own, wanted = _cell(block, anchors)
            positives = anchors.column("positives").to_pylist()
            for group in _groups(own):
                others = labels != own[group[0]]
                for a in group:
                    windows = [(-(-least_percent * p["positive_score"] // 100), p["positive_score"]) for p in positives[a]]
                    at, scores = columns.scan(wanted[a], others, within([w for w in windows if w[0] <= w[1]], n_negatives, others))
                    for p, (low, high) in zip(positives[a], windows):
                        inside = np.flatnonzero((scores >= low) & (scores <= high))
                        first = inside[best(scores[inside], n_negatives)]
                        out["anchor_id"] += [ids[a]] * len(first)
                        out["positive_id"] += [p["positive_id"]] * len(first)
                        out["positive_score"] += [p["positive_score"]] * len(first)
                        out["negative_id"] += columns.ids[at[first]].tolist()
                        out["negative_score"] += scores[first].tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    candidates = visit(known, hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    mined = first_of(candidates, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
