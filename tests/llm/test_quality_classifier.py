"""Quality votes on made-up texts that the model hasn't seen."""

import random

import numpy as np

from smogline.llm import quality_classifier


def made_up(n, seed):
    """(id, text, quality): plain sentences, and junk of four kinds."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    junk = [
        lambda w: " ".join(x + rng.choice(["$$$", "%%%"]) for x in w),
        lambda w: " ".join(x.upper() + "!!" for x in w),
        lambda w: " ".join([w[0]] * len(w)),
        lambda w: " | ".join(w),
    ]
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 90))]
        words[0] = words[0].title()
        yield i, (junk[i % 4](words) if i % 7 == 0 else " ".join(words) + "."), int(i % 7 != 0)


def test_quality_of_unseen_texts(spark):
    table = spark.createDataFrame(list(made_up(1400, 6)), "doc_id long, text string, quality int").repartition(3)
    labels = table.where("doc_id < 900").select("doc_id", "quality")
    model = quality_classifier.train(table, labels, max_labelled=500)
    assert len(model.labels) == 500
    got = quality_classifier.score(table.where("doc_id >= 900"), model).collect()
    assert len(got) == 500 and np.mean([(r.score >= 0.5) == (r.doc_id % 7 != 0) for r in got]) > 0.98
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "\n"), (2, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(odd, model).collect())


def test_votes_equal_a_plain_search():
    rng = np.random.default_rng(2)
    unit = lambda m: (m / np.linalg.norm(m, axis=1, keepdims=True)).astype(np.float32)
    known, sought = unit(rng.normal(size=(300, 5))), unit(rng.normal(size=(40, 5)))
    labels = rng.integers(0, 2, 300).astype(np.float32)
    got = quality_classifier.vote(sought, quality_classifier.Model(None, None, known, labels), 9)
    for vector, score in zip(sought, got):
        first = sorted(range(300), key=lambda i: -float(vector @ known[i]))[:9]
        weights = [float(vector @ known[i]) for i in first]
        assert abs(score - np.dot(weights, labels[first]) / sum(weights)) < 1e-5


def test_no_labels_and_no_texts(spark):
    rows = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, quality int")
    model = quality_classifier.train(rows, rows.select("doc_id", "quality"))
    assert [r.score for r in quality_classifier.score(rows, model).collect()] == [0.5]
    assert quality_classifier.score(rows.limit(0), model).count() == 0
