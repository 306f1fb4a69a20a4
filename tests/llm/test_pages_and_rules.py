"""Archives, page text, quality rules, licences, toxicity and the pipeline on small made-up rows."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

import corpus_pipeline
from smogline.llm import html_text, licences, quality_rules, toxicity, warc


@pytest.mark.parametrize("many_files", [False, True])
def test_archives_round_trip(spark, tmp_path, monkeypatch, many_files):
    same, small = "<p>é</p>" * 300, "<p>x</p>"
    pages = [(1, "http://a/\r\nX: y", same), (2, None, same), (3, "http://b", small), (4, "http://c", small), (5, "u", None), (None, "n", same)]
    pages += [(i, f"http://d/{i}", f"<html>{i}</html>" * i) for i in range(10, 40)]
    path = str(tmp_path / "archives")
    if many_files:
        monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert (len(list(tmp_path.glob("archives/*.txt"))) > 6) == many_files
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        r, body = got[f"<urn:x-page:{page_id}>"], (html or "").encode()
        revisit = html == same and page_id != 2
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(body), hashlib.sha1(body).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:x-page:2>") if revisit else ("response", None))
        assert r.payload == (None if revisit else body)


def test_damaged_records_are_reported():
    record = warc.page_record(1, "u", b"text", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"text"
    assert "digest" in warc.parse_record(record.replace(b"text\r", b"next\r"))["problem"]
    assert "length" in warc.parse_record(record[:-5])["problem"]
    assert "missing" in warc.parse_record(record.replace(b"WARC-Date", b"Date"))["problem"]
    frame = warc.zstandard.ZstdCompressor().compress(record)
    assert list(warc.archive_records(frame + frame[:-3])) == [record, "the archive ends inside a record"]


def test_page_text(spark):
    page = (
        '<html><head><title>No</title></head><body><nav><a href="/">Menu</a></nav><article><h1>A &amp; B</h1>'
        "<p><b>First\n  part<br>of it.<p>Second one is here.</p></article><script>no()</script><footer>&copy; Us. All of it.</footer></body></html>"
    )
    rows = [(1, "u", page), (2, None, None), (None, "v", ""), (4, "w", "<p"), (5, "x", page.replace("</head><body>", ""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    article = "A & B\nFirst part of it.\nSecond one is here."
    assert got == {1: article, 2: "", None: "", 4: "", 5: article}


def test_heads_without_end_tag():
    head = "<head><meta charset=utf-8><title>No</title>\n<noscript><p>no</p></noscript><template><p>no</p></template><style>no</style>"
    for rest in ("<p>Text", "Text", "<b>Text</b>", "<br>Text", "</head>Text", "<body>Text"):
        assert [b.text for b in html_text.page_blocks(head + rest)] == ["Text"]


def test_deeply_nested_pages_stay_small():
    blocks = html_text.page_blocks("<div class='a'>text" * 20_000)
    assert len(blocks) == 20_000 and max(b.path.bit_length() for b in blocks) <= html_text.PATH_SIZE
    assert html_text.describe(blocks[-2:]).sum(axis=1).min() > 0


def test_pages_without_text_and_no_pages(spark):
    schema = "page_id long, url string, html string"
    model = html_text.Labeller()
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p> </p>")]
    assert [r.text for r in html_text.extract(spark.createDataFrame(rows, schema), model).collect()] == [""] * 3
    assert html_text.extract(spark.createDataFrame([], schema), model).count() == 0


def test_page_labels_on_unseen_layouts():
    model, maker = html_text.train(n_pages=600, epochs=6), html_text.PageMaker(77)
    pages = [html_text.page_blocks(maker.page()) for _ in range(200)]
    labels = model.labels([html_text.describe(p) for p in pages])
    assert np.mean([w == b.wanted for p, q in zip(pages, labels) for b, w in zip(p, q)]) > 0.97


@pytest.mark.parametrize("start, end", [
    ("<div class='wrapper'><div class='row'><div class='col-md-8'>", "</div></div></div>"), ("<div class='zz'>", "</div>"), ("<div>", "</div>"),
])
def test_articles_in_plain_wrappers(spark, start, end):
    menu = "<div class='qq'><ul>" + "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(5)) + "</ul></div>"
    article = ["How rivers bend", *(f"Paragraph {i} tells how water wears away the outer bank. Sand settles on the inner one." for i in range(12))]
    inside = f"<h1>{article[0]}</h1>" + "".join(f"<p>{p}</p>" for p in article[1:])
    html = f"<html><body>{menu}{start}{inside}{end}<footer><p>&copy; Us. All rights reserved.</p></footer></body></html>"
    got = html_text.extract(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")).first()
    assert got.text.split("\n") == article


def test_quality_counts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["the", "é#", "b\n", "of", "\tc$", "\n"]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    texts += [None, "", " \n ", "one", "a b c d e f g h " * 50, " ".join(map(str, range(3000)))]
    texts += ["one\n\f\ntwo\n\f\n \f", "f\nf\nff\none"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x"))
    got = {r.doc_id: r for r in quality_rules.judge(rows).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_lines, r.n_dup_lines, r.n_repeat_words) == (len(lines), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_licences(spark):
    plain = "\n".join(f"The {a} of the {b} was seen in version {a} of this work." for a, b in zip(range(40), "abcdefgh" * 5))
    rows = [(1, f"{plain}\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0.\n\nx"), (3, plain), (4, None), (5, "")]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(1, 40, "MIT"), (2, 0, "Creative Commons")}


def test_licences_in_other_words(spark):
    notices = [
        ("LGPL", "GNU Lesser General Public License, version 3"),
        ("LGPL", "You can use this library under the GNU Lesser General Public License, version 2.1 or later."),
        ("AGPL", "The server is licensed under the GNU Affero General Public License v3."),
        ("GPL", "The tools are licensed under the GNU General Public License, version 2 or later."),
        ("Eclipse", "Eclipse Public License - v 2.0"),
        ("MPL", "Mozilla Public License Version 2.0"),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
        ("zlib", "2. Altered source versions must be plainly marked as such."),
        ("Boost", "This library is distributed under the Boost Software License, Version 1.0."),
        ("Unlicense", "This package is free and unencumbered software released into the public domain."),
        ("MIT", "Copyright 2020 The Authors. Released under the MIT License."),
        (None, "Licensed under the Open Software License, version 3.0."),
        (None, "Sample Public License - v 2.0"),
    ]
    plain = "\n".join(f"The {a} of the {b} was seen in version {a} of this work." for a, b in zip(range(40), "abcdefgh" * 5))
    assert not {text for _, text in notices} & {t for texts in licences.NOTICES.values() for t in texts}
    rows = spark.createDataFrame([(-1, plain), *((i, text) for i, (_, text) in enumerate(notices))], "doc_id long, text string")
    got = {r.doc_id: r.family for r in licences.scan(rows).where("confirmed").collect()}
    assert got == {i: family for i, (family, _) in enumerate(notices) if family}


def test_wrapped_notices_are_found_once(spark):
    plain = "\n".join(f"The {a} of the {b} was seen in version {a} of this work." for a, b in zip(range(40), "abcdefgh" * 5))
    bsd, mit = licences.NOTICES["BSD"][1], licences.NOTICES["MIT"][2]
    wrapped = lambda text, width, mark: "\n".join(mark + line for line in textwrap.wrap(text, width))
    rows = [(0, plain)]
    for width in (66, 72, 80, 96):
        rows += [(1, f"/*\n{wrapped(bsd, width, ' * ')}\n */\nint x;"), (2, f"{wrapped(mit, width, '# ')}\n\n{plain}"), (3, f"{plain}\n\n{wrapped(bsd, width, '')}")]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.notice) for r in got) == sorted(4 * [(1, 1, "BSD", bsd), (2, 0, "MIT", mit), (3, 41, "BSD", bsd)])


def test_licence_model_ignores_the_order_of_rows(spark):
    rows = [(f"This {'file' if i < 450 else 'program'} was seen {i} times.",) for i in range(900)]
    models = [licences.train(spark.createDataFrame(r, "text string"), steps=5) for r in (rows, rows[::-1])]
    assert models[0].grams == models[1].grams and np.array_equal(models[0].weights, models[1].weights)


@pytest.fixture(scope="module")
def insults():
    """Made-up texts; every eighth holds made-up words that stand for insults."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    vocabulary, rows = [word() for _ in range(300)], []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(40, 120))]
        if i % 8 == 0:
            words[::15] = [rng.choice(["zorbo", "zorbi", "quux"]) + word()[:2] for _ in words[::15]]
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    return rows


def test_toxicity_of_unseen_texts(spark, insults):
    table = spark.createDataFrame(insults, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 600").select("doc_id", "toxic"))
    got = toxicity.score(table.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 8 == 0) for r in got]) > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "zorboab " * 9)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())


def test_pipeline_stages(spark, insults, tmp_path):
    copies = [(2000 + i, t + " ", x) for i, t, x in insults[1:40]]
    rows = [(i, t) for i, t, _ in insults + copies] + [(None, "no id at all"), (None, "no id at all"), (5000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "length(text) AS n_chars", "1 AS id", "2 AS score")
    spark.createDataFrame([(i, x) for i, _, x in insults], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept, counts = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).collect(), documents.schema)
        assert kept.columns == documents.columns
        counts.append(kept.count())
    ids = {r.doc_id for r in kept.collect()}
    clean = {i for i, _, x in insults if not x}
    assert len(clean - ids) <= 0.05 * len(clean) and len(ids & {i for i, _, x in insults if x}) <= 6
    assert counts[0] - counts[1] >= 34 and kept.where("doc_id is null").count() == 1
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path)).collect()
    assert len({r.doc_id for r in packed}) == counts[-1]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        sequences[r.sequence_id] = sequences.get(r.sequence_id, []) + np.frombuffer(r.token_ids, "<u2").tolist()
    assert max(map(len, sequences.values())) <= 1024
    for doc in kept.collect():
        pieces = sorted((r.piece, r.sequence_id, r.offset, r.length) for r in packed if r.doc_id == doc.doc_id)
        ids = sum((sequences[s][o : o + n] for _, s, o, n in pieces), [])
        assert ids[-1] == 2 and library.decode(ids[:-1], skip_special_tokens=False) == (doc.text or "")
