"""Main text of web pages, by a recurrent network that labels every block in its context.

A page becomes the sequence of its text blocks.  Each block is described by the tags and class
names around it, its hashed words and its share of link text; a bidirectional LSTM reads the
whole sequence and says of each block whether it belongs to the article.  The network is small,
written in numpy and trained in seconds on pages composed from common layouts.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that don't break a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown.
HIDDEN = frozenset("script style template head title noscript iframe svg object".split())
#: Elements that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("title meta link base basefont bgsound script style noscript noframes template".split())
#: A new one of these ends an open one of the same group.
GROUPS = {"li": "li", "dt": "dl", "dd": "dl", "tr": "tr", "td": "td", "th": "td", "option": "option"}
#: A list or table keeps items of its own, so an item never ends one outside it.
SCOPES = frozenset("ul ol dl table select body".split())

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 320, 32, 20
FEATURES = PATH_SIZE + WORD_SIZE + 4


class Buckets(dict):
    """Places of names in a hashed vector."""

    def __init__(self, size: int):
        self.size = size

    def __missing__(self, name: str) -> int:
        if len(self) > 200_000:
            self.clear()
        place = self[name] = xxhash.xxh32_intdigest(name) % self.size
        return place


_NAMES, _WORDS = Buckets(PATH_SIZE), Buckets(WORD_SIZE)


class Block(NamedTuple):
    path: int  # bits of the hashed tags, and class, id and role names, from the body to the text
    text: str
    linked: int  # characters inside links
    wanted: bool  # in a training page, whether it belongs to the article


class BlockParser(HTMLParser):
    """Splits a page into its blocks of text, however badly its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, the path down to it, whether it lies in the marked article.
        self.stack: list[tuple[str, int, bool]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, wanted = self.stack[-1] if self.stack else ("", 0, False)
            self.blocks.append(Block(path, text, self.linked, wanted))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self._close(lambda t: t == "head", frozenset())

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            if tag in GROUPS:
                self._close(lambda t: GROUPS.get(t) == GROUPS[tag], SCOPES)
            else:
                self._close(lambda t: t == "p", SCOPES | {"div", "article", "section", "td", "li"})
            if tag == "body":
                self._close(lambda t: t == "head", frozenset())
        if tag in VOID:
            return
        given = dict(attributes)
        names = [n for k in ("class", "id", "role") for n in re.findall(r"[a-z]+", (given.get(k) or "").lower())]
        _, path, wanted = self.stack[-1] if self.stack else ("", 0, False)
        for name in (tag, *("." + n for n in names)):
            path |= 1 << _NAMES[name]
        self.stack.append((tag, path, wanted or "data-article" in given))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _close(self, is_it, barriers: frozenset[str]) -> None:
        """Close the innermost open element that fits and all in it, unless a barrier lies between."""
        for at in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[at][0]
            if is_it(tag):
                for closed, _, _ in self.stack[at:]:
                    self.hidden -= closed in HIDDEN
                    self.links -= closed == "a"
                del self.stack[at:]
                return
            if tag in barriers:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close(lambda t: t == tag, frozenset())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of features for each block."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    paths = np.frombuffer(b"".join(b.path.to_bytes(PATH_SIZE // 8, "little") for b in blocks), np.uint8)
    out[:, :PATH_SIZE] = np.unpackbits(paths, bitorder="little").reshape(-1, PATH_SIZE)
    for row, block in zip(out, blocks):
        words = block.text.lower().split()
        counts = np.bincount(np.fromiter(map(_WORDS.__getitem__, words), np.int64, len(words)), minlength=WORD_SIZE)
        row[PATH_SIZE:-4] = counts / len(words)
        row[-4:] = min(log1p(len(words)) / 5, 2), block.linked / len(block.text), block.text[-1] in ".!?:;\"'”»…", 1
    return out


class Labeller:
    """A bidirectional LSTM with one output for each step."""

    def __init__(self, seed: int = 5):
        rng, h = np.random.default_rng(seed), HIDDEN_SIZE
        self.values = {}
        for way in "><":
            self.values["x" + way] = rng.normal(0, 0.1, (FEATURES, 4 * h)).astype(np.float32)
            self.values["h" + way] = rng.normal(0, 0.2, (h, 4 * h)).astype(np.float32)
            self.values["b" + way] = np.repeat(np.array([0, 1, 0, 0], np.float32), h)  # forget gates start open
        self.values["out"] = rng.normal(0, 0.2, 2 * h).astype(np.float32)
        self.values["bias"] = np.zeros(1, np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, steps: list | None) -> np.ndarray:
        """States of one direction; ``steps`` collects what the way back needs."""
        n, length, _ = x.shape
        h = c = np.zeros((n, HIDDEN_SIZE), np.float32)
        states = np.zeros((n, length, HIDDEN_SIZE), np.float32)
        fed = x @ self.values["x" + way] + self.values["b" + way]
        for t in range(length) if way == ">" else range(length - 1, -1, -1):
            z = fed[:, t] + h @ self.values["h" + way]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN_SIZE]))
            i, f, o = np.split(gates, 3, axis=1)
            g, here = np.tanh(z[:, 3 * HIDDEN_SIZE :]), mask[:, t, None]
            before = h, c
            c = (f * c + i * g) * here
            h = o * np.tanh(c) * here
            states[:, t] = h
            if steps is not None:
                steps.append((t, i, f, o, g, c, *before))
        return states

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(way, x, mask, None) for way in "><"], axis=2)
        return states @ self.values["out"] + self.values["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss over all real blocks."""
        steps: dict[str, list] = {">": [], "<": []}
        states = np.concatenate([self._run(way, x, mask, steps[way]) for way in "><"], axis=2)
        p = 1 / (1 + np.exp(-(states @ self.values["out"] + self.values["bias"])))
        d = ((p - wanted) * mask / mask.sum()).astype(np.float32)
        slopes = {"out": np.einsum("nt,nth->h", d, states), "bias": d.sum(keepdims=True).reshape(1)}
        for way, half in zip("><", np.split(self.values["out"], 2)):
            dz = np.zeros((*x.shape[:2], 4 * HIDDEN_SIZE), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN_SIZE), np.float32)
            recurrent = np.zeros_like(self.values["h" + way])
            for t, i, f, o, g, c, h_before, c_before in reversed(steps[way]):
                here, cell = mask[:, t, None], np.tanh(c)
                dh = (dh + d[:, t, None] * half) * here
                dc = (dc + dh * o * (1 - cell**2)) * here
                dz[:, t] = np.concatenate(
                    [dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * cell * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                recurrent += h_before.T @ dz[:, t]
                dh, dc = dz[:, t] @ self.values["h" + way].T, dc * f
            slopes |= {"x" + way: np.einsum("ntf,ntz->fz", x, dz, optimize=True), "h" + way: recurrent, "b" + way: dz.sum((0, 1))}
        return slopes

    def labels(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if len(p)), key=lambda n: len(pages[n]))
        while order:
            # Pages of like length share a batch of at most some thousand blocks.
            many = max(1, 8192 // len(pages[order[-1]]))
            part, order = order[-many:], order[:-many]
            for n, scores in zip(part, self.scores(*padded([pages[n] for n in part]))):
                out[n] = scores[: len(pages[n])] > 0
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, pages))
    x = np.zeros((len(pages), length, FEATURES), np.float32)
    mask = np.zeros((len(pages), length), np.float32)
    for n, page in enumerate(pages):
        x[n, : len(page)], mask[n, : len(page)] = page, 1
    return x, mask


class PageMaker:
    """Composes training pages: an article in a common layout, amid the usual other parts.

    The words are made up, so that the network learns from structure and not from topics.
    """

    MENUS = ("<nav{}>", "<ul{}>", "<div{}>"), "menu nav navbar navigation topnav breadcrumbs links tabs"
    ASIDES = ("<aside{}>", "<div{}>", "<section{}>"), "sidebar related widget recommended popular trending share social tags"
    ADVERTS = ("<div{}>", "<aside{}>", "<section{}>"), "ad ads advert advertisement sponsored promo banner"
    NOTICES = ("<div{}>", "<section{}>"), "cookie notice consent alert popup newsletter subscribe"
    COMMENTS = ("<section{}>", "<div{}>", "<ol{}>"), "comments comment replies discussion responses"
    HEADERS = ("<header{}>", "<div{}>"), "header masthead top brand"
    FOOTERS = ("<footer{}>", "<div{}>"), "footer bottom copyright legal"
    GRIDS = ("<div{}>",), "wrapper container row col grid layout inner page site column outer wrap"
    ARTICLES = ("<article{}>", "<main{}>", "<div{}>", "<section{}>"), "article content post entry story body text main"

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)

    def pick(self, options):
        return options[self.rng.integers(len(options))]

    def words(self, least: int, most: int) -> str:
        letters = self.rng.integers(97, 123, (int(self.rng.integers(least, most + 1)), 6))
        return " ".join(bytes(w[: self.rng.integers(2, 7)].tolist()).decode() for w in letters)

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(1, 16).capitalize() + "." for _ in range(self.rng.integers(least, most + 1)))

    def wrap(self, kind, inside: str, mark: str = "") -> str:
        tags, names = kind
        tag = self.pick(tags)
        # Tags that say what they hold often come without a class; the others never do here.
        named = tag[1:-3] not in ("nav", "aside", "header", "footer", "article", "main") or self.rng.random() < 0.4
        # Some sites use names of their own, which tell nothing.
        name = self.pick(names.split()) if self.rng.random() < 0.9 else self.words(1, 1)
        given = f' {self.pick(("class", "class", "id"))}="{name}"' if named else ""
        return tag.format(given + mark) + inside + "</" + tag[1:].replace("{}", "")

    def links(self) -> str:
        made = [f'<a href="/">{self.words(1, 3)}</a>' for _ in range(self.rng.integers(2, 9))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in made) + "</ul>" if self.rng.random() < 0.7 else " ".join(made)

    def prose(self) -> str:
        kind = self.rng.random()
        if kind < 0.7:
            text = self.sentences(1, 6)
            if self.rng.random() < 0.2:
                text = f"<b>{text}<br>" if self.rng.random() < 0.5 else f'{text} <a href="/">{self.words(1, 4)}</a>'
            return f"<p>{text}" + ("</p>" if self.rng.random() < 0.9 else "")
        if kind < 0.78:
            return f"<h2>{self.words(1, 8)}</h2>"
        if kind < 0.88:
            return "<ul>" + "".join(f"<li>{self.words(1, 14)}</li>" for _ in range(self.rng.integers(1, 6))) + "</ul>"
        return self.pick(("<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>")).format(self.sentences(1, 3))

    def page(self) -> str:
        chance = self.rng.random
        comments = "".join(f"<p>{self.sentences(1, 3)}</p>" for _ in range(self.rng.integers(1, 6)))
        advert = lambda: self.wrap(self.ADVERTS, self.sentences(1, 3) if chance() < 0.7 else f"<p>{self.words(2, 12)}</p>")
        article = [f"<h1>{self.words(1, 12)}</h1>"] * (chance() < 0.8) + [self.prose() for _ in range(self.rng.integers(1, 16))]
        # What isn't the article may lie within its element; it is then kept out of the marked parts.
        pieces = [(a, True) for a in article]
        for other, share in ((advert, 0.25), (lambda: self.wrap(self.ASIDES, self.links()), 0.15), (lambda: self.wrap(self.COMMENTS, comments), 0.15)):
            if chance() < share:
                pieces.insert(int(self.rng.integers(1, len(pieces) + 1)), (other(), False))
        inside = "".join(re.sub(r"^<(\w+)", r"<\1 data-article", p) if wanted else p for p, wanted in pieces)
        before = [
            (0.5, lambda: self.wrap(self.HEADERS, f"<p>{self.words(1, 5)}</p>")), (0.8, lambda: self.wrap(self.MENUS, self.links())),
            (0.3, lambda: self.wrap(self.NOTICES, self.sentences(1, 2))), (0.5, advert),
        ]
        after = [
            (0.3, lambda: self.wrap(self.COMMENTS, comments)), (0.4, lambda: self.wrap(self.ASIDES, self.links() if chance() < 0.5 else self.sentences(1, 4))),
            (0.3, lambda: f"<form><label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button></form>"),
            (0.2, advert), (0.9, lambda: self.wrap(self.FOOTERS, f"&copy; {self.sentences(1, 3)}")),
        ]
        made = [[make() for share, make in parts if chance() < share] for parts in (before, after)]
        body = self.wrap(self.ARTICLES, inside) if chance() < 0.8 else inside
        # Grids hold the article alone, or what stands beside it as well.
        if chance() < 0.4:
            for _ in range(self.rng.integers(1, 4)):
                body = self.wrap(self.GRIDS, body)
                if made[1] and chance() < 0.3:
                    body += made[1].pop(0)
        return "<html><body>" + "".join(made[0]) + body + "".join(made[1]) + "</body></html>"


def train(n_pages: int = 1500, epochs: int = 8, seed: int = 3) -> Labeller:
    """A labeller trained with Adam on composed pages; equal arguments give the same one."""
    maker, rng = PageMaker(seed), np.random.default_rng(seed)
    pages = [page_blocks(maker.page()) for _ in range(n_pages)]
    x, wanted = [describe(p) for p in pages], [np.array([b.wanted for b in p], np.float32) for p in pages]
    model, step = Labeller(), 0
    m = {k: np.zeros_like(v) for k, v in model.values.items()}
    v = {k: np.zeros_like(v) for k, v in model.values.items()}
    for _ in range(epochs):
        order = rng.permutation(n_pages)
        for at in range(0, n_pages, 32):
            part, step = order[at : at + 32], step + 1
            inputs, mask = padded([x[n] for n in part])
            # Class names of unseen sites are unknown: hide some, so that context counts as well.
            inputs[..., :PATH_SIZE] *= rng.random((*mask.shape, PATH_SIZE)) > 0.03
            target = np.zeros_like(mask)
            for row, n in zip(target, part):
                row[: len(wanted[n])] = wanted[n]
            for k, slope in model.gradients(inputs, mask, target).items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * slope, 0.99 * v[k] + 0.01 * slope**2
                model.values[k] -= 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train_in_task(spark: SparkSession) -> Labeller:
    """``train`` in a Spark task, where numpy keeps to the cores of the task.

    With more threads it would spend most of its time on sharing out small matrices.
    """
    fit = F.udf(lambda: pickle.dumps(train().values), T.BinaryType())
    model = Labeller()
    model.values = pickle.loads(spark.range(1, numPartitions=1).select(fit()).first()[0])
    return model


def extract(pages: DataFrame, model: Labeller | None = None, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, text) of each page: the article's blocks in order, one to a line.

    Character references are decoded and white space inside a block becomes one space.  A null,
    empty or textless page gives an empty text; null ids and repeated rows are treated like any
    other row; further columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast((model or train_in_task(pages.sparkSession)).values)
    chosen = pages.select(F.col(id_col), F.col(url_col), F.coalesce(F.col(html_col), F.lit("")).alias("_html"))
    schema = T.StructType([*chosen.schema[:2], T.StructField("text", T.StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller()
        labeller.values = shared.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                blocks = [page_blocks(h.as_py()) for h in part.column(2)]
                labels = labeller.labels([describe(b) for b in blocks])
                texts = ["\n".join(b.text for b, wanted in zip(*page) if wanted) for page in zip(blocks, labels)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=schema.names)

    return chosen.mapInArrow(extracted, schema)
