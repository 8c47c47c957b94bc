"""The main text of web pages, by a recurrent labeller of page blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags.
Each block is a vector of its hashed tag path (names, classes and ids) and
hashed words, and a bidirectional LSTM reads the whole sequence, so a block is
judged with everything before and after it in view.

The labeller is fitted on a bounded number of pages whose own markup says where
the article is, as HTML5 and common class names do. Their blocks are rearranged
into varied layouts, with other names for the containers, or none, and with
menus, notices, forms and reader comments around and inside the article, so
that what it learns carries over to pages that are built differently.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlight.session import ship_package

# Tags that do not end a block; a line break within one counts as white space.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style template noscript svg iframe object textarea select".split())
# An opening tag ends an open one of the same group, as HTML allows.
IMPLIED = {t: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in group}

# Names that pages give their parts.
ARTICLE = "article main content post entry story article-body post-content entry-content articlebody".split()
AROUND = {
    "menu": "nav menu navbar breadcrumb breadcrumbs navigation".split(),
    "header": "header banner masthead topbar site-header".split(),
    "side": "aside sidebar related widget recommended".split(),
    "notice": "notice cookie cookie-banner consent alert newsletter popup".split(),
    "advert": "ad ads advert advertisement promo sponsored".split(),
    "form": "form search login subscribe signup".split(),
    "comments": "comments comment reader-comments discussion replies".split(),
    "footer": "footer site-footer copyright colophon legal".split(),
}
OUTSIDE = {name for names in AROUND.values() for name in names}
COMMENTS = set(AROUND["comments"])

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 160, 32, 16
# Hashed words kept by a process before it starts over.
KEPT_WORDS = 300_000
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 4

Block = tuple[tuple[str, ...], str, float]


class _Element:
    """An open element with its tag, class and id names."""

    __slots__ = ("tag", "names", "outside", "article")

    def __init__(self, tag: str, names: list[str]):
        self.tag, self.names = tag, names
        self.outside = not OUTSIDE.isdisjoint(names)
        self.article = not self.outside and any(name in ARTICLE for name in names)


class _Blocks(HTMLParser):
    """Collects (tag path, text, share of linked characters) of a page's leaf blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.found: list[tuple[list[_Element], str, float]] = []
        self.wrapped = False  # whether an article lies in an element with another part's name

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not any(e.tag in HIDDEN or e.tag == "head" for e in self.open):
            self.found.append((self.open[:], text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in IMPLIED:
            self._close(IMPLIED[tag], within=("ul", "ol", "dl", "table", "select", "div", "article", "section", "body"))
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role", "itemprop") and v)
            element = _Element(tag, f"{tag} {named}".lower().split() if tag not in INLINE else [])
            self.wrapped |= element.article and any(e.outside for e in self.open)
            self.open.append(element)

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._close((tag,))

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if any(e.tag == "a" for e in self.open[-3:]):
            self.linked += len(data)


    def unname(self) -> None:
        """Take names like form or sidebar from elements around the whole text or around the page's article.

        The article is the innermost element of such a name with the most text;
        one among reader comments is a comment.
        """
        if not self.found:
            return
        around = [e for e, last in zip(self.found[0][0], self.found[-1][0], strict=False) if e is last]
        self._clear(around)
        if not self.wrapped:
            return
        sizes: dict[_Element, int] = {}
        above: dict[_Element, list[_Element]] = {}
        for path, text, _ in self.found:
            at = next((k for k in range(len(path) - 1, -1, -1) if path[k].article or path[k].outside), None)
            if at is not None and path[at].article and not any(COMMENTS.intersection(e.names) for e in path[:at]):
                sizes[path[at]] = sizes.get(path[at], 0) + len(text)
                above[path[at]] = path[:at]
        if sizes:
            self._clear(above[max(sizes, key=sizes.get)])

    @staticmethod
    def _clear(elements: list[_Element]) -> None:
        for e in elements:
            if e.outside:
                e.names, e.outside = [name for name in e.names if name not in OUTSIDE], False


def blocks_of(html: str | None) -> list[Block]:
    """Leaf blocks of a page in order, white space made single; hidden parts and the head are left out.

    A block's path has the names of the elements around it. Names of menus,
    forms and the like do not count on an element that holds the page's article.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    parser.unname()
    return [(tuple(name for e in path for name in e.names), text, linked) for path, text, linked in parser.found]


def marked(path: tuple[str, ...]) -> bool | None:
    """Whether a page's own markup puts a block into the article; None if nothing does."""
    inside = None
    for name in path:
        if name in OUTSIDE:
            inside = False
        elif name in ARTICLE and inside is not False:
            inside = True
    return inside


class _Places(dict):
    """Names to their places in a hashed vector; the upper half of the places counts as positive."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, name: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        h = zlib.crc32(name.encode("utf-8", "replace"))
        return self.setdefault(name, h % self.size + (h >> 31) * self.size)

    def vector(self, names: Iterable[str]) -> np.ndarray:
        counts = np.bincount(np.fromiter(map(self.__getitem__, names), np.int64), minlength=2 * self.size)
        return counts[self.size :] - counts[: self.size]


_PATHS, _WORDS = _Places(PATH_SIZE), _Places(WORD_SIZE)


def vectors(blocks: list[Block]) -> np.ndarray:
    """One input vector per block."""
    out = np.zeros((len(blocks), INPUT_SIZE), np.float32)
    for row, (path, text, linked) in zip(out, blocks, strict=True):
        words = text.lower().split()
        row[:PATH_SIZE] = _PATHS.vector(path[-12:])
        # Words weigh less than the path: they are too many to learn from few pages.
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = _WORDS.vector(words) / (4 * len(words) ** 0.5)
        row[-4:] = linked, np.log1p(len(words)) / 4, text[-1] in ".!?…", 1.0
    return out


class Labeller:
    """Bidirectional LSTM with a logistic output, in numpy."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shape = (INPUT_SIZE + HIDDEN_SIZE, 4 * HIDDEN_SIZE)
        self.p = [(rng.standard_normal(shape) * 0.15).astype(np.float32) for _ in range(2)]
        self.p.append((rng.standard_normal(2 * HIDDEN_SIZE + 1) * 0.1).astype(np.float32))

    @staticmethod
    def _run(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        """States [page, block, unit] and what the way back needs."""
        n, steps, _ = x.shape
        h = c = np.zeros((n, HIDDEN_SIZE), np.float32)
        states, kept = np.empty((n, steps, HIDDEN_SIZE), np.float32), []
        for t in range(steps):
            z = np.concatenate([x[:, t], h], axis=1)
            gates = z @ w
            i, f, o = (1 / (1 + np.exp(-gates[:, k * HIDDEN_SIZE : (k + 1) * HIDDEN_SIZE])) for k in range(3))
            g, before = np.tanh(gates[:, 3 * HIDDEN_SIZE :]), c
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
            kept.append((z, i, f, o, g, before, c))
        return states, kept

    @staticmethod
    def _back(slopes: np.ndarray, kept: list, w: np.ndarray) -> np.ndarray:
        """The slope of the loss by the weights, given that by the states."""
        total, dh, dc = np.zeros_like(w), 0.0, 0.0
        for t in range(len(kept) - 1, -1, -1):
            z, i, f, o, g, before, c = kept[t]
            dh = dh + slopes[:, t]
            tanh = np.tanh(c)
            dc = dc + dh * o * (1 - tanh**2)
            d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            total += z.T @ d
            dh, dc = (d @ w.T)[:, INPUT_SIZE:], dc * f
        return total

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, kept_ahead = self._run(x, self.p[0])
        behind, kept_behind = self._run(x[:, ::-1], self.p[1])
        return np.concatenate([ahead, behind[:, ::-1], np.ones((*x.shape[:2], 1), np.float32)], axis=2), kept_ahead, kept_behind

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Probability of each block [page, block] to be main text."""
        return 1 / (1 + np.exp(-self._states(x)[0] @ self.p[2]))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 40, batch: int = 32) -> None:
        """Fit to (vectors, labels) with Adam; pages of a similar length share a batch, padded in front and behind."""
        pages = sorted(pages, key=lambda p: len(p[1]))
        batches = [pages[k : k + batch] for k in range(0, len(pages), batch)]
        mean, square, step = [0.0] * 3, [0.0] * 3, 0
        rng = random.Random(1)
        for _ in range(rounds):
            for own in rng.sample(batches, len(batches)):
                step += 1
                steps = len(own[-1][1])
                x, y, real = np.zeros((len(own), steps, INPUT_SIZE), np.float32), np.zeros((len(own), steps)), np.zeros((len(own), steps))
                for k, (v, labels) in enumerate(own):
                    at = rng.randint(0, steps - len(labels))
                    x[k, at : at + len(labels)], y[k, at : at + len(labels)], real[k, at : at + len(labels)] = v, labels, 1
                states, ahead, behind = self._states(x)
                error = ((1 / (1 + np.exp(-states @ self.p[2])) - y) * real / real.sum()).astype(np.float32)
                slopes = error[:, :, None] * self.p[2]
                found = [
                    self._back(slopes[:, :, :HIDDEN_SIZE], ahead, self.p[0]),
                    self._back(slopes[:, ::-1, HIDDEN_SIZE:-1], behind, self.p[1]),
                    np.einsum("nt,nth->h", error, states),
                ]
                for k, d in enumerate(found):
                    mean[k], square[k] = 0.9 * mean[k] + 0.1 * d, 0.99 * square[k] + 0.01 * d**2
                    pace = 0.01 * (1 - step / (rounds * len(batches) + 1))
                    self.p[k] *= 1 - 0.02 * pace
                    self.p[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def layouts(pages: list[list[Block]], copies: int = 6, seed: int = 1) -> Iterator[tuple[list[Block], list[bool]]]:
    """Labelled pages as they are, and rearranged ones built from their blocks."""
    rng = random.Random(seed)
    labelled = [[(b, bool(marked(b[0]))) for b in page] for page in pages]
    labelled = [page for page in labelled if any(label for _, label in page)]
    articles = [[b for b, label in page if label] for page in labelled]
    outside = [b for page in labelled for b, label in page if not label]
    for page, article in zip(labelled, articles, strict=True):
        yield [b for b, _ in page], [label for _, label in page]
        for _ in range(copies if outside else 0):
            blocks = _rearranged(rng, article, rng.choice(articles), outside)
            yield [b for b, _ in blocks], [label for _, label in blocks]


def _rearranged(rng: random.Random, article: list[Block], other: list[Block], outside: list[Block]) -> list[tuple[Block, bool]]:
    """An article among parts whose text comes from menus and adverts or, for comments, from another article."""
    named = rng.random() < 0.8  # some pages name none of their parts
    frame = (*rng.choice([("html",), ()]), "body", *rng.choice([(), ("div", "wrapper")]))
    name = rng.choice(ARTICLE) if named else "div"
    body = (*frame, *rng.choice([(name,), ("div", name), ("section", name)]))

    def part(kind: str, base: tuple[str, ...], blocks: list[Block]) -> list[tuple[Block, bool]]:
        tag = rng.choice([(), ("div",), ("section",)])  # a name is a tag of its own or a tag's class
        path = (*base, *tag, rng.choice(AROUND[kind]) if named else "div", rng.choice(["p", "div", "li"]))
        return [((path, text, linked), False) for _, text, linked in blocks]

    def some(kinds: list[str], base: tuple[str, ...], most: int) -> list[tuple[Block, bool]]:
        out = []
        for kind in (k for k in kinds if rng.random() < 0.6):
            # With a name, a part may hold whole sentences too.
            texts = other if named and rng.random() < 0.3 else outside
            out += part(kind, base, rng.sample(texts, min(len(texts), rng.randint(1, most))))
        return out

    own = [(((*body, path[-1]), text, linked), True) for path, text, linked in article]
    half = rng.randint(0, len(own))
    own[half:half] = some(["advert"], body, 1)
    # Without names nothing tells comments from the article.
    comments = part("comments", rng.choice([body, frame]), other[:8]) if named and rng.random() < 0.6 else []
    before, after = ["header", "menu", "notice", "advert"], ["form", "side", "notice", "footer"]
    return some(before, frame, 6) + own + comments + some(after, frame, 6)


def fit(pages: DataFrame, sample: int = 200) -> Labeller:
    """Fit on at most ``sample`` pages, in the order of a hash of their address."""
    chosen = pages.where("html IS NOT NULL").orderBy(F.xxhash64("url", "page_id"), "page_id").limit(sample)
    labeller = Labeller()
    examples = [(vectors(b), np.array(y)) for b, y in layouts([blocks_of(r["html"]) for r in chosen.select("html").collect()])]
    labeller.fit(examples)
    return labeller


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order. A null, empty or
    textless page has an empty text. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, len(batch), 512)):
                found = [blocks_of(html.as_py()) for html in part.column("html")]
                texts = [""] * len(found)
                by_length: dict[int, list[int]] = {}
                for k, blocks in enumerate(found):
                    if blocks:
                        by_length.setdefault(len(blocks), []).append(k)
                for same in by_length.values():
                    chances = shared.value.chances(np.stack([vectors(found[k]) for k in same]))
                    for k, own in zip(same, chances, strict=True):
                        # What a page itself marks as a menu, comment or the like is never main text.
                        chosen = [b for b, p in zip(found[k], own, strict=True) if p >= 0.5 and marked(b[0]) is not False]
                        texts[k] = "\n".join(text for _, text, _ in chosen)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], schema.names)

    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
