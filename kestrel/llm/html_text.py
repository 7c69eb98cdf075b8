"""Main text of web pages, chosen by a recurrent labeller of text blocks.

A page is cut into blocks, the stretches of text between block-level tags, each
with the path of tags, classes and ids around it. Path and words become hashed
vectors. A bidirectional LSTM in numpy reads all blocks of the page in order, so
each is judged with the whole page as context.

The labeller learns from pages that mark their article with a semantic element.
To carry over to pages that do not, training renames the containers and adds
side columns, notices, forms and reader comments built from the page's own words.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables

#: Attributes up to a slash that closes the tag; one that ends an unquoted value does not.
CLOSED = r"(?:[^>\"'=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+(?=\s)))*/"
#: Raw text, which holds no tags, reaches to its closing tag or the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(script|style|noscript|iframe|textarea)(?=[\s/>])(?!" + CLOSED + r">)"
    r".*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SELF_CLOSED = re.compile(CLOSED)
#: Not shown in the page: skipped from the opening tag to its own closing tag, if it has one.
UNSEEN = frozenset("script style noscript iframe textarea template svg select title annotation "
                   "annotation-xml".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em embed font i img ins kbd label "
                   "mark object param q s samp small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
                   "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
                   "mtext munder munderover none semantics".split())
#: These separate words inside a block.
SPACES = frozenset("br mtr mtd".split())
#: Any other element, and any text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound head html link meta".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open element of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

MAIN = ("article", "main", "div content", "div post", "div entry content", "section story",
        "div article body", "div main text", "div page")
ASIDE = ("nav", "footer", "aside", "header", "form", "div ad", "div advert banner", "div sidebar",
         "div menu", "ul navigation", "div cookie notice", "div notice alert", "div related links",
         "div share social", "div newsletter subscribe", "section comments", "div comment thread",
         "div breadcrumbs", "div promo sponsored", "div disclaimer legal", "ol comment list")
#: Inside an article, these elements and names are not part of its text.
NOT_MAIN = frozenset("nav aside header footer form comment comments".split())
PATH, WORDS, HIDDEN = 64, 16, 16
#: Blocks that are read at once, padding included; a longer page is read alone.
MOST_CELLS = 16384


@dataclass
class Block:
    path: list[str]
    text: str
    linked: float


def seen_tokens(page: str) -> list[re.Match]:
    """The page's tokens without elements that are not shown."""
    out: list[re.Match] = []
    opened: dict[str, list[int]] = {tag: [] for tag in UNSEEN}
    for match in TOKEN.finditer(page):
        tag = (match[3] or "").lower()
        if tag not in UNSEEN:
            out.append(match)
        elif not match[2]:
            if not SELF_CLOSED.fullmatch(match[4]):
                opened[tag].append(len(out))
        elif opened[tag]:
            start = opened[tag].pop()
            del out[start:]
            for starts in opened.values():
                while starts and starts[-1] > start:
                    starts.pop()
    return out


def blocks_of(page: str | None) -> list[Block]:
    """The blocks with visible text, in page order; a block's white space is one space."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = 0
    path: list[str] = []

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in seen_tokens(page or ""):
        _, end, tag, attributes, text = match.groups()
        tag = tag and tag.lower()
        if stack and stack[-1][0] == "head" and (
                text.strip() if text is not None else tag and not end and tag not in IN_HEAD):
            stack.pop()
            parts.clear()
        if text is not None:
            if not parts:
                path = [label for name, label in stack if name not in INLINE]
            parts.append(text)
            linked += len(text) if any(name == "a" for name, _ in stack) else 0
            continue
        if tag is None:
            continue
        if tag in SPACES:
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if end:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None and (tag not in INLINE or all(n in INLINE for n, _ in stack[at:])):
                del stack[at:]
        elif tag not in VOID:
            if tag == "body":
                stack = [s for s in stack if s[0] == "html"]
            if tag in SELF_CLOSING:
                last = next((i for i in range(len(stack) - 1, -1, -1)
                             if stack[i][0] not in INLINE), None)
                if last is not None and stack[last][0] == tag:
                    del stack[last:]
            names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes or ""))
            stack.append((tag, " ".join([tag, *re.findall(r"[a-z]+", names.lower())])))
    close()
    return out


_PATH_SIGNS = np.random.default_rng(1).choice([-1.0, 1.0], (4096, PATH)) / math.sqrt(PATH)
_WORD_SIGNS = np.random.default_rng(2).choice([-1.0, 1.0], (4096, WORDS)) / math.sqrt(WORDS)


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, length, linked share."""
    rows = np.zeros((len(blocks), PATH + WORDS + 3))
    known: dict[tuple, np.ndarray] = {}
    for row, block in zip(rows, blocks):
        key = tuple(block.path)
        if key not in known:
            names = {n for label in key for n in label.split()}
            known[key] = _PATH_SIGNS[[zlib.crc32(n.encode()) % 4096 for n in names]].sum(0)
        row[:PATH] = known[key]
        words = block.text.lower().split()
        at = np.array([zlib.crc32(w.encode("utf-8", "replace")) & 4095 for w in words])
        row[PATH:PATH + WORDS] = np.bincount(at, minlength=4096) @ _WORD_SIGNS / len(words) \
            if len(words) > 64 else _WORD_SIGNS[at].mean(0)
        row[-3:] = math.log(len(block.text)) / 5, block.linked, 1.0
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _groups(lengths: list[int], most_pages: int) -> Iterator[list[int]]:
    """Numbers of pages of similar length, so that little of a group is padding. Empty pages are left out."""
    group: list[int] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lengths.__getitem__):
        if group and (len(group) == most_pages or lengths[i] * (len(group) + 1) > MOST_CELLS):
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Time x page x feature, and which steps are real."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]))
    real = np.zeros((steps, len(pages), 1))
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, 1
    return x, real


def _read(x: np.ndarray, real: np.ndarray, weights: np.ndarray, order: range, trace: list | None):
    """Hidden states of one LSTM over the steps in ``order``; padding keeps the state."""
    n = x.shape[1]
    h, c = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
    out = np.zeros((len(x), n, HIDDEN))
    for t in order:
        joined = np.concatenate([x[t], h], 1)
        gates = joined @ weights
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * c + i * g
        bent = np.tanh(new)
        if trace is not None:
            trace.append((t, joined, i, f, o, g, c, bent))
        h, c = np.where(real[t], o * bent, h), np.where(real[t], new, c)
        out[t] = h
    return out


def _unread(slope: np.ndarray, real: np.ndarray, weights: np.ndarray, trace: list) -> np.ndarray:
    """The gradient of one LSTM's weights from that of its hidden states."""
    total = np.zeros_like(weights)
    dh = np.zeros(slope.shape[1:])
    dc = np.zeros(slope.shape[1:])
    for t, joined, i, f, o, g, c, bent in reversed(trace):
        dh = dh + slope[t]
        here, passed = dh * real[t], dh * (1 - real[t])
        inner = dc * real[t] + here * o * (1 - bent ** 2)
        gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                                here * bent * o * (1 - o), inner * i * (1 - g ** 2)], 1)
        total += joined.T @ gates
        dh = passed + (gates @ weights.T)[:, -HIDDEN:]
        dc = inner * f + dc * (1 - real[t])
    return total


@dataclass(frozen=True)
class Labeller:
    """Weights of the forward LSTM, the backward LSTM and the output."""

    weights: tuple[np.ndarray, np.ndarray, np.ndarray]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks are main text."""
        out = [np.zeros(0, bool)] * len(pages)
        for chosen in _groups([len(p) for p in pages], 64):
            x, real = _padded([pages[i] for i in chosen])
            odds = _states(x, real, self.weights, (None, None)) @ self.weights[2]
            for k, i in enumerate(chosen):
                out[i] = odds[:len(pages[i]), k, 0] > 0
        return out


def _states(x: np.ndarray, real: np.ndarray, weights, traces) -> np.ndarray:
    """What the output sees of each block: both hidden states and its features."""
    steps = range(len(x))
    return np.concatenate([_read(x, real, weights[0], steps, traces[0]),
                           _read(x, real, weights[1], steps[::-1], traces[1]), x], 2)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], rounds: int = 10, rate: float = 0.02,
        seed: int = 7) -> Labeller:
    """Train on pairs of block features and labels (1: main text)."""
    rng = np.random.default_rng(seed)
    size = PATH + WORDS + 3
    values = [rng.normal(0, 0.1, (size + HIDDEN, 4 * HIDDEN)) for _ in range(2)]
    values.append(np.zeros((size + 2 * HIDDEN, 1)))
    first, second, step = [0.0] * 3, [0.0] * 3, 0
    groups = [[examples[i] for i in group] for group in _groups([len(e[0]) for e in examples], 16)]
    for _ in range(rounds):
        for at in rng.permutation(len(groups)):
            x, real = _padded([e[0] for e in groups[at]])
            y, _ = _padded([e[1][:, None].astype(float) for e in groups[at]])
            traces: tuple[list, list] = ([], [])
            states = _states(x, real, values, traces)
            wrong = (_sigmoid(states @ values[2]) - y) * real / real.sum()
            slope = wrong @ values[2].T
            slopes = [_unread(slope[:, :, :HIDDEN], real, values[0], traces[0]),
                      _unread(slope[:, :, HIDDEN:2 * HIDDEN], real, values[1], traces[1]),
                      np.einsum("tnf,tno->fo", states, wrong)]
            step += 1
            for k, s in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * s
                second[k] = 0.99 * second[k] + 0.01 * s ** 2
                values[k] = values[k] - rate * first[k] / (1 - 0.9 ** step) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return Labeller(tuple(values))


def _article_at(path: list[str]) -> int | None:
    """The place of the outermost ``article`` or ``main`` element in a block's path."""
    return next((i for i, label in enumerate(path) if label.split()[0] in ("article", "main")), None)


def main_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks the page's own ``article`` or ``main`` element marks as main text.

    Its menus, headers, footers, side notes, forms and reader comments are not.
    """
    return [_article_at(b.path) is not None
            and not any(NOT_MAIN.intersection(label.split()) for label in b.path
                        if label.split()[0] not in ("html", "body"))
            for b in blocks]


def variants(page: str, rng: np.random.Generator, copies: int = 3) -> list[tuple]:
    """Training examples from a page with an ``article`` or ``main`` element, else none."""
    blocks = blocks_of(page)
    truth = main_blocks(blocks)
    inside = [b for b, t in zip(blocks, truth) if t]
    if not inside:
        return []
    out = [(features(blocks), np.array(truth))]
    for _ in range(copies):
        main, rename = str(rng.choice(MAIN)), {}
        made, labels = [], []
        for block, is_main in zip(blocks, truth):
            if is_main or _article_at(block.path) is not None:
                path = [main if p.split()[0] in ("article", "main") else p for p in block.path]
            else:
                own = block.path[2] if len(block.path) > 2 else ""
                rename.setdefault(own, str(rng.choice(ASIDE)))
                path = [*block.path[:2], rename[own], *block.path[3:]]
            made.append(Block(path, block.text, block.linked))
            labels.append(is_main)
        for _ in range(int(rng.integers(0, 4))):
            at = int(rng.integers(0, len(made) + 1))
            within = 0 < at < len(made) and labels[at - 1] and labels[min(at, len(made) - 1)]
            root = ["html", "body", main] if within else ["html", "body"]
            side = str(rng.choice(ASIDE))
            for _ in range(int(rng.integers(1, 5))):
                words = inside[int(rng.integers(len(inside)))].text.split()
                text = " ".join(words[:int(rng.integers(1, 60))])
                made.insert(at, Block([*root, side, str(rng.choice(["p", "div", "li"]))], text, 0.0))
                labels.insert(at, False)
        out.append((features(made), np.array(labels)))
    return out


def teaching_pages(pages: DataFrame, most_pages: int) -> list[str]:
    """Up to ``most_pages`` different pages that mark their main text, by lowest hash.

    Only hashes are compared across tasks. A task parses a page only if its hash is
    among the lowest so far.
    """
    marked = pages.select(F.xxhash64("html").alias("key"), "html").filter(
        F.col("html").rlike(r"(?i)<(article|main)[\s/>]"))

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[int] = []
        for batch in batches:
            for key, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                at = bisect_left(found, key)
                if at < most_pages and found[at:at + 1] != [key] and any(
                        main_blocks(blocks_of(page.as_py()))):
                    found.insert(at, key)
                    del found[most_pages:]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["key"])

    keys = [r["key"] for r in marked.mapInArrow(lowest, "key long").distinct().orderBy(
        "key").limit(most_pages).collect()]

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, key in enumerate(batch.column(0).to_pylist()):
                if key not in seen:
                    seen.add(key)
                    yield batch.slice(i, 1)

    chosen = marked.filter(F.col("key").isin(keys)).mapInArrow(once, marked.schema)
    return sorted(r["html"] for r in chosen.dropDuplicates(["key"]).collect())


def train(pages: DataFrame, most_pages: int = 200, seed: int = 7) -> Labeller:
    """Fit a labeller on at most ``most_pages`` pages, chosen by a hash of the text.

    Only pages with a semantic element for their article teach. If there are
    none, a small built-in page shows the usual containers.
    """
    rng = np.random.default_rng(seed)
    examples = [e for t in teaching_pages(pages, most_pages) for e in variants(t, rng)]
    sample = ("<html><body><nav><li>home</li></nav><article><h1>title of the page</h1>"
              "<p>some text of an article, a little longer than a menu entry</p></article>"
              "<footer>legal notes</footer></body></html>")
    return fit(examples or variants(sample, rng, copies=200))


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Add ``text``, the page's main text with one block per line, and ``n_chars``.

    A NULL or empty page, or one without main text, gives an empty text.
    """
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    schema = pages.select(*others, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                found = [blocks_of(p) for p in part.column("html").to_pylist()]
                chosen = labeller.label([features(b) for b in found])
                texts = ["\n".join(b.text for b, main in zip(blocks, keep) if main)
                         for blocks, keep in zip(found, chosen)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others),
                                                  pa.array(texts, pa.string())], [*others, "text"])

    return pages.select(*others, "html").mapInArrow(run, schema).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages, train(pages))
