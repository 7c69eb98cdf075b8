"""Spelling variants: words that differ by one letter from a far more frequent word.

The search for near words uses FM-indexes, that is ranks of sorted suffixes, over
the vocabulary written as one text with a delimiter before every word. One error
leaves one half of a word intact. So one half is matched exactly, letter by letter
towards the middle, and the search goes on across the other half, where it allows
one inserted, deleted or replaced letter. The index of the words is read backward
from their ends and serves the right halves; that of the reversed words serves the
left halves. Together they are a bidirectional index with one search scheme for each half.

Words that share a half also share its outermost letters. Spark deals the vocabulary
by these, once for each side, so every index covers a bounded part of it and
no pair of words is compared that could not match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import tables
from kestrel.session import materialize

#: Words are runs of the letters A to Z and of the Latin-1 letters and signs.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
DELIMITER = "\n"
#: Most words of one index, and of the words looked up in it by one task.
BLOCK = 1 << 17
#: States that a search extends at once.
STEP = 1 << 18


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2,
                flush: int = 1 << 19) -> DataFrame:
    """``word`` and ``n``: the words of all texts with A to Z in lower case.

    Words under ``min_length`` code points or ``min_count`` occurrences are left out. NULL
    and empty texts hold no words. Each task adds up its own counts first.
    """
    tables.bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            found: Counter = Counter()
            for word, n in seen.items():
                found[word.encode().lower()] += n  # bytes.lower() changes A to Z only
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(w for w in RUN.findall(value.as_py() or "") if len(w) >= min_length)
                if len(seen) >= flush:
                    yield rows()
        yield rows()

    return (docs.select(text).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


class SuffixRanks:
    """FM-index over distinct words, each written after a delimiter, as one cyclic text.

    An interval of ranks stands for all suffixes that start with a given string.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer((DELIMITER + DELIMITER.join(words)).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        n, rank, span = len(codes), codes.astype(np.int64), 1
        while span < 8 and len(self.letters) ** (2 * span) < 1 << 62:
            rank = rank * len(self.letters) ** span + np.roll(rank, -span)
            span *= 2
        while True:
            # Sort by twice as many letters as before, until all suffixes differ.
            order = np.argsort(rank, kind="stable")
            sorted_rank = rank[order]
            fresh = np.concatenate([[0], np.cumsum(sorted_rank[1:] != sorted_rank[:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            rank = rank * n + np.roll(rank, -span)
            span *= 2
        before = codes[order - 1].astype(np.int64)
        by_letter = np.argsort(before, kind="stable")
        self.size = n
        self.keys = before[by_letter] * n + by_letter
        self.first = np.searchsorted(before[by_letter], np.arange(len(self.letters) + 1))
        self.rows = [by_letter[a:b] for a, b in zip(self.first, self.first[1:])]
        self.word = (np.cumsum(codes == 0) - 1)[order]

    def encode(self, text: str) -> np.ndarray:
        """Codes of the letters; -1 for letters that the index lacks."""
        found = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, found), len(self.letters) - 1)
        return np.where(self.letters[at] == found, at, -1)

    def extend(self, letter: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Edges of intervals after putting ``letter``, one per interval, in front."""
        return np.searchsorted(self.keys, letter * self.size + edge)

    def extend_all(self, letter: int, edge: np.ndarray) -> np.ndarray:
        """The same with one letter for all intervals."""
        return self.first[letter] + np.searchsorted(self.rows[letter], edge)


def one_error(index: SuffixRanks, words: list[str], exact: np.ndarray,
              itself: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a position in ``words`` and an indexed word that is one edit away.

    The last ``exact`` letters of each word must match. ``itself`` tells that
    ``words`` are the indexed words: an interval of one is then the word's own.
    """
    length = np.array([len(w) for w in words])
    flat = index.encode("".join(words))
    end = np.cumsum(length)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def letter(q: np.ndarray, j: int) -> np.ndarray:
        """The letter that follows ``j`` letters from the end; the delimiter after the last."""
        return np.where(j < length[q], flat[np.maximum(end[q] - 1 - j, 0)], 0)

    def match(q: np.ndarray, lo: np.ndarray, hi: np.ndarray, j: int) -> tuple[np.ndarray, ...]:
        c = letter(q, j)
        lo, hi = index.extend(c, lo), index.extend(c, hi)
        keep = (hi > lo) & (c >= 0)
        return q[keep], lo[keep], hi[keep]

    def join(states: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(x) for x in zip(*states))

    nothing = (np.empty(0, np.int64),) * 3
    q = np.arange(len(words))
    right = (q, np.zeros(len(q), np.int64), np.full(len(q), index.first[1]))
    wrong, j = nothing, 0
    while len(right[0]) or len(wrong[0]):
        here, later = [wrong], [nothing]
        open_ = exact[right[0]] <= j
        q, lo, hi = (x[open_] for x in right)
        ahead, more = letter(q, j), j < length[q]
        # Of equal letters in a row, only the last counts as deleted or inserted.
        lost = more & (letter(q, j + 1) != ahead)
        later.append((q[lost], lo[lost], hi[lost]))
        for c in range(1, len(index.letters)):
            new_lo, new_hi = index.extend_all(c, lo), index.extend_all(c, hi)
            ok = (new_hi > new_lo) & (ahead != c)
            here.append((q[ok], new_lo[ok], new_hi[ok]))
            ok &= more
            later.append((q[ok], new_lo[ok], new_hi[ok]))
        q, lo, hi = match(*join(here), j)
        done = length[q] == j
        found.append((q[done], index.word[lo[done]]))
        wrong = join([(q[~done], lo[~done], hi[~done]), *later])
        going = length[right[0]] > j
        q, lo, hi = match(*(x[going] for x in right), j)
        others = hi - lo > itself
        right = (q[others], lo[others], hi[others])
        j += 1
    return join(found) if found else nothing[:2]


NEAR = "word string, n_near long, form_n long, form string"


def _near_in_block(table: pa.Table) -> pa.Table:
    """For the asking words of one block, their near words among the answering ones."""
    left = table.column("left")[0].as_py()
    order = np.argsort(np.array(table.column("word").to_pylist(), object), kind="stable")
    table = table.take(pa.array(order))
    asks, answers = (table.column(c).to_numpy() for c in ("asks", "answers"))
    words, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    asked, known, known_n = words[asks], words[answers], n[answers]
    empty = pa.table([[], [], [], []], pa.schema([("word", pa.string()), ("n_near", pa.int64()),
                                                  ("form_n", pa.int64()), ("form", pa.string())]))
    if not len(asked) or not len(known):
        return empty
    turn = (lambda w: w[::-1]) if left else (lambda w: w)
    index = SuffixRanks([turn(w) for w in known])
    parts = []
    for i in range(0, len(asked), STEP >> 3):
        some = asked[i:i + (STEP >> 3)]
        half = np.array([len(w) // 2 if left else len(w) - len(w) // 2 for w in some])
        q, v = one_error(index, [turn(w) for w in some], half, bool(asks.all() and answers.all())
                         and len(some) > 0)
        if left:  # words that share the right half too are found there
            new = [not known[b].endswith(some[a][len(some[a]) // 2:]) for a, b in zip(q, v)]
            q, v = q[new], v[new]
        parts.append((q + i, v))
    q, v = (np.concatenate(x) for x in zip(*parts))
    if not len(q):
        return empty
    best = np.lexsort((v, -known_n[v], q))
    q, v = q[best], v[best]
    first = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]]))
    return pa.table({"word": pa.array(asked[q[first]], pa.string()),
                     "n_near": pa.array(np.diff(np.append(first, len(q)))),
                     "form_n": pa.array(known_n[v[first]]),
                     "form": pa.array(known[v[first]], pa.string())})


def near_words(words: DataFrame, min_length: int = 7, block: int | None = None) -> DataFrame:
    """For each word with near words: their number, and the most frequent one with its count.

    ``words`` has distinct ``word`` values of ``min_length`` code points or more, with
    counts ``n``. Near words differ by one inserted, deleted or replaced code
    point. Of equally frequent ones, the first in code-point order is given.
    """
    block = BLOCK if block is None else block
    buckets = max(1, math.ceil(4 * words.count() / block))
    outer = F.when(F.col("left"), F.substring("word", 1, min_length // 2)).otherwise(
        F.right("word", F.lit(min_length - min_length // 2)))
    dealt = words.select("word", "n", F.explode(F.array(F.lit(True), F.lit(False))).alias("left")).withColumn(
        "bucket", F.pmod(F.xxhash64(outer), F.lit(buckets)))
    # A bucket of frequent endings is cut into blocks; each block asks every other.
    sizes = dealt.groupBy("left", "bucket").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = dealt.join(sizes, ["left", "bucket"]).withColumn(
        "own", F.pmod(F.xxhash64("word"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    same = F.col("own") == F.col("other")
    columns = ["left", "bucket", "word", "n"]
    asking = placed.select(*columns, F.col("own").alias("i"), F.col("other").alias("j"),
                           F.lit(True).alias("asks"), same.alias("answers"))
    answering = placed.filter(~same).select(
        *columns, F.col("other").alias("i"), F.col("own").alias("j"),
        F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    found = asking.unionByName(answering).groupBy("left", "bucket", "i", "j").applyInArrow(
        _near_in_block, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form`` from word to word.

    Every pass doubles the steps that each word has gone. Counts rise along
    the way, so there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """The vocabulary of ``docs`` with the usual form of each misspelt word.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times
    as often as the word (``form_n``), else NULL. ``root`` follows the forms to the
    last one and is the word itself if it has none. ``n_near`` counts near words. Other
    columns of ``docs`` play no part. See ``count_words`` for what is a word.
    """
    words = materialize(count_words(docs, text, min_length, min_count))
    near = materialize(words.join(near_words(words, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]))
    roots = last_forms(near.filter(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
