"""Spelling variants against a comparison of all pairs of words, on invented texts."""

import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import spelling


def _distance_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _near(counts: dict[str, int]) -> dict[str, tuple[int, int, str]]:
    out = {}
    for w in counts:
        near = sorted((-n, v) for v, n in counts.items() if _distance_one(w, v))
        if near:
            out[w] = (len(near), -near[0][0], near[0][1])
    return out


def _vocabulary(size: int, letters: str = "abé", seed: int = 3) -> dict[str, int]:
    rnd = np.random.default_rng(seed)
    words = {"".join(rnd.choice(list(letters), n)) for n in rnd.integers(7, 12, size)}
    return {w: int(rnd.integers(2, 60)) for w in sorted(words)}


@pytest.mark.parametrize("block", [1 << 17, 90])
def test_near_words_equal_all_pairs(spark, block):
    """Few letters give many near words; small blocks make each block ask the others."""
    counts = _vocabulary(700)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n_near, r.form_n, r.form) for r in spelling.near_words(words, block=block).collect()}
    assert got == _near(counts)


def test_index_ranks_find_every_word():
    words = ["étudiant", "student", "students", "tudents"]
    index = spelling.SuffixRanks(words)
    q, v = spelling.one_error(index, ["student"], np.array([4]), itself=False)
    assert not len(v)
    q, v = spelling.one_error(index, ["students"], np.array([4]), itself=True)
    assert [words[i] for i in v] == ["tudents"]


def test_variants_follow_forms_to_the_root(spark):
    """Made-up misspellings: each is ten times rarer than the word it was meant to be."""
    rows = [(1, "Receive " * 400 + "x", 9), (2, "recieve," * 3, 9), (3, "receivee " * 40, 9),
            (4, "receiveee " * 4, 9), (5, None, 9), (6, "", 9), (7, "short words only", 9), (7, "q" * 30000, 9),
            (8, "ÉTUDIANT Étudiant étudiant", 9), (8, "étudiant", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    counts = Counter()
    for _, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            counts[word] += len(word) >= 7
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = _near(counts)
    assert {w: r.n for w, r in got.items()} == counts
    assert {w: r.n_near for w, r in got.items()} == {w: near.get(w, (0,))[0] for w in counts}
    assert (got["receivee"].form, got["receivee"].form_n) == ("receive", 400)
    assert (got["receiveee"].form, got["receiveee"].root) == ("receivee", "receive")
    assert (got["recieve"].form, got["recieve"].root) == (None, "recieve")


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
