"""The best segmentations of short words against all of them, with an invented vocabulary."""

import numpy as np
import pytest

from kestrel.llm.pieces import Segmenter, Vocabulary


def _vocabulary():
    rnd = np.random.default_rng(7)
    texts = [" ", "a", "b", "ab", "ba", "aa", " a", " ab", "aba", "bab", "abab", " ba"]
    return Vocabulary({t: (i, -float(rnd.uniform(1, 6))) for i, t in enumerate(texts)},
                      tuple(range(100, 356)), -9.0, ())


def _all(word, pieces):
    if not word:
        return [(0.0, ())]
    return [(score + rest, (i, *ids)) for text, (i, score) in pieces.items() if word.startswith(text)
            for rest, ids in _all(word[len(text):], pieces)]


@pytest.mark.parametrize("word", [" a", " abab", " babaab", " aababba"])
def test_best_paths_are_the_best_of_all(word):
    vocabulary = _vocabulary()
    want = sorted(_all(word, vocabulary.pieces), reverse=True)[:5]
    got = Segmenter(vocabulary).best_paths(word, 5)
    assert [ids for _, ids in got] == [ids for _, ids in want]
    assert np.allclose([s for s, _ in got], [s for s, _ in want])


def test_a_long_text_without_spaces():
    word = " " + "ab" * 50_000
    paths = Segmenter(_vocabulary()).best_paths(word, 3)
    assert len(paths) == 3 and paths[0][0] >= paths[1][0] >= paths[2][0]
