"""Maximal-scoring segments against their definition, on random scores."""

import time

import numpy as np

from kestrel.llm.toxicity import maximal_segments


def _by_definition(scores, start=0):
    """The best segment, then the same to its left and to its right."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    pairs = [(sums[b] - sums[a], a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    top, a, b = max(pairs, default=(0.0, 0, 0))
    if top <= 0:
        return []
    return [*_by_definition(scores[:a], start), (start + a, start + b - 1, top),
            *_by_definition(scores[b:], start + b)]


def test_segments_follow_their_definition():
    rnd = np.random.default_rng(3)
    for _ in range(150):
        drift = float(rnd.uniform(0.1, 2))
        scores = np.where(rnd.random(30) < 0.4, rnd.uniform(0.1, 3, 30), -drift)
        hits = [(i, float(x)) for i, x in enumerate(scores) if x > 0]
        got, want = maximal_segments(hits, drift), _by_definition(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_many_spread_hits_take_linear_time():
    began = time.process_time()
    assert len(maximal_segments([(i * 50, 1.0) for i in range(200_000)], 0.1)) == 200_000
    assert time.process_time() - began < 5
