"""Toxicity of documents from maximum-scoring segments of token log-odds.

Training compares how many toxic and clean documents hold each token. The
log-odds are shrunk by a Dirichlet prior in proportion to the token's overall
frequency, and only tokens whose log-odds stand out from their own uncertainty
enter the lexicon. Scoring walks once over all tokens of a text: lexicon tokens
add their log-odds, every other token a small negative amount, and all maximal
segments are found in linear time. Extreme-value statistics say how surprising
the best segment is in a clean text of the same length; a logistic curve fitted
on the training rows turns that into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables

#: ASCII letters in lower case; every ASCII character but letters and digits separates tokens.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
              for b in range(256))
SCORE = "score double, passages array<struct<first:int,last:int,score:double>>"


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass(frozen=True)
class Model:
    """``lexicon`` maps tokens to log-odds; the rest are scalars fitted in training."""

    lexicon: dict[bytes, float]
    drift: float
    decay: float
    intercept: float = 0.0
    slope: float = 1.0

    def evidence(self, text: str | None, alpha: float = 0.01) -> tuple[float, list[dict]]:
        """Minus the log of the best segment's p-value, and the significant segments."""
        words = tokens(text)
        hits = [(i, s) for i, s in enumerate(map(self.lexicon.get, words)) if s is not None]
        if not hits:
            return 0.0, []
        found = []
        for first, last, score in maximal_segments(hits, self.drift):
            expected = len(words) * math.exp(-min(700.0, self.decay * score))
            p = -math.expm1(-expected)
            found.append((p, {"first": first, "last": last, "score": score}))
        best = min(p for p, _ in found)
        return -math.log(max(best, 1e-300)), [s for p, s in found if p <= alpha]

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-700.0, min(700.0, self.intercept
                                                      + self.slope * evidence))))


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as first position, last position and score.

    ``hits`` are positions with positive scores in ascending order; every other
    position scores ``-drift``. Each hit is merged with earlier segments as
    long as the joined segment beats its parts, which is linear in the hits.
    """
    # First, last, sum before, sum upto, and the nearest earlier segment with a lower sum before it.
    open_: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for i, score in hits:
        total -= drift * (i - at)
        first, before, upto = i, total, total + score
        at, total = i + 1, upto
        j = len(open_) - 1
        while True:
            # Segments that begin above this one's start can never take it in; links skip them.
            while j >= 0 and open_[j][2] >= before:
                j = open_[j][4]
            if j < 0 or open_[j][3] >= upto:
                break
            first, _, before, _, link = open_[j]
            del open_[j:]
            j = link
        open_.append((first, i, before, upto, j))
    return [(a, b, upto - before) for a, b, before, upto, _ in open_]


def _labelled(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """At most about ``most_rows`` labelled texts, chosen by a hash of the id."""
    marks = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = most_rows / max(1, marks.count())
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["text"])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, prior: float = 1.0,
          z_least: float = 3.0, most_tokens: int = 10_000) -> Model:
    """Fit a model on labelled documents; repeated texts count once.

    ``most_rows`` bounds the labelled sample and ``most_tokens`` the lexicon, so
    what reaches the driver does not grow with the corpus. ``prior`` is the weight
    of the Dirichlet prior, as a multiple of the toxic counts. Without toxic or
    without clean rows the lexicon is empty and every text gets the base rate.
    """
    sample = _labelled(docs, labels, most_rows).persist()
    try:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = Counter(), Counter()
                for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    seen[toxic > 0].update(set(tokens(text)))
                both = list(seen[0].keys() | seen[1].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both, pa.binary())]
                    + [pa.array([c[t] for t in both], pa.int64()) for c in seen],
                    ["token", "clean", "toxic"])

        counts = sample.mapInArrow(count, "token binary, clean long, toxic long").groupBy(
            "token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
        clean, toxic = (float(x or 0) for x in counts.agg(F.sum("clean"), F.sum("toxic")).first())
        lexicon, drift, decay = {}, 0.01, 1.0
        if clean and toxic:
            mass = prior * toxic
            a = F.lit(mass) * (F.col("clean") + F.col("toxic")) / (clean + toxic)
            odds = lambda c, n: F.log((F.col(c) + a) / (n + mass - F.col(c) - a))
            scored = counts.withColumn("odds", odds("toxic", toxic) - odds("clean", clean)).withColumn(
                "z", F.col("odds") / F.sqrt(1 / (F.col("toxic") + a) + 1 / (F.col("clean") + a)))
            rows = scored.filter(F.col("z") >= z_least).orderBy(F.desc("z"), "token").limit(
                most_tokens).collect()
            lexicon = {bytes(r["token"]): r["odds"] for r in rows}
            drift = max(1e-4, sum(r["toxic"] for r in rows) / toxic
                        - sum(r["clean"] for r in rows) / clean)
            decay = _decay([(r["clean"] / clean, r["odds"]) for r in rows], drift)
        counts.unpersist()
        model = Model(lexicon, drift, decay)
        pairs = _evidence(sample, model)
        return Model(lexicon, drift, decay, *_logistic(*pairs))
    finally:
        sample.unpersist()


def _decay(scores: list[tuple[float, float]], drift: float) -> float:
    """The rate at which high segment scores get rarer in clean text.

    It is the positive root of ``E[exp(rate * score)] = 1`` over clean tokens.
    """
    rest = 1.0 - sum(p for p, _ in scores)

    def excess(rate: float) -> float:
        return rest * math.exp(-rate * drift) + sum(
            p * math.exp(min(700.0, rate * s)) for p, s in scores) - 1.0

    low, high = 1e-6, 4.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return max(low, 0.05)


def _evidence(sample: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [round(model.evidence(t)[0], 1) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)],
                                             ["evidence", "toxic"])

    table = sample.mapInArrow(run, "evidence double, toxic int").toPandas()
    return table["evidence"].to_numpy(float), (table["toxic"] > 0).to_numpy(float)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalized logistic curve, by Newton's method."""
    w = np.array([math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)), 0.0])
    design = np.stack([np.ones_like(x), x], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + np.array([0.0, 1e-2]) * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-6, 1e-2])
        step = np.linalg.solve(curve, slope)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(max(w[1], 0.0))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (probability of being toxic) and ``passages`` to every row.

    ``passages`` are the significant toxic segments, as positions of their first
    and last token with the segment's log-odds. Empty and NULL texts get the
    base rate of texts without evidence and no passage.
    """
    tables.bound_batches(docs.sparkSession)

    @F.udf(SCORE, useArrow=True)
    def run(body: str | None):
        evidence, passages = model.evidence(body)
        return model.probability(evidence), passages

    others = [c for c in docs.columns if c not in ("score", "passages")]
    return docs.select(*others, run(text).alias("__found")).select(*others, "__found.*")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of training."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = tables.fold(F.col("doc_id"), 5) == 0
    labels = tables.read(spark, data_dir, "labels").filter(~held_out)
    found = score(docs.select("doc_id", "text"), train(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
