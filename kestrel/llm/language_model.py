"""Log-bilinear language model, trained by noise-contrastive estimation in numpy.

Words are mapped to classes: each of the most frequent words is a class of its
own, the others are grouped by their ending. For each of the last few words
there is one log-bilinear model: the score of the next class is the product of
a context vector and a class vector plus a bias. It is trained to tell the
corpus from noise drawn from the class frequencies. Spark counts all pairs of
context and next class in the training texts, so training sees the whole corpus
and takes the expectation over noise in closed form, as matrix products over
the class table. Scores are then normalised, and the models are averaged.

Inside a class, a word starts from its share of the class's counts. Every frequent
word also has a vector of its own for each distance, which raises or lowers this
share by context; the shares are normalised again within the class. With ever more
noise words per real word, the training objective needs of the corpus only the sum
of the context vectors before each word. Spark adds these up and fits the words in
parallel. Words never seen in training are one common event, whose share is estimated by Good and Turing's
rule from the words seen once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm import tables
from kestrel.session import materialize

#: The end of a text; words never hold white space, so it cannot be one.
END = b"\n"
#: Most frequent words whose counts every task knows; the others are joined.
HEAD = 1 << 18
#: Classes of one word each, and classes of word endings.
SINGLE, ENDINGS = 512, 32
CLASSES = SINGLE + ENDINGS
#: Words seen so often in training have vectors of their own; length of these vectors.
FREQUENT, OWN_SIZE = 8, 16
#: Numbers in a context vector that only tell contexts apart.
CODE = 6
#: Context vectors are multiples of one part in so many, so tasks add and send whole numbers.
GRID = 16
#: Weights of the models for the last word, the one before it, and so on.
WEIGHTS = (0.5, 0.3, 0.2)
#: Texts that one step of a task turns into arrays.
STEP = 256


def words(text: str | None) -> list[bytes]:
    """White-space separated words, with A to Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def ending_class(word: bytes) -> int:
    return SINGLE + zlib.crc32(word[-2:]) % ENDINGS


def count_words(texts: DataFrame, flush: int = 1 << 19) -> DataFrame:
    """``token`` and ``n`` over all rows; each task adds up its own counts first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                ["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(words(text.as_py()))
                if len(seen) >= flush:
                    yield rows()
                    seen.clear()
        yield rows()

    return texts.mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Positions, counts and classes of the frequent words, with the totals of all."""

    position: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Positions (-1: infrequent), classes, starts of the texts, infrequent words."""
        lists = [words(t) for t in texts]
        flat = list(chain.from_iterable(lists))
        at = np.fromiter(map(self.position.get, flat, repeat(-1)), np.int64, len(flat))
        rare = np.flatnonzero(at < 0)
        rare_words = [flat[i] for i in rare.tolist()]
        classes = self.classes[at]
        classes[rare] = [ending_class(w) for w in rare_words]
        starts = np.cumsum([0, *map(len, lists)])[:-1]
        return at, classes, starts, rare, rare_words


def contexts(classes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each distance, the class so far back; ``CLASSES`` before the text's start."""
    lengths = np.diff(np.append(starts, len(classes)))
    place = np.arange(len(classes)) - np.repeat(starts, lengths)
    out = []
    for distance in range(1, len(WEIGHTS) + 1):
        back = np.full(len(classes), CLASSES)
        back[distance:] = classes[:-distance]
        back[place < distance] = CLASSES
        out.append(back)
    return out


def vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.sum("n"), F.count("n")).first()
    head = counts.orderBy(F.desc("n"), "token").limit(HEAD).toArrow()
    found = head.column("token").to_pylist()
    classes = [i if i < SINGLE else ending_class(w) for i, w in enumerate(found)]
    return Vocabulary({w: i for i, w in enumerate(found)},
                      np.append(head.column("n").to_numpy(), 0), np.array([*classes, 0]),
                      total or 0, distinct or 0)


def encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Written arrays of positions and classes, one row for every few texts, for use in training."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                at, classes, starts, _, _ = vocabulary.encode(batch.column(0).slice(i, STEP).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in (at, classes, starts)],
                    ["at", "classes", "starts"])

    return materialize(texts.mapInArrow(run, "at binary, classes binary, starts binary"))


def decoded(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    for row in zip(*batch.columns):
        yield tuple(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in row)


def count_pairs(texts: DataFrame) -> np.ndarray:
    """How often each class follows each context in ``encoded`` texts: distance x context x class."""
    shape = (len(WEIGHTS), CLASSES + 1, CLASSES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((shape[0], shape[1] * shape[2]), np.int32)
        for batch in batches:
            for classes, starts in decoded(batch):
                for d, back in enumerate(contexts(classes, starts)):
                    pairs[d] += np.bincount(back * CLASSES + classes,
                                            minlength=pairs.shape[1]).astype(np.int32)
        rows = pairs.reshape(-1, CLASSES)
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())],
            ["row", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64)
                    for c in table.column("counts").to_pylist())
        return pa.table({"row": table.column("row").slice(0, 1),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((shape[0] * shape[1], CLASSES), np.int64)
    summed = texts.select("classes", "starts").mapInArrow(run, "row long, counts binary").groupBy("row").applyInArrow(
        add, "row long, counts binary")
    for row in summed.collect():
        out[row["row"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(shape)


def fit(pairs: np.ndarray, size: int = 48, noise: float = 8.0, steps: int = 300,
        rate: float = 0.05, seed: int = 5) -> np.ndarray:
    """Normalised probabilities of the next class for each context of one distance.

    ``noise`` is the number of noise words per real word.
    """
    rng = np.random.default_rng(seed)
    shape = pairs.shape
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * shape[1])
    weight = pairs.sum(1, keepdims=True)
    scale = 1.0 / (weight + 20.0)
    real, fake = pairs * scale, noise * share * weight * scale
    level = np.log(noise * share)
    context, word = rng.normal(0, 0.1, (shape[0], size)), rng.normal(0, 0.1, (shape[1], size))
    values = [context, word, np.log(share)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        context, word, bias = values
        odds = 1 / (1 + np.exp(np.clip(level - context @ word.T - bias, -40, 40)))
        wrong = fake * odds - real * (1 - odds)
        slopes = [wrong @ word + 1e-4 * context, wrong.T @ context + 1e-4 * word, wrong.sum(0)]
        for i, slope in enumerate(slopes):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope ** 2 - second[i])
            move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
            values[i] = values[i] - rate * (1 - step / (steps + 1)) * move
    scores = values[0] @ values[1].T + values[2]
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def context_vectors(odds: np.ndarray) -> np.ndarray:
    """A constant, the main directions in which contexts differ in the next class, and a code.

    The random code separates contexts that the same classes follow.
    """
    logs = np.log(odds)
    left, _, _ = np.linalg.svd(logs - logs.mean(0), full_matrices=False)
    scaled = np.clip(left[:, :OWN_SIZE - 1 - CODE] * np.sqrt(len(left)), -4, 4)
    code = np.random.default_rng(9).uniform(-1.7, 1.7, (len(left), CODE))
    whole = np.round(GRID * np.hstack([np.ones((len(left), 1)), scaled, code]))
    return (whole / GRID).astype(np.float32)


def fit_words(sums: np.ndarray, expected: np.ndarray, context: np.ndarray,
              steps: int = 12, ridge: float = 4.0) -> np.ndarray:
    """Vectors of words from the sums of the context vectors before them.

    ``expected`` (word x context) is how often each word would follow each context
    if it had the same share of its class everywhere. Newton steps, kept short.
    """
    expected = expected.astype(np.float32)
    size = context.shape[1]
    i, j = np.triu_indices(size)
    squares = context[:, i] * context[:, j]
    bend = np.empty((len(sums), size, size), np.float32)
    values = np.zeros((len(sums), size), np.float32)
    for _ in range(steps):
        now = expected * np.exp(np.clip(values @ context.T, -20, 20))
        bend[:, i, j] = bend[:, j, i] = now @ squares
        bend += ridge * np.eye(size, dtype=np.float32)
        move = np.linalg.solve(bend, (sums - now @ context - ridge * values)[:, :, None])[:, :, 0]
        longest = np.abs(move @ context.T).max(1, keepdims=True)
        values += move / np.maximum(longest, 1)
        if longest.max() < 1e-3:
            break
    return values


def word_vectors(texts: DataFrame, vocabulary: Vocabulary, pairs: np.ndarray,
                 context: np.ndarray, share: np.ndarray, block: int = 64) -> np.ndarray:
    """Word x distance x size, for the words at positions ``SINGLE`` and up in ``share``.

    ``texts`` are ``encoded``.
    """
    count, width = len(share), len(WEIGHTS) * OWN_SIZE
    out = np.zeros((count, len(WEIGHTS), OWN_SIZE), np.float16)
    if not count:
        return out
    blocks = -(-count // block)
    kinds = vocabulary.classes[SINGLE:SINGLE + count]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, count), np.float32)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def add_up() -> None:
            if held:
                word = np.concatenate([w for w, _ in held])
                back = np.concatenate([b for _, b in held], 1)
                for i in range(width):
                    d, k = divmod(i, OWN_SIZE)
                    sums[i] += np.bincount(word, GRID * context[d, :, k][back[d]], count)
                held.clear()

        for batch in batches:
            for at, classes, starts in decoded(batch):
                own = np.flatnonzero((at >= SINGLE) & (at < SINGLE + count))
                back = np.stack([b[own] for b in contexts(classes, starts)]).astype(np.int16)
                held.append((at[own] - SINGLE, back))
                if sum(len(w) for w, _ in held) > 1 << 20:
                    add_up()
        add_up()
        used = np.flatnonzero(sums[0])
        for i in range(0, len(used), 1 << 14):
            part = used[i:i + (1 << 14)]
            whole = sums[:, part].T.astype(np.int64)
            bits = np.searchsorted([1 << 7, 1 << 15, 1 << 31], np.abs(whole).max(1), "right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(part % blocks), pa.array(part),
                 pa.array([row.astype(f"i{1 << b}").tobytes() for row, b in zip(whole, bits.tolist())],
                          pa.binary())],
                ["block", "word", "vector"])

    def fit_block(table: pa.Table) -> pa.Table:
        word, place = np.unique(table.column("word").to_numpy(), return_inverse=True)
        sums = np.zeros((len(word), width))
        for i, row in zip(place, table.column("vector").to_pylist()):
            sums[i] += np.frombuffer(row, f"i{len(row) // width}")
        sums /= GRID
        found = np.hstack([
            fit_words(sums[:, d * OWN_SIZE:(d + 1) * OWN_SIZE],
                      share[word, None] * pairs[d][:, kinds[word]].T, context[d])
            for d in range(len(WEIGHTS))]).astype(np.float16)
        return pa.table({"word": word, "vector": pa.array([v.tobytes() for v in found], pa.binary())})

    fitted = texts.select("at", "classes", "starts").mapInArrow(run, "block long, word long, vector binary").groupBy(
        "block").applyInArrow(fit_block, "word long, vector binary").toArrow()
    for word, row in zip(fitted.column("word").to_pylist(), fitted.column("vector")):
        out[word] = np.frombuffer(row.as_py(), np.float16).reshape(out.shape[1:])
    return out


def class_sums(vectors: np.ndarray, context: np.ndarray, share: np.ndarray,
               kinds: np.ndarray) -> np.ndarray:
    """Distance x context x class: what the shares of a class's words add up to."""
    out = np.ones((len(WEIGHTS), CLASSES + 1, CLASSES))
    for i in range(0, len(share), 4096):
        part = slice(i, i + 4096)
        member = np.zeros((len(share[part]), CLASSES))
        member[np.arange(len(member)), kinds[part]] = share[part]
        for d in range(len(WEIGHTS)):
            out[d] += np.expm1(context[d] @ vectors[part, d].astype(np.float32).T) @ member
    return out


@dataclass(frozen=True)
class Model:
    """``next_class``: distance x context x class, times the distance's weight.

    ``next_word``: the same, divided by the sum of the shares in the class;
    ``context`` and ``vectors``: their product is the log of what a context makes of
    the share of a frequent word, the first of which is at position ``SINGLE``.
    ``known``: log10 of what turns a word's count into its share of its class;
    ``unseen``: distance x context, the probability of any unseen word.
    """

    vocabulary: Vocabulary
    next_class: np.ndarray
    next_word: np.ndarray
    context: np.ndarray
    vectors: np.ndarray
    known: np.ndarray
    unseen: np.ndarray

    def odds(self, at: np.ndarray, classes: np.ndarray, back: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each word, but for its count and ``known``."""
        own = np.flatnonzero((at >= SINGLE) & (at < SINGLE + len(self.vectors)))
        vectors = self.vectors[at[own] - SINGLE].astype(np.float32)
        total = np.zeros(len(at))
        for d, b in enumerate(back):
            odds = self.next_word[d][b, classes]
            odds[own] *= np.exp(np.einsum("ij,ij->i", vectors[:, d], self.context[d][b[own]]))
            total += odds
        return np.log10(total)


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Fit the model on all rows of the one-column ``texts``; also returns the word counts."""
    counts = materialize(count_words(texts))
    vocab = vocabulary(counts)
    texts = encoded(texts, vocab)
    pairs = count_pairs(texts)
    fitted = [fit(p) for p in pairs]
    next_class = np.stack([w * f for w, f in zip(WEIGHTS, fitted)])
    tail = F.crc32(F.expr("substring(token, greatest(length(token) - 1, 1), 2)")) % ENDINGS
    total, once = np.zeros(ENDINGS), np.zeros(ENDINGS)
    single = [w for w, i in vocab.position.items() if i < SINGLE]
    for row in counts.filter(~F.col("token").isin(single)).groupBy(tail.cast("int").alias("c")).agg(
            F.sum("n").alias("n"), F.count(F.when(F.col("n") == 1, 1)).alias("once")).collect():
        total[row["c"]], once[row["c"]] = row["n"], row["once"]
    missing = np.clip((once + 0.5) / (total + 1.0), 1e-9, 0.9)
    known = np.zeros(CLASSES)
    known[SINGLE:] = np.log10((1 - missing) / np.maximum(total, 1))
    context = np.stack([context_vectors(f) for f in fitted])
    frequent = slice(SINGLE, max(SINGLE, int((vocab.counts >= FREQUENT).sum())))
    kinds = vocab.classes[frequent]
    share = vocab.counts[frequent] / total[kinds - SINGLE]
    vectors = word_vectors(texts, vocab, pairs, context, share)
    next_word = next_class / class_sums(vectors, context, share, kinds)
    return Model(vocab, next_class, next_word, context, vectors, known, next_class[:, :, SINGLE:] @ missing), counts


FIGURES = ("n_tokens long, n_known long, base double, score double, "
           "rare array<struct<token:binary,score:double,unseen:double>>")


def score(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text",
          keep_text: bool = True) -> DataFrame:
    """Add the figures of each row's text to the row.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training,
    ``base_score`` is the log10 probability under add-one word frequencies and
    ``score`` the model's. NULL and empty texts consist of the end alone.
    Infrequent words are looked up in ``counts`` by a join. Without ``keep_text`` the
    texts are left out of the result.
    """
    vocab = model.vocabulary
    log_total = float(np.log10(vocab.total + vocab.distinct + 1))
    base = np.log10(vocab.counts + 1.0) - log_total
    own = np.log10(np.maximum(vocab.counts, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                part = batch.slice(i, STEP)
                at, classes, starts, rare, rare_words = vocab.encode(part.column(2).to_pylist())
                back = contexts(classes, starts)
                odds = model.odds(at, classes, back) + model.known[classes]
                unseen = np.log10(sum(u[b[rare]] for u, b in zip(model.unseen, back)))
                rare_odds = odds[rare]
                grouped = odds + np.where(classes >= SINGLE, own[at], 0.0)
                grouped[rare] = 0.0
                frequent = np.ones(len(at), np.int64)
                frequent[rare] = 0
                known_base = np.where(at >= 0, base[at], 0.0)
                ends = np.searchsorted(rare, np.append(starts, len(at)))
                entries = pa.StructArray.from_arrays(
                    [pa.array(rare_words, pa.binary()), pa.array(rare_odds), pa.array(unseen)],
                    ["token", "score", "unseen"])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.diff(np.append(starts, len(at)))),
                    *(pa.array(np.add.reduceat(x, starts))
                      for x in (frequent, known_base, grouped)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
                    ["row", "others", "n_tokens", "n_known", "base", "score", "rare"])

    # Other columns pass through, so that a row and its figures are written together and once.
    added = ("n_tokens", "n_known", "base_score", "score")
    others = [c for c in docs.columns if c not in added and (c != text or keep_text)]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"),
                           F.struct(F.lit(0).alias("__none"), *others).alias("others"), text)
    scored = [*numbered.schema.fields[:2], *T.StructType.fromDDL(FIGURES).fields]
    found = materialize(numbered.mapInArrow(run, T.StructType(scored)))
    rare = found.select("row", F.inline("rare")).join(counts, "token", "left")
    seen = F.col("n").isNotNull()
    sums = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - log_total).alias("rare_base"),
        F.sum(F.when(seen, F.col("score") + F.log10("n")).otherwise(F.col("unseen"))).alias(
            "rare_score"))
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return found.join(sums, "row", "left").select(
        *[F.col("others")[c].alias(c) for c in others], "n_tokens", add("n_known", "rare_known").alias("n_known"),
        add("base", "rare_base").alias("base_score"), add("score", "rare_score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one fold in seven is held out of training."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = tables.fold(F.col("doc_id"), 7) == 2
    model, counts = train(docs.filter(~held_out).select("text"))
    return score(docs, model, counts, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")
