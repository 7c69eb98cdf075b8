"""Encoding and decoding with a SentencePiece vocabulary, with the n best segmentations.

A text is cut where no piece can reach across: before the spaces in front of a
word and around line ends. Each part has its own lattice of pieces. A forward
Viterbi pass gives the best score from the start to every position. For the n best
paths, an A* search runs backward from the end with these scores as its
heuristic; as they are exact, paths come out in order and none is explored in
vain. The n best segmentations of a whole text differ from the best only in
the few parts with the smallest loss, so only those are searched.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables

#: How a model writes a space; pieces and texts are compared with real spaces.
SPACE = "▁"
PART = re.compile(r" *[^ \n]+| +|\n")
#: Parts whose segmentation a task remembers.
REMEMBERED = 150_000
STEP = 256
ENCODED = ("pieces array<int>, score double, alternatives array<struct<score:double,"
           "edits:array<struct<at:int,drop:int,pieces:array<int>>>>>")


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: id and log-probability by text; ``bytes_of``: what each id decodes to."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    byte_score: float
    bytes_of: tuple[bytes, ...]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Unigram models hold log-probabilities. Models built by merging hold only the
    order of the merges; by Zipf's law, a piece's probability is taken as
    inversely proportional to its place in that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    text = [model.id_to_piece(i).replace(SPACE, " ") for i in ids]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                    or model.is_unknown(i) or model.is_unused(i))]
    score = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in score.values()):
        total = math.log(sum(1 / (1 - s) for s in score.values()))
        score = {i: -math.log(1 - s) - total for i, s in score.items()}
    if any(re.search("[^ ] |.\n|\n.", text[i]) for i in plain):
        raise ValueError("pieces that reach over a word's end are not supported")
    byte_of = {int(text[i][3:5], 16): i for i in ids if model.is_byte(i)}
    if len(byte_of) < 256:
        raise ValueError("the model has no byte fallback")
    decoded = [t.encode() for t in text]
    for value, i in byte_of.items():
        decoded[i] = bytes([value])
    for i in ids:
        if model.is_control(i) or model.is_unknown(i):
            decoded[i] = b""
    return Vocabulary({text[i]: (i, s) for i, s in score.items()},
                      tuple(byte_of[b] for b in range(256)), min(score.values()) - 1, tuple(decoded))


class Segmenter:
    """Best and n best segmentations of texts; remembers the parts it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.finder = ahocorasick.Automaton()
        for piece, (i, score) in vocabulary.pieces.items():
            self.finder.add_word(piece, (len(piece), (i,), score))
        self.finder.make_automaton()
        self.letters = {p for p in vocabulary.pieces if len(p) == 1}
        self.seen: dict[str, tuple[bytes, float, float]] = {}
        self.paths: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}

    def edges(self, part: str) -> list[tuple[int, tuple[int, tuple[int, ...], float]]]:
        """Last position, then size, ids and score, of every piece in ``part``, in order."""
        found = list(self.finder.iter(part))
        if not self.letters.issuperset(part):
            for i, letter in enumerate(part):
                if letter not in self.letters:
                    raw = letter.encode("utf-8", "replace")
                    found.append((i, (1, tuple(self.vocabulary.byte_ids[b] for b in raw),
                                      self.vocabulary.byte_score * len(raw))))
            found.sort(key=lambda e: e[0])
        return found

    @staticmethod
    def forward(edges: list, size: int) -> tuple[list[float], list[float], list]:
        """Best and second-best score up to each position, and the edge of the best."""
        best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        by = [None] * (size + 1)
        for edge in edges:
            end, (length, _, score) = edge
            end += 1
            start = end - length
            value, held = best[start] + score, best[end]
            if value > held:
                other = second[start] + score
                best[end], by[end] = value, edge[1]
                second[end] = held if held > other else other
            elif value > second[end]:
                second[end] = value
        return best, second, by

    def segment(self, part: str) -> tuple[bytes, float, float]:
        """Best ids (packed), their score, and how much the second-best segmentation loses."""
        at = len(part)
        best, second, by = self.forward(self.edges(part), at)
        ids, loss = array("i"), best[at] - second[at]
        while at:
            length, own, _ = by[at]
            ids.extend(own[::-1])
            at -= length
        ids.reverse()
        return ids.tobytes(), best[-1], loss

    def best_paths(self, part: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``part`` with their scores, best first."""
        size, edges = len(part), self.edges(part)
        best, _, _ = self.forward(edges, size)
        into: list[list] = [[] for _ in range(size + 1)]
        for edge in edges:
            into[edge[0] + 1].append(edge[1])
        # A path is its first piece and the path after it, so that paths share what they have in common.
        heap, out = [(-best[size], 0, size, 0.0, None)], []
        turn = 0
        while heap and len(out) < n:
            _, _, at, done, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    own, path = path
                    ids.extend(own)
                out.append((done, tuple(ids)))
                continue
            for length, own, score in into[at]:
                start = at - length
                if best[start] > -math.inf:
                    turn -= 1  # of equally good paths, the newest goes on, so that few stay open
                    heapq.heappush(heap, (round(-(best[start] + score + done), 6), turn, start,
                                          score + done, (own, path)))
        return out

    def encode(self, text: str | None, n: int) -> tuple[bytes, float, list[dict]]:
        """Packed ids of the best segmentation, its score, and the next ``n - 1`` as edits."""
        if not text:
            return b"", 0.0, []
        if len(self.seen) + len(self.paths) >= REMEMBERED:
            self.seen.clear()
            self.paths.clear()
        parts = PART.findall(" " + text)
        for part in parts:
            if part not in self.seen:
                self.seen[part] = self.segment(part)
        ids, scores, losses = zip(*map(self.seen.__getitem__, parts))
        score = math.fsum(scores)
        if n < 2:
            return b"".join(ids), score, []
        nearest = sorted(i for loss, i in heapq.nsmallest(n - 1, zip(losses, count()))
                         if loss < math.inf)
        mixes: list[tuple[float, tuple]] = [(0.0, ())]
        for i in nearest:
            paths = self.paths.get((parts[i], n))
            if paths is None:
                paths = self.paths[parts[i], n] = self.best_paths(parts[i], n)
            mixes = heapq.nlargest(n, (
                (a + s - paths[0][0], edits + (((i, own),) if k else ()))
                for a, edits in mixes for k, (s, own) in enumerate(paths)), key=lambda m: m[0])
        starts = {i: sum(map(len, ids[:i])) // 4 for i in nearest}
        others = [m for m in mixes if m[1]][:n - 1]
        return b"".join(ids), score, [
            {"score": score + change, "edits": [
                {"at": starts[i], "drop": len(ids[i]) // 4, "pieces": own}
                for i, own in edits]} for change, edits in others]


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 4, text: str = "text") -> DataFrame:
    """Add ``pieces``, ``score`` and ``alternatives`` to every row.

    ``alternatives`` are the second to ``n``-th best segmentations of the whole
    text: at piece ``at``, ``drop`` pieces are replaced by others. Empty and NULL
    texts have no pieces, score 0 and no alternatives.
    """
    tables.bound_batches(docs.sparkSession)
    added = [c.split()[0] for c in ("pieces", "score", "alternatives")]
    others = [c for c in docs.columns if c not in added]
    edits = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(pa.struct({
        "at": pa.int32(), "drop": pa.int32(), "pieces": pa.list_(pa.int32())}))}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                part = batch.slice(i, STEP)
                ids, scores, more = zip(*(
                    segmenter.encode(t, n) for t in part.column(text).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)]) // 4
                packed = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), packed, pa.array(scores, pa.float64()),
                     pa.array(more, edits)], [*others, *added])

    schema = docs.select(*others).schema
    for field in docs.sparkSession.createDataFrame([], ENCODED).schema:
        schema = schema.add(field)
    return docs.select(*others).mapInArrow(run, schema)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The exact text that ``ids`` encode; NULL stays NULL."""
    bytes_of = pa.array(vocabulary.bytes_of, pa.large_binary())

    @F.arrow_udf("binary")
    def join(lists: pa.Array) -> pa.Array:
        pieces = bytes_of.take(lists.flatten())
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        data = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
        ends = pa.py_buffer(data[np.append(0, np.cumsum(lengths))].tobytes())
        texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, ends, pieces.buffers()[2]])
        return pc.if_else(lists.is_valid(), texts, None).cast(pa.binary())

    return F.substring(join(ids), 2, (1 << 31) - 1).cast("string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's pieces with its four best segmentations, and whether decoding restores it."""
    vocabulary = load_vocabulary(model_file or default_model())
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    restored = decode(F.col("pieces"), vocabulary) == F.coalesce("text", F.lit(""))
    return encode(docs, vocabulary).withColumn("restored", restored).drop("text")
