"""Near-duplicate groups by SetSketch registers over word shingles.

A text becomes the set of its word shingles. Every shingle yields a rising
sequence of truncated exponential values, dealt over the registers, and each
register keeps its smallest on an exponential scale. Sketches of parts can be
merged by the larger register, and equal registers are likely where sets overlap.

1. Equal sets are one class and go on as one document.
2. Documents that agree on a band of registers meet in a bucket. There, the
   counts of greater, equal and smaller registers say by likelihood whether the
   sets may be similar enough; such documents form a family.
3. Within a family, the full shingle sets are compared exactly.
4. Confirmed links are joined to components.

Buckets and families emit one row per member, not their pairs. Families of more
than ``BLOCK`` documents are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables
from kestrel.llm.components import connected_components
from kestrel.session import materialize

REGISTERS, BASE = 256, 1.1
#: 42 bands of 6 registers miss a pair with 80 % overlap 3 times in a million.
BANDS, ROWS = 42, 6
#: A pair is compared exactly if its likeliest similarity is at most so far too low,
#: four standard errors of the estimate.
MARGIN = 0.1
#: Larger buckets are families as they are, without an estimate of each pair.
BUCKET = 4096
BLOCK = 256
STEP = 256

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A to Z are lower-cased and words are split at ASCII white space. A text with
    fewer than ``width`` words has one shingle, all its words; one without words
    has none. Hashes are differences of one running polynomial over the bytes.
    """
    split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    data = b"".join(b" ".join(w) + b" " for w in split if w)
    if not data:
        return [np.empty(0, np.uint64) for _ in texts]
    raw = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(raw == 32)
    starts = np.append(0, ends[:-1] + 1)
    upto = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _powers(_MULTIPLIER, len(raw)), out=upto[1:])
    back = _powers(_INVERSE, len(raw))
    out, first = [], 0
    for words in split:
        n = len(words)
        if not n:
            out.append(np.empty(0, np.uint64))
            continue
        begin = starts[first:first + max(1, n - width + 1)]
        end = ends[first + min(n, width) - 1:first + n]
        out.append(np.unique(_mix((upto[end] - upto[begin]) * back[begin])))
        first += n
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` registers per set; an empty set has only zeros.

    Value ``j`` of a shingle lies in the j-th of equally likely intervals of an
    exponential distribution, so a set is done once all registers are filled.
    """
    m = REGISTERS
    lowest = np.full((len(sets), m), np.inf)
    flat = lowest.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    start = (_mix(shingles ^ np.uint64(0x51ED)) & np.uint64(m - 1)).astype(np.int64)
    stride = (_mix(shingles ^ np.uint64(0xA3B1)) & np.uint64(m - 1)).astype(np.int64) | 1
    for j in range(m):
        if not len(shingles):
            break
        share = (_mix(shingles + np.uint64(j * 0x9E3779B9 + 1)) >> np.uint64(11)) / float(1 << 53)
        np.minimum.at(flat, owner * m + ((start + j * stride) & (m - 1)), (j + share) / m)
        going = ~np.isfinite(lowest).all(1)[owner]
        if not going.all():
            shingles, owner, start, stride = (x[going] for x in (shingles, owner, start, stride))
    with np.errstate(divide="ignore"):
        value = -np.log1p(-np.minimum(lowest, 1 - 2.0 ** -53))
        scaled = np.floor(20 - np.log(np.maximum(value, 1e-300)) / np.log(BASE))
    return np.where(np.isfinite(lowest), np.clip(scaled, 0, 255), 0).astype(np.uint8)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of each sketch pair reaches ``similarity``.

    The likelihood of the register comparisons has one peak, so its slope at
    ``similarity`` tells on which side the peak lies.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    u = size_a / (size_a + size_b)
    v = 1 - u
    c = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-9) * c) / np.log(BASE)
    steep = lambda x: c / (np.log(BASE) * (1 - np.maximum(x, 1e-9) * c))
    x, y = u - v * similarity, v - u * similarity
    up, down = -v * steep(x), -u * steep(y)
    return (more * up / chance(x) + less * down / chance(y)
            - (REGISTERS - more - less) * (up + down) / (1 - chance(x) - chance(y))) >= 0


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``parent`` along links; every entry then names its root."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Cut a sorted stream into tables that never divide rows with equal leading keys."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        same = np.ones(table.num_rows, bool)
        for column in table.columns[:keys]:
            values = column.to_numpy()
            same &= values == values[-1]
        last = table.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if last or held and any(held[-1].column(i)[-1] != table.column(i)[0] for i in range(keys)):
            ready = pa.concat_tables([*held, table.slice(0, last)])
            held = []
            if ready.num_rows:
                yield ready
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _families(similarity: float):
    """Link the members of each bucket that may be similar, as one link per member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 1):
            bucket, ids, sizes = (table.column(i).to_numpy() for i in range(3))
            registers = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8)
            registers = registers.reshape(-1, REGISTERS)
            parent, left = np.arange(len(ids)), np.arange(len(ids) - 1)
            for step in range(1, len(ids)):
                left = left[left + step < len(ids)]
                left = left[bucket[left] == bucket[left + step]]
                if not len(left):
                    break
                small = np.minimum(sizes[left], sizes[left + step])
                able = left[(parent[left] != parent[left + step])
                            & (small >= similarity * np.maximum(sizes[left], sizes[left + step]))]
                able = able[may_reach(registers[able], registers[able + step], sizes[able],
                                      sizes[able + step], similarity - MARGIN)]
                parent = _join(parent, able, able + step)
            moved = parent != np.arange(len(ids))
            yield _links(ids[moved], ids[parent[moved]])
    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs with ``100 * intersection >= percent * union``, exactly.

    Intersections are products of the 0/1 matrix of the shingles that occur in
    two or more sets.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    wide = 1 << 14
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, (start, start + wide))
        part = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
    return a, b


def _confirm(percent: int):
    """Link the members of each group whose full sets are similar, one link per member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 3):
            keys = np.stack([table.column(i).to_numpy() for i in range(3)], 1)
            ids = table.column(3).to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table.column(4).to_pylist()]
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                left, right = similar_pairs(sets[a:b], percent)
                parent = _join(np.arange(b - a), left, right)
                moved = parent != np.arange(b - a)
                out.append((ids[a:b][moved], ids[a:b][parent[moved]]))
            yield _links(*(np.concatenate(c) for c in zip(*out)))
    return run


SKETCHED = ("doc_id long, n_shingles long, mark long, check long, buckets array<long>, "
            "registers binary")


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.uint64(8) * np.arange(ROWS, dtype=np.uint64)
        band = np.arange(BANDS, dtype=np.uint64) << np.uint64(8 * ROWS)
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                part = batch.slice(i, STEP)
                sets = shingle_sets(part.column(1).to_pylist(), width)
                registers = sketches(sets)
                rows = registers[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
                buckets = ((rows << place).sum(2, dtype=np.uint64) | band).astype(np.int64)
                total = lambda salt: pa.array(np.array(
                    [_mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets],
                    np.uint64).astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), total(1), total(2),
                    pa.array(list(buckets), pa.list_(pa.int64())),
                    pa.array([r.tobytes() for r in registers], pa.binary())],
                    ["doc_id", "n_shingles", "mark", "check", "buckets", "registers"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                part = batch.slice(i, STEP)
                sets = shingle_sets(part.column("text").to_pylist(), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("component"), part.column("id"), part.column("blocks"),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["component", "id", "blocks", "shingles"])
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` of their union or more.

    Returns, per row of ``docs`` (``doc_id``, ``text``), ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``. NULL
    texts and texts without words are linked with nothing and are kept.
    """
    tables.bound_batches(docs.sparkSession)
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = materialize(docs.mapInArrow(_sketch(width), SKETCHED))
    same = ["n_shingles", "mark", "check"]
    classes = materialize(marked.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first")))
    firsts = marked.select("doc_id", *same, "buckets").join(
        classes.withColumnRenamed("first", "doc_id"), [*same, "doc_id"], "left_semi")
    members = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub"))
    met = materialize(members.join(full.filter("n > 1"), "bucket"))
    sketched = marked.select("doc_id", "n_shingles", "registers").dropDuplicates(["doc_id"])
    compared = (met.filter(F.col("n") <= BUCKET).join(sketched, "doc_id")
                .select("bucket", "doc_id", "n_shingles", "registers")
                .repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_families(similarity), "a long, b long"))
    large = met.filter(F.col("n") > BUCKET).select(
        F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    families = materialize(connected_components(compared.union(large)))
    blocks = families.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    texts = docs.join(families.join(blocks, "component").withColumnRenamed("id", "doc_id"), "doc_id")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)))
    links = (texts.withColumnRenamed("doc_id", "id")
             .mapInArrow(_sets(width), "component long, id long, blocks int, shingles binary")
             .select("component", "id", "shingles", own.alias("own"), other.alias("other"))
             .select("component", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "id", "shingles")
             .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
             .mapInArrow(_confirm(percent), "a long, b long"))
    joined = connected_components(links)
    component = F.coalesce("component", "first", "doc_id")
    return (marked.select("doc_id", *same).join(classes, same, "left")
            .join(joined.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), width=4)
