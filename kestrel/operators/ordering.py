"""Order-dependent aggregates that stay parallel when one group is huge.

A plain ``Window.partitionBy(g).orderBy(seq)`` sends every row of a group to
one task, so a dispatcher, collector or key holding a third of the data would
be processed by a single core. The two operators here avoid that:

``running``
    Inclusive (or exclusive) prefix sums, counts, maxima and minima per
    group. Rows are cut into blocks of the leading order column at measured
    quantiles (``order_span``). Block partials are aggregated map-side and
    scanned over the small block table, and the offsets are joined to the
    rows. A window partitioned by ``(group, block)`` finishes the scan, so no
    task holds more than one block of a group.

``trailing``
    Aggregates over the last ``n`` rows of a group, given a dense 1-based
    rank. Blocks have a fixed number of ranks and copy their last ``n - 1``
    rows into the next block as a halo, so every frame is complete.

Both preserve SQL NULL semantics: a NULL group key is a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import materialize

#: Target number of rows per block for ``order_span`` and ``trailing``.
BLOCK_ROWS = 1 << 17

_BLK = "__blk"
_GK = "__gk"
_POS = "__pos"
_HALO = "__halo"

_COMBINE = {
    "sum": F.sum,
    "count": F.sum,
    "max": F.max,
    "min": F.min,
}


def _order_number(df: DataFrame, name: str) -> Column:
    """The leading order column as a number (timestamps as microseconds)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    return F.col(name).cast("double")


def order_span(df: DataFrame, order_col: str, block_rows: int | None = None) -> tuple[float, ...]:
    """Cut points of ``order_col`` that leave about ``block_rows`` rows between them.

    They are quantiles of the measured distribution, so outliers, bursts and
    gaps do not overfill a block: with unique order values, as sequence
    numbers are, a block holds at most twice ``block_rows`` rows. Only the cut
    points reach the driver.
    """
    block_rows = BLOCK_ROWS if block_rows is None else block_rows
    num = df.select(_order_number(df, order_col).alias("v")).filter(F.col("v").isNotNull())
    n = num.count()
    if n <= block_rows:
        return ()
    blocks = math.ceil(n / block_rows)
    cuts = num.approxQuantile("v", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks))
    return tuple(sorted(set(cuts)))


def _with_block(df: DataFrame, order_col: str, span: float | Sequence[float]) -> DataFrame:
    """Add the block number: fixed widths for a number, else intervals between cut points."""
    num = _order_number(df, order_col)
    if isinstance(span, (int, float)):
        return df.withColumn(_BLK, F.floor(num / F.lit(float(span))).cast("long"))
    if not span:
        return df.withColumn(_BLK, F.lit(0).cast("long"))
    from pyspark.ml.feature import Bucketizer

    cutter = Bucketizer(splits=[-math.inf, *span, math.inf], inputCol=_POS, outputCol=_BLK)
    placed = cutter.transform(df.withColumn(_POS, F.coalesce(num, F.lit(-math.inf))))
    return placed.withColumn(_BLK, F.col(_BLK).cast("long")).drop(_POS)


def _cut_by_all(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add block numbers from a range partitioning over all order columns.

    Spark samples the splitters, so equal values of the first column are spread too.
    The rows are written, as their blocks must not change when a task is repeated.
    """
    blocks = math.ceil(df.count() / BLOCK_ROWS)
    if blocks <= 1:
        return df.withColumn(_BLK, F.lit(0).cast("long"))
    return materialize(df.repartitionByRange(blocks, *order).withColumn(
        _BLK, F.spark_partition_id().cast("long")))


def number_rows(df: DataFrame, order: Sequence[str], name: str = "step") -> DataFrame:
    """Add the 1-based position of every row in ``order``, over the whole table.

    The rows are range-partitioned over all order columns and sorted once; only the
    sizes of the partitions are added up to turn positions in a partition into numbers.
    """
    parts = max(1, math.ceil(df.count() / BLOCK_ROWS))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # restarts in each partition
    placed = materialize(df.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias(_BLK), place.alias(_POS)))
    before = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(_BLK).agg(F.count(F.lit(1)).alias("__n")).select(
        _BLK, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n"))
    return placed.join(offsets, _BLK).withColumn(name, F.col("__n") + F.col(_POS) + 1).drop(_BLK, _POS, "__n")


def running(df: DataFrame, by: Sequence[str], order: Sequence[str],
            aggs: Mapping[str, tuple[str, Column]], span: float | Sequence[float] | None,
            exclusive: bool = False) -> DataFrame:
    """Add prefix aggregates per group in ``order``.

    ``aggs`` maps an output column to ``(op, expr)`` with ``op`` one of
    ``sum``, ``count`` (non-NULL values), ``max`` or ``min``. The frame is
    every earlier row of the group in ``order`` plus, unless ``exclusive``,
    the row itself. ``order`` must be unique within a group; its first
    column must be numeric or a timestamp and decides the blocks.
    ``span`` holds the cut points between blocks (see ``order_span``), or a
    fixed block width in units of that column. Where many rows can share one value
    of it, pass None: the blocks are then cut over all of ``order``.
    Counts are 0 and the other aggregates NULL over an empty frame.

    Plan: one shuffle of the rows by ``(group, block)`` for the in-block
    window. The block partials are aggregated from the input before that
    shuffle, so only partial sums move; they are scanned per group on the
    small block table and joined back without moving the rows again.
    """
    by = list(by)
    order = list(order)
    contrib = {}
    for name, (op, expr) in aggs.items():
        if op == "count":
            contrib[name] = F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
        elif op in _COMBINE:
            contrib[name] = expr
        else:
            raise ValueError(f"unknown running aggregate {op!r}")
    tmp = {name: f"__c_{i}" for i, name in enumerate(aggs)}
    # One non-null grouping column (a struct, where NULL fields compare equal)
    # keeps the exchange, the window and the join on the same partitioning.
    group = [_GK] if by else []
    extra = [F.struct(*[F.col(c) for c in by]).alias(_GK)] if by else []

    cut = _cut_by_all(df, order) if span is None else _with_block(df, order[0], span)
    tagged = cut.select(
        "*", *extra, *[contrib[n].alias(tmp[n]) for n in aggs])
    base = tagged.repartition(*group, _BLK)

    upper = -1 if exclusive else 0
    frame = (Window.partitionBy(*group, _BLK).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, upper))
    local = base.select("*", *[_COMBINE[aggs[n][0]](F.col(tmp[n])).over(frame).alias(tmp[n] + "l")
                               for n in aggs])

    blocks = tagged.groupBy(*group, _BLK).agg(
        *[_COMBINE[aggs[n][0]](F.col(tmp[n])).alias(tmp[n]) for n in aggs])
    before = ((Window.partitionBy(*group) if group else Window).orderBy(_BLK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(
        *group, _BLK,
        *[_COMBINE[aggs[n][0]](F.col(tmp[n])).over(before).alias(tmp[n] + "o") for n in aggs])

    joined = local.join(offsets, [*group, _BLK], "left")
    outs = []
    for n in aggs:
        op = aggs[n][0]
        lo, off = F.col(tmp[n] + "l"), F.col(tmp[n] + "o")
        if op == "count":
            value = (F.coalesce(lo, F.lit(0)) + F.coalesce(off, F.lit(0))).cast("long")
        elif op == "sum":
            value = F.when(lo.isNull() & off.isNull(), F.lit(None)).otherwise(
                F.coalesce(lo, F.lit(0)) + F.coalesce(off, F.lit(0)))
        elif op == "max":
            value = F.greatest(lo, off)
        else:
            value = F.least(lo, off)
        outs.append(value.alias(n))
    keep = [c for c in df.columns if c not in aggs]
    return joined.select(*keep, *outs)


def dense_rank(df: DataFrame, by: Sequence[str], order: Sequence[str],
               span: float | Sequence[float],
               name: str = "rank") -> DataFrame:
    """1-based row number per group in ``order`` (``order`` unique per group)."""
    return running(df, by, order, {name: ("count", F.lit(1))}, span)


def trailing(df: DataFrame, by: Sequence[str], rank: str, n: int,
             aggs: Mapping[str, Column], block_rows: int | None = None) -> DataFrame:
    """Aggregate over the last ``n`` rows of each group, up to and including the row.

    ``rank`` is a dense 1-based row number within the group. ``aggs`` maps
    output names to aggregate expressions (``F.sum(...)``, ``F.count(...)``
    and so on), evaluated over that frame.
    """
    by = list(by)
    size = max(int(BLOCK_ROWS if block_rows is None else block_rows), n)
    blk = F.floor((F.col(rank) - 1) / F.lit(size)).cast("long")
    own = df.select("*", blk.alias(_BLK), F.lit(0).alias(_HALO))
    halo = (own.filter(((F.col(rank) - 1) % F.lit(size)) >= F.lit(size - (n - 1)))
            .withColumn(_BLK, F.col(_BLK) + 1)
            .withColumn(_HALO, F.lit(1)))
    frame = (Window.partitionBy(*by, _BLK).orderBy(rank)
             .rowsBetween(-(n - 1), Window.currentRow))
    unioned = own.unionByName(halo) if n > 1 else own
    return (unioned.select("*", *[expr.over(frame).alias(name) for name, expr in aggs.items()])
            .filter(F.col(_HALO) == 0)
            .drop(_BLK, _HALO))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    keys = list(keys)
    renamed = {k: f"__r{i}_{k}" for i, k in enumerate(keys)}
    rhs = right.select(*[F.col(k).alias(renamed[k]) for k in keys],
                       *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(rhs[renamed[k]]) for k in keys]
    joined = left.join(rhs, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*renamed.values())
