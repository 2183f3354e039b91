"""Skew-safe ordered scans: previous/next row and running aggregates per key.

A window such as ``lag(x) over (partition by vehicle_id order by timestamp)``
puts every row of a vehicle into one task.  A vehicle that sends a third of
all reports would then pin a third of the data onto one executor.  These
helpers cut each key's ordered rows into *chunks* of a bounded number of rows:

1. ``add_chunks`` gives every row a chunk number that grows with the order
   column, sized from cheap per-key statistics (count and two approximate
   quantiles) so that a chunk holds about ``target_rows`` rows;
2. the windows run per ``(key, chunk)``, so a hot key is spread over many
   tasks;
3. a summary table with one row per chunk (first/last row, running totals)
   carries values across chunk borders with a small window over chunks, and
   is joined back on ``(key, chunk)``.  That table has ``rows / target_rows``
   rows; Spark's adaptive execution broadcasts it when its measured size is
   small and sort-merge joins it otherwise.

Running sums are combined so that the value at the last row of a chunk is
bit-for-bit the carry that the next chunk starts from; a value computed for
"the row before" therefore always agrees with the value computed at that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import stage

CHUNK = "_chunk"
KEY_FIRST = "_key_first"
IS_FIRST = "_is_first"
IS_LAST = "_is_last"

_COMBINE_CARRY = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


# Chunk widths come from the central part of each key's order values, so a few
# far-off values (a clock fault years ahead) cannot stretch every chunk.  Rows
# beyond these quantiles get chunks of the same width.
_TAIL = 0.01
_SKETCH_ACCURACY = 200


def add_chunks(df: DataFrame, keys: Sequence[str], order_col: str, target_rows: int) -> DataFrame:
    """Add ``_chunk`` (monotone in ``order_col`` within a key) and ``_key_first``.

    ``_key_first`` is the smallest ``order_col`` value of the row's key.  The
    per-key statistics (min, count and two approximate quantiles) are map-side
    combined aggregates with one row per key.  They are written to a small table
    before they are joined back: adaptive execution then broadcasts it when its
    measured size is small and can otherwise split a hot key's partition in the
    sort-merge join.  The rows are dealt out anew by key and chunk, as windows
    over both would else keep the join's partitioning by key.  With no keys the
    whole frame is one ordered sequence and its three statistics are fetched
    once rather than joined.
    """
    order = F.col(order_col)
    stat_cols = [
        F.min(order).alias(KEY_FIRST),
        F.count(F.lit(1)).alias("_key_rows"),
        F.percentile_approx(order, [_TAIL, 1.0 - _TAIL], _SKETCH_ACCURACY).alias("_key_q"),
    ]
    if not keys:
        # One sequence: its statistics are three numbers, fetched once.
        stats = df.agg(*stat_cols).first()
        if stats["_key_rows"] == 0:
            return df.withColumn(KEY_FIRST, F.lit(None).cast(df.schema[order_col].dataType)).withColumn(
                CHUNK, F.lit(0).cast("long")
            )
        q = F.array(*[F.lit(float(v)) for v in stats["_key_q"]])
        first = F.lit(stats[KEY_FIRST]).cast(df.schema[order_col].dataType)
        rows = F.lit(int(stats["_key_rows"]))
        return df.withColumn(KEY_FIRST, first).withColumn(CHUNK, _chunk_of(order, q, rows, target_rows))
    stats = df.groupBy(*keys).agg(*stat_cols)
    stats = stats.select(
        *keys, KEY_FIRST, _chunk_of(None, F.col("_key_q"), F.col("_key_rows"), target_rows, params=True)
    ).select(*keys, KEY_FIRST, "_p.*")
    out = df.join(stage(stats, "chunk-widths"), list(keys), "inner")
    chunk = F.floor((order - F.col("_c_low")) / F.col("_c_width")).cast("long")
    return out.withColumn(CHUNK, chunk).drop("_c_low", "_c_width").repartition(*keys, CHUNK)


def _chunk_of(order, q: Column, rows: Column, target_rows: int, params: bool = False) -> Column:
    """Chunk number of ``order``, or (with ``params``) the struct of chunk parameters."""
    low = q.getItem(0).cast("double")
    high = q.getItem(1).cast("double")
    core_rows = F.greatest(rows.cast("double") * F.lit(1.0 - 2 * _TAIL), F.lit(1.0))
    width = F.when(high > low, (high - low) * F.lit(float(target_rows)) / core_rows).otherwise(F.lit(1.0))
    if params:
        return F.struct(low.alias("_c_low"), width.alias("_c_width")).alias("_p")
    return F.floor((order - low) / width).cast("long")


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(c) for c in order])


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prev: dict[str, str] | None = None,
    nxt: dict[str, str] | None = None,
) -> DataFrame:
    """Add the previous row's and next row's values within each key's order.

    ``prev`` and ``nxt`` map output column names to source column names.  The
    frame must carry ``_chunk``.  The first row of a key gets nulls in the
    ``prev`` outputs, the last row nulls in the ``nxt`` outputs.
    """
    prev = prev or {}
    nxt = nxt or {}
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    inner = df.select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias(IS_FIRST),
        F.lead(F.lit(1)).over(w).isNull().alias(IS_LAST),
        *[F.lag(src).over(w).alias(out) for out, src in prev.items()],
        *[F.lead(src).over(w).alias(out) for out, src in nxt.items()],
    )

    ordering = _order_struct(order)
    aggs = []
    if prev:
        aggs.append(F.max_by(F.struct(*[F.col(s).alias(s) for s in set(prev.values())]), ordering).alias("_last"))
    if nxt:
        aggs.append(F.min_by(F.struct(*[F.col(s).alias(s) for s in set(nxt.values())]), ordering).alias("_first"))
    if not aggs:
        return inner.drop(IS_FIRST, IS_LAST)
    summary = df.groupBy(*keys, CHUNK).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    carried = [*keys, CHUNK]
    if prev:
        carried.append(F.lag("_last").over(ws).alias("_carry_prev"))
    if nxt:
        carried.append(F.lead("_first").over(ws).alias("_carry_next"))
    summary = summary.select(*carried)

    joined = inner.join(summary, [*keys, CHUNK], "inner")
    replaced = {
        **{name: F.when(F.col(IS_FIRST), F.col(f"_carry_prev.{src}")).otherwise(F.col(name)) for name, src in prev.items()},
        **{name: F.when(F.col(IS_LAST), F.col(f"_carry_next.{src}")).otherwise(F.col(name)) for name, src in nxt.items()},
    }
    helpers = ("_carry_prev", "_carry_next", IS_FIRST, IS_LAST)
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in joined.columns if c not in helpers])


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, tuple[str, str]],
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's rows up to and including this row.

    ``aggs`` maps output names to ``(function, source column)`` with function
    one of ``sum``, ``count``, ``max`` and ``min``.  With ``exclusive`` a second
    column ``<name>_before`` holds the value over the rows strictly before
    this one (null, or 0 for a count, at the first row), equal bit for bit to
    the running value at the previous row.
    """
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}

    window_cols = [F.lead(F.lit(1)).over(w).isNull().alias(IS_LAST)]
    for name, (fn, src) in aggs.items():
        window_cols.append(fns[fn](F.col(src)).over(upto).alias(f"_in_{name}"))
        if exclusive:
            window_cols.append(fns[fn](F.col(src)).over(before).alias(f"_inb_{name}"))
    inner = df.select("*", *window_cols)

    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    totals = inner.where(F.col(IS_LAST)).select(
        *keys,
        CHUNK,
        *[fns[_COMBINE_CARRY[fn]](F.col(f"_in_{name}")).over(ws).alias(f"_carry_{name}") for name, (fn, _) in aggs.items()],
    )
    joined = inner.join(totals, [*keys, CHUNK], "inner")
    outputs = []
    for name, (fn, _) in aggs.items():
        carry = F.col(f"_carry_{name}")
        outputs.append(_combine(fn, carry, F.col(f"_in_{name}")).alias(name))
        if exclusive:
            outputs.append(_combine(fn, carry, F.col(f"_inb_{name}")).alias(f"{name}_before"))
    helpers = {IS_LAST, *[c for c in joined.columns if c.startswith(("_in_", "_inb_", "_carry_"))]}
    produced = {name for name in aggs} | ({f"{name}_before" for name in aggs} if exclusive else set())
    return joined.select(*[c for c in joined.columns if c not in helpers and c not in produced], *outputs)


def _combine(fn: str, carry: Column, inner: Column) -> Column:
    if fn == "count":
        return F.coalesce(carry, F.lit(0).cast("long")) + inner
    if fn == "sum":
        return F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)
    if fn == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)
