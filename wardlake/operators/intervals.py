"""Interval joins and rolling time windows that stay balanced under skew.

Two shapes recur in the ICU jobs:

* **Interval join.** Attach an event to every stay of its patient whose window
  ``[start, end]`` covers the event time. Joining on the patient alone puts all of a
  heavy patient's events into one task. Instead both sides also carry a day bucket: an
  event goes to the bucket of its own day and a stay is repeated once per day its window
  touches. The equi-join key ``(patient, day)`` spreads a heavy patient over as many tasks
  as it has days, and the exact ``between`` test is kept as the join's residual, so the
  answer is identical to the plain interval join. The stay side grows by the window
  length in days (about 2 weeks per stay), small next to the event side.

* **Rolling range window.** ``agg(x) OVER (PARTITION BY stay ORDER BY t RANGE BETWEEN w
  PRECEDING AND CURRENT ROW)`` keeps a whole stay in one task. Here the time axis is cut
  into chunks at least ``w`` wide; a row is processed in its own chunk and, when it lies
  within ``w`` of the next chunk, also copied into that chunk as a read-only halo row. A
  frame never reaches back more than one chunk, so every frame is complete, rows tied on
  time share a chunk, and at most one copy per row is added.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fhir import interval_sql

_BUCKET = "__bucket"
_CHUNK = "__chunk"
_HALO = "__halo"


def _day(c: Column) -> Column:
    return F.unix_date(F.to_date(c))


def interval_join(
    events: DataFrame,
    windows: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    how: str = "inner",
    window_cols: list[str] | None = None,
) -> DataFrame:
    """Pair each event with every window of the same ``key`` where ``start <= time <= end``.

    ``how`` is ``"inner"`` (unmatched events dropped) or ``"left"`` (unmatched events kept
    once with NULL window columns). NULL keys, times or bounds never match. The result has
    the event columns followed by ``window_cols`` of ``windows`` (default: all but the key).
    Column names of the two sides must not overlap apart from ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    window_cols = window_cols or [c for c in windows.columns if c != key]
    wkey = "__wkey"
    w = (
        windows.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull())
        .where(F.col(start) <= F.col(end))
        .select(
            F.col(key).alias(wkey),
            *[F.col(c) for c in dict.fromkeys([*window_cols, start, end])],
            F.explode(F.sequence(_day(F.col(start)), _day(F.col(end)))).alias(_BUCKET),
        )
    )
    e = events.withColumn(_BUCKET, _day(F.col(time)))
    cond = (
        (e[key] == w[wkey])
        & (e[_BUCKET] == w[_BUCKET])
        & (e[time] >= w[start])
        & (e[time] <= w[end])
    )
    joined = e.join(w, cond, how)
    return joined.select(*[e[c] for c in events.columns], *[w[c] for c in window_cols])


# Chunk of rows whose time is NULL: they form one frame of their own per partition key.
NULL_CHUNK = -(2**63)


def rolling_range(
    df: DataFrame,
    partition: str,
    order: str,
    aggregates: dict[str, tuple[str, str, timedelta]],
    chunk: timedelta | None = None,
    keep_chunk: bool = False,
) -> DataFrame:
    """Add rolling aggregates over closed time frames ``[t - width, t]`` per ``partition``.

    ``aggregates`` maps an output column to ``(function, input column, width)`` with a
    SQL aggregate name such as ``min`` or ``sum``. Rows tied on time are in each other's
    frame; rows with a NULL time form one frame of their own. With ``chunk`` set (a whole
    number of hours, at least the largest width) the partition is split into time chunks
    with a halo as described in the module docstring; the result is the same rows and
    values as the unsplit window. With ``keep_chunk`` the output keeps the chunk column
    ``__chunk`` (rows are partitioned by partition key and chunk), so per-key attributes
    can be attached with :func:`attach_by_chunk` without another shuffle of the rows.
    """
    widths = [w for (_, _, w) in aggregates.values()]
    exprs = {}

    def over(part_cols: list[str]) -> dict[str, Column]:
        parts = ", ".join(f"`{p}`" for p in part_cols)
        return {
            name: F.expr(
                f"{fn}(`{col}`) OVER (PARTITION BY {parts} ORDER BY `{order}` "
                f"RANGE BETWEEN {interval_sql(width)} PRECEDING AND CURRENT ROW)"
            )
            for name, (fn, col, width) in aggregates.items()
        }

    if chunk is None:
        exprs = over([partition])
        return df.select("*", *[c.alias(n) for n, c in exprs.items()])

    hours = chunk.total_seconds() / 3600
    if hours != int(hours) or hours < 1:
        raise ValueError("chunk must be a whole number of hours")
    if max(widths) > chunk:
        raise ValueError("chunk must be at least as wide as every frame")
    hours = int(hours)
    reach = max(widths)

    def chunk_of(c: Column) -> Column:
        return F.floor((_day(c) * F.lit(24) + F.hour(c)) / F.lit(hours))

    t = F.col(order)
    own = F.coalesce(chunk_of(t), F.lit(NULL_CHUNK))
    ahead = F.coalesce(chunk_of(t + F.expr(interval_sql(reach))), F.lit(NULL_CHUNK))
    split = (
        df.withColumn("__own", own)
        .withColumn(_CHUNK, F.explode(F.array_distinct(F.array(F.col("__own"), ahead))))
        .withColumn(_HALO, F.coalesce(F.col(_CHUNK) != F.col("__own"), F.lit(False)))
        .drop("__own")
    )
    exprs = over([partition, _CHUNK])
    out = split.select("*", *[c.alias(n) for n, c in exprs.items()]).where(~F.col(_HALO)).drop(_HALO)
    return out if keep_chunk else out.drop(_CHUNK)


def attach_by_chunk(rows: DataFrame, attrs: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join per-key attributes onto rows that carry ``__chunk`` from :func:`rolling_range`.

    ``attrs`` has one row per key. The (key, chunk) pairs present in ``rows`` are found with
    a partial aggregate and joined to ``attrs`` on the key alone, a table of pairs, not of
    rows. They are then joined back on (key, chunk), the partitioning the rows already have:
    a key holding a large share of the rows is never shuffled to one task. Spark broadcasts
    small tables by itself. ``attrs`` columns other than ``key`` must not clash with ``rows``.
    """
    pairs = rows.select(key, _CHUNK).distinct()
    keyed = pairs.join(attrs, key, "inner")
    return rows.join(keyed, [key, _CHUNK], how)


def carry(
    df: DataFrame,
    key: str,
    time: str,
    values: dict[str, str],
    backward: bool = False,
    span: timedelta = timedelta(days=30),
) -> DataFrame:
    """Add the latest non-NULL value of columns at or before each row's time, per ``key``.

    ``values`` maps an output column to its input column. With ``backward`` it is the next
    non-NULL value strictly after the row's time. Times must be unique within a key.

    The pass is split into blocks of ``span``: rows are ordered within (key, block), and what
    earlier (or later) blocks leave comes from a summary with one row per key and block.
    """
    block = F.floor(_day(F.col(time)) / F.lit(max(1, span.days)))
    rows = df.withColumn("__block", block)
    order = F.desc if backward else F.asc
    inside = Window.partitionBy(key, "__block").orderBy(order(time)).rowsBetween(Window.unboundedPreceding, -1 if backward else 0)
    before = Window.partitionBy(key).orderBy(order("__block")).rowsBetween(Window.unboundedPreceding, -1)
    edge = F.min_by if backward else F.max_by
    left = rows.groupBy(key, "__block").agg(
        *(edge(F.col(c), F.when(F.col(c).isNotNull(), F.col(time))).alias(f"__last_{out}") for out, c in values.items())
    )
    left = left.select(
        key, "__block", *(F.last(f"__last_{out}", ignorenulls=True).over(before).alias(f"__left_{out}") for out in values)
    )
    found = rows.select("*", *(F.last(c, ignorenulls=True).over(inside).alias(f"__in_{out}") for out, c in values.items()))
    return found.join(left, [key, "__block"], "left").select(
        *df.columns, *(F.coalesce(f"__in_{out}", f"__left_{out}").alias(out) for out in values)
    )


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Join intervals of the same keys that overlap or touch: keys, start, end and ``merged``,
    the number of intervals in each.

    Keys and bounds must not be NULL, nor an end lie before its start. Intervals are merged
    within the day they start on first, then the pieces that are left, so a key with very many
    short intervals is spread over its days.
    """

    def merged(rows: DataFrame, by: list[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(start, end)
        reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        cut = rows.withColumn("__cut", F.when(F.col(start) <= reach, 0).otherwise(1))
        run = F.sum("__cut").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return cut.withColumn("__run", run).groupBy(*by, "__run").agg(
            F.min(start).alias(start), F.max(end).alias(end), F.sum("merged").alias("merged")
        ).drop("__run")

    rows = df.select(*keys, start, end, F.lit(1).cast("bigint").alias("merged"), _day(F.col(start)).alias("__day"))
    return merged(merged(rows, [*keys, "__day"]).drop("__day"), keys)


def sessionize(df: DataFrame, key: str, time: str, gap: timedelta, weight: str | None = None) -> DataFrame:
    """Group each key's times into sessions: consecutive distinct times less than ``gap``
    apart share a session; a gap of exactly ``gap`` or more starts a new one.

    Returns key, session_start (first time), session_last (last time) and readings (rows,
    or the sum of ``weight``). Done in two passes so no key is ordered whole in one task:
    sessions are first cut within each (key, day), then the day pieces of a key (a few per
    day) are joined where the gap between neighbours is below ``gap``.
    """
    g = F.expr(interval_sql(gap))
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(time).alias("__t"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("__n"),
    )
    rows = rows.withColumn("__day", _day(F.col("__t")))
    w1 = Window.partitionBy("__k", "__day").orderBy("__t")
    prev = F.lag("__t").over(w1)
    cut1 = F.when(prev.isNull() | (F.col("__t") >= prev + g), 1).otherwise(0)
    run1 = rows.withColumn("__cut", cut1).withColumn(
        "__run", F.sum("__cut").over(w1.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = run1.groupBy("__k", "__day", "__run").agg(
        F.min("__t").alias("__s"), F.max("__t").alias("__l"), F.sum("__n").alias("__n")
    )
    w2 = Window.partitionBy("__k").orderBy("__s")
    prev_last = F.lag("__l").over(w2)
    cut2 = F.when(prev_last.isNull() | (F.col("__s") >= prev_last + g), 1).otherwise(0)
    run2 = pieces.withColumn("__cut", cut2).withColumn(
        "__run", F.sum("__cut").over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    return run2.groupBy("__k", "__run").agg(
        F.min("__s").alias("session_start"),
        F.max("__l").alias("session_last"),
        F.sum("__n").alias("readings"),
    ).select(F.col("__k").alias(key), "session_start", "session_last", "readings")
