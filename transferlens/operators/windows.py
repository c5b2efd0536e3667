"""Look-back windows that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(sender)`` sends all of a sender's history to
one task. That is fine for most keys, which have few rows, so each of them is
one partition. Every look-back here is bounded, either in time (24 hours,
7 days) or in rows (the previous 19), so the few busy keys are split into time
buckets:

* Time frames: a busy key's row is an *anchor* in its own bucket and a narrow
  *context* copy in the following one. With a bucket at least as wide
  as the frame, every row an anchor needs is in its partition.
* Row frames: per busy key and bucket the last n rows are kept (a window group
  limit, pre-aggregated before the shuffle); each bucket's context is the
  newest n rows of the previous n non-empty buckets of the key, built over
  the small one-row-per-bucket table.

Only anchor rows are returned, so results equal those of the unbucketed
window, and only rows of busy keys are ever copied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ANCHOR = "_anchor"
BUCKET = "_bucket"
BUSY = "_busy"
#: A key with more rows than this is busy, and split by time.
BUSY_ROWS = 20_000
#: Micros further from any time than a frame is wide.
NEVER = 1 << 62


def busy_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys with more than ``BUSY_ROWS`` rows; there can't be many of them, so they are broadcast."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > BUSY_ROWS).drop("_n")


def _marked(df: DataFrame, keys: Sequence[str], busy: DataFrame | None) -> DataFrame:
    """``df`` with the column ``BUSY``."""
    busy = busy_keys(df, keys) if busy is None else busy
    known = busy.select(*[F.col(k).alias(f"_busy_{k}") for k in keys], F.lit(True).alias(BUSY))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_busy_{k}")) for k in keys])
    j = df.join(F.broadcast(known), same, "left").drop(*[f"_busy_{k}" for k in keys])
    return j.withColumn(BUSY, F.coalesce(BUSY, F.lit(False)))


def _with_time_context(marked: DataFrame, keep: Sequence[str], ts_col: str, size: int) -> DataFrame:
    """Rows of :func:`_marked` by ``BUCKET``, which also holds its key's rows of the ``size`` before it.

    Context copies have nulls in the columns outside ``keep``.
    """
    b = F.floor(F.col(ts_col) / F.lit(size)).cast("long")
    place = lambda bucket, anchor: F.struct(bucket.alias(BUCKET), F.lit(anchor).alias(ANCHOR))
    places = F.when(F.col(BUSY), F.array(place(b, True), place(b + 1, False))).otherwise(F.array(place(F.lit(0).cast("long"), True)))
    columns = [F.col(c) if c in keep else F.when(F.col(ANCHOR), F.col(c)).alias(c) for c in marked.columns if c != BUSY]
    return marked.select("*", F.inline(places)).select(*columns, BUCKET, ANCHOR)


def _earlier_rows(marked: DataFrame, key: str, ts_col: str, id_col: str, n: int, size: int, carried: Sequence[str]) -> DataFrame:
    """For each bucket of a busy key, the newest ``n`` rows before it, with the bucket they come from (``_src``)."""
    rows = marked.filter(BUSY).select(key, F.floor(F.col(ts_col) / F.lit(size)).cast("long").alias(BUCKET), *carried)
    # Newest n rows of every (key, bucket); Spark limits each group before the shuffle.
    newest = Window.partitionBy(key, BUCKET).orderBy(F.col(ts_col).desc(), F.col(id_col).desc())
    tails = (
        rows.withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") <= n)
        .groupBy(key, BUCKET)
        .agg(F.collect_list(F.struct(ts_col, id_col, F.col(BUCKET).alias("_src"), *[c for c in carried if c not in (ts_col, id_col)])).alias("_tail"))
    )
    prev = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(-n, -1)
    before = F.slice(F.sort_array(F.flatten(F.collect_list("_tail").over(prev)), asc=False), 1, n)
    return tails.select(key, BUCKET, before.alias("_prev")).select(key, BUCKET, F.inline("_prev"))


def range_sums(values: dict[str, Column], keys: Sequence[str], ts_col: str, width: int, upper: int = 0) -> list[Column]:
    """Sums of ``values`` over each key's rows with ``ts`` in ``[ts - width, ts + upper]``.

    Each is the difference of two running sums. Spark extends those row by
    row, while it adds up a sliding frame anew for every row.
    """
    w = Window.partitionBy(*keys).orderBy(ts_col)
    upto, before = (w.rangeBetween(Window.unboundedPreceding, end) for end in (upper, -width - 1))
    total = lambda x, frame: F.coalesce(F.sum(x.cast("long")).over(frame), F.lit(0))
    return [(total(x, upto) - total(x, before)).cast("long").alias(name) for name, x in values.items()]


def range_lookback(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    width: int,
    values: dict[str, Column],
    *,
    include_current_time: bool = True,
    context_cols: Sequence[str] = (),
    busy: DataFrame | None = None,
) -> DataFrame:
    """Add up, for each row, the rows of its key with ``ts`` in ``[ts - width, ts]``.

    ``ts_col`` is an integral time (micros). ``include_current_time=False``
    makes the frame ``[ts - width, ts)``. ``values`` maps output names
    to whole numbers per row. ``context_cols`` lists the columns they read; other columns are nulled in context copies.
    ``busy`` has the :func:`busy_keys`, if the caller can find them more cheaply than from ``df``.
    """
    rows = _with_time_context(_marked(df, keys, busy), {*keys, ts_col, *context_cols}, ts_col, width)
    upper = 0 if include_current_time else -1
    out = rows.select("*", *range_sums(values, [*keys, BUCKET], ts_col, width, upper))
    return out.filter(F.col(ANCHOR)).drop(ANCHOR, BUCKET)


def rows_lookback(
    df: DataFrame,
    key: str,
    ts_col: str,
    id_col: str,
    n: int,
    aggs: dict[str, Callable[[WindowSpec], Column]],
    *,
    bucket: int,
    context_cols: Sequence[str] = (),
    busy: DataFrame | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate, for each row, over the previous ``n`` rows of its key in (ts, id) order.

    ``aggs`` receive a spec partitioned by (key, bucket) and ordered by
    (ts, id) with no frame; they add ``rowsBetween`` or use ``lag``.
    ``source`` has the same rows as ``df`` with the columns that context needs, if they can be had more cheaply.
    """
    carried = [ts_col, id_col, *[c for c in context_cols if c not in (ts_col, id_col)]]
    b = F.floor(F.col(ts_col) / F.lit(bucket)).cast("long")
    anchors = _marked(df, [key], busy).withColumn(BUCKET, F.when(F.col(BUSY), b).otherwise(0)).drop(BUSY).withColumn(ANCHOR, F.lit(True))
    narrow = df if source is None else source
    context = _earlier_rows(_marked(narrow, [key], busy), key, ts_col, id_col, n, bucket, carried).drop("_src")
    unioned = anchors.unionByName(context.withColumn(ANCHOR, F.lit(False)), allowMissingColumns=True)
    w = Window.partitionBy(key, BUCKET).orderBy(ts_col, id_col)
    out = unioned.select("*", *[fn(w).alias(name) for name, fn in aggs.items()])
    return out.filter(F.col(ANCHOR)).drop(ANCHOR, BUCKET)


def running_latest(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str = "_latest",
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the key's rows at or before this one.

    ``value`` must be a struct whose first field orders rows (typically the
    row's own order struct), so "latest" is a ``max``. The scan is split by
    ``bucket`` (a time bucket): each (key, bucket) is reduced to its max, the
    one-row-per-bucket table carries the prefix across buckets, and the
    running max inside a bucket finishes it. No task sees more than one
    bucket of a key's rows.
    """
    tagged = df.withColumn("_bk", bucket).withColumn("_val", value)
    per_bucket = tagged.groupBy(key, "_bk").agg(F.max("_val").alias("_bmax"))
    carry = per_bucket.select(
        key, "_bk",
        F.max("_bmax").over(Window.partitionBy(key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = tagged.join(carry, [key, "_bk"], "left")
    inside = Window.partitionBy(key, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(name, F.greatest(F.col("_carry"), F.max("_val").over(inside))).drop("_bk", "_val", "_carry")


def running_count(df: DataFrame, key: str, order: Sequence[str], bucket: Column, name: str = "_n") -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows in ``order``.

    Same split as :func:`running_latest`: counts per (key, bucket), a prefix
    sum over the small one-row-per-bucket table, and a row number inside each
    bucket. ``bucket`` must not decrease along ``order``.
    """
    tagged = df.withColumn("_bk", bucket)
    per_bucket = tagged.groupBy(key, "_bk").agg(F.count(F.lit(1)).alias("_bn"))
    carry = per_bucket.select(
        key, "_bk",
        F.coalesce(
            F.sum("_bn").over(Window.partitionBy(key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_carry"),
    )
    inside = Window.partitionBy(key, "_bk").orderBy(*order)
    return (
        tagged.join(carry, [key, "_bk"], "left")
        .withColumn(name, (F.col("_carry") + F.row_number().over(inside)).cast("long"))
        .drop("_bk", "_carry")
    )


def day_and_rows_lookback(
    df: DataFrame,
    key: str,
    ts_col: str,
    id_col: str,
    width: int,
    n: int,
    range_values: dict[str, Column],
    row_aggs: dict[str, Callable[[WindowSpec], Column]],
    *,
    context_cols: Sequence[str] = (),
    others: Sequence[Column] = (),
    size: int | None = None,
    busy: DataFrame | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """A time frame ``[ts - width, ts]`` and the previous ``n`` rows in one shuffle.

    A busy key's partition (key, bucket of ``size``, at least ``width``) holds its anchors, a copy of
    the previous bucket, and the newest ``n`` rows from before that bucket
    (carried over the one-row-per-bucket table). That set contains both
    every row of the time frame and the ``n`` rows before any anchor, so the
    range sums and the row aggregates share the exchange and the sort. ``others`` are
    window columns over the same partitions or parts of them. ``source`` has the
    rows of ``df`` with the columns that ``row_aggs`` read.
    """
    size = size or width
    narrow = df if source is None else source
    carried = [ts_col, id_col, *[c for c in context_cols if c not in (key, ts_col, id_col) and c in narrow.columns]]
    near = _with_time_context(_marked(df, [key], busy), {key, ts_col, id_col, *context_cols}, ts_col, size)
    # Rows of the bucket just before are already there.
    older = _earlier_rows(_marked(narrow, [key], busy), key, ts_col, id_col, n, size, carried).filter(F.col("_src") < F.col(BUCKET) - 1).drop("_src")
    unioned = near.unionByName(older.withColumn(ANCHOR, F.lit(False)), allowMissingColumns=True)
    w_rows = Window.partitionBy(key, BUCKET).orderBy(ts_col, id_col)
    # A task holds the rows once for each order it sorts them in. That of the row aggregates also serves the range sums.
    out = unioned.select("*", *[fn(w_rows).alias(k) for k, fn in row_aggs.items()])
    out = out.select("*", *range_sums(range_values, [key, BUCKET], ts_col, width)).select("*", *others)
    return out.filter(F.col(ANCHOR)).drop(ANCHOR, BUCKET)


def distinct_in_range(
    df: DataFrame,
    key: str,
    item: str,
    ts_col: str,
    id_col: str,
    width: int,
    name: str,
    busy: DataFrame | None = None,
) -> DataFrame:
    """(id, ``name``): distinct non-null ``item`` values among the key's rows with ts in [ts - width, ts].

    Rows without an item add nothing, but are given their count too. Callers
    join the counts back, so the wide input is not carried through.

    Sliding ``collect_set`` frames cost the frame size per row. Here an item's
    rows make up stays, which end where it has no row for longer than
    ``width``. The distinct count at a row is the number of stays begun by then,
    less those whose last row has left the frame. Both are running sums over the
    partitions of one shuffle.
    """
    rows = _with_time_context(_marked(df.select(key, item, ts_col, id_col), [key], busy), {key, item, ts_col}, ts_col, width)
    # Dealt out once for both windows.
    rows = rows.repartition(key, BUCKET)
    same_item = Window.partitionBy(key, BUCKET, item).orderBy(ts_col)
    rows = rows.select("*", F.lag(ts_col, 1, -NEVER).over(same_item).alias("_before"), F.lead(ts_col, 1, NEVER).over(same_item).alias("_after"))
    t = F.col(ts_col)
    # A row without a time counts until the item's next row, and not at all if there is none.
    begins = F.when(t.isNull(), F.col("_after") < NEVER).otherwise(t - F.col("_before") > width)
    ends = F.col("_after") - t > width
    count = lambda c: F.coalesce(F.col(item).isNotNull() & c, F.lit(False)).cast("long")
    by_time = Window.partitionBy(key, BUCKET).orderBy(ts_col)
    begun = F.sum(count(begins)).over(by_time.rangeBetween(Window.unboundedPreceding, 0))
    left = F.sum(count(ends)).over(by_time.rangeBetween(Window.unboundedPreceding, -width - 1))
    return rows.select(id_col, ANCHOR, (begun - F.coalesce(left, F.lit(0))).alias(name)).filter(F.col(ANCHOR)).drop(ANCHOR)
