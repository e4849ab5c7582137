"""Ordered scans within a key (previous row, forward fill), split by time.

A window partitioned by city alone sends all of a city's readings to one
task; one city may hold a third of the feed.  These operators window per
(key, time bucket) instead and stitch bucket boundaries through a summary
table with one row per (key, bucket).  Bucket widths are sized per key from
its row count, so a busy key is cut finely and a quiet key stays whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.calendar import epoch_seconds


# Rows per time bucket that one window task handles comfortably.
BUCKET_ROWS = 200_000


def _position(df: DataFrame, order: str) -> Column:
    """The ordering column as a number: seconds for UTC timestamps."""
    if isinstance(df.schema[order].dataType, T.TimestampNTZType):
        return epoch_seconds(order)
    return F.col(order).cast("double")


def with_adaptive_buckets(df: DataFrame, keys: Sequence[str], order: str,
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Adds ``_bucket_start`` and ``_bucket_width`` (seconds) per key: each
    key's time span is cut into equal slices holding about
    ``rows_per_bucket`` rows on average, so a key with a third of all rows
    gets many slices and a quiet key gets one.  The widths come from one
    aggregate with a row per key; adaptive execution broadcasts it when its
    measured size is small (a count here would recompute the input).
    """
    rows_per_bucket = rows_per_bucket or BUCKET_ROWS
    secs = _position(df, order)
    spans = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(secs).alias("_bucket_start"), F.max(secs).alias("_last"))
             .select(*keys, "_bucket_start",
                     F.greatest(F.lit(1.0), (F.col("_last") - F.col("_bucket_start") + 1)
                                * F.lit(float(rows_per_bucket)) / F.col("_n")).alias("_bucket_width")))
    return df.join(spans, list(keys))


def _bucketed(df: DataFrame, order: str, bucket: Column | None, keys: Sequence[str] = (),
              rows_per_bucket: int | None = None) -> DataFrame:
    if bucket is not None:
        return df.withColumn("_bucket", bucket)
    df = with_adaptive_buckets(df, keys, order, rows_per_bucket)
    slice_ = F.floor((_position(df, order) - F.col("_bucket_start")) / F.col("_bucket_width"))
    return df.withColumn("_bucket", slice_.cast("long")).drop("_bucket_start", "_bucket_width")


def previous_row(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str] = (),
                 bucket: Column | None = None, prefix: str = "prev_",
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Adds ``prev_<order>`` and ``prev_<col>``: the preceding row of the same key.

    ``order`` must be unique within a key.  ``bucket`` must not decrease
    along ``order``; by default it is sized per key by
    :func:`with_adaptive_buckets`.
    """
    keys = list(keys)
    fields = [order, *cols]
    df = _bucketed(df, order, bucket, keys, rows_per_bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    df = df.withColumn("_prev", F.lag(F.struct(*fields)).over(w))
    last = (df.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.struct(*fields), F.col(order)).alias("_last")))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(wk).alias("_carry"))
    out = df.join(carry, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (out.withColumns({f"{prefix}{c}": prev[c] for c in fields})
            .drop("_prev", "_carry", "_bucket"))


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, col: str,
                  bucket: Column | None = None, name: str | None = None,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Adds ``name`` (default ``<col>_filled``): the last non-null ``col`` at or
    before each row of the same key, in ``order``."""
    keys = list(keys)
    name = name or f"{col}_filled"
    df = _bucketed(df, order, bucket, keys, rows_per_bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_within", F.last(col, ignorenulls=True).over(w))
    # max_by skips rows whose ordering value is null: the latest non-null value.
    last = (df.groupBy(*keys, "_bucket")
            .agg(F.max_by(col, F.when(F.col(col).isNotNull(), F.col(order))).alias("_last")))
    wk = (Window.partitionBy(*keys).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = last.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(wk).alias("_carry"))
    out = df.join(carry, [*keys, "_bucket"], "left")
    return (out.withColumn(name, F.coalesce("_within", "_carry"))
            .drop("_within", "_carry", "_bucket"))


def islands(df: DataFrame, keys: Sequence[str], day: str, name: str = "island") -> DataFrame:
    """Labels runs of calendar-consecutive days within ``keys``.

    ``day`` must be unique per key.  Rows of one run share ``name`` (the day
    the run would start on if it had no gaps).  Input rows are one per key
    and day, so a key holds at most a few hundred rows per year.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    return df.withColumn(name, F.date_sub(F.col(day), F.row_number().over(w).cast("int")))


def running_totals(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Adds ``cum_<col>``: the sum of ``col`` over the key's rows at or before
    each row in ``order`` (unique within a key).

    Sums run inside each time slice and are offset by the totals of the
    earlier slices, taken from a table with one row per (key, slice).
    """
    keys = list(keys)
    df = _bucketed(df, order, None, keys, rows_per_bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumns({f"_in_{c}": F.sum(c).over(w) for c in cols})
    totals = df.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[F.sum(f"_t_{c}").over(wk).alias(f"_o_{c}") for c in cols])
    out = df.join(offsets, [*keys, "_bucket"], "left")
    return (out.withColumns({f"cum_{c}": F.col(f"_in_{c}") + F.coalesce(F.col(f"_o_{c}"), F.lit(0))
                             for c in cols})
            .drop("_bucket", *[f"_in_{c}" for c in cols], *[f"_o_{c}" for c in cols]))


def trailing_totals(df: DataFrame, keys: Sequence[str], seconds: str, cols: Sequence[str],
                    span_seconds: int) -> DataFrame:
    """Adds ``win_<col>``: the sum of ``col`` over the key's rows with
    ``seconds`` in (t - span, t], for each row at t (``seconds`` unique per key).

    Time is cut into slices of one span.  A row enters the sum in its own slice
    and leaves it one span later, in the next; when a slice begins, the sum holds
    exactly the rows that leave it in that slice.  So each slice is summed alone,
    and holds at most two rows for every second of the span.
    """
    keys = list(keys)
    leaving = F.col("_leaves")
    events = (df.withColumn("_leaves", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("_at", F.col(seconds) + F.when(leaving, span_seconds).otherwise(0))
              .withColumn("_slice", F.floor(F.col("_at") / span_seconds)))
    # What the sums don't need isn't sent with the rows that leave.
    events = events.withColumns({c: F.when(~leaving, F.col(c)) for c in df.columns if c not in (*keys, *cols)})
    whole = Window.partitionBy(*keys, "_slice")
    so_far = (whole.orderBy("_at", F.desc("_leaves"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumns({f"win_{c}": F.coalesce(F.sum(F.when(leaving, F.col(c))).over(whole), F.lit(0))
                                + F.sum(F.when(leaving, -F.col(c)).otherwise(F.col(c))).over(so_far) for c in cols})
            .where(~leaving).drop("_leaves", "_at", "_slice"))
