"""Event-time watermarks replayed over an arrival order.

A streaming query's watermark after a trigger is the latest event time seen
so far minus the allowed delay, and rows whose window had closed by the
previous trigger are dropped.  These operators compute the same quantities
over landed data in one batch pass, so the effect of late data can be
audited, reconciled with a stream, or replayed exactly.

Running maxima over a global order are computed in two levels so no single
task ever holds the whole order: rows are cut into ordered buckets of time,
each bucket's maximum is carried forward over the (few) buckets, and rows
are then ordered only within their own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NONE = -(2**63)  # stands for "no earlier value" while taking minima


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Ordered bucket number of an instant: whole ``bucket_seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


# Buckets per group when carrying values across buckets: the only step that
# sees all buckets in one task handles one row per group of this many.
_BUCKETS_PER_GROUP = 1024


def _carry(per_bucket: DataFrame, bucket: str, value: str, out: str, agg) -> DataFrame:
    """For each bucket, ``agg`` (max or sum) of ``value`` over all earlier buckets.

    Two levels again: within groups of consecutive buckets, then across the
    groups, so no single task orders every bucket.
    """
    group = F.floor(F.col(bucket) / F.lit(_BUCKETS_PER_GROUP))
    earlier = Window.unboundedPreceding
    keyed = per_bucket.withColumn("__group", group)
    inside = keyed.withColumn(
        "__inside", agg(value).over(Window.partitionBy("__group").orderBy(bucket).rowsBetween(earlier, -1))
    )
    groups = keyed.groupBy("__group").agg(agg(value).alias("__total"))
    across = groups.select(
        "__group", agg("__total").over(Window.orderBy("__group").rowsBetween(earlier, -1)).alias("__across")
    )
    joined = inside.join(across, "__group", "left")
    if agg is F.sum:
        combined = F.when(
            F.col("__inside").isNull() & F.col("__across").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("__inside"), F.lit(0)) + F.coalesce(F.col("__across"), F.lit(0)))
    else:
        combined = F.greatest(F.col("__inside"), F.col("__across"))
    return joined.select(bucket, combined.alias(out))


def earlier_max(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    bucket: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` (a long) over rows strictly earlier
    in ``order``; null when there is none.

    Rows that are equal in every ``order`` column are peers: none of them is
    earlier than another, so exact repeats get the same result.  ``bucket``
    must be non-decreasing along ``order`` (for example the time bucket of the
    leading order column).
    """
    within = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    peers = Window.partitionBy(bucket, *order)
    # The running maximum never decreases along the order, so the first of a
    # group of peers holds the smallest value: taking the minimum over the
    # peers gives each of them the value of the rows before the whole group.
    ranked = df.withColumn("__run", F.coalesce(F.max(value).over(within), F.lit(_NONE)))
    ranked = ranked.withColumn("__run", F.min("__run").over(peers))
    # Per-bucket maxima come from the rows already clustered by bucket (the
    # shuffle is reused, the input is read once); each bucket then carries
    # the maximum of all earlier buckets, a table of one row per bucket.
    # (The maximum is taken over a window output, which keeps the optimizer
    # from pruning the window and aggregating a second scan of the input.)
    bucket_max = F.max(F.greatest(F.col(value), F.col("__run")))
    per_bucket = ranked.groupBy(bucket).agg(F.when(bucket_max != F.lit(_NONE), bucket_max).alias("__bucket_max"))
    carry = _carry(per_bucket, bucket, "__bucket_max", "__carry", F.max)
    # Joined without a hint: adaptive execution measures the carry table
    # after its shuffle and broadcasts it when small (the usual case).
    joined = ranked.join(carry, bucket, "left")
    run = F.when(F.col("__run") != F.lit(_NONE), F.col("__run"))
    return joined.withColumn(out, F.greatest(run, F.col("__carry"))).drop("__run", "__carry")


def ordinal(df: DataFrame, order: Sequence[str], bucket: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (rows must be unique in it)."""
    numbered = df.withColumn("__rn", F.row_number().over(Window.partitionBy(bucket).orderBy(*order)))
    # The last row number of a bucket is its row count; reading it from the
    # window output reuses the window's shuffle instead of a second scan.
    counts = numbered.groupBy(bucket).agg(F.max("__rn").cast("long").alias("__n"))
    offsets = _carry(counts, bucket, "__n", "__before", F.sum).withColumn(
        "__before", F.coalesce(F.col("__before"), F.lit(0))
    )
    joined = numbered.join(offsets, bucket, "left")
    return joined.withColumn(out, (F.col("__before") + F.col("__rn")).cast("int")).drop("__rn", "__before")


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def file_watermarks(
    lines: DataFrame,
    delay_seconds: int = 10,
    *,
    valid: Column | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """One row per landed file, in arrival order (``file_time``, then ``file_name``).

    Columns: ``file_name``, ``file_time``, ``file_seq`` (1-based position),
    ``lines`` (valid lines), ``watermark_before`` (the watermark in force while
    the file is processed, ``W_{k-1}``) and ``watermark`` (after it, ``W_k``).
    A watermark is the latest valid start seen so far minus ``delay_seconds``,
    null while no valid line has arrived.

    ``lines`` holds one row per line with ``file_name``, ``file_time`` and the
    parsed ``start_timestamp``; ``valid`` marks the rows that count (by
    default, rows with a null ``reject_reason``).
    """
    ok = valid if valid is not None else F.col("reject_reason").isNull()
    files = lines.groupBy("file_name", "file_time").agg(
        F.max(F.when(ok, _micros("start_timestamp"))).alias("__file_max"),
        F.count(F.when(ok, F.lit(1))).alias("lines"),
    )
    files = files.withColumn("__bucket", time_bucket(F.col("file_time"), bucket_seconds))
    order = ["file_time", "file_name"]
    files = earlier_max(files, "__file_max", order, "__bucket", "__before_max")
    files = ordinal(files, order, "__bucket", "file_seq")
    delay = delay_seconds * 1_000_000
    after = F.greatest(F.col("__before_max"), F.col("__file_max"))
    return files.select(
        "file_name",
        "file_time",
        "file_seq",
        "lines",
        F.timestamp_micros(F.col("__before_max") - delay).alias("watermark_before"),
        F.timestamp_micros(after - delay).alias("watermark"),
    )


def window_end(ts: Column, window_seconds: int) -> Column:
    """End of the epoch-aligned tumbling window holding ``ts``."""
    size = window_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros((F.floor(micros / F.lit(size)) + 1) * size)


def mark_late_lines(valid_lines: DataFrame, watermarks: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Add ``late``: the line's window had closed before its file arrived,
    that is its window ends at or before ``watermark_before`` of its file.

    The per-file table (one row per file) is joined without a hint; adaptive
    execution broadcasts it when its measured size is small.
    """
    per_file = watermarks.select("file_name", "file_time", "watermark_before")
    joined = valid_lines.join(per_file, ["file_name", "file_time"], "left")
    late = F.coalesce(window_end(F.col("start_timestamp"), window_seconds) <= F.col("watermark_before"), F.lit(False))
    return joined.withColumn("late", late).drop("watermark_before")


def topic_lateness(
    classified: DataFrame,
    delay_seconds: int = 10,
    window_seconds: int = 60,
    bucket_seconds: int = 1,
) -> DataFrame:
    """Watermark audit of the topic in broker order.

    Order: ``broker_time``, ``topic_partition``, ``topic_offset``.  For every
    valid row, ``W`` is the latest valid start strictly earlier in that order
    minus ``delay_seconds``.  Adds ``lag_seconds`` (broker time minus start),
    ``behind_watermark`` (start before ``W``) and ``window_closed`` (the
    start's window ends at or before ``W``); both are false without a ``W``.
    Returns the valid rows only.
    """
    ok = F.col("reject_reason").isNull()
    base = classified.withColumn("__start_us", F.when(ok, _micros("start_timestamp"))).withColumn(
        "__bucket", time_bucket(F.col("broker_time"), bucket_seconds)
    )
    order = ["broker_time", "topic_partition", "topic_offset"]
    marked = earlier_max(base, "__start_us", order, "__bucket", "__w_us").filter(ok)
    w = F.timestamp_micros(F.col("__w_us") - delay_seconds * 1_000_000)
    lag = (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("start_timestamp"))) / F.lit(1_000_000.0)
    return marked.select(
        *[c for c in classified.columns],
        lag.alias("lag_seconds"),
        F.coalesce(F.col("start_timestamp") < w, F.lit(False)).alias("behind_watermark"),
        F.coalesce(window_end(F.col("start_timestamp"), window_seconds) <= w, F.lit(False)).alias("window_closed"),
    )
