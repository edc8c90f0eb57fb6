"""The report stream over lines that land in slices, with a log of what every trigger did.

Each slice is landed and then processed to the end before the next one lands.
Spark's own count of late rows is taken after views have been partly aggregated,
so lines are counted here by observing the stream itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.operators import classify as C
from viewpulse.operators.enrich import enrich
from viewpulse.operators.report import window_report
from viewpulse.sources.landed import LINE_SCHEMA, parquet_stream
from viewpulse.streaming.file_streams import line_quarantine_stream
from viewpulse.streaming.view_streams import start_quarantine, start_report, supervise

LOG_SCHEMA = "slice_start timestamp, lines long, rejected long, dropped long, kept long, watermark timestamp, report_rows long"
BOUNDED = {"availableNow": True}
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _observed(query: StreamingQuery, name: str) -> dict[str, int | None]:
    """Observed sums of all micro-batches of a query; ``latest`` is a maximum."""
    total: dict[str, int | None] = {}
    for progress in query.recentProgress:
        for key, value in (progress.observedMetrics[name].asDict() if name in progress.observedMetrics else {}).items():
            if value is not None:
                held = total.get(key)
                total[key] = value if held is None else max(held, value) if key == "latest" else held + value
    return total


def run_slices(lines: DataFrame, campaigns: DataFrame, out: str, hours: int = 2, delay: timedelta = timedelta(seconds=10)) -> Iterator[tuple]:
    """Land ``lines`` slice by slice below ``out``, run report and quarantine after each, and yield its log row.

    A slice holds the lines whose ``file_time`` lies in one span of ``hours``.
    The watermark and open minutes stay in the checkpoint between slices.  One row
    per slice: its start, lines, rejected, dropped as late and kept lines, the
    watermark after it (null before any valid line), and report rows written.
    """
    spark = lines.sparkSession
    sliced = lines.withColumn("slice", F.unix_seconds(F.window("file_time", f"{hours} hours").start))
    sliced.write.partitionBy("slice").parquet(f"{out}/slices")
    waiting = spark.read.schema(f"{lines._jdf.schema().toDDL()}, slice long").parquet(f"{out}/slices")
    latest: int | None = None
    for row in waiting.select("slice").distinct().orderBy("slice").collect():
        waiting.where(F.col("slice") == row.slice).drop("slice").write.mode("append").parquet(f"{out}/landing")
        source = parquet_stream(spark, f"{out}/landing", LINE_SCHEMA)
        closed_before = F.lit(None).cast("long") if latest is None else F.lit(latest - delay // timedelta(microseconds=1))
        valid = F.col("reject_reason").isNull()
        minute_end = F.unix_micros(F.date_trunc("minute", "start_timestamp")) + 60_000_000
        seen = C.classify(source, "value").observe(
            "landed",
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~valid).alias("rejected"),
            F.count_if(valid & (minute_end <= closed_before)).alias("dropped"),
            F.max(F.when(valid, F.unix_micros("start_timestamp"))).alias("latest"),
        )
        views = C.valid(seen).select(*C.TYPED_VIEW_COLUMNS).withWatermark("start_timestamp", f"{delay.total_seconds()} seconds")
        report = window_report(enrich(views, campaigns)).observe("written", F.count(F.lit(1)).alias("rows"))
        # One state partition per core: a trigger costs time for each, however few rows it holds.
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
        try:
            queries = [start_report(report, f"{out}/report", f"{out}/_checkpoints/report", BOUNDED)]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            queries.append(start_quarantine(line_quarantine_stream(source), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", BOUNDED))
        except BaseException:
            queries[0].stop()
            raise
        supervise(queries)
        landed, written = _observed(queries[0], "landed"), _observed(queries[0], "written")
        latest = max((t for t in (latest, landed.get("latest")) if t is not None), default=None)
        counts = [landed.get(c) or 0 for c in ("lines", "rejected", "dropped")]
        watermark = None if latest is None else EPOCH + timedelta(microseconds=latest) - delay
        yield EPOCH + timedelta(seconds=row.slice), *counts, counts[0] - counts[1] - counts[2], watermark, written.get("rows") or 0
