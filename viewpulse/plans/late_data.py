"""Late data in the file channel: what a file-by-file stream keeps and drops.

Landed files are taken one per trigger in arrival order (``file_time``, then
``file_name``).  After file k the watermark is ``W_k``, the latest valid
start so far minus 10 seconds; while file k is processed the watermark in
force is ``W_{k-1}``, and a valid line whose one-minute window ends at or
before it is dropped.  Windows are written once the final watermark passes
their end.

These jobs replay that stream in one batch pass (see
:mod:`viewpulse.operators.lateness`), so every drop can be audited and the
streamed report reconciled with the batch one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import classify as C
from viewpulse.operators.enrich import enrich
from viewpulse.operators.lateness import file_watermarks, mark_late_lines, window_end
from viewpulse.operators.report import window_report
from viewpulse.plans import common

DELAY_SECONDS = 10
WINDOW_SECONDS = 60
LATENESS_CHOICES = (10, 60, 300, 600, 1800, 3600)


def staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with its reject reason and typed fields, parsed once."""
    columns = ("file_name", "file_time", "line_no", "reject_reason", *C.TYPED_VIEW_COLUMNS)
    return common.staged(spark, common.classified_lines(spark, folder).select(*columns), "file_replay")


def replay_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(per-file watermarks, valid lines marked ``late``) for the landed files."""
    classified = staged_lines(spark, folder)
    marks = file_watermarks(classified, DELAY_SECONDS)
    lines = mark_late_lines(C.valid(classified), marks, WINDOW_SECONDS)
    return marks, lines


def final_watermark(marks: DataFrame) -> DataFrame:
    """One row: the watermark after the last file."""
    return marks.agg(F.max("watermark").alias("__final"))


def closed(report: DataFrame, marks: DataFrame, time_column: str = "minute_timestamp") -> DataFrame:
    """Report rows whose window ends at or before the final watermark."""
    end = F.col(time_column) + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    return report.crossJoin(F.broadcast(final_watermark(marks))).filter(end <= F.col("__final")).drop("__final")


def watermark_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: arrival position, watermark after it, valid lines and lines dropped as late."""
    marks, lines = replay_files(spark, folder)
    dropped = lines.filter("late").groupBy("file_name").agg(F.count(F.lit(1)).alias("dropped"))
    return marks.join(dropped, "file_name", "left").select(
        "file_name",
        "file_seq",
        "watermark",
        F.col("lines").cast("long"),
        F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped"),
    )


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """The minute report a file-by-file stream writes: late lines dropped, only
    windows closed by the final watermark."""
    marks, lines = replay_files(spark, folder)
    kept = lines.filter(~F.col("late"))
    report = window_report(enrich(kept, common.campaigns(spark, folder)))
    return closed(report, marks)


def late_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-dropped valid lines per campaign, campaign network and minute."""
    _, lines = replay_files(spark, folder)
    dropped = enrich(lines.filter("late"), common.campaigns(spark, folder))
    return dropped.groupBy(
        "campaign_id", "network_id", F.window("start_timestamp", "1 minute").start.alias("minute_timestamp")
    ).agg(F.count(F.lit(1)).alias("dropped"))


def lateness_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Per lateness allowance: valid lines the file-by-file stream would drop, report, and still hold at the end.

    All allowances are counted in one pass, as each only shifts the same watermarks.
    """
    classified = staged_lines(spark, folder)
    latest = file_watermarks(classified, 0)
    before = latest.select("file_name", "file_time", F.col("watermark_before").alias("seen_before"))
    lines = C.valid(classified).join(before, ["file_name", "file_time"], "left")
    lines = lines.crossJoin(F.broadcast(latest.agg(F.max("watermark").alias("seen"))))
    ends = window_end(F.col("start_timestamp"), WINDOW_SECONDS)
    counts = []
    for seconds in LATENESS_CHOICES:
        allowed = F.expr(f"INTERVAL {seconds} SECONDS")
        dropped = F.coalesce(ends <= F.col("seen_before") - allowed, F.lit(False))
        written = ends <= F.col("seen") - allowed
        counts.append(
            F.struct(
                F.lit(seconds).alias("lateness_seconds"),
                F.count_if(dropped).alias("dropped"),
                F.count_if(~dropped & written).alias("reported"),
                F.count_if(~dropped & ~written).alias("waiting"),
            )
        )
    return lines.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows where the file-by-file stream's count differs from the batch report."""
    marks, lines = replay_files(spark, folder)
    campaigns = common.campaigns(spark, folder)
    batch = closed(window_report(enrich(lines, campaigns)), marks)
    stream = window_report(enrich(lines.filter(~F.col("late")), campaigns))
    keys = ["campaign_id", "network_id", "minute_timestamp"]
    joined = batch.alias("b").join(
        stream.alias("s"),
        [F.col(f"b.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys],
        "left",
    )
    stream_count = F.coalesce(F.col("s.total_count"), F.lit(0)).cast("long")
    return joined.filter(stream_count != F.col("b.total_count")).select(
        *[F.col(f"b.{k}").alias(k) for k in keys],
        F.col("b.total_count").alias("batch_count"),
        stream_count.alias("stream_count"),
    )


# DuckDB statements of the same jobs: the file order and watermarks with
# ordinary window functions over all files.
_REPLAY_SQL = f"""
l AS ({common.CLASSIFIED_LINES_SQL}),
files AS (
  SELECT file_name, file_time,
         max(CASE WHEN reject_reason IS NULL THEN start_timestamp END) AS file_max,
         count(CASE WHEN reject_reason IS NULL THEN 1 END) AS lines
  FROM l GROUP BY file_name, file_time
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY file_time, file_name) AS file_seq,
         max(file_max) OVER (ORDER BY file_time, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max,
         max(file_max) OVER (ORDER BY file_time, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto_max
  FROM files
),
marked AS (
  SELECT l.*, coalesce(time_bucket(INTERVAL 1 MINUTE, l.start_timestamp) + INTERVAL 1 MINUTE
                       <= o.before_max - INTERVAL 10 SECOND, false) AS late
  FROM l JOIN ordered o USING (file_name, file_time) WHERE l.reject_reason IS NULL
),
final AS (SELECT max(upto_max) - INTERVAL 10 SECOND AS wm FROM ordered)
"""

_VIEW_COLS = "view_id, start_timestamp, end_timestamp, banner_id, campaign_id, network_id"

WATERMARK_BY_FILE_SQL = f"""
WITH {_REPLAY_SQL},
dropped AS (SELECT file_name, count(*) AS dropped FROM marked WHERE late GROUP BY file_name)
SELECT o.file_name, CAST(o.file_seq AS INTEGER) AS file_seq, o.upto_max - INTERVAL 10 SECOND AS watermark,
       o.lines, coalesce(d.dropped, 0) AS dropped
FROM ordered o LEFT JOIN dropped d USING (file_name)
"""

LATENESS_CHOICE_SQL = f"""
WITH {_REPLAY_SQL},
ends AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, start_timestamp) + INTERVAL 1 MINUTE AS ends, before_max,
         (SELECT max(upto_max) FROM ordered) AS seen
  FROM l JOIN ordered USING (file_name, file_time) WHERE reject_reason IS NULL
),
marked_ends AS (
  SELECT s, coalesce(ends <= before_max - to_seconds(s), false) AS dropped, ends <= seen - to_seconds(s) AS written
  FROM ends, (SELECT unnest({list(LATENESS_CHOICES)}) AS s)
)
SELECT s AS lateness_seconds, count(*) FILTER (dropped) AS dropped, count(*) FILTER (NOT dropped AND written) AS reported,
       count(*) FILTER (NOT dropped AND NOT written) AS waiting
FROM marked_ends GROUP BY s
"""

STREAM_LATE_DATA_SQL = f"""
WITH {_REPLAY_SQL},
r AS ({common.report_sql(f"SELECT {_VIEW_COLS} FROM marked WHERE NOT late")})
SELECT r.* FROM r, final WHERE r.minute_timestamp + INTERVAL 1 MINUTE <= final.wm
"""

LATE_DROP_REPORT_SQL = f"""
WITH {_REPLAY_SQL}
SELECT m.campaign_id, c.network_id, time_bucket(INTERVAL 1 MINUTE, m.start_timestamp) AS minute_timestamp,
       count(*) AS dropped
FROM marked m JOIN campaigns c ON m.campaign_id = c.campaign_id
WHERE m.late GROUP BY ALL
"""

STREAM_BATCH_RECONCILIATION_SQL = f"""
WITH {_REPLAY_SQL},
b AS ({common.report_sql(f"SELECT {_VIEW_COLS} FROM marked")}),
s AS ({common.report_sql(f"SELECT {_VIEW_COLS} FROM marked WHERE NOT late")})
SELECT b.campaign_id, b.network_id, b.minute_timestamp, b.total_count AS batch_count,
       coalesce(s.total_count, 0) AS stream_count
FROM b CROSS JOIN final
LEFT JOIN s ON b.campaign_id = s.campaign_id AND b.network_id IS NOT DISTINCT FROM s.network_id
          AND b.minute_timestamp = s.minute_timestamp
WHERE b.minute_timestamp + INTERVAL 1 MINUTE <= final.wm AND coalesce(s.total_count, 0) <> b.total_count
"""
