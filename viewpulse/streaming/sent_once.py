"""Views of the topic without those that a producer sent again, as a stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from viewpulse.operators import classify as C
from viewpulse.streaming.view_streams import supervise


def sent_once_stream(raw: DataFrame, apart: str = "1 hour", body: str = "value") -> DataFrame:
    """Valid views, each written when it first arrives; one equal in all fields that follows within ``apart`` is dropped.

    Time is that of the broker.  A view is remembered for ``apart`` only, so the
    state holds that much of the feed however long the stream runs.  A message
    whose broker time lies further behind the newest one is late and dropped, so
    ``apart`` must also exceed what one topic partition lags behind another.
    """
    views = C.valid(C.classify(raw, body)).select(*C.TYPED_VIEW_COLUMNS, "broker_time")
    return views.withWatermark("broker_time", apart).dropDuplicatesWithinWatermark(list(C.TYPED_VIEW_COLUMNS)).select(*C.TYPED_VIEW_COLUMNS)


def run_sent_once(raw: DataFrame, out: str, trigger: Mapping[str, object], **settings: str) -> str:
    """Append views to ``out``; read positions and remembered views stay in its checkpoint."""
    writer = sent_once_stream(raw, **settings).writeStream.format("parquet").option("path", f"{out}/views").option("checkpointLocation", f"{out}/_checkpoints/views")
    supervise([writer.outputMode("append").trigger(**dict(trigger)).start()])
    return f"{out}/views"
