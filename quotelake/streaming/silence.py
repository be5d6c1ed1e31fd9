"""Alerts for assets that are no longer quoted, raised by a stream with state per asset.

The clock of the stream is the newest ingest hour of any asset, carried by its
watermark.  Per asset the state holds the last hour with a quote and whether its
silence was reported; a timer on the watermark reports it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotelake.functions.time import epoch_seconds_to_ts, ingest_hour_ts, ts_to_epoch_seconds
from quotelake.session import new_work_dir
from quotelake.sources.schemas import LIVE_QUOTES
from quotelake.streaming.ingest import file_stream, table_files

SILENT_HOURS = 24
ALERTS = T.StructType([T.StructField("coin_id", T.StringType()), T.StructField("last_seen", T.TimestampNTZType()),
                       T.StructField("alert_at", T.TimestampNTZType())])
_HOUR_MS = 3_600_000


def _quoted_hours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each asset and hour once per batch, so that few rows of an often quoted asset reach its state."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(["coin_id", "hour"]).aggregate([]).to_batches()


def _watch(hours: int):
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, reported = state.get if state.exists else (None, False)
        silences = []
        if state.hasTimedOut:
            silences.append(last)
            reported = True
        for hour in sorted({hour for frame in frames for hour in frame["hour"].tolist()}):
            if last is None or hour > last:
                if last is not None and not reported and hour - last >= hours:
                    silences.append(last)
                last, reported = hour, False
        state.update((last, reported))
        if not reported:
            # The watermark is a second behind the clock, and a timer fires once the watermark has passed it.
            state.setTimeoutTimestamp(max((last + hours) * _HOUR_MS - 2_000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"coin_id": [key[0]] * len(silences), "hour": silences})
    return update


def silent_assets(live: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """One row per silence of ``hours`` hours or more in a stream of live quotes: ``coin_id, last_seen, alert_at``.

    Quotes must arrive in order of ingest hour.  ``last_seen`` is the last
    ingest hour with a quote of the asset; the row comes as soon as any asset
    is quoted ``hours`` hours later.  A longer silence gives no second row.
    """
    number = F.floor(ts_to_epoch_seconds(ingest_hour_ts()) / 3600)
    quoted = (live.select("coin_id", number.alias("hour")).mapInArrow(_quoted_hours, "coin_id string, hour long")
              .withColumn("at", F.timestamp_seconds(F.col("hour") * 3600)).withWatermark("at", "1 second"))
    found = quoted.groupBy("coin_id").applyInPandasWithState(
        _watch(hours), "coin_id string, hour long", "last long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("coin_id", epoch_seconds_to_ts(F.col("hour") * 3600).alias("last_seen"),
                        epoch_seconds_to_ts((F.col("hour") + hours) * 3600).alias("alert_at"))


def watch_assets(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain landed live quotes and append new alerts to ``out``/alerts; returns all alerts so far."""
    alerts = silent_assets(file_stream(spark, landing, LIVE_QUOTES, glob, max_files_per_trigger))
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoints/alerts").trigger(availableNow=True).start(f"{out}/alerts"))
    query.awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts")


def silent_asset_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alerts for every asset of ``live_quotes`` that was not quoted for 24 hours."""
    return watch_assets(spark, table_files(data_dir, "live_quotes"), out or new_work_dir(spark, "silent_asset_stream"), glob="*")
