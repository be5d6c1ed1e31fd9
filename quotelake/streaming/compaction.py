"""Merge bronze live's many small files into a few large ones per ingest day.

Every poll lands a small file under its ingest hour.  Compaction is a stream
over these files: its checkpoint knows which ones it has taken in, so each run
adds just those that landed since, also to days that it compacted before.  The
compacted table switches to new files all at once, so a reader sees each row
once at any moment, also after a run that stopped half way.  Landed files
are left alone; readers of the compacted table don't need them any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.sources import keyed_store
from quotelake.sources.schemas import LIVE_QUOTE_FIELDS, PARTITION_FIELDS
from quotelake.streaming.ingest import file_stream

QUOTES = T.StructType(LIVE_QUOTE_FIELDS.fields + PARTITION_FIELDS.fields)


def ingest_day() -> Column:
    """Partition of the compacted table: the ingest date, such as ``2025-12-01``."""
    return F.format_string("%04d-%02d-%02d", "year", "month", "day")


def compact_live(spark: SparkSession, landing: str, out: str) -> None:
    """Take all quotes that landed under ``landing`` since the last run into the compacted table ``out``."""
    (file_stream(spark, landing, QUOTES).writeStream
     .foreachBatch(lambda rows, batch_id: keyed_store.add_batch(rows.sparkSession, f"{out}/quotes", QUOTES, rows, ingest_day(), batch_id))
     .option("checkpointLocation", f"{out}/_checkpoints/compaction")
     .trigger(availableNow=True)
     .start().awaitTermination())


def read_compacted(spark: SparkSession, out: str, since: dt.date = dt.date.min, until: dt.date = dt.date.max) -> DataFrame:
    """Compacted quotes of the ingest days from ``since`` to ``until``; no other day's files are opened."""
    return keyed_store.read_store(spark, f"{out}/quotes", QUOTES, lambda day: since.isoformat() <= day <= until.isoformat())
