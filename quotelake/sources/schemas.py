"""Declared schemas of every stored table.

Tables are always read with these schemas, never inferred, so a new file with
a drifting type fails loudly instead of silently changing a column.  All
times are UTC wall clock without a zone (``timestamp_ntz``); gold times are
UTC+1.
"""

from pyspark.sql import types as T

TRACKED_ASSETS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
])

SNAPSHOT_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HISTORY_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Bronze live quotes without the ingest-hour partition columns, as stored
# inside the files of a partitioned folder.
LIVE_QUOTE_FIELDS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

PARTITION_FIELDS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

LIVE_QUOTES = T.StructType(LIVE_QUOTE_FIELDS.fields + PARTITION_FIELDS.fields)

HISTORY_QUOTES = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
])

SILVER = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("data_source", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("moving_avg_24h", T.DoubleType()),
    T.StructField("pct_change_24h", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "tracked_assets": TRACKED_ASSETS,
    "snapshot_payloads": SNAPSHOT_PAYLOADS,
    "history_payloads": HISTORY_PAYLOADS,
    "live_quotes": LIVE_QUOTES,
    "history_quotes": HISTORY_QUOTES,
}
