"""Silver layer: one observation per asset and instant from both bronze sources.

Live rows carry epoch seconds; history rows carry millisecond instants.  Both
are standardized to ``(coin_id, price, market_cap, observed_at, data_source)``
and unioned; then one row per ``(coin_id, observed_at)`` is kept.  A live row
beats any historical one; within one source the higher price wins, then the
higher market cap, NULL ranking below every number.  Instants must match
exactly, so 12:00:00 and 12:00:00.123 stay two rows.

The dedup is an aggregation (``max`` of a struct whose field order is the
winner rule), not a ``row_number`` window: Spark combines duplicates map-side
before the shuffle, so a key repeated millions of times never lands in one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import epoch_seconds_to_ts

LIVE = "live"
HISTORICAL = "historical"
KEY = ["coin_id", "observed_at"]


def standardize_live(live: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze live quotes to silver columns: epoch seconds become ``observed_at``."""
    return live.select(
        "coin_id", "price", "market_cap",
        epoch_seconds_to_ts("timestamp").alias("observed_at"),
        F.lit(LIVE).alias("data_source"),
        *keep)


def standardize_history(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze history quotes to silver columns: ``price_usd`` becomes ``price``."""
    return history.select(
        "coin_id",
        F.col("price_usd").alias("price"),
        "market_cap",
        F.col("timestamp").cast("timestamp_ntz").alias("observed_at"),
        F.lit(HISTORICAL).alias("data_source"),
        *keep)


def union_sources(live_std: DataFrame, history_std: DataFrame) -> DataFrame:
    """Bag union of the standardized sources; duplicates stay until the dedup."""
    return live_std.unionByName(history_std)


def priority() -> F.Column:
    """A standardized row's values; of rows with one key, the greatest wins."""
    # Field order is the winner rule: source (live first), price, market cap.
    # Struct ordering puts NULL below every number.
    return F.struct(
        (F.col("data_source") == F.lit(LIVE)).alias("is_live"),
        F.col("price").alias("price"),
        F.col("market_cap").alias("market_cap"),
        F.col("data_source").alias("data_source"))


def dedup_by_priority(unioned: DataFrame) -> DataFrame:
    """One row per ``(coin_id, observed_at)`` under the live-beats-history rule.

    NULL ``coin_id`` or ``observed_at`` values form their own groups.
    """
    return (unioned.groupBy(*KEY)
            .agg(F.max(priority()).alias("w"))
            .select("coin_id", "w.price", "w.market_cap", "observed_at", "w.data_source"))


def silver(live: DataFrame, history: DataFrame) -> DataFrame:
    """Silver rows from the two bronze tables."""
    return dedup_by_priority(union_sources(standardize_live(live), standardize_history(history)))


def publish_silver_view(df: DataFrame, name: str = "silver") -> DataFrame:
    """Register silver as a temp view; it is recomputed from bronze on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
