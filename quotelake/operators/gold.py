"""Gold layer: local time, 25-row moving average, percent deviation, last 7 days.

Per asset in ``observed_at`` order, ``moving_avg_24h`` is the mean of the
non-NULL prices of the current row and the 24 rows before it, whatever their
spacing; ``pct_change_24h`` is the percent distance of the price from that
average (NULL when the average is 0 or NULL, or the price is NULL).  Times are
shifted by one hour to UTC+1 before averaging.  The seven-day cut is applied
after averaging, so older rows still feed the first averages of the window.

Averages only need the rows inside the window plus the 24 rows before it per
asset, so :func:`gold_from_bronze` reads little more than those; the average
itself is the skew-safe :func:`quotelake.operators.rolling.trailing_mean`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import as_naive_utc, ts_literal
from quotelake.operators import silver as silver_ops
from quotelake.operators.rolling import trailing_mean

FRAME_ROWS = 25
# Assets are told apart by so many hash values when older rows are looked up.
ASSET_GROUPS = 65_536
GOLD_COLUMNS = ["coin_id", "price", "market_cap", "observed_at", "moving_avg_24h", "pct_change_24h"]


def shift_time(df: DataFrame, hours: int = 1) -> DataFrame:
    """Shift ``observed_at`` by a fixed number of hours and drop ``data_source``."""
    return df.select("coin_id", "price", "market_cap",
                     (F.col("observed_at") + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("observed_at"))


def pct_deviation(price, avg) -> F.Column:
    """(price - avg) / avg * 100; NULL when avg is 0 or NULL or price is NULL."""
    price = F.col(price) if isinstance(price, str) else price
    avg = F.col(avg) if isinstance(avg, str) else avg
    return F.try_divide(price - avg, avg) * F.lit(100.0)


def with_moving_avg(df: DataFrame, preceding: int = FRAME_ROWS - 1) -> DataFrame:
    """Add ``moving_avg_24h`` over the current row and ``preceding`` earlier rows per asset."""
    return trailing_mean(df, key="coin_id", order="observed_at", value="price",
                         out="moving_avg_24h", preceding=preceding)


def with_pct_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_change_24h", pct_deviation("price", "moving_avg_24h"))


def cutoff(as_of: dt.datetime | str, days: int = 7) -> dt.datetime:
    return as_naive_utc(as_of) - dt.timedelta(days=days)


def keep_recent(df: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Rows with ``observed_at >= as_of - days`` (inclusive, no upper bound)."""
    return df.where(F.col("observed_at") >= ts_literal(cutoff(as_of, days)))


def metrics(shifted: DataFrame, preceding: int = FRAME_ROWS - 1) -> DataFrame:
    """Moving average and deviation for every row of an already shifted frame."""
    return with_pct_deviation(with_moving_avg(shifted, preceding)).select(*GOLD_COLUMNS)


def full_history_metrics(silver: DataFrame) -> DataFrame:
    """Gold's metrics for every silver row of all time, with no time cut."""
    return metrics(shift_time(silver))


def gold(silver: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Gold rows for ``as_of``: shift, average over all history, deviation, cut."""
    return keep_recent(metrics(shift_time(rows_for_averages(silver, since_utc(as_of, days)))), as_of, days)


def _asset_group() -> F.Column:
    return F.pmod(F.xxhash64("coin_id"), F.lit(ASSET_GROUPS))


def sparse_groups(recent: DataFrame, since_utc: dt.datetime, preceding: int = FRAME_ROWS - 1) -> DataFrame:
    """Groups of assets whose first averages may need rows older than ``recent``.

    ``recent`` holds ``coin_id`` and ``observed_at`` of every observation from
    some start before ``since_utc`` onward, repeated ones included.  An asset
    seen in ``preceding`` different hours before ``since_utc`` has rows enough.
    Hours combine before the shuffle, and there are at most ``ASSET_GROUPS``
    groups, so the result may be broadcast whatever the number of assets.
    """
    early_hour = F.when(F.col("observed_at") < ts_literal(since_utc), F.date_trunc("hour", "observed_at"))
    return (recent.groupBy("coin_id")
            .agg(F.count_distinct(early_hour).alias("_hours"), F.max("observed_at").alias("_last"))
            .where((F.col("_hours") < preceding) & (F.col("_last") >= ts_literal(since_utc)))
            .select(_asset_group().alias("_group")).distinct())


def of_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``df`` whose asset is in one of ``groups``; none are read when it is empty."""
    return df.join(F.broadcast(groups), _asset_group() == F.col("_group"), "left_semi")


def rows_for_averages(silver: DataFrame, since_utc: dt.datetime, lookback_days: int = 7,
                      preceding: int = FRAME_ROWS - 1) -> DataFrame:
    """Silver rows enough to average every row at or after ``since_utc`` exactly."""
    start = ts_literal(since_utc - dt.timedelta(days=lookback_days))
    recent = silver.where(F.col("observed_at") >= start)
    older = silver.where((F.col("observed_at") < start) | F.col("observed_at").isNull())
    return recent.unionByName(of_groups(older, sparse_groups(recent, since_utc, preceding)))


def silver_since(live: DataFrame, history: DataFrame, since_utc: dt.datetime, lookback_days: int = 7,
                 preceding: int = FRAME_ROWS - 1) -> DataFrame:
    """Silver rows from bronze, enough to average every row at or after ``since_utc``.

    Bronze rows from ``lookback_days`` before ``since_utc`` onward are always
    read, by a filter that reaches the Parquet scans.  Older rows join them
    only for assets too sparse to fill their first averages
    (:func:`sparse_groups`).  Silver's dedup stays exact because all copies of
    a key share its instant.
    """
    start_utc = since_utc - dt.timedelta(days=lookback_days)
    start_epoch = int((start_utc - dt.datetime(1970, 1, 1)).total_seconds())
    new_live = live.where(F.col("timestamp") >= F.lit(start_epoch))
    new_history = history.where(F.col("timestamp") >= ts_literal(start_utc))
    old_live = live.where((F.col("timestamp") < F.lit(start_epoch)) | F.col("timestamp").isNull())
    old_history = history.where((F.col("timestamp") < ts_literal(start_utc)) | F.col("timestamp").isNull())
    seen = silver_ops.union_sources(silver_ops.standardize_live(new_live), silver_ops.standardize_history(new_history))
    groups = sparse_groups(seen, since_utc, preceding)
    return silver_ops.silver(new_live.unionByName(of_groups(old_live, groups)),
                             new_history.unionByName(of_groups(old_history, groups)))


def since_utc(as_of, days: int = 7) -> dt.datetime:
    """The first silver (UTC) instant whose shifted time is inside gold's window."""
    return cutoff(as_of, days) - dt.timedelta(hours=1)


def gold_from_bronze(live: DataFrame, history: DataFrame, as_of, days: int = 7,
                     lookback_days: int = 7, preceding: int = FRAME_ROWS - 1) -> DataFrame:
    """Gold straight from the bronze tables, equal to ``gold(silver(live, history), as_of)``.

    Reads old bronze rows only for assets too sparse to fill their first
    averages from the recent ones (:func:`silver_since`).
    """
    start = since_utc(as_of, days)
    silver = silver_since(live, history, start, lookback_days, preceding)
    return keep_recent(metrics(shift_time(silver)), as_of, days)

