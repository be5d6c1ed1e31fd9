"""Audit reports over bronze and silver: dirt the layers absorb or hide.

Every report is an aggregation keyed by asset, instant or ingest hour.
Spark combines rows map-side before each shuffle, so a heavily repeated key
costs a few partial rows per task, not a task full of raw rows.  Reports that
compare the two bronze sources do it in one grouping over the standardized
union instead of joining the sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import (EPOCH_SQL, as_naive_utc, hours_between, ingest_hour_ts,
                                      ts_literal, ts_to_epoch_seconds)
from quotelake.operators import silver as silver_ops
from quotelake.operators.rolling import over_recent_rows


def unknown_assets(tracked: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, ids missing from the watch list with their row counts."""
    known = tracked.select("coin_id").where(F.col("coin_id").isNotNull()).distinct()
    frames = []
    for name, df in sources.items():
        counts = (df.where(F.col("coin_id").isNotNull())
                  .groupBy("coin_id").agg(F.count(F.lit(1)).alias("n_rows")))
        frames.append(counts.join(known, "coin_id", "left_anti")
                      .select(F.lit(name).alias("source"), "coin_id", "n_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_partition_summary(live: DataFrame) -> DataFrame:
    """Rows, assets and quote-time spread of every ingest-hour partition."""
    quote_ts = F.when(F.col("timestamp") != 0, F.col("timestamp"))
    return (live.groupBy("year", "month", "day", "hour")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("coin_id").alias("n_assets"),
                 F.min(quote_ts).alias("min_quote_ts"),
                 F.max(quote_ts).alias("max_quote_ts")))


def live_key_ties(live: DataFrame) -> DataFrame:
    """Live keys returned by more than one request and how their values differ.

    Keys seen more than once are found first with a map-side count; only
    their rows reach the distinct counts, which Spark evaluates by copying
    each row once per distinct column.
    """
    key = ["coin_id", "timestamp"]
    tied = (live.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))
    rows = live.join(tied.select(*key), [live[k].eqNullSafe(tied[k]) for k in key], "left_semi")
    stats = (rows.groupBy(*key)
             .agg(F.count_distinct("price").alias("n_prices"),
                  F.count_distinct("market_cap").alias("n_caps"),
                  F.min("price").alias("min_price"),
                  F.max("price").alias("max_price"),
                  F.count_distinct("year", "month", "day", "hour").alias("n_ingest_hours")))
    joined = tied.join(stats, [tied[k].eqNullSafe(stats[k]) for k in key])
    return joined.select(tied["coin_id"], tied["timestamp"], "n_rows", "n_prices", "n_caps",
                         "min_price", "max_price", "n_ingest_hours")


def default_zero_quotes(live: DataFrame) -> DataFrame:
    """Per asset, rows holding the 0 put where a response lacked a value."""
    zero = F.lit(0.0)
    return (live.groupBy("coin_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("price") == zero).alias("zero_price"),
                 F.count_if(F.col("market_cap") == zero).alias("zero_cap"),
                 F.count_if(F.col("total_volume") == zero).alias("zero_volume"),
                 F.count_if(F.col("timestamp") == 0).alias("zero_time")))


def landing_lag() -> F.Column:
    """Seconds from a live quote's time to the start of the hour in which it landed."""
    return ts_to_epoch_seconds(ingest_hour_ts()) - F.col("timestamp")


def is_late(max_lag_seconds: int = 7200) -> F.Column:
    """True for a live quote that landed more than ``max_lag_seconds`` after its time."""
    return (F.col("timestamp") != 0) & (landing_lag() > max_lag_seconds)


def late_quotes(live: DataFrame, max_lag_seconds: int = 7200) -> DataFrame:
    """Per asset, quotes landed more than ``max_lag_seconds`` after their quote time."""
    lag, late = landing_lag(), is_late(max_lag_seconds)
    return (live.groupBy("coin_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(late).alias("n_late"),
                 F.max(F.when(late, lag)).alias("max_lag_seconds")))


def coverage_gaps(silver: DataFrame, since: dt.datetime | str, max_gap_hours: float = 2.0) -> DataFrame:
    """Consecutive observations of an asset more than ``max_gap_hours`` apart.

    The previous observation comes from the skew-safe one-row lookback, so a
    hot asset is spread over many tasks.
    """
    rows = silver.where(F.col("observed_at") >= ts_literal(since)).select("coin_id", "observed_at")
    with_prev = over_recent_rows(rows, "coin_id", "observed_at", 1,
                                 {"gap_start": lambda w: F.lag("observed_at").over(w)})
    hours = hours_between("gap_start", "observed_at")
    return (with_prev.where(F.col("gap_start").isNotNull() & (hours > F.lit(max_gap_hours)))
            .select("coin_id", "gap_start", F.col("observed_at").alias("gap_end"),
                    hours.alias("gap_hours")))


def stale_assets(tracked: DataFrame, silver: DataFrame, as_of, silent_hours: int = 24) -> DataFrame:
    """Tracked assets whose latest observation is missing or older than the limit."""
    latest = silver.groupBy("coin_id").agg(F.max("observed_at").alias("last_observed_at"))
    as_of_lit = ts_literal(as_of)
    limit = ts_literal(_minus_hours(as_of, silent_hours))
    joined = tracked.select("coin_id", "active").join(latest, "coin_id", "left")
    return (joined.where(F.col("last_observed_at").isNull() | (F.col("last_observed_at") < limit))
            .select("coin_id", "active", "last_observed_at",
                    hours_between(F.col("last_observed_at"), as_of_lit).alias("hours_silent")))


def _minus_hours(as_of, hours: int) -> dt.datetime:
    return as_naive_utc(as_of) - dt.timedelta(hours=hours)


def _per_instant(live: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (coin_id, observed_at) of the standardized union, with per-source facts."""
    unioned = silver_ops.union_sources(silver_ops.standardize_live(live),
                                       silver_ops.standardize_history(history))
    is_live = F.col("data_source") == F.lit(silver_ops.LIVE)
    return (unioned.groupBy("coin_id", "observed_at")
            .agg(F.count_if(is_live).alias("n_live"),
                 F.count_if(~is_live).alias("n_history"),
                 F.max(F.when(is_live, F.struct("price", "market_cap")))["price"].alias("live_price"),
                 F.max(F.when(~is_live, F.struct("price", "market_cap")))["price"].alias("history_price"),
                 F.max(F.when(is_live, F.struct("price", "market_cap")))["market_cap"].alias("live_cap"),
                 F.max(F.when(~is_live, F.struct("price", "market_cap")))["market_cap"].alias("history_cap")))


def silver_source_mix(live: DataFrame, history: DataFrame) -> DataFrame:
    """Per asset: bronze rows per source, silver winners per source, shared instants.

    One grouping by instant gives every figure: the silver winner of an
    instant is live whenever a live row exists.
    """
    inst = _per_instant(live, history)
    return (inst.groupBy("coin_id")
            .agg(F.sum("n_live").alias("live_rows"),
                 F.sum("n_history").alias("history_rows"),
                 F.count_if(F.col("n_live") > 0).alias("silver_live"),
                 F.count_if(F.col("n_live") == 0).alias("silver_history"),
                 F.count_if((F.col("n_live") > 0) & (F.col("n_history") > 0)).alias("shared_keys")))


def source_overlap_conflicts(live: DataFrame, history: DataFrame) -> DataFrame:
    """Instants quoted by both sources, with the gap between the two winning prices."""
    inst = _per_instant(live, history).where((F.col("n_live") > 0) & (F.col("n_history") > 0))
    abs_diff = F.abs(F.col("live_price") - F.col("history_price"))
    return inst.select(
        "coin_id", "observed_at", "live_price", "history_price",
        abs_diff.alias("abs_diff"),
        F.try_divide(abs_diff, F.abs(F.col("history_price"))).alias("rel_diff"))


def cap_consistency(live: DataFrame, history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Instants quoted by both sources whose winning market caps differ by more than ``tolerance``.

    The caps are those of each source's winning row under the silver rule.
    ``rel_diff`` is relative to the history cap; a NULL or zero cap on either
    side counts as a disagreement unless both are NULL.
    """
    inst = _per_instant(live, history).where((F.col("n_live") > 0) & (F.col("n_history") > 0))
    abs_diff = F.abs(F.col("live_cap") - F.col("history_cap"))
    rel_diff = F.try_divide(abs_diff, F.abs(F.col("history_cap")))
    one_missing = F.col("live_cap").isNull() != F.col("history_cap").isNull()
    disagree = one_missing | F.coalesce(rel_diff > F.lit(tolerance), abs_diff > F.lit(0.0), F.lit(False))
    return inst.where(disagree).select(
        "coin_id", "observed_at", "live_cap", "history_cap",
        abs_diff.alias("abs_diff"), rel_diff.alias("rel_diff"))


def _truncate_to_second(c) -> F.Column:
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_SQL), c)
    whole = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    return F.timestamp_add("SECOND", whole.cast("long"), F.expr(EPOCH_SQL))


def near_duplicate_instants(silver: DataFrame) -> DataFrame:
    """Live and history rows of one asset within the same second that both survived.

    An equi-join on ``(coin_id, second)``; the key includes time, so a hot
    asset's rows spread across all join tasks.
    """
    live = (silver.where(F.col("data_source") == F.lit(silver_ops.LIVE))
            .select("coin_id", F.col("observed_at").alias("live_observed_at"),
                    F.col("price").alias("live_price")))
    hist = (silver.where(F.col("data_source") == F.lit(silver_ops.HISTORICAL))
            .select("coin_id", F.col("observed_at").alias("history_observed_at"),
                    F.col("price").alias("history_price"))
            .withColumn("_second", _truncate_to_second(F.col("history_observed_at"))))
    joined = hist.join(live, (hist["coin_id"] == live["coin_id"])
                       & (hist["_second"] == live["live_observed_at"]))
    return (joined.where(F.col("history_observed_at") != F.col("live_observed_at"))
            .select(hist["coin_id"], "live_observed_at", "history_observed_at",
                    "live_price", "history_price"))


def daily_ohlc(silver: DataFrame, hours: int = 1) -> DataFrame:
    """Daily open, high, low, close per asset in local time (UTC+``hours``).

    Only non-NULL prices count; open and close are the prices of the day's
    first and last observation.  ``min_by``/``max_by`` combine map-side, so a
    hot asset's days are reduced before the shuffle.
    """
    local = silver.where(F.col("price").isNotNull()).select(
        "coin_id", "price",
        (F.col("observed_at") + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("t"))
    return (local.groupBy("coin_id", F.to_date("t").alias("day"))
            .agg(F.min_by("price", "t").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "t").alias("close"),
                 F.count(F.lit(1)).alias("n_obs")))


def listing_coverage(tracked: DataFrame, silver: DataFrame) -> DataFrame:
    """Per tracked asset: observation span, count, and observations dated before listing.

    The watch list is joined to silver first (it is a fixed list, small
    enough for adaptive execution to broadcast), so one aggregation gives
    every figure; assets never observed still get a row with zero counts.
    """
    listed = tracked.select("coin_id", "added_at", "active")
    per_asset = (silver.join(listed.select("coin_id", "added_at"), "coin_id")
                 .groupBy("coin_id")
                 .agg(F.min("observed_at").alias("first_observed_at"),
                      F.max("observed_at").alias("last_observed_at"),
                      F.count(F.lit(1)).alias("n_obs"),
                      F.count_if(F.col("observed_at") < F.col("added_at")).alias("n_before_listing")))
    return (listed.join(per_asset, "coin_id", "left")
            .select("coin_id", "active", "added_at", "first_observed_at", "last_observed_at",
                    F.coalesce("n_obs", F.lit(0).cast("long")).alias("n_obs"),
                    F.coalesce("n_before_listing", F.lit(0).cast("long")).alias("n_before_listing")))


def daily_returns(candles: DataFrame) -> DataFrame:
    """Day-over-day percent change of each asset's daily close.

    Runs on daily candles, one row per asset and day, so the per-asset
    window holds a few hundred rows a year whatever the quote volume.
    ``return_pct`` is NULL on an asset's first day or when the previous
    close is 0 or NULL; days without quotes are skipped, not filled.
    """
    prev = F.lag("close").over(Window.partitionBy("coin_id").orderBy("day"))
    return candles.select(
        "coin_id", "day", "close", prev.alias("prev_close"),
        (F.try_divide(F.col("close") - prev, prev) * F.lit(100.0)).alias("return_pct"))
