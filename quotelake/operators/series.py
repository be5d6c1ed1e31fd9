"""Even price series, true 24-hour changes, volatility, dominance and correlation of assets.

Observations come at any spacing.  Each function first reduces them to one row
per asset and hour or day, which combines before the shuffle; only those rows,
whose number the calendar bounds, meet in windows over a whole asset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import EPOCH_SQL, as_naive_utc, epoch_seconds_to_ts

HOUR = 3_600_000_000
DAY = 24 * HOUR
# The dashboard's local time is one hour ahead of UTC.
SHIFT = HOUR


def priced(silver: DataFrame, *keep: str) -> DataFrame:
    """``coin_id``, ``price``, time ``at`` in epoch microseconds and columns ``keep`` of rows with a real price and time."""
    at = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_SQL), F.col("observed_at"))
    price = F.col("price")
    return silver.where((price > 0) & (price < float("inf"))).select("coin_id", "price", at.alias("at"), *keep).where("at <> 0")


def time_of(micros) -> F.Column:
    """The timestamp of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_SQL))


def number_of(at, size: int) -> F.Column:
    """Number of the hour or day that holds ``at``."""
    return ((at - F.pmod(at, F.lit(size))) / size).cast("long")


def _micros(time) -> int:
    return (as_naive_utc(time) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def hourly_grid(silver: DataFrame, first, last) -> DataFrame:
    """Each asset's latest price at every full hour from ``first`` to ``last`` within its own time span.

    An observation counts from the next full hour until the hour before a later one does.
    """
    start, end = _micros(first) // HOUR, _micros(last) // HOUR
    counts_from = number_of(F.col("at") + (HOUR - 1), HOUR)
    slots = (priced(silver).withColumn("slot", F.greatest(F.lit(start), F.least(F.lit(end + 1), counts_from)))
             .groupBy("coin_id", "slot").agg(F.max(F.struct("at", "price")).alias("seen")))
    following = F.lead("slot").over(Window.partitionBy("coin_id").orderBy("slot"))
    # The last observation is on the grid only if it was made at a full hour.
    until = F.coalesce(following - 1, F.when(F.col("seen.at") == F.col("slot") * HOUR, F.col("slot")))
    hours = (slots.withColumn("until", until).where((F.col("until") >= F.col("slot")) & (F.col("slot") <= end))
             .select("coin_id", "seen", F.explode(F.sequence("slot", "until")).alias("number")))
    return hours.select("coin_id", epoch_seconds_to_ts(F.col("number") * 3600).alias("hour"), "seen.price",
                        time_of(F.col("seen.at")).alias("source_observed_at"),
                        (F.col("number") * HOUR - F.col("seen.at") >= HOUR).alias("is_carried"))


def change_24h(silver: DataFrame) -> DataFrame:
    """Mean of the last 24 hours and change against the latest price at least 24 hours old, per observation.

    An asset is cut by day.  Each day also gets the rows of the day before and
    the last row before that one, which is all that its windows look back to.
    """
    rows = priced(silver).withColumn("day", number_of(F.col("at"), DAY))
    ends = rows.groupBy("coin_id", "day").agg(F.max(F.struct("at", "price")).alias("end"))
    long_before = Window.partitionBy("coin_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -2)
    oldest = (ends.select("coin_id", "day", F.max("end").over(long_before).alias("end")).where("end IS NOT NULL")
              .select("coin_id", "end.price", "end.at", "day", F.lit(False).alias("own")))
    parts = (rows.withColumn("own", F.lit(True)).unionByName(rows.withColumn("day", F.col("day") + 1).withColumn("own", F.lit(False)))
             .unionByName(oldest))
    by_time = Window.partitionBy("coin_id", "day").orderBy("at")
    before = F.last(F.struct("at", "price")).over(by_time.rangeBetween(Window.unboundedPreceding, -DAY))
    out = (parts.withColumn("mean_24h", F.avg("price").over(by_time.rangeBetween(1 - DAY, 0)))
           .withColumn("before", before).where("own"))
    return out.select("coin_id", time_of(F.col("at") + SHIFT).alias("observed_at"), "price", "mean_24h",
                      F.col("before.price").alias("price_24h_ago"), time_of(F.col("before.at") + SHIFT).alias("observed_24h_ago"),
                      ((F.col("price") / F.col("before.price") - 1) * 100).alias("change_pct"))


def price_changes(silver: DataFrame, size: int) -> DataFrame:
    """Last price of each asset's local hours or days, and its ratio to the one directly before, less 1."""
    closes = (priced(silver).groupBy("coin_id", number_of(F.col("at") + SHIFT, size).alias("number"))
              .agg(F.max(F.struct("at", "price"))["price"].alias("price")))
    before = F.max("price").over(Window.partitionBy("coin_id").orderBy("number").rangeBetween(-1, -1))
    return closes.withColumn("change", F.col("price") / before - 1)


def volatility(silver: DataFrame, hours: int = 168) -> DataFrame:
    """Hourly returns in percent and their sample standard deviation over the last ``hours`` hours."""
    recent = Window.partitionBy("coin_id").orderBy("number").rangeBetween(1 - hours, 0)
    returns = price_changes(silver, HOUR).withColumn("return_pct", F.col("change") * 100)
    n = F.count("return_pct").over(recent)
    return returns.select("coin_id", epoch_seconds_to_ts(F.col("number") * 3600).alias("hour"), "price", "return_pct",
                          n.alias("n_returns"), F.when(n > 1, F.stddev_samp("return_pct").over(recent)).alias("volatility_7d"))


def correlations(silver: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for every pair of assets with two common days or more."""
    returns = price_changes(silver, DAY).where("change IS NOT NULL").select("number", "coin_id", "change")
    a = returns.select("number", F.col("coin_id").alias("coin_a"), F.col("change").alias("a"))
    b = returns.select("number", F.col("coin_id").alias("coin_b"), F.col("change").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return (a.join(b, "number").where("coin_a < coin_b").groupBy("coin_a", "coin_b")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("a", "b")))).alias("correlation"))
            .where("n_days > 1"))


def dominance(silver: DataFrame, first, last, days: int = 7) -> DataFrame:
    """Share and rank of each asset's latest market cap of the last ``days`` days, at every day end."""
    at = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_SQL), F.col("observed_at"))
    cap = F.col("market_cap")
    daily = (silver.where((cap > 0) & (cap < float("inf"))).select("coin_id", "market_cap", at.alias("at"))
             .groupBy("coin_id", number_of(F.col("at"), DAY).alias("day")).agg(F.max(F.struct("at", "market_cap")).alias("seen")))
    ends = daily.select("coin_id", "seen", F.explode(F.sequence(F.col("day") + 1, F.col("day") + days)).alias("end"))
    latest = (ends.where(F.col("end").between(_micros(first) // DAY, _micros(last) // DAY))
              .groupBy("end", "coin_id").agg(F.max("seen")["market_cap"].alias("market_cap")))
    at_end = Window.partitionBy("end")
    return latest.select(epoch_seconds_to_ts(F.col("end") * 86_400).alias("day_end"), "coin_id", "market_cap",
                         (F.col("market_cap") / F.sum("market_cap").over(at_end) * 100).alias("share_pct"),
                         F.rank().over(at_end.orderBy(F.col("market_cap").desc())).alias("cap_rank"))


def ewma_volatility(silver: DataFrame, keep: float = 0.94, block: int = 168) -> DataFrame:
    """Hourly returns in percent, and their variance with weights that fade by ``keep`` from one return to the next.

    An asset's returns are cut into blocks of ``block`` hours.  Inside a block
    the fading sum has a closed form, a running sum of returns scaled up by
    their age.  A block then acts on the variance before it by one factor and
    one summand; chaining these, one pair per block, gives every block its start.
    """
    returns = (price_changes(silver, HOUR).where("change IS NOT NULL")
               .select("coin_id", "number", (F.col("change") * 100).alias("return_pct"), F.floor(F.col("number") / block).alias("block")))
    inside = Window.partitionBy("coin_id", "block").orderBy("number")
    rows = returns.withColumn("at", F.row_number().over(inside))
    scaled = F.col("return_pct") * F.col("return_pct") * (1 - keep) * F.pow(F.lit(keep), -F.col("at"))
    rows = rows.withColumn("own", F.sum(scaled).over(inside) * F.pow(F.lit(keep), F.col("at")))

    blocks = rows.groupBy("coin_id", "block").agg(F.max(F.struct("at", "own")).alias("end"), F.min(F.struct("at", "return_pct")).alias("start"))
    in_order = Window.partitionBy("coin_id").orderBy("block")
    before = F.collect_list(F.struct(F.pow(F.lit(keep), F.col("end.at")).alias("factor"), F.col("end.own").alias("own"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    # As if the first squared return had also been the variance before it, which leaves it as the first variance.
    opening = F.first("start.return_pct").over(in_order)
    carried = F.aggregate(before, opening * opening, lambda variance, part: variance * part["factor"] + part["own"])
    variance = F.col("own") + F.col("carried") * F.pow(F.lit(keep), F.col("at"))
    return (rows.join(blocks.select("coin_id", "block", carried.alias("carried")), ["coin_id", "block"])
            .select("coin_id", epoch_seconds_to_ts(F.col("number") * 3600).alias("hour"), "return_pct", variance.alias("ewma_variance"),
                    F.sqrt(variance).alias("ewma_volatility")))


def candles(silver: DataFrame) -> DataFrame:
    """Open, high, low and close of every local hour, day, week (from Monday) and month of each asset.

    Observations are reduced to hours once; the longer periods are put together
    from hours.
    """
    hours = (priced(silver).groupBy("coin_id", number_of(F.col("at") + SHIFT, HOUR).alias("hour"))
             .agg(F.min(F.struct("at", "price")).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                  F.max(F.struct("at", "price")).alias("close"), F.count("*").alias("n_rows")))
    day = F.floor(F.col("hour") / 24)
    starts = {"hour": epoch_seconds_to_ts(F.col("hour") * 3600), "day": epoch_seconds_to_ts(day * 86_400),
              "week": epoch_seconds_to_ts((day - F.pmod(day + 3, F.lit(7))) * 86_400),  # day 0 was a Thursday
              "month": F.trunc(F.date_from_unix_date(day.cast("int")), "month").cast("timestamp_ntz")}
    periods = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("start")) for grain, start in starts.items()]))
    return (hours.withColumn("period", periods).groupBy("coin_id", "period.grain", F.col("period.start").alias("period_start"))
            .agg(F.min("open")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max("close")["price"].alias("close"), F.sum("n_rows").alias("n_rows")))
