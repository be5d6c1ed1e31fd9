"""The market as a whole and the risk of its assets: index, daily report, drawdowns, expected moves.

Observations are reduced to one row per asset and day before anything looks
across days, so no task holds more of one asset than the calendar has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import EPOCH_SQL
from quotelake.operators.series import DAY, SHIFT, number_of, price_changes, priced, time_of


def _calendar(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every day from ``first`` to ``last`` as its ``number`` since 1970."""
    days = [(day - dt.date(1970, 1, 1)).days for day in (first, last)]
    return df.sparkSession.range(days[0], days[1] + 1, numPartitions=1).withColumnRenamed("id", "number")


def _day(number="number") -> F.Column:
    return F.date_from_unix_date(F.col(number).cast("int"))


def _positive(column: str) -> F.Column:
    """Finite and above 0; NaN ranks above infinity."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def index(silver: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One price index of all assets, 100 on day ``first``, weighted by the market caps of the day before.

    A day's return only covers assets that closed on it and on the day before,
    so assets that join or leave don't move the index.
    """
    closes = (priced(silver.where(_positive("market_cap")), "market_cap").groupBy("coin_id", number_of(F.col("at") + SHIFT, DAY).alias("number"))
              .agg(F.max(F.struct("at", "price", "market_cap")).alias("close")))
    before = F.max("close").over(Window.partitionBy("coin_id").orderBy("number").rangeBetween(-1, -1))
    pairs = closes.withColumn("before", before).where("before IS NOT NULL")
    change, weight = F.col("close.price") / F.col("before.price") - 1, F.col("before.market_cap")
    returns = pairs.groupBy("number").agg(F.count("*").alias("n_assets"), (F.sum(change * weight) / F.sum(weight) * 100).alias("return_pct"))
    days = _calendar(silver, first, last).join(returns, "number", "left").na.fill(0)
    growth = F.when(_day() > F.lit(first), F.log1p(F.col("return_pct") / 100)).otherwise(0.0)
    # One row per calendar day.
    return days.select(_day().alias("day"), "n_assets", "return_pct", (100 * F.exp(F.sum(growth).over(Window.orderBy("number")))).alias("index_value"))


def daily_report(silver: DataFrame, live: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Size and trade of the market, rising and falling assets, and the best and worst of them, for every day."""
    def total(rows: DataFrame, value: str, at: F.Column, name: str) -> DataFrame:
        latest = (rows.where(_positive(value)).groupBy("coin_id", number_of(at + SHIFT, DAY).alias("number"))
                  .agg(F.max(F.struct(at.alias("at"), F.col(value).alias("value")))["value"].alias("value")))
        return latest.groupBy("number").agg(F.sum("value").alias(name))

    caps = total(silver, "market_cap", F.timestamp_diff("MICROSECOND", F.expr(EPOCH_SQL), F.col("observed_at")), "total_cap")
    volumes = total(live, "total_volume", F.col("timestamp").cast("long") * 1_000_000, "total_volume")
    pct = F.col("change") * 100
    moves = (price_changes(silver, DAY).where("change IS NOT NULL").groupBy("number")
             .agg(F.count_if(pct > 0).alias("n_up"), F.count_if(pct < 0).alias("n_down"), F.count_if(pct == 0).alias("n_flat"),
                  F.min(F.struct((-pct).alias("rank"), "coin_id", pct.alias("pct"))).alias("best"),
                  F.min(F.struct(pct.alias("pct"), "coin_id")).alias("worst")))
    days = _calendar(silver, first, last)
    for part in (caps, volumes, moves):
        days = days.join(part, "number", "left")
    return (days.na.fill(0, ["total_cap", "total_volume", "n_up", "n_down", "n_flat"])
            .select(_day().alias("day"), "total_cap", "total_volume", "n_up", "n_down", "n_flat", F.col("best.coin_id").alias("best_coin"),
                    F.col("best.pct").alias("best_pct"), F.col("worst.coin_id").alias("worst_coin"), F.col("worst.pct").alias("worst_pct")))


def drawdowns(silver: DataFrame) -> DataFrame:
    """Each asset's deepest fall below its highest price so far, and when it stood at that price again.

    The peak before each day comes from daily peaks; inside a day, rows are
    compared in order.  Of equal peaks the latest counts, of equal falls the first.
    """
    rows = priced(silver).withColumn("day", number_of(F.col("at"), DAY))
    high = F.struct("price", "at")
    earlier = Window.partitionBy("coin_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (rows.groupBy("coin_id", "day").agg(F.max(high).alias("high"))
             .select("coin_id", "day", F.max("high").over(earlier).alias("before")))
    so_far = F.max(high).over(Window.partitionBy("coin_id", "day").orderBy("at"))
    falls = rows.withColumn("high", so_far).join(peaks, ["coin_id", "day"]).withColumn("peak", F.greatest("high", "before"))
    deepest = falls.groupBy("coin_id").agg(F.min(F.struct(
        ((F.col("price") / F.col("peak.price") - 1) * 100).alias("pct"), "at", "price", "peak")).alias("low"))
    again = (rows.join(deepest, "coin_id").where("at > low.at AND price >= low.peak.price")
             .groupBy("coin_id").agg(F.min("at").alias("again")))

    def if_fell(value) -> F.Column:
        return F.when(F.col("low.pct") < 0, value)

    return (deepest.join(again, "coin_id", "left")
            .select("coin_id", F.col("low.pct").alias("max_drawdown_pct"), if_fell(time_of(F.col("low.peak.at") + SHIFT)).alias("peak_at"),
                    if_fell(F.col("low.peak.price")).alias("peak_price"), if_fell(time_of(F.col("low.at") + SHIFT)).alias("trough_at"),
                    if_fell(F.col("low.price")).alias("trough_price"), if_fell(time_of(F.col("again") + SHIFT)).alias("recovered_at")))


def expected_moves(silver: DataFrame, first: dt.date, last: dt.date, recent: int = 60) -> DataFrame:
    """How far each asset's price is expected to move on each day: the median of its last ``recent`` daily moves.

    The median makes the mean absolute error of a steady asset smallest, and one
    wild day doesn't shift it.  Only moves before the day count.
    """
    moves = (price_changes(silver, DAY).where("change IS NOT NULL").groupBy("coin_id")
             .agg(F.sort_array(F.collect_list(F.struct("number", (F.abs("change") * 100).alias("pct")))).alias("moves")))
    days = _calendar(silver, first, last).agg(F.collect_list("number").alias("days"))
    rows = (moves.join(F.broadcast(days)).select("coin_id", "moves", F.explode("days").alias("number"))
            .withColumn("past", F.filter("moves", lambda move: move["number"] < F.col("number"))).where(F.size("past") > 0))
    latest = F.sort_array(F.slice("past", F.greatest(F.size("past") - (recent - 1), F.lit(1)), recent)["pct"])
    middle = F.size("latest") + 1

    def on(day) -> F.Column:
        return F.get(F.filter("moves", lambda move: move["number"] == day), F.lit(0))["pct"]

    return (rows.withColumn("latest", latest)
            .select("coin_id", _day().alias("day"),
                    ((F.element_at("latest", F.floor(middle / 2).cast("int")) + F.element_at("latest", F.ceil(middle / 2).cast("int"))) / 2).alias("predicted_pct"),
                    on(F.col("number") - 1).alias("previous_pct"), on(F.col("number")).alias("actual_pct")))
