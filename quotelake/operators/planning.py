"""Backfill planning: request ranges per asset and the ranges still missing.

A one-year backfill asks for each asset in four ranges, given as (older,
newer) days before ``as_of``; adjacent ranges share an end point.  Range
bounds are epoch seconds computed from ``as_of`` in UTC.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import EPOCH_SQL, as_naive_utc

# Request ranges of the one-year backfill as (chunk_no, older days, newer days).
RANGES = ((0, 90, 0), (1, 180, 90), (2, 270, 180), (3, 365, 270))


def _epoch_seconds(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


def backfill_ranges(assets: DataFrame, as_of, ranges=RANGES) -> DataFrame:
    """One row per asset and range with ``from_ts`` and ``to_ts`` epoch seconds.

    The range list is a fixed handful of rows, so it is broadcast to the asset
    rows; the asset list itself is never collected.
    """
    end = _epoch_seconds(as_naive_utc(as_of))
    spark = assets.sparkSession
    plan = spark.createDataFrame(
        [(chunk, end - older * 86400, end - newer * 86400) for chunk, older, newer in ranges],
        "chunk_no int, from_ts bigint, to_ts bigint")
    return (assets.select("coin_id").crossJoin(F.broadcast(plan))
            .select("coin_id", "chunk_no", "from_ts", "to_ts"))


def retry_plan(ranges: DataFrame, classified_history: DataFrame) -> DataFrame:
    """Ranges with no ``ok`` response yet, with attempts and the latest status."""
    attempts = (classified_history.groupBy("coin_id", "chunk_no")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.bool_or(F.col("status") == F.lit("ok")).alias("_has_ok"),
                     F.max_by("status", "payload_id").alias("last_status")))
    joined = ranges.join(attempts, ["coin_id", "chunk_no"], "left")
    return (joined.where(F.col("_has_ok").isNull() | ~F.col("_has_ok"))
            .select("coin_id", "chunk_no", "from_ts", "to_ts",
                    F.coalesce(F.col("attempts"), F.lit(0).cast("long")).alias("attempts"),
                    "last_status"))


def fill_gaps(gaps: DataFrame, days: int = 90) -> DataFrame:
    """The fewest ranges of at most ``days`` days that cover all gaps of each asset.

    Each range starts where the oldest uncovered gap does, and ends with the
    last gap that starts in reach.  ``n_gaps`` counts the gaps that a range
    covers wholly or in part, ``gap_hours`` their hours inside it.  Gaps of one
    asset don't overlap, and each is hours long, so the calendar bounds their number.
    """
    width = days * 86_400_000_000

    def cover(asset: pd.DataFrame) -> pd.DataFrame:
        asset = asset.sort_values("start")
        starts, ends = asset["start"].tolist(), asset["end"].tolist()
        ranges, at, covered = [], 0, starts[0]
        while at < len(starts):
            first = max(starts[at], covered)
            limit, n, inside = first + width, 0, 0
            while at < len(starts) and starts[at] < limit:
                covered = min(ends[at], limit)
                inside += covered - max(starts[at], first)
                n += 1
                if ends[at] > limit:  # the next range goes on with this gap
                    break
                at += 1
            ranges.append((asset["coin_id"].iloc[0], first, covered, n, inside / 3_600_000_000))
        return pd.DataFrame(ranges, columns=["coin_id", "start", "end", "n_gaps", "gap_hours"])

    def micros(time: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_SQL), F.col(time))

    def timestamp(time: str) -> F.Column:
        return F.timestamp_add("MICROSECOND", F.col(time), F.expr(EPOCH_SQL))

    return (gaps.select("coin_id", micros("gap_start").alias("start"), micros("gap_end").alias("end")).groupBy("coin_id")
            .applyInPandas(cover, "coin_id string, start long, end long, n_gaps long, gap_hours double")
            .select("coin_id", timestamp("start").alias("range_start"), timestamp("end").alias("range_end"), "n_gaps", "gap_hours"))
