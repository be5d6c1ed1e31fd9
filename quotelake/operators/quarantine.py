"""Quotes that must not enter averages: no usable time or price, or a sudden spike."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import EPOCH_SQL
from quotelake.operators.series import DAY, HOUR, number_of


def _spikes(reach: int, fewest: int, factor: float):
    def find(piece: pa.Table) -> pa.Table:
        """The judged rows of a piece whose price is far from the median of those at other times within ``reach``."""
        piece = piece.sort_by("at")
        times, prices, judged = piece["at"].to_numpy(), piece["price"].to_pylist(), piece["judged"].to_pylist()
        since = np.searchsorted(times, times - reach, "left").tolist()
        until = np.searchsorted(times, times + reach, "right").tolist()
        cuts = [0, *(np.flatnonzero(np.diff(times)) + 1).tolist(), len(times)]
        near, first, last, found = [], 0, 0, []
        for start, stop in zip(cuts, cuts[1:]):
            if not judged[start]:
                continue
            for price in prices[last:until[start]]:
                insort(near, price)
            for price in prices[first:since[start]] + prices[start:stop]:
                del near[bisect_left(near, price)]
            first, last = since[start], until[start]
            if len(near) >= max(fewest, 1):
                median = (near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2
                found += [row for row in range(start, stop) if prices[row] > median * factor or prices[row] < median / factor]
            for price in prices[start:stop]:
                insort(near, price)
        return piece.take(pa.array(found, pa.int64())).drop_columns(["at", "week", "judged"])
    return find


def suspicious(silver: DataFrame, hours: int = 12, fewest: int = 3, factor: float = 2.0) -> DataFrame:
    """The silver rows that can't be trusted, with the first ``reason`` that applies.

    ``no_time``: the time is missing or its default, 1970.  ``no_price``: the
    price is no finite number above 0.  ``spike``: the price is more than
    ``factor`` times the median of the asset's other usable prices at most
    ``hours`` away, or less than that part of it, if there are ``fewest`` or more.

    Assets are cut by week; rows near its edges also go to the week beside it.
    Within a week the prices nearby are kept sorted from one row to the next, so
    an often quoted asset costs little more per row than others.
    """
    at = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_SQL), F.col("observed_at"))
    has_price = F.coalesce((F.col("price") > 0) & (F.col("price") < float("inf")), F.lit(False))
    rows = silver.withColumns({"at": at, "reason": F.when(F.coalesce(at, F.lit(0)) == 0, "no_time").when(~has_price, "no_price")})
    reach, week = hours * HOUR, 7 * DAY
    weeks = F.sequence(number_of(F.col("at") - reach, week), number_of(F.col("at") + reach, week))
    columns = ["coin_id", "observed_at", "price", "market_cap", "data_source", "reason"]
    usable = (rows.where("reason IS NULL").withColumn("reason", F.lit("spike")).withColumn("week", F.explode(weeks))
              .select(*columns, "at", "week", (number_of(F.col("at"), week) == F.col("week")).alias("judged")))
    spikes = usable.groupBy("coin_id", "week").applyInArrow(_spikes(reach, fewest, factor), usable.select(columns).schema)
    return rows.where("reason IS NOT NULL").select(columns).unionByName(spikes)
