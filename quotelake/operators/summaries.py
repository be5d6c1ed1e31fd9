"""Small daily summaries of prices that answer questions about any span of days.

A summary is a KLL sketch: a sample of the day's prices with weights that keep
every rank within a known error.  Sketches of different days merge into the
sketch of all of them, so a span needs one small row per day and never the
observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import as_naive_utc, ts_literal
from quotelake.operators.series import DAY, number_of, priced, time_of

SKETCH_SIZE = 1_000    # with it a rank is off by some 0.3 % of all prices; sketches of fewer prices are exact


def daily_summaries(silver: DataFrame) -> DataFrame:
    """One row per asset and UTC day with prices: ``coin_id, day, n, sketch``."""
    return (priced(silver).groupBy("coin_id", time_of(number_of(F.col("at"), DAY) * DAY).cast("date").alias("day"))
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")))


def span_quantiles(summaries: DataFrame, as_of, spans: tuple[int, ...] = (7, 30, 90, 365),
                   quantiles: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Number and quantiles of each asset's prices over the last days before ``as_of``, for every length in ``spans``.

    Returns ``coin_id, days, n`` and a column like ``p05`` per quantile, each of
    them one of the asset's prices.  Summaries hold whole days, so ``as_of``
    must be a midnight.  Assets without prices in a span have no row for it.
    """
    end = as_naive_utc(as_of)
    if end.time() != end.min.time():
        raise ValueError(f"as_of must be a midnight, not {end}")
    age = F.date_diff(ts_literal(end).cast("date"), "day")
    days = F.explode(F.filter(F.array(*map(F.lit, spans)), lambda span: age <= span))
    merged = (summaries.where((age > 0) & (age <= max(spans))).withColumn("days", days).groupBy("coin_id", "days")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("coin_id", "days", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q):02d}")
                                                   for q in quantiles])
