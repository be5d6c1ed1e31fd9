"""Cheap summaries for monitoring and thresholds over all of bronze or gold.

All are partial aggregates: each task combines its own rows first, and only
counts, distinct ids or fixed-size quantile summaries cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.rolling import with_global_ordinal

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_assets_daily(live: DataFrame) -> DataFrame:
    """Distinct assets per ingest day.

    Repeated ids combine before the shuffle, so the exact count costs little
    more than a sketch, which would miss by one or two on small days.
    """
    day = F.make_date("year", "month", "day")
    return (live.groupBy(day.alias("day"))
            .agg(F.count_distinct("coin_id").alias("n_assets_approx")))


def top_quoted_assets(live: DataFrame, n: int = 10, heavy_share: float = 0.05) -> DataFrame:
    """The ``n`` most quoted assets, plus any other asset above ``heavy_share`` of all rows.

    Every asset heavy enough to skew a job is listed even when more than
    ``n`` are.  Per-asset counts are combined map-side, so only one partial
    count per asset and task is shuffled; the counts are therefore exact,
    which is within any approximation bound.  Ties at the cut go by ``coin_id``.
    """
    counts = live.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n_rows_approx"))
    ranked = with_global_ordinal(counts, [F.col("n_rows_approx").desc(), F.col("coin_id")], out="_g")
    total = ranked.agg(F.sum("n_rows_approx").alias("_total"))
    heavy = F.col("n_rows_approx") > F.lit(heavy_share) * F.col("_total")
    return ranked.crossJoin(F.broadcast(total)).where((F.col("_g") < n) | heavy).select("coin_id", "n_rows_approx")


def deviation_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per asset, the exact count and approximate 5th, 50th, 95th deviation percentiles."""
    rows = metrics.where(F.col("pct_change_24h").isNotNull())
    q = F.percentile_approx("pct_change_24h", [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy("coin_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("coin_id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))
