"""Dashboard jobs: every panel of the market dashboard as a DataFrame.

Each job reads the bronze tables of ``data_dir``, builds gold for ``as_of``
and returns one panel's data.  Nothing is collected; the caller decides
whether to cache, show or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import dashboard as ops
from quotelake.plans.common import AS_OF, ASSET, asset_gold_rows, gold_rows, latest_rows


def gold_newest_first(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The whole gold table newest first, numbered, as the dashboard loads it."""
    return ops.newest_first(gold_rows(spark, data_dir, as_of))


def freshness(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """When gold was last updated, with the caption label."""
    return ops.freshness(gold_rows(spark, data_dir, as_of))


def asset_list(spark: SparkSession, data_dir: str, as_of=AS_OF,
               preferred: str = "bitcoin") -> DataFrame:
    """The alphabetical asset picker and its default selection."""
    return ops.asset_list(gold_rows(spark, data_dir, as_of), preferred)


def asset_history(spark: SparkSession, data_dir: str, as_of=AS_OF, coin_id: str = ASSET) -> DataFrame:
    """One asset's gold rows oldest first, behind its price chart."""
    return ops.asset_history(asset_gold_rows(spark, data_dir, coin_id, as_of), coin_id)


def asset_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF, coin_id: str = ASSET) -> DataFrame:
    """Headline figures of the selected asset."""
    return ops.asset_kpis(asset_gold_rows(spark, data_dir, coin_id, as_of), coin_id)


def asset_series(spark: SparkSession, data_dir: str, as_of=AS_OF, coin_id: str = ASSET) -> DataFrame:
    """Price and moving average of the selected asset in long form."""
    return ops.asset_series(asset_gold_rows(spark, data_dir, coin_id, as_of), coin_id)


def latest_per_asset(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each asset's newest gold row."""
    return latest_rows(spark, data_dir, as_of)


def selected_vs_others(spark: SparkSession, data_dir: str, as_of=AS_OF,
                       coin_id: str = ASSET) -> DataFrame:
    """Selected asset's latest cap against all others combined."""
    return ops.selected_vs_others(latest_rows(spark, data_dir, as_of), coin_id)


def market_dominance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each asset's percent share of the total latest cap."""
    return ops.market_dominance(latest_rows(spark, data_dir, as_of))


def cap_ranking(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Assets ranked by latest cap with labels in billions."""
    return ops.cap_ranking(latest_rows(spark, data_dir, as_of))


def asset_highlight(spark: SparkSession, data_dir: str, as_of=AS_OF,
                    coin_id: str = ASSET) -> DataFrame:
    """Colour group of each asset's latest row."""
    return ops.highlight(latest_rows(spark, data_dir, as_of), coin_id)


def kpi_labels(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Display text for every asset's latest row."""
    return ops.kpi_labels(latest_rows(spark, data_dir, as_of))


def dashboard_composition(spark: SparkSession, data_dir: str, as_of=AS_OF,
                          coin_id: str = ASSET) -> DataFrame:
    """Cap, share, rank and selection flag per asset in one pass."""
    return ops.composition(latest_rows(spark, data_dir, as_of), coin_id)


def top_deviation_assets(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The assets whose latest price lies furthest from its moving average."""
    return ops.top_deviation(latest_rows(spark, data_dir, as_of), n)


def deviation_alerts(spark: SparkSession, data_dir: str, as_of=AS_OF,
                     threshold_pct: float = 5.0) -> DataFrame:
    """Gold rows deviating from their average by the threshold or more."""
    return ops.deviation_alerts(gold_rows(spark, data_dir, as_of), threshold_pct)
