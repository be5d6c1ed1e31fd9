"""Audit and monitoring jobs over the landed tables of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import approx, audits, quality
from quotelake.operators import gold as gold_ops
from quotelake.operators import silver as silver_ops
from quotelake.plans.common import AS_OF, silver_rows
from quotelake.sources import tables

# Start of the data span: gaps are only reported from here on.
SPAN_START = "2025-01-01 00:00:00"


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows per bronze table."""
    return quality.duplicate_rows(tables.live_quotes(spark, data_dir), "live_quotes").unionByName(
        quality.duplicate_rows(tables.history_quotes(spark, data_dir), "history_quotes"))


def unknown_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset ids in bronze or payloads that are not on the watch list."""
    return audits.unknown_assets(tables.tracked_assets(spark, data_dir), {
        "live_quotes": tables.live_quotes(spark, data_dir),
        "history_quotes": tables.history_quotes(spark, data_dir),
        "history_payloads": tables.history_payloads(spark, data_dir),
    })


def ingest_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and quote-time spread of every ingest-hour partition."""
    return audits.ingest_partition_summary(tables.live_quotes(spark, data_dir))


def live_key_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys returned by more than one request."""
    return audits.live_key_ties(tables.live_quotes(spark, data_dir))


def default_zero_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, live rows carrying default zeros."""
    return audits.default_zero_quotes(tables.live_quotes(spark, data_dir))


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, quotes landed more than two hours after their quote time."""
    return audits.late_quotes(tables.live_quotes(spark, data_dir))


def hourly_coverage_gaps(spark: SparkSession, data_dir: str, since: str = SPAN_START) -> DataFrame:
    """Stretches over two hours without an observation of an asset."""
    return audits.coverage_gaps(silver_rows(spark, data_dir), since)


def stale_assets(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Tracked assets with no observation in the last 24 hours.

    Silver keeps every (asset, instant) key, so the latest observation per
    asset is taken straight from the standardized bronze union, a map-side
    ``max`` without silver's dedup shuffle.
    """
    observations = silver_ops.union_sources(
        silver_ops.standardize_live(tables.live_quotes(spark, data_dir)),
        silver_ops.standardize_history(tables.history_quotes(spark, data_dir)))
    return audits.stale_assets(tables.tracked_assets(spark, data_dir), observations, as_of)


def silver_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, bronze rows and silver winners of each source and shared instants."""
    return audits.silver_source_mix(tables.live_quotes(spark, data_dir),
                                    tables.history_quotes(spark, data_dir))


def source_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants quoted by both sources and how far their prices differ."""
    return audits.source_overlap_conflicts(tables.live_quotes(spark, data_dir),
                                           tables.history_quotes(spark, data_dir))


def near_duplicate_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and history observations less than a second apart that both survived."""
    return audits.near_duplicate_instants(silver_rows(spark, data_dir))


def approx_distinct_assets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct assets per ingest day."""
    return approx.distinct_assets_daily(tables.live_quotes(spark, data_dir))


def approx_top_quoted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most quoted assets, to spot skew before heavy jobs."""
    return approx.top_quoted_assets(tables.live_quotes(spark, data_dir))


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deviation percentiles per asset over all history."""
    return approx.deviation_quantiles(gold_ops.full_history_metrics(
        silver_rows(spark, data_dir)))


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close per asset in the dashboard's local time."""
    return audits.daily_ohlc(silver_rows(spark, data_dir))


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked asset, its observation span and quotes dated before its listing."""
    return audits.listing_coverage(tables.tracked_assets(spark, data_dir), silver_rows(spark, data_dir))


def cap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants where the live and history market caps disagree by more than 1%."""
    return audits.cap_consistency(tables.live_quotes(spark, data_dir), tables.history_quotes(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each asset's daily close in local time."""
    return audits.daily_returns(audits.daily_ohlc(silver_rows(spark, data_dir)))
