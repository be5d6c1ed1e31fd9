"""Jobs over the whole market, and repairs of its price history, from both bronze tables of ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import gold as gold_ops
from quotelake.operators import market, planning, quarantine
from quotelake.operators.silver import KEY
from quotelake.plans.audits import hourly_coverage_gaps
from quotelake.plans.common import AS_OF, silver_rows
from quotelake.session import new_work_dir
from quotelake.sources import store, tables

FIRST_DAY, LAST_DAY = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
# Moves are forecast from here on, so that the forecast can be compared with what came.
FORECAST_FROM = dt.date(2025, 12, 1)


def market_index(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """One cap-weighted index of all assets per day, to judge single assets against."""
    return market.index(silver_rows(spark, data_dir), first, last)


def daily_market_report(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Size, trade, risers, fallers, best and worst asset of every day."""
    return market.daily_report(silver_rows(spark, data_dir), tables.live_quotes(spark, data_dir), first, last)


def asset_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's deepest fall from a peak, and when it recovered."""
    return market.drawdowns(silver_rows(spark, data_dir))


def move_forecast(spark: SparkSession, data_dir: str, first: dt.date = FORECAST_FROM, last: dt.date = LAST_DAY) -> DataFrame:
    """How far each asset was expected to move each day, and how far it did, to set alerts per asset."""
    return market.expected_moves(silver_rows(spark, data_dir), first, last)


def gap_repair_plan(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """The fewest range requests that fill every gap; the source gives hourly prices for up to 90 days at a time."""
    return planning.fill_gaps(hourly_coverage_gaps(spark, data_dir), days)


def quote_quarantine(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str = "gold", root: str | None = None) -> DataFrame:
    """Set untrustworthy quotes aside with their reason, and build the gold table from all others."""
    root = root or new_work_dir(spark, "quarantine")
    silver = silver_rows(spark, data_dir)
    quarantine.suspicious(silver).write.parquet(f"{root}/set_aside")
    aside = spark.read.parquet(f"{root}/set_aside")
    trusted = silver.join(aside.select(KEY), KEY, "left_anti").select(silver.columns)
    store.publish_table(gold_ops.gold(trusted, as_of), table, f"{root}/gold")
    return aside
