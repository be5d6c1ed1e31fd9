"""Shared inputs of the jobs: bronze readers, report date and selected asset.

``AS_OF`` is the report time of the current data set (UTC) and ``ASSET`` the
flagship asset the dashboard opens on; every job takes both as arguments and
these are only their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import dashboard
from quotelake.operators import gold as gold_ops
from quotelake.operators import silver as silver_ops
from quotelake.sources import tables

AS_OF = "2026-01-01 00:00:00"
ASSET = "veltrium"


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from the two bronze tables of ``data_dir``."""
    return silver_ops.silver(tables.live_quotes(spark, data_dir),
                             tables.history_quotes(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Gold for ``as_of`` computed from the bronze tables, without storing it.

    Reads old bronze rows only for assets too sparse to fill their first
    averages from the recent rows (see :func:`gold_from_bronze`).
    """
    return gold_ops.gold_from_bronze(tables.live_quotes(spark, data_dir),
                                     tables.history_quotes(spark, data_dir), as_of)


def asset_gold_rows(spark: SparkSession, data_dir: str, coin_id: str, as_of=AS_OF) -> DataFrame:
    """Gold of one asset.

    Averages never cross assets, so the asset filter is applied to both
    bronze tables first, where it reaches the Parquet scans, and only that
    asset's rows are deduplicated, numbered and averaged.
    """
    def one(df: DataFrame) -> DataFrame:
        return df.where(F.col("coin_id") == F.lit(coin_id))

    return gold_ops.gold_from_bronze(one(tables.live_quotes(spark, data_dir)),
                                     one(tables.history_quotes(spark, data_dir)), as_of)


def latest_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each asset's newest gold row."""
    return dashboard.latest_per_asset(gold_rows(spark, data_dir, as_of))
