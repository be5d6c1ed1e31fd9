"""Stored silver kept current by keyed merge, and per-asset history replacement.

Silver is stored by asset group and month of ``observed_at``, so a batch of new
quotes rewrites only the months it touches, not an asset's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import rebuild
from quotelake.operators import silver as silver_ops
from quotelake.operators.audits import is_late
from quotelake.plans.common import AS_OF
from quotelake.session import new_work_dir
from quotelake.sources import bronze, keyed_store, tables
from quotelake.sources.schemas import SILVER


def merge_silver(spark: SparkSession, path: str, standardized: DataFrame) -> None:
    """Merge standardized rows (either source) into the stored silver table."""
    keyed_store.merge_into(spark, path, SILVER, standardized, keyed_store.asset_month("observed_at"),
                           silver_ops.dedup_by_priority)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return keyed_store.read_store(spark, path, SILVER)


def silver_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stored silver built by merging history quotes, then live quotes, into an empty table."""
    path = path or new_work_dir(spark, "silver_upsert") + "/silver"
    merge_silver(spark, path, silver_ops.standardize_history(tables.history_quotes(spark, data_dir)))
    merge_silver(spark, path, silver_ops.standardize_live(tables.live_quotes(spark, data_dir)))
    return read_silver(spark, path)


def gold_partial_rebuild_plan(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Assets and months of silver and gold that the late live quotes force to be rewritten."""
    live, late = tables.live_quotes(spark, data_dir), F.coalesce(is_late(), F.lit(False))
    before = silver_ops.union_sources(silver_ops.standardize_live(live.where(~late)),
                                      silver_ops.standardize_history(tables.history_quotes(spark, data_dir)))
    return rebuild.rebuild_plan(before, silver_ops.standardize_live(live.where(late)), as_of)


def replace_history(new_rows: DataFrame, root: str) -> DataFrame:
    """Land a new backfill: assets in ``new_rows`` are replaced whole, others stay."""
    bronze.write_history(new_rows, root)
    return bronze.read_history(new_rows.sparkSession, root)
