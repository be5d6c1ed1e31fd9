"""Layer jobs: silver view, gold table, refresh with checks, history metrics.

These are the hourly transform run and its pieces.  Stored outputs go to a
fresh folder under the shared checkpoint root unless a path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import as_naive_utc, ts_literal
from quotelake.operators import gold as gold_ops
from quotelake.operators import quality
from quotelake.operators import silver as silver_ops
from quotelake.plans import ingest
from quotelake.plans.common import AS_OF, gold_rows, silver_rows
from quotelake.session import ensure_checkpoint_dir, new_work_dir
from quotelake.sources import bronze, store, tables


def silver_build(spark: SparkSession, data_dir: str, view: str = "silver") -> DataFrame:
    """Silver from both bronze tables, published as a view recomputed on each read."""
    return silver_ops.publish_silver_view(silver_rows(spark, data_dir), view)


def gold_build(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str = "gold",
               path: str | None = None) -> DataFrame:
    """Gold for ``as_of``: overwrite the gold table, register it by name, return it."""
    path = path or new_work_dir(spark, "gold") + "/table"
    return store.save_table(gold_rows(spark, data_dir, as_of), table, path)


def full_history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average and deviation for every silver row of all time."""
    return gold_ops.full_history_metrics(silver_rows(spark, data_dir))


def not_null_checks(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The five not-null checks on silver and gold as a pass/fail report."""
    silver = silver_rows(spark, data_dir)
    return quality.layer_checks(silver, gold_rows(spark, data_dir, as_of))


def refresh_gold(silver: DataFrame, as_of, table: str, root: str, gold: DataFrame | None = None) -> DataFrame:
    """Rebuild gold with the checks gating and following the write.

    Silver is only counted, never written.  ``gold`` is the new content of the
    table, by default computed from ``silver``; callers that have both bronze
    tables pass :func:`gold_ops.gold_from_bronze`, which reads about two weeks
    of them.  If any silver check fails, the stored gold table is left
    untouched; otherwise a new gold version is published atomically and the
    gold checks run on what was written.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    gold = gold_ops.gold(silver, as_of) if gold is None else gold
    # The checkpoint holds the report's three rows, so silver is counted once.
    silver_report = quality.not_null_checks(silver, "silver", quality.SILVER_CHECKS).checkpoint()
    silver_ok = silver_report.agg(F.bool_and("passed").alias("ok")).first()["ok"]
    if silver_ok:
        gold, _ = store.publish_table(gold, table, root)
    return (silver_report.unionByName(quality.not_null_checks(gold, "gold", quality.GOLD_CHECKS))
            .withColumn("gold_written", F.lit(bool(silver_ok))))


def gold_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str = "gold",
                 root: str | None = None) -> DataFrame:
    """The hourly transform: silver checked, gold rebuilt from bronze, checks around the write."""
    root = root or new_work_dir(spark, "gold")
    return refresh_gold(silver_rows(spark, data_dir), as_of, table, root, gold_rows(spark, data_dir, as_of))


def gold_atomic_publish(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str = "gold",
                        root: str | None = None) -> DataFrame:
    """Publish a new gold version atomically and return the table as readers see it."""
    root = root or new_work_dir(spark, "gold")
    published, _ = store.publish_table(gold_rows(spark, data_dir, as_of), table, root)
    return published


def replay_as_of_values(first="2025-12-25 00:00:00", last=AS_OF, step_days: int = 1):
    start, end = as_naive_utc(first), as_naive_utc(last)
    out, t = [], start
    while t <= end:
        out.append(t)
        t += dt.timedelta(days=step_days)
    return out


def replay_latest(silver: DataFrame, as_of_values, days: int = 7) -> DataFrame:
    """The latest-per-asset panel as it would have looked at each ``as_of``.

    For each ``as_of`` gold is built from silver rows before it; since an
    average only looks back, those rows keep their full-history averages.
    Each row is assigned to the first ``as_of`` that sees it, reduced to the
    newest row per asset and ``as_of`` (a map-side combined aggregation), and
    only those few rows are compared across the ``as_of`` values.
    """
    values = sorted(as_naive_utc(v) for v in as_of_values)
    spark = silver.sparkSession
    shifted = gold_ops.shift_time(silver)
    since = values[0] - dt.timedelta(days=days)
    metrics = gold_ops.metrics(shifted)
    silver_time = F.col("observed_at") - F.make_dt_interval(F.lit(0), F.lit(1))
    # First as_of that sees the row (silver time strictly before it); NULL
    # when no as_of does.
    bucket = F.lit(None).cast("timestamp_ntz")
    for v in reversed(values):
        bucket = F.when(silver_time < ts_literal(v), ts_literal(v)).otherwise(bucket)
    rest = [c for c in gold_ops.GOLD_COLUMNS if c not in ("coin_id", "observed_at")]
    newest = F.max(F.struct(F.col("observed_at"), *[F.col(c) for c in rest])).alias("r")
    per_bucket = (metrics.where(F.col("observed_at") >= ts_literal(since))
                  .withColumn("_bucket", bucket)
                  .where(F.col("_bucket").isNotNull())
                  .groupBy("coin_id", "_bucket").agg(newest))
    as_of_df = spark.createDataFrame([(v,) for v in values], "as_of timestamp_ntz")
    joined = per_bucket.join(F.broadcast(as_of_df), F.col("_bucket") <= F.col("as_of"))
    latest = joined.groupBy("as_of", "coin_id").agg(F.max("r").alias("r"))
    cut = F.col("r.observed_at") >= F.col("as_of") - F.make_dt_interval(F.lit(days))
    return latest.where(cut).select(
        "as_of", "coin_id", F.col("r.observed_at").alias("observed_at"),
        *[F.col(f"r.{c}").alias(c) for c in ("price", "market_cap", "moving_avg_24h", "pct_change_24h")])


def dashboard_replay(spark: SparkSession, data_dir: str, first="2025-12-25 00:00:00",
                     last=AS_OF, step_days: int = 1) -> DataFrame:
    """Latest-per-asset panel at each day end of the final week, from data known then.

    Only the silver rows from a week before the first ``as_of`` onward, and
    the rows their averages need, are read (:func:`gold_ops.silver_since`).
    """
    values = replay_as_of_values(first, last, step_days)
    since_utc = min(values) - dt.timedelta(days=7, hours=1)
    silver = gold_ops.silver_since(tables.live_quotes(spark, data_dir),
                                   tables.history_quotes(spark, data_dir), since_utc)
    return replay_latest(silver, values)


def refresh_from_bronze(spark: SparkSession, live_root: str, history_root: str, as_of=AS_OF,
                        table: str = "gold", gold_root: str | None = None) -> DataFrame:
    """The hourly transform over landed bronze folders.

    Reads every bronze live file (both folder layouts, so new partitions are
    picked up) and every per-asset history folder, publishes silver as a view,
    and refreshes gold with the not-null checks around the write.  Returns the
    check report; late or repeated bronze rows of any age are absorbed
    because everything is recomputed.
    """
    gold_root = gold_root or new_work_dir(spark, "gold")
    live = bronze.read_live(spark, live_root, ingest.PAYLOAD_ID)
    history = bronze.read_history(spark, history_root)
    silver = silver_ops.publish_silver_view(silver_ops.silver(live, history), "silver")
    return refresh_gold(silver, as_of, table, gold_root, gold_ops.gold_from_bronze(live, history, as_of))


def payloads_to_gold(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str = "gold",
                     out: str | None = None) -> DataFrame:
    """End-to-end refresh from raw responses to the gold table.

    Ingests snapshots (appending bronze live partitions) and backfills history
    (replacing per-asset bronze history folders), then runs the hourly
    transform over those folders.  Returns the published gold table.  Raises
    if a silver check fails, leaving gold as it was.
    """
    out = out or new_work_dir(spark, "payloads_to_gold")
    ingest.ingest_snapshots(tables.snapshot_payloads(spark, data_dir), out)
    ingest.backfill_history(tables.history_payloads(spark, data_dir), out)
    report = refresh_from_bronze(spark, f"{out}/bronze_live", f"{out}/bronze_history", as_of,
                                 table, f"{out}/gold")
    report.write.mode("append").parquet(f"{out}/checks")
    failed = report.where(~F.col("gold_written")).limit(1).count()
    if failed:
        raise RuntimeError(f"silver checks failed; gold table {table!r} left unchanged")
    return spark.table(table)


def standardized_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze live quotes in silver columns, before the dedup."""
    return silver_ops.standardize_live(tables.live_quotes(spark, data_dir))


def standardized_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze history quotes in silver columns, before the dedup."""
    return silver_ops.standardize_history(tables.history_quotes(spark, data_dir))


def unioned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both standardized sources as one bag of rows; duplicates stay."""
    return silver_ops.union_sources(standardized_live(spark, data_dir), standardized_history(spark, data_dir))


def shifted_silver(spark: SparkSession, data_dir: str, hours: int = 1) -> DataFrame:
    """Silver in gold's local time (UTC+1), without ``data_source``."""
    return gold_ops.shift_time(silver_rows(spark, data_dir), hours)
