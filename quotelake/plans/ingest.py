"""Ingest jobs: live snapshots and the historical backfill, into bronze.

Each job reads landed payload tables from ``data_dir``.  Jobs that write put
bronze folders and status reports under ``out`` (a fresh folder below the
shared checkpoint root when not given) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import history as hist_ops
from quotelake.operators import outages
from quotelake.operators import planning
from quotelake.operators import quality
from quotelake.operators import snapshots as snap_ops
from quotelake.plans.common import AS_OF
from quotelake.session import new_work_dir
from quotelake.sources import bronze, tables

LIVE_COLUMNS = ["payload_id", "coin_id", "price", "market_cap", "total_volume", "timestamp",
                "year", "month", "day", "hour"]
PAYLOAD_ID = (("payload_id", T.LongType()),)


class PayloadFailure(RuntimeError):
    """A fail-fast ingest found a payload that is not usable."""


def snapshot_payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed live price response."""
    return snap_ops.status_report(snap_ops.classify_snapshots(tables.snapshot_payloads(spark, data_dir)))


def ingest_snapshots(payloads: DataFrame, out: str) -> DataFrame:
    """Classify, report and append the usable payloads' rows to ``out``/bronze_live.

    Writes the status report to ``out``/snapshot_status and returns the bronze
    live rows as stored, with their ``payload_id``.
    """
    spark = payloads.sparkSession
    # Both the report and the rows read the parsed payloads; keep them for this run only.
    classified = snap_ops.classify_snapshots(payloads).drop("body").persist()
    try:
        snap_ops.status_report(classified).write.mode("append").parquet(f"{out}/snapshot_status")
        bronze.write_live(snap_ops.flatten_snapshots(classified), f"{out}/bronze_live",
                          extra_columns=("payload_id",))
    finally:
        classified.unpersist()
    return bronze.read_live_partitioned(spark, f"{out}/bronze_live", PAYLOAD_ID).select(*LIVE_COLUMNS)


def snapshot_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hourly live ingest as a batch over all landed responses."""
    out = out or new_work_dir(spark, "snapshot_ingest")
    return ingest_snapshots(tables.snapshot_payloads(spark, data_dir), out)


def snapshot_ingest_strict(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Live ingest that stops before writing anything if any response failed.

    ``empty`` responses are not failures.  The error names the failed payload
    with the lowest id, so the outcome does not depend on row order.
    """
    payloads = tables.snapshot_payloads(spark, data_dir)
    failure = snap_ops.first_failure(snap_ops.classify_snapshots(payloads))
    if failure is not None:
        payload_id, status = failure
        raise PayloadFailure(f"snapshot payload {payload_id} is {status}; nothing was written")
    out = out or new_work_dir(spark, "snapshot_ingest")
    return ingest_snapshots(payloads, out)


def repair_live(live: DataFrame, payloads: DataFrame, root: str) -> DataFrame:
    """Append archived quotes that neither ``live`` nor ``root`` holds to ``root``; returns all appended so far.

    A quote is known by asset, quote time and ingest hour, whatever its values.
    A response that was delivered twice is restored once, from its lowest
    payload id.
    """
    spark = live.sparkSession
    key = ["coin_id", "timestamp", *bronze.PARTITION_COLUMNS]
    values = ["payload_id", "price", "market_cap", "total_volume"]
    candidates = (snap_ops.flatten_snapshots(snap_ops.classify_snapshots(payloads)).groupBy(*key)
                  .agg(F.min(F.struct(*values)).alias("first")).select(*key, "first.*"))
    landed = live.select(*key).unionByName(bronze.read_live_partitioned(spark, root).select(*key))
    bronze.write_live(candidates.join(landed, key, "left_anti"), root, extra_columns=("payload_id",))
    return bronze.read_live_partitioned(spark, root, PAYLOAD_ID).select(*LIVE_COLUMNS)


def bronze_live_repair(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Restore live quotes whose archived responses never reached bronze."""
    out = out or new_work_dir(spark, "bronze_live_repair")
    return repair_live(tables.live_quotes(spark, data_dir), tables.snapshot_payloads(spark, data_dir), f"{out}/bronze_live")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of live price responses per month, to notice changes at the source."""
    return snap_ops.field_types(snap_ops.classify_snapshots(tables.snapshot_payloads(spark, data_dir)))


def outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of live ingest: how long responses kept failing, why, and what still got through."""
    return outages.outages(snap_ops.classify_snapshots(tables.snapshot_payloads(spark, data_dir)))


def history_payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and series sizes of every history range response."""
    return hist_ops.status_report(hist_ops.classify_history(tables.history_payloads(spark, data_dir)))


def history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price and market-cap pair of the usable range responses."""
    return hist_ops.history_points(hist_ops.classify_history(tables.history_payloads(spark, data_dir)))


def backfill_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated backfill rows, computed without writing them."""
    return hist_ops.backfill_rows(hist_ops.classify_history(tables.history_payloads(spark, data_dir)))


def backfill_history(payloads: DataFrame, out: str) -> DataFrame:
    """Classify, report and write the backfill to ``out``/bronze_history."""
    spark = payloads.sparkSession
    classified = hist_ops.classify_history(payloads).drop("body").persist()
    try:
        hist_ops.status_report(classified).write.mode("append").parquet(f"{out}/history_status")
        bronze.write_history(hist_ops.backfill_rows(classified), f"{out}/bronze_history")
    finally:
        classified.unpersist()
    return bronze.read_history(spark, f"{out}/bronze_history")


def history_backfill(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One-year backfill into per-asset, time-sorted bronze history files."""
    out = out or new_work_dir(spark, "history_backfill")
    return backfill_history(tables.history_payloads(spark, data_dir), out)


def history_cap_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap points the cap lookup drops or overrides."""
    return hist_ops.cap_orphans(hist_ops.classify_history(tables.history_payloads(spark, data_dir)))


def history_chunk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price instants returned more than once, with the value the backfill keeps."""
    return hist_ops.chunk_overlap(hist_ops.classify_history(tables.history_payloads(spark, data_dir)))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the backfill extract."""
    return quality.profile(backfill_extract(spark, data_dir))


def extract_preview(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """First rows of the backfill extract by time, then asset."""
    return quality.preview(backfill_extract(spark, data_dir), ["timestamp", "coin_id"], n)


def backfill_ranges(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Request ranges of every tracked asset for a one-year backfill."""
    return planning.backfill_ranges(tables.tracked_assets(spark, data_dir), as_of)


def backfill_retry_plan(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Tracked asset ranges that still lack a usable history response."""
    ranges = planning.backfill_ranges(tables.tracked_assets(spark, data_dir), as_of)
    classified = hist_ops.classify_history(tables.history_payloads(spark, data_dir))
    return planning.retry_plan(ranges, classified.select("coin_id", "chunk_no", "payload_id", "status"))


def payload_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of live and history responses by status."""
    snaps = (snap_ops.classify_snapshots(tables.snapshot_payloads(spark, data_dir))
             .groupBy(F.to_date("fetched_at").alias("day"), "status")
             .agg(F.count(F.lit(1)).alias("n_payloads"))
             .select(F.lit("snapshot").alias("kind"), "day", "status", "n_payloads"))
    hist = (hist_ops.classify_history(tables.history_payloads(spark, data_dir))
            .groupBy("status").agg(F.count(F.lit(1)).alias("n_payloads"))
            .select(F.lit("history").alias("kind"), F.lit(None).cast("date").alias("day"),
                    "status", "n_payloads"))
    return snaps.unionByName(hist)


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened bronze live rows of the usable snapshot payloads, without writing them."""
    return snap_ops.flatten_snapshots(snap_ops.classify_snapshots(tables.snapshot_payloads(spark, data_dir)))


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed payload of both kinds, ``kind`` telling them apart."""
    snaps = snapshot_payload_status(spark, data_dir).select(
        F.lit("snapshot").alias("kind"), "payload_id", F.lit(None).cast("string").alias("coin_id"),
        F.lit(None).cast("int").alias("chunk_no"), "http_status", "status")
    hist = history_payload_status(spark, data_dir).select(
        F.lit("history").alias("kind"), "payload_id", "coin_id", "chunk_no", "http_status", "status")
    return snaps.unionByName(hist)


def cap_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price pair of the usable range responses with its cap from the same response."""
    classified = hist_ops.classify_history(tables.history_payloads(spark, data_dir))
    return (hist_ops.attach_caps(hist_ops.price_points(classified), hist_ops.cap_points(classified))
            .select("payload_id", "coin_id", "chunk_no", "pos", "ts_ms", "timestamp",
                    F.col("value").alias("price_usd"), "market_cap"))
