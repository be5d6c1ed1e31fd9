"""Physical plans: filters reach the scans, limits run before shuffles, merges prune folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quotelake.operators import gold, silver
from quotelake.plans import common, dashboard, merges
from quotelake.sources import keyed_store, tables
from quotelake.sources.schemas import SILVER


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_silver_pushes_time_filters_to_both_scans(spark, sf001):
    live, history = tables.live_quotes(spark, sf001), tables.history_quotes(spark, sf001)
    since = dt.datetime(2025, 12, 24, 23)
    start = since - dt.timedelta(days=7)
    plan = plan_of(gold.silver_since(live, history, since))
    epoch = int((start - dt.datetime(1970, 1, 1)).total_seconds())
    assert f"GreaterThanOrEqual(timestamp,{epoch})" in plan
    assert f"GreaterThanOrEqual(timestamp,{start.strftime('%Y-%m-%dT%H:%M')})" in plan


def test_asset_filter_reaches_both_scans(spark, sf001):
    one = silver.silver(tables.live_quotes(spark, sf001), tables.history_quotes(spark, sf001)) \
        .where(F.col("coin_id") == "veltrium")
    assert plan_of(one).count("EqualTo(coin_id,veltrium)") == 2


def test_rows_carried_into_the_next_day_are_limited_before_the_shuffle(spark, sf001):
    rows = silver.silver(tables.live_quotes(spark, sf001), tables.history_quotes(spark, sf001))
    plan = plan_of(gold.full_history_metrics(rows))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_gold_starts_no_job_before_it_is_read(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan only", "")
    try:
        common.gold_rows(spark, sf001)
        dashboard.market_dominance(spark, sf001)
        dashboard.kpi_labels(spark, sf001)
        assert not tracker.getJobIdsForGroup("plan only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_stored_silver_opens_only_wanted_folders(spark, sf001, scratch):
    path = os.path.join(scratch, "silver")
    merges.merge_silver(spark, path, silver.standardize_history(tables.history_quotes(spark, sf001)))
    december = keyed_store.read_store(spark, path, SILVER, lambda part: part.endswith("2025-12"))
    assert december.inputFiles() and all("-2025-12/" in name for name in december.inputFiles())
    assert {(r[0], r[1]) for r in december.select(F.year("observed_at"), F.month("observed_at")).distinct().collect()} == {(2025, 12)}
