"""``JOBS`` names every batch and streaming job for the command-line runner (``python -m quotelake``)."""

from quotelake.plans import audits, dashboard, ingest, layers, market, merges, series
from quotelake.streaming import dedup as _dedup
from quotelake.streaming import gold as _gold_stream
from quotelake.streaming import ingest as _ingest_stream
from quotelake.streaming import monitors as _monitors
from quotelake.streaming import silence as _silence

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (layers, ("silver_build", "gold_build", "full_history_metrics", "not_null_checks", "gold_refresh",
                  "gold_atomic_publish", "dashboard_replay", "payloads_to_gold")),
        (dashboard, ("gold_newest_first", "freshness", "asset_list", "asset_history", "asset_kpis",
                     "asset_series", "latest_per_asset", "selected_vs_others", "market_dominance",
                     "cap_ranking", "asset_highlight", "kpi_labels", "dashboard_composition",
                     "top_deviation_assets", "deviation_alerts")),
        (ingest, ("snapshot_payload_status", "snapshot_ingest", "snapshot_ingest_strict",
                  "history_payload_status", "history_points", "history_backfill", "history_cap_orphans",
                  "history_chunk_overlap", "extract_profile", "extract_preview", "backfill_ranges",
                  "backfill_retry_plan", "payload_failure_summary", "payload_status", "cap_lookup",
                  "bronze_live_repair", "payload_schema_drift", "outage_sessions")),
        (series, ("hourly_price_grid", "price_change_24h", "asset_volatility", "return_correlations",
                  "dominance_history", "ewma_volatility", "range_quantiles", "candle_rollups", "price_regimes",
                  "similar_weeks", "asset_tree")),
        (market, ("market_index", "daily_market_report", "asset_drawdowns", "move_forecast", "gap_repair_plan",
                  "quote_quarantine")),
        (audits, ("duplicate_row_report", "unknown_assets", "ingest_partition_summary", "live_key_ties",
                  "default_zero_quotes", "late_quotes", "hourly_coverage_gaps", "stale_assets",
                  "silver_source_mix", "source_overlap_conflicts", "near_duplicate_instants",
                  "approx_distinct_assets_daily", "approx_top_quoted_assets", "approx_deviation_quantiles",
                  "daily_ohlc", "daily_returns", "listing_coverage", "cap_consistency")),
        (merges, ("silver_upsert", "gold_partial_rebuild_plan")),
        (_ingest_stream, ("snapshot_ingest_stream", "history_ingest_stream")),
        (_monitors, ("live_latest_stream", "payload_status_stream")),
        (_silence, ("silent_asset_stream",)),
        (_dedup, ("live_dedup_stream",)),
        (_gold_stream, ("gold_incremental_stream",)),
    )
    for name in names
}
