"""Ordered outputs come back in their stated order, not just with the right numbers."""

from quotelake.plans import dashboard, ingest


def _ascending(values):
    return all(a <= b for a, b in zip(values, values[1:]))


def test_newest_first_rows_arrive_in_order(spark, sf001):
    rows = dashboard.gold_newest_first(spark, sf001).collect()
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.observed_at, r.coin_id) for r in rows]
    assert all(a[0] > b[0] or (a[0] == b[0] and a[1] < b[1]) for a, b in zip(keys, keys[1:]))


def test_asset_history_rows_arrive_oldest_first(spark, sf001):
    rows = dashboard.asset_history(spark, sf001).collect()
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    assert _ascending([r.observed_at for r in rows])


def test_preview_picker_and_rankings_arrive_in_order(spark, sf001):
    preview = ingest.extract_preview(spark, sf001).collect()
    assert [r.row_no for r in preview] == list(range(1, len(preview) + 1))
    assert _ascending([(r.timestamp, r.coin_id) for r in preview])
    assert [r.position for r in dashboard.asset_list(spark, sf001).collect()] == \
        list(range(1, len(dashboard.asset_list(spark, sf001).collect()) + 1))
    ranks = [r.cap_rank for r in dashboard.cap_ranking(spark, sf001).collect()]
    assert ranks == sorted(ranks)
    devs = [r.dev_rank for r in dashboard.top_deviation_assets(spark, sf001).collect()]
    assert devs == sorted(devs)
