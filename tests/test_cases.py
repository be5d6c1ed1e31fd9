"""Hand-worked cases on small frames built here, including odd rows.

All payloads, asset ids and prices below are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import dashboard, gold, history, planning, quality, silver, snapshots
from quotelake.operators.rolling import trailing_mean, with_global_ordinal

T0 = dt.datetime(2024, 1, 1)

SNAPSHOT_SCHEMA = "payload_id long, fetched_at timestamp_ntz, http_status int, body string"
HISTORY_SCHEMA = "payload_id long, coin_id string, chunk_no int, http_status int, body string"
SILVER_SCHEMA = "coin_id string, price double, market_cap double, observed_at timestamp_ntz, data_source string"


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_snapshot_defaults(spark):
    body = ('{"aaa": {"usd": 10, "usd_market_cap": 1000, "usd_24h_vol": 5, "last_updated_at": 1704067200},'
            ' "bbb": {"usd": 2.5}}')
    flat = snapshots.flatten_snapshots(snapshots.classify_snapshots(
        snapshots_df(spark, [(1, T0, 200, body)])))
    rows = {r.coin_id: (r.price, r.market_cap, r.total_volume, r.timestamp) for r in flat.collect()}
    assert rows == {"aaa": (10.0, 1000.0, 5.0, 1704067200), "bbb": (2.5, 0.0, 0.0, 0)}


def test_snapshot_statuses_and_no_partial_rows(spark):
    rows = [
        (1, T0, 200, '{"aaa":{"usd":1},"bbb":{"usd":null}}'),
        (2, T0, 429, '{"aaa":{"usd":1}}'),
        (3, T0, 200, '{bad'),
        (4, T0, 200, '{}'),
        (5, T0, 200, '[1, 2]'),
        (6, T0, 200, None),
        (7, T0, 200, '{"aaa": 5}'),
        (8, T0, 200, '{"aaa":{"usd":" 12.5 ","last_updated_at":"1704067200.9"}}'),
        (9, T0, 200, '{"aaa":{"usd":"abc"}}'),
        (10, T0, 200, '{"aaa":{"usd":1},"aaa":{"usd":2}}'),
        (11, T0, 200, '{"aaa":{"usd":[1]}}'),
        (12, T0, 504, None),
    ]
    classified = snapshots.classify_snapshots(snapshots_df(spark, rows))
    status = {r.payload_id: (r.status, r.n_assets) for r in classified.collect()}
    assert status == {
        1: ("bad_metric", 2), 2: ("http_error", 1), 3: ("malformed", None), 4: ("empty", 0),
        5: ("malformed", None), 6: ("malformed", None), 7: ("bad_metric", 1), 8: ("ok", 1),
        9: ("bad_metric", 1), 10: ("ok", 1), 11: ("bad_metric", 1), 12: ("http_error", None),
    }
    flat = {(r.payload_id, r.coin_id): (r.price, r.timestamp)
            for r in snapshots.flatten_snapshots(classified).collect()}
    # Only the ok payloads give rows; a repeated key keeps its last value.
    assert flat == {(8, "aaa"): (12.5, 1704067200), (10, "aaa"): (2.0, 0)}
    assert snapshots.first_failure(classified) == (1, "bad_metric")


def test_history_cap_lookup(spark):
    body = '{"prices": [[1000, 1.0], [2000, 2.0]], "market_caps": [[1000, 10], [1000, 11], [3000, 30]]}'
    payloads = spark.createDataFrame([(1, "aaa", 0, 200, body)], HISTORY_SCHEMA)
    classified = history.classify_history(payloads)
    rows = {r.timestamp: (r.price_usd, r.market_cap) for r in history.backfill_rows(classified).collect()}
    assert rows == {dt.datetime(1970, 1, 1, 0, 0, 1): (1.0, 11.0),
                    dt.datetime(1970, 1, 1, 0, 0, 2): (2.0, None)}
    orphans = {(r.ts_ms, r.kind, r.n_caps, r.kept_cap) for r in history.cap_orphans(classified).collect()}
    assert orphans == {(1000, "repeated", 2, 11.0), (3000, "no_price", 1, 30.0)}


def test_history_statuses(spark):
    rows = [(1, "a", 0, 429, '{"status": {}}'), (2, "a", 0, 200, '{"prices": [[1, 2'),
            (3, "a", 0, 200, "{}"), (4, "a", 0, 200, '{"prices": []}'), (5, "a", 0, 200, None),
            (6, "a", 0, 200, '{"market_caps": [[1, 2]]}')]
    got = {r.payload_id: (r.status, r.n_prices, r.n_caps)
           for r in history.classify_history(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()}
    assert got == {1: ("http_error", None, None), 2: ("malformed", None, None),
                   3: ("empty", None, None), 4: ("ok", 0, 0), 5: ("malformed", None, None),
                   6: ("ok", 0, 1)}


def test_history_range_overlap_prefers_lowest_chunk(spark):
    rows = [(7, "aaa", 1, 200, '{"prices": [[5000, 9.0]]}'),
            (8, "aaa", 0, 200, '{"prices": [[5000, 1.0], [5000, 3.0]]}')]
    classified = history.classify_history(spark.createDataFrame(rows, HISTORY_SCHEMA))
    assert [r.price_usd for r in history.backfill_rows(classified).collect()] == [1.0]
    overlap = history.chunk_overlap(classified).collect()
    assert [(r.n_points, r.n_payloads, r.min_value, r.max_value, r.kept_value) for r in overlap] == \
        [(3, 2, 1.0, 9.0, 1.0)]


def silver_rows(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_source_priority_needs_exact_instants(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("aaa", 10.0, None, t, "live"), ("aaa", 9.0, 1.0, t, "historical"),
            ("aaa", 8.0, None, t + dt.timedelta(milliseconds=123), "historical"),
            ("aaa", 5.0, None, t, "live"), ("aaa", 10.0, 7.0, t, "live")]
    out = silver.dedup_by_priority(silver_rows(spark, rows)).orderBy("observed_at").collect()
    assert [(r.price, r.market_cap, r.data_source) for r in out] == \
        [(10.0, 7.0, "live"), (8.0, None, "historical")]


def hourly(spark, prices, coin="aaa", start=dt.datetime(2024, 1, 1)):
    rows = [(coin, p, None, start + dt.timedelta(hours=i), "live") for i, p in enumerate(prices)]
    return silver_rows(spark, rows)


def test_frame_is_25_rows(spark):
    out = gold.full_history_metrics(hourly(spark, [float(i) for i in range(1, 31)]))
    got = {r.price: (r.moving_avg_24h, r.pct_change_24h) for r in out.collect()}
    for price, avg, dev in [(1, 1, 0), (2, 1.5, 33.333333), (25, 13, 92.307692), (26, 14, 85.714286),
                            (30, 18, 66.666667)]:
        assert got[price][0] == pytest.approx(avg)
        assert got[price][1] == pytest.approx(dev, abs=1e-6)


def test_zero_average_and_null_price(spark):
    zeros = {r.moving_avg_24h: r.pct_change_24h
             for r in gold.full_history_metrics(hourly(spark, [0.0, 0.0])).collect()}
    assert zeros == {0.0: None}
    out = gold.full_history_metrics(hourly(spark, [10.0, None, 20.0])).orderBy("observed_at").collect()
    assert [r.moving_avg_24h for r in out] == [10.0, 10.0, 15.0]
    assert [None if r.pct_change_24h is None else round(r.pct_change_24h, 6) for r in out] == \
        [0.0, None, 33.333333]


def test_cut_comes_after_the_average(spark):
    rows = [("aaa", 10.0, None, dt.datetime(2024, 1, 23, 22, 59, 59), "live"),
            ("aaa", 20.0, None, dt.datetime(2024, 1, 23, 23, 0, 0), "live")]
    out = gold.gold(silver_rows(spark, rows), "2024-01-31 00:00:00").collect()
    assert len(out) == 1
    assert out[0].observed_at == dt.datetime(2024, 1, 24, 0, 0, 0)
    assert out[0].moving_avg_24h == 15.0
    assert out[0].pct_change_24h == pytest.approx(33.333333, abs=1e-6)


def test_trailing_mean_splits_a_hot_key_exactly(spark):
    # One asset holds most rows and spans several days, so its averages cross the cuts.
    rows = [("hot", float((i * 37) % 101), None, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), "live")
            for i in range(3000)]
    rows += [(c, float(i), None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "live")
             for c in ("a", "b") for i in range(40)]
    rows.append(("b", None, None, dt.datetime(2024, 1, 1, 5, 30), "live"))
    df = silver_rows(spark, rows)
    fast = trailing_mean(df, "coin_id", "observed_at", "price", "avg", preceding=24)
    plain = df.withColumn("avg", F.avg("price").over(
        Window.partitionBy("coin_id").orderBy("observed_at").rowsBetween(-24, 0)))
    got = {(r.coin_id, r.observed_at): r.avg for r in fast.collect()}
    want = {(r.coin_id, r.observed_at): r.avg for r in plain.collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_global_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    out = with_global_ordinal(df, [F.col("v").desc()], partitions=7, out="g").collect()
    assert sorted((r.g, r.v) for r in out) == [(i, 999 - i) for i in range(1000)]


def test_session_time_zone_does_not_matter(spark):
    df = hourly(spark, [1.0, 2.0, 3.0])
    before = sorted(gold.full_history_metrics(df).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(gold.full_history_metrics(hourly(spark, [1.0, 2.0, 3.0])).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


GOLD_SCHEMA = ("coin_id string, price double, market_cap double, observed_at timestamp_ntz, "
               "moving_avg_24h double, pct_change_24h double")


def test_composition_views(spark):
    t = dt.datetime(2024, 1, 30)
    rows = [("aaa", 1.0, 600.0, t, 1.0, 0.0), ("bbb", 1.0, 300.0, t, 1.0, 0.0),
            ("ccc", 1.0, 100.0, t, 1.0, 0.0), ("ddd", 1.0, None, t, 1.0, None),
            ("ddd", 1.0, 50.0, t - dt.timedelta(hours=1), 1.0, 0.0)]
    latest = dashboard.latest_per_asset(spark.createDataFrame(rows, GOLD_SCHEMA))
    assert {r.coin_id: r.market_cap for r in latest.collect()}["ddd"] is None
    sel = {r.category: r.value for r in dashboard.selected_vs_others(latest, "aaa").collect()}
    assert sel == {"Aaa": 600.0, "Others Combined": 400.0}
    sel = {r.category: r.value for r in dashboard.selected_vs_others(latest, "ddd").collect()}
    assert sel == {"Ddd": 0.0, "Others Combined": 1000.0}
    shares = {r.coin_id: r.share_pct for r in dashboard.market_dominance(latest).collect()}
    assert shares == {"aaa": 60.0, "bbb": 30.0, "ccc": 10.0, "ddd": None}
    ranks = {r.coin_id: r.cap_rank for r in dashboard.cap_ranking(latest).collect()}
    assert ranks == {"aaa": 1, "bbb": 2, "ccc": 3, "ddd": 4}


def test_labels(spark):
    t = dt.datetime(2024, 1, 1, 13, 5, 59)
    rows = [("usd-coin", 43210.5, 0.0, t, 1.0, -1.234), ("x", 2.675, float("nan"), t, 1.0, None),
            ("y", -1234.5, 1234567.5, t, 1.0, 2.675)]
    got = {r.coin_id: (r.name_label, r.price_label, r.change_label, r.cap_label)
           for r in dashboard.kpi_labels(spark.createDataFrame(rows, GOLD_SCHEMA)).collect()}
    assert got == {
        "usd-coin": ("Usd-coin", "$43,210.50", "-1.23% (24h)", "N/A"),
        "x": ("X", "$2.67", "nan% (24h)", "N/A"),
        "y": ("Y", "$-1,234.50", "2.67% (24h)", "$1,234,568"),
    }
    fresh = dashboard.freshness(spark.createDataFrame(rows, GOLD_SCHEMA)).first()
    assert fresh.label == "2024-01-01 01:05 PM WAT"
    empty = dashboard.freshness(spark.createDataFrame([], GOLD_SCHEMA)).first()
    assert empty.latest_observed_at is None and empty.label is None


def test_backfill_ranges(spark):
    assets = spark.createDataFrame([("aaa",)], "coin_id string")
    out = planning.backfill_ranges(assets, "2024-01-31 00:00:00").orderBy("chunk_no").collect()
    edges = [out[0].to_ts] + [r.from_ts for r in out]
    assert edges == [1706659200, 1698883200, 1691107200, 1683331200, 1675123200]


def test_not_null_checks_count_nulls_not_nan(spark):
    rows = [("aaa", None, None, T0, "live"), ("aaa", float("nan"), None, T0, "live")]
    report = {r.column_name: (r.failures, r.passed) for r in
              quality.not_null_checks(silver_rows(spark, rows), "silver", quality.SILVER_CHECKS).collect()}
    assert report == {"coin_id": (0, True), "price": (1, False), "observed_at": (0, True)}


def test_ingest_hour_parts_ignore_session_time_zone(spark):
    body = '{"aaa": {"usd": 1, "last_updated_at": 1704067200}}'
    df = snapshots_df(spark, [(1, dt.datetime(2024, 1, 2, 3, 11, 7), 200, body)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = snapshots.flatten_snapshots(snapshots.classify_snapshots(df)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.year, row.month, row.day, row.hour, row.timestamp) == (2024, 1, 2, 3, 1704067200)


def test_strict_classification_fails_inside_spark(spark):
    from quotelake.operators.payloads import classify_payloads
    good = snapshots_df(spark, [(1, T0, 200, '{"aaa": {"usd": 1}}'), (2, T0, 200, "{}")])
    assert [r.status for r in classify_payloads(good, "snapshot", strict=True).orderBy("payload_id").collect()] \
        == ["ok", "empty"]
    bad = snapshots_df(spark, [(1, T0, 200, '{"aaa": {"usd": 1}}'), (7, T0, 503, "<html>")])
    with pytest.raises(Exception, match="snapshot payload 7 is http_error"):
        classify_payloads(bad, "snapshot", strict=True).collect()


def test_gold_from_bronze_reads_old_rows_only_for_sparse_assets(spark):
    live_schema = ("coin_id string, price double, market_cap double, total_volume double, timestamp long, "
                   "year int, month int, day int, hour int")
    hist_schema = "coin_id string, timestamp timestamp_ntz, price_usd double, market_cap double"
    as_of = dt.datetime(2026, 1, 1)
    epoch = dt.datetime(1970, 1, 1)

    def live_row(coin, t, p):
        return (coin, p, 1.0, 0.0, int((t - epoch).total_seconds()), t.year, t.month, t.day, t.hour)

    # "dense" has hourly quotes for three weeks; "sparse" quotes once a month
    # with a long gap, so its first recent averages need rows from months ago.
    live = [live_row("dense", as_of - dt.timedelta(hours=h), float(h % 17)) for h in range(500)]
    live += [live_row("sparse", as_of - dt.timedelta(days=30 * k + 1), float(k)) for k in range(30)]
    hist = [("sparse", as_of - dt.timedelta(days=400 + k), float(100 + k), None) for k in range(5)]
    live_df = spark.createDataFrame(live, live_schema)
    hist_df = spark.createDataFrame(hist, hist_schema)
    fast = gold.gold_from_bronze(live_df, hist_df, as_of)
    full = gold.gold(silver.silver(live_df, hist_df), as_of)
    assert sorted(fast.collect()) == sorted(full.collect())
    assert {r.coin_id for r in fast.collect()} == {"dense", "sparse"}


def test_trailing_mean_with_days_of_one_row(spark):
    rows = [("hot", float(i % 13), None, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), "live")
            for i in range(400)]
    rows += [("rare", float(i), None, dt.datetime(2024, 1, 1) + dt.timedelta(days=3 * i), "live") for i in range(60)]
    rows += [(None, float(i), None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=9 * i), "live") for i in range(30)]
    df = silver_rows(spark, rows)
    plain = {(r.coin_id, r.observed_at): r.avg for r in df.withColumn("avg", F.avg("price").over(
        Window.partitionBy("coin_id").orderBy("observed_at").rowsBetween(-24, 0))).collect()}
    got = {(r.coin_id, r.observed_at): r.avg
           for r in trailing_mean(df, "coin_id", "observed_at", "price", "avg").collect()}
    assert got.keys() == plain.keys()
    assert all(got[k] == pytest.approx(v) for k, v in plain.items())


def test_label_ignores_the_session_time_zone(spark):
    from quotelake.functions.time import wat_label
    before = spark.conf.get("spark.sql.session.timeZone")
    times = ["2025-03-09 02:30:59", "2025-03-09 00:05:00", "2025-03-09 12:00:00", "2025-03-09 23:59:00"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in times], "t string").select(wat_label(F.col("t").cast("timestamp_ntz")).alias("t"))
        got = [row.t for row in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-03-09 02:30 AM WAT", "2025-03-09 12:05 AM WAT", "2025-03-09 12:00 PM WAT", "2025-03-09 11:59 PM WAT"]


def test_daily_distinct_assets_are_exact(spark):
    from quotelake.operators.approx import distinct_assets_daily
    rows = [(f"asset-{day}-{i % 19}", 2025, 1 + day // 28, 1 + day % 28) for day in range(300) for i in range(25)]
    got = distinct_assets_daily(spark.createDataFrame(rows, "coin_id string, year int, month int, day int")).collect()
    assert len(got) == 300 and {row["n_assets_approx"] for row in got} == {19}


def test_only_valid_json_is_loaded(spark):
    # Bodies made up for the test.
    good = '{"a":{"usd":1}}'
    bodies = {good: "ok", "{'a':{'usd':1}}": "malformed", good + " trailing": "malformed", good + "]": "malformed",
              good + good: "malformed", good + "," + good: "malformed", good[:-1]: "malformed", "": "malformed",
              "null": "malformed", "[1]": "malformed", "5": "malformed", " { } ": "empty", '{"a":5}': "bad_metric",
              '{"a":{"usd":1},"b":5}': "bad_metric", '{"a":{"usd":NaN}}': "malformed", '{"a":{"usd":"1d"}}': "bad_metric",
              '{"a":{"usd":" 12.5 "}}': "ok", '{"a":{"usd":"2.f"}}': "bad_metric", '{"a":{"usd":true}}': "bad_metric"}
    rows = [(i, None, 200, body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "payload_id long, fetched_at timestamp_ntz, http_status int, body string")
    got = {r.body: r.status for r in snapshots.classify_snapshots(df).collect()}
    assert got == bodies


def test_history_status_asks_for_a_valid_object_only(spark):
    # Bodies made up for the test.
    bodies = {'{"prices":[[1,2.5],[2,"3"]]}': ("ok", 2, 0), '{"prices":5}': ("ok", 0, 0), '{"prices":[[1,"2"]]}': ("ok", 1, 0),
              "{'prices':[]}": ("malformed", None, None), '{"prices":[]} x': ("malformed", None, None),
              '{"prices":[[1,NaN]]}': ("malformed", None, None), '{"other":1}': ("ok", 0, 0), "{}": ("empty", None, None),
              "[]": ("malformed", None, None), '{"prices":[[1,2],3],"market_caps":[[1,null]]}': ("ok", 2, 1)}
    rows = [(i, "a", 0, 200, body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "payload_id long, coin_id string, chunk_no int, http_status int, body string")
    got = {r.body: (r.status, r.n_prices, r.n_caps) for r in history.classify_history(df).collect()}
    assert got == bodies


def test_number_text_equals_exact_decimal_rounding(spark):
    import random
    from quotelake.functions.text import fixed
    rnd = random.Random(5)
    values = [0.0, -0.0, 2.675, 0.5, 1.5, 2.5, 0.995, 0.999, 999.995, 999999.999, -0.001, -1234.5, 1e13 + 0.25, 123456789012345.67,
              8e18, 0.05, 0.25, 0.15, float("inf"), float("-inf"), float("nan")]
    values += [rnd.uniform(-1, 1) * 10 ** rnd.randint(-3, 17) for _ in range(3000)]
    x = F.col("x")
    df = spark.createDataFrame([(v,) for v in values], "x double").select(
        x, fixed(x, 2).alias("two"), fixed(x, 1).alias("one"), fixed(x, 0).alias("none"), fixed(x, 2, grouped=False).alias("plain"))
    for r in df.collect():
        assert (r.two, r.one, r.none, r.plain) == (f"{r.x:,.2f}", f"{r.x:,.1f}", f"{r.x:,.0f}", f"{r.x:.2f}")
