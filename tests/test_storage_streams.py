"""Sinks, keyed merges and restartable streams on small landed folders.

Payloads, prices and asset ids here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators import gold as gold_ops
from quotelake.operators import silver as silver_ops
from quotelake.plans import layers, merges
from quotelake.sources import keyed_store
from quotelake.streaming import compaction
from quotelake.streaming import gold as gold_stream

SNAPSHOT_SCHEMA = "payload_id long, fetched_at timestamp_ntz, http_status int, body string"
HISTORY_SCHEMA = "payload_id long, coin_id string, chunk_no int, http_status int, body string"
LIVE_SCHEMA = ("coin_id string, price double, market_cap double, total_volume double, timestamp long, "
               "year int, month int, day int, hour int")
HISTORY_QUOTES_SCHEMA = "coin_id string, timestamp timestamp_ntz, price_usd double, market_cap double"


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    staged = os.path.join(folder, "_staging", name)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.rename(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def snapshot(pid, fetched, status, body):
    return (pid, fetched, status, body)


def test_history_write_replaces_only_present_assets(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([("aaa", t, 1.0, None), ("bbb", t, 2.0, None)], HISTORY_QUOTES_SCHEMA)
    merges.replace_history(first, f"{scratch}/hist")
    second = spark.createDataFrame([("aaa", t, 5.0, 1.0)], HISTORY_QUOTES_SCHEMA)
    out = {r.coin_id: r.price_usd for r in merges.replace_history(second, f"{scratch}/hist").collect()}
    assert out == {"aaa": 5.0, "bbb": 2.0}
    files = [f for f in os.listdir(f"{scratch}/hist/asset=id-aaa") if f.endswith(".parquet")]
    assert len(files) == 1


def test_stored_tables_keep_empty_and_missing_ids(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("", t, 1.0, None), (None, t, 2.0, None), ("a/b=c", t, 3.0, None)], HISTORY_QUOTES_SCHEMA)
    back = merges.replace_history(rows, f"{scratch}/hist").collect()
    assert {r.coin_id: r.price_usd for r in back} == {"": 1.0, None: 2.0, "a/b=c": 3.0}
    merges.merge_silver(spark, f"{scratch}/silver", silver_ops.standardize_history(rows))
    back = merges.read_silver(spark, f"{scratch}/silver").collect()
    assert {r.coin_id: r.price for r in back} == {"": 1.0, None: 2.0, "a/b=c": 3.0}


def test_a_merge_that_stops_before_its_log_entry_changes_nothing(spark, scratch, monkeypatch):
    t, path = dt.datetime(2024, 1, 1), f"{scratch}/silver"
    old = spark.createDataFrame([("aaa", t, 1.0, None), ("bbb", None, 2.0, None)], HISTORY_QUOTES_SCHEMA)
    new = spark.createDataFrame([("aaa", t + dt.timedelta(hours=1), 3.0, None)], HISTORY_QUOTES_SCHEMA)
    merges.merge_silver(spark, path, silver_ops.standardize_history(old))
    before = sorted(merges.read_silver(spark, path).collect(), key=str)
    read = keyed_store.read_or_empty

    def stop_after_the_data(session, where, schema):
        if "/data/" in where:
            raise RuntimeError("stopped")
        return read(session, where, schema)

    with monkeypatch.context() as patch:
        patch.setattr(keyed_store, "read_or_empty", stop_after_the_data)
        with pytest.raises(RuntimeError):
            merges.merge_silver(spark, path, silver_ops.standardize_history(new))
    assert sorted(merges.read_silver(spark, path).collect(), key=str) == before
    merges.merge_silver(spark, path, silver_ops.standardize_history(new))
    assert {r.price for r in merges.read_silver(spark, path).collect()} == {1.0, 2.0, 3.0}


def test_silver_upsert_ignores_batch_order_and_repeats(spark, scratch):
    t = dt.datetime(2024, 5, 1)
    hist = spark.createDataFrame([("aaa", t, 9.0, 1.0), ("aaa", t + dt.timedelta(hours=1), 8.0, None)],
                                 HISTORY_QUOTES_SCHEMA)
    live = spark.createDataFrame([("aaa", 10.0, 0.0, 0.0, int((t - dt.datetime(1970, 1, 1)).total_seconds()),
                                   2024, 5, 1, 0)], LIVE_SCHEMA)
    a, b = f"{scratch}/a", f"{scratch}/b"
    merges.merge_silver(spark, a, silver_ops.standardize_history(hist))
    merges.merge_silver(spark, a, silver_ops.standardize_live(live))
    merges.merge_silver(spark, b, silver_ops.standardize_live(live))
    merges.merge_silver(spark, b, silver_ops.standardize_history(hist))
    merges.merge_silver(spark, b, silver_ops.standardize_history(hist))
    want = sorted(silver_ops.silver(live, hist).collect())
    assert sorted(merges.read_silver(spark, a).collect()) == want
    assert sorted(merges.read_silver(spark, b).collect()) == want


def test_gold_stream_absorbs_late_quotes(spark, scratch):
    start = dt.datetime(2025, 12, 28)
    hist = spark.createDataFrame([("aaa", start + dt.timedelta(hours=i), float(i), None) for i in range(60)],
                                 HISTORY_QUOTES_SCHEMA)
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def live_rows(hours, price):
        return spark.createDataFrame(
            [("aaa", price, 0.0, 0.0, int((start + dt.timedelta(hours=h, minutes=30)
                                           - dt.datetime(1970, 1, 1)).total_seconds()), 2025, 12, 31, 0)
             for h in hours], LIVE_SCHEMA)

    land(live_rows([50, 51], 100.0), landing, "b1")
    out = f"{scratch}/out"
    as_of = "2026-01-01 00:00:00"
    gold_stream.incremental_gold(spark, hist, landing, out, as_of, max_files_per_trigger=1)
    land(live_rows([10], 500.0), landing, "b2")
    gold_stream.incremental_gold(spark, hist, landing, out, as_of, max_files_per_trigger=1)
    got = gold_stream.incremental_gold(spark, hist, landing, out, as_of, max_files_per_trigger=1)
    all_live = live_rows([50, 51], 100.0).unionByName(live_rows([10], 500.0))
    want = gold_ops.gold(silver_ops.silver(all_live, hist), as_of)
    assert sorted(got.collect()) == sorted(want.collect())


def test_refresh_leaves_gold_untouched_when_silver_fails(spark, scratch):
    t = dt.datetime(2025, 12, 30)
    good = spark.createDataFrame([("aaa", 1.0, None, t, "live")],
                                 "coin_id string, price double, market_cap double, observed_at timestamp_ntz, "
                                 "data_source string")
    report = layers.refresh_gold(good, "2026-01-01 00:00:00", "test_gold", f"{scratch}/gold")
    assert all(r.gold_written for r in report.collect())
    before = sorted(spark.table("test_gold").collect())
    bad = good.unionByName(good.withColumn("price", F.lit(None).cast("double")))
    report = {(r.model, r.column_name): (r.failures, r.gold_written) for r in
              layers.refresh_gold(bad, "2026-01-01 00:00:00", "test_gold", f"{scratch}/gold").collect()}
    assert report[("silver", "price")] == (1, False)
    assert sorted(spark.table("test_gold").collect()) == before


def test_payloads_to_gold_equals_gold_over_flattened_payloads(spark, sf001, scratch):
    from quotelake.plans import ingest
    live = ingest.snapshot_rows(spark, sf001).drop("payload_id")
    want = gold_ops.gold(silver_ops.silver(live, ingest.backfill_extract(spark, sf001)), "2026-01-01 00:00:00")
    got = layers.payloads_to_gold(spark, sf001, table="test_gold_e2e", out=f"{scratch}/out")
    assert sorted(got.collect()) == sorted(want.collect())


def test_repair_appends_only_lost_quotes_and_only_once(spark, scratch):
    from quotelake.plans import ingest
    t = dt.datetime(2025, 3, 1, 10, 11)
    body = '{"aaa":{"usd":1,"last_updated_at":50},"bbb":{"usd":2,"last_updated_at":50}}'
    payloads = spark.createDataFrame([snapshot(1, t, 200, body), snapshot(2, t, 200, body.replace('"usd":2', '"usd":9')),
                                      snapshot(3, t, 429, body)], SNAPSHOT_SCHEMA)
    live = spark.createDataFrame([("aaa", 7.0, 0.0, 0.0, 50, 2025, 3, 1, 10)], LIVE_SCHEMA)
    for _ in range(2):
        got = ingest.repair_live(live, payloads, f"{scratch}/live").collect()
        assert [(r.payload_id, r.coin_id, r.price, r.timestamp, r.hour) for r in got] == [(1, "bbb", 2.0, 50, 10)]


def test_gold_stream_reads_old_months_for_sparse_assets(spark, scratch):
    as_of = dt.datetime(2026, 1, 1)
    epoch = dt.datetime(1970, 1, 1)
    # "sparse" has one history point a month, so its recent averages need old months.
    hist = spark.createDataFrame([("sparse", as_of - dt.timedelta(days=30 * k + 2), float(k), None)
                                  for k in range(30)], HISTORY_QUOTES_SCHEMA)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    live = spark.createDataFrame(
        [("sparse", 50.0, 0.0, 0.0, int((as_of - dt.timedelta(hours=5) - epoch).total_seconds()), 2025, 12, 31, 19)],
        LIVE_SCHEMA)
    land(live, landing, "b1")
    got = gold_stream.incremental_gold(spark, hist, landing, f"{scratch}/out", as_of)
    want = gold_ops.gold(silver_ops.silver(live, hist), as_of)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 2


def test_gold_stream_recovers_from_a_stop_before_gold_and_follows_as_of(spark, scratch, monkeypatch):
    as_of = dt.datetime(2026, 1, 1)
    history = spark.createDataFrame([("old", as_of - dt.timedelta(days=6), 1.0, None), ("new", as_of, 2.0, None)],
                                    "coin_id string, timestamp timestamp_ntz, price_usd double, market_cap double")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    spark.createDataFrame([("live", 3.0, 0.0, 0.0, int((as_of - dt.datetime(1970, 1, 1)).total_seconds()), 2026, 1, 1, 0)],
                          LIVE_SCHEMA).coalesce(1).write.parquet(landing)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(gold_stream, "rebuild_gold", stop)
        with pytest.raises(RuntimeError):
            gold_stream.incremental_gold(spark, history, landing, out, as_of)
    got = gold_stream.incremental_gold(spark, history, landing, out, as_of)
    assert {row["coin_id"] for row in got.collect()} == {"old", "new", "live"}
    later = gold_stream.incremental_gold(spark, history, landing, out, as_of + dt.timedelta(days=3))
    assert {row["coin_id"] for row in later.collect()} == {"new", "live"}


def test_compaction_takes_each_landed_file_once(spark, scratch):
    early = [("aaa", 1.0, 2.0, 3.0, 0, 2024, 1, 2, hour) for hour in (1, 1, 2, 3)]
    late = [("aaa", 5.0, 2.0, 3.0, 7, 2024, 1, 2, 2), ("", None, None, None, 8, 2024, 1, 10, 0)]

    def land_rows(rows):
        for row in rows:
            spark.createDataFrame([row], LIVE_SCHEMA).write.mode("append").partitionBy("year", "month", "day", "hour").parquet(f"{scratch}/landing")

    def stored(**days):
        return sorted(map(tuple, compaction.read_compacted(spark, f"{scratch}/out", **days).collect()))

    land_rows(early)
    compaction.compact_live(spark, f"{scratch}/landing", f"{scratch}/out")
    assert stored() == early
    land_rows(late)
    for _ in range(2):
        compaction.compact_live(spark, f"{scratch}/landing", f"{scratch}/out")
        assert stored() == sorted(early + late)
    # A stream that stopped before noting its last batch sends that batch again.
    again = spark.createDataFrame(late, LIVE_SCHEMA)
    keyed_store.add_batch(spark, f"{scratch}/out/quotes", compaction.QUOTES, again, compaction.ingest_day(), 1)
    assert stored() == sorted(early + late)
    assert stored(since=dt.date(2024, 1, 3)) == late[1:]
    files = compaction.read_compacted(spark, f"{scratch}/out", until=dt.date(2024, 1, 2)).inputFiles()
    assert len(files) < len(early) and all("part=2024-01-02" in name for name in files)
