"""Payload parsing checked against a plain Python reading of every landed payload."""

import datetime as dt
import json
import os

import duckdb
import pytest

from quotelake.operators import history, quality, snapshots
from quotelake.sources import tables

METRICS = ["usd", "usd_market_cap", "usd_24h_vol", "last_updated_at"]
EPOCH = dt.datetime(1970, 1, 1)


def data_dirs(root):
    for name in ("sf0.01", "odd"):
        path = os.path.join(root, name)
        if not os.path.isdir(path):
            path = os.path.join(os.path.dirname(root.rstrip("/")), name)
        if os.path.isdir(path):
            yield path


def py_snapshot_status(status, body):
    if status != 200:
        return "http_error"
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if not obj:
        return "empty"
    for value in obj.values():
        if not isinstance(value, dict):
            return "bad_metric"
        for key in METRICS:
            if key in value:
                x = value[key]
                if x is None or isinstance(x, (dict, list, bool)):
                    return "bad_metric"
                try:
                    float(x)
                except ValueError:
                    return "bad_metric"
    return "ok"


@pytest.mark.parametrize("which", [0, 1])
def test_snapshot_status_and_rows(spark, data_root, which):
    dirs = list(data_dirs(data_root))
    if which >= len(dirs):
        pytest.skip("no such data folder")
    d = dirs[which]
    rows = duckdb.connect().execute(
        f"SELECT payload_id, http_status, body, fetched_at FROM '{d}/snapshot_payloads.parquet'").fetchall()
    want_status, want_rows = {}, {}
    for pid, status, body, fetched in rows:
        want_status[pid] = py_snapshot_status(status, body)
        if want_status[pid] == "ok":
            for coin, m in json.loads(body).items():
                want_rows[(pid, coin)] = (float(m.get("usd", 0)), float(m.get("usd_market_cap", 0)),
                                          float(m.get("usd_24h_vol", 0)), int(float(m.get("last_updated_at", 0))),
                                          fetched.year, fetched.month, fetched.day, fetched.hour)
    classified = snapshots.classify_snapshots(tables.snapshot_payloads(spark, d))
    got_status = {r.payload_id: r.status for r in classified.select("payload_id", "status").collect()}
    assert got_status == want_status
    got_rows = {(r.payload_id, r.coin_id): (r.price, r.market_cap, r.total_volume, r.timestamp,
                                            r.year, r.month, r.day, r.hour)
                for r in snapshots.flatten_snapshots(classified).collect()}
    assert got_rows == want_rows


@pytest.mark.parametrize("which", [0, 1])
def test_history_backfill_rows(spark, data_root, which):
    dirs = list(data_dirs(data_root))
    if which >= len(dirs):
        pytest.skip("no such data folder")
    d = dirs[which]
    rows = duckdb.connect().execute(
        f"SELECT payload_id, coin_id, chunk_no, http_status, body FROM '{d}/history_payloads.parquet'").fetchall()
    want_status, best = {}, {}
    for pid, coin, chunk, status, body in rows:
        if status != 200:
            want_status[pid] = "http_error"
            continue
        try:
            obj = json.loads(body)
        except (TypeError, ValueError):
            want_status[pid] = "malformed"
            continue
        if not isinstance(obj, dict):
            want_status[pid] = "malformed"
            continue
        want_status[pid] = "ok" if obj else "empty"
        caps = {p[0]: p[1] for p in obj.get("market_caps", [])}
        for pos, (ms, price) in enumerate(obj.get("prices", [])):
            key = (coin, int(ms))
            cand = ((chunk, pid, pos), price, caps.get(ms))
            if key not in best or cand[0] < best[key][0]:
                best[key] = cand
    classified = history.classify_history(tables.history_payloads(spark, d))
    assert {r.payload_id: r.status for r in classified.collect()} == want_status
    got = {(r.coin_id, r.timestamp): (r.price_usd, r.market_cap)
           for r in history.backfill_rows(classified).collect()}
    want = {(c, EPOCH + dt.timedelta(milliseconds=ms)): (v[1], v[2]) for (c, ms), v in best.items()}
    assert got == want


def test_field_types_by_month(spark):
    """Made-up responses, some of them damaged on purpose."""
    bodies = [(1, 200, '{"a":{"usd":1,"usd":"2","Usd ":true,"usd_market_cap":null},"b":5,"c":"{\\"usd\\":1}"}'),
              (1, 200, '{"a":{"usd":1e-9,"usd_market_cap":{"x":1,"x":2},"usd_24h_vol":[],"last_updated_at":12,"\\ud800":0}}'),
              (2, 200, '{"a":{"usd":1}} left over'), (2, 500, '{"a":{"usd":1}}'), (2, 504, None), (2, 200, "{}")]
    payloads = spark.createDataFrame([(i, dt.datetime(2024, month, 9), status, body) for i, (month, status, body) in enumerate(bodies)],
                                     "payload_id long, fetched_at timestamp_ntz, http_status int, body string")
    got = snapshots.field_types(snapshots.classify_snapshots(payloads)).collect()
    assert {row["month"] for row in got} == {dt.date(2024, 1, 1)}
    assert {(row["field"], row["json_type"]): row["n_values"] for row in got} == {
        ("usd", "string"): 1, ("Usd ", "boolean"): 1, ("usd_market_cap", "null"): 1, ("usd_24h_vol", "absent"): 1,
        ("last_updated_at", "absent"): 1, ("usd", "number"): 1, ("usd_market_cap", "object"): 1, ("usd_24h_vol", "array"): 1,
        ("last_updated_at", "number"): 1, ("?", "number"): 1}


# Made up, each damaged on purpose: what follows the object could pass for further JSON.
LEFT_OVER = [',"b":2', ',"valid":1}x', ', {}', ']x', '}', ' x', ',"valid":1', '],[1']


def test_text_after_the_object_is_malformed(spark):
    bodies = ['{"a":{"usd":1}}' + rest for rest in LEFT_OVER] + ['{"a":{"usd":1}}', ' {"a":{"usd":1}}\n']
    live = spark.createDataFrame([(i, dt.datetime(2024, 1, 9), 200, body) for i, body in enumerate(bodies)],
                                 "payload_id long, fetched_at timestamp_ntz, http_status int, body string")
    classified = snapshots.classify_snapshots(live)
    want = ["malformed"] * len(LEFT_OVER) + ["ok", "ok"]
    assert [row.status for row in classified.orderBy("payload_id").collect()] == want
    assert snapshots.field_types(classified).where("field = 'usd'").first()["n_values"] == 2
    ranges = spark.createDataFrame([(i, "a", 0, 200, '{"prices":[[1,2]]}' + body[15:]) for i, body in enumerate(bodies[:-1])],
                                   "payload_id long, coin_id string, chunk_no int, http_status int, body string")
    assert [row.status for row in history.classify_history(ranges).orderBy("payload_id").collect()] == want[:-1]


def test_caps_join_prices_of_the_same_response_and_instant(spark):
    """Made-up series with stray elements, repeated instants and a cap without a price."""
    bodies = ['{"prices":[[1000,5],7,[2000,"6.5"],[2000,8],null],"market_caps":[[1000,50],[1000,51],[3000,9],{"x":1}]}',
              '{"prices":[[1000,1]],"market_caps":[[2000,2]]}', '{"prices":[[1000,3]]}']
    ranges = spark.createDataFrame([(i, "a", i, 200, body) for i, body in enumerate(bodies)],
                                   "payload_id long, coin_id string, chunk_no int, http_status int, body string")
    classified = history.classify_history(ranges)
    assert [(r.n_prices, r.n_caps) for r in classified.orderBy("payload_id").collect()] == [(5, 4), (1, 1), (1, 0)]
    got = history.attach_caps(history.price_points(classified), history.cap_points(classified))
    assert {(r.payload_id, r.pos): (r.ts_ms, r.value, r.market_cap) for r in got.collect()} == {
        (0, 0): (1000, 5.0, 51.0), (0, 1): (None, None, None), (0, 2): (2000, 6.5, None), (0, 3): (2000, 8.0, None), (0, 4): (None, None, None),
        (1, 0): (1000, 1.0, None), (2, 0): (1000, 3.0, None)}


def test_profile_counts_rows_and_columns(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), (None, None)], "coin_id string, price double")
    assert [tuple(row) for row in quality.profile(rows).collect()] == [(3, 2)]
    assert [tuple(row) for row in quality.profile(rows.limit(0)).collect()] == [(0, 2)]
