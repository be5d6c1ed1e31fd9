"""Reports without reference SQL, checked against exact answers computed here."""

import collections
import json
import math
import os

import pytest

from quotelake.plans import audits, ingest
from quotelake.plans.reference_sql import reference_sql

from helpers import add_layers, duck


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_assets_daily_within_bounds(spark, d):
    exact = dict(duck(d).execute(
        "SELECT make_date(year, month, day), count(DISTINCT coin_id) FROM live_quotes GROUP BY 1").fetchall())
    got = {r.day: r.n_assets_approx for r in audits.approx_distinct_assets_daily(spark, d).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert math.floor(n * 0.95) <= got[day] <= math.ceil(n * 1.05)


def test_approx_top_quoted_assets_within_bounds(spark, d):
    con = duck(d)
    total = con.execute("SELECT count(*) FROM live_quotes").fetchall()[0][0]
    exact = dict(con.execute("SELECT coin_id, count(*) FROM live_quotes GROUP BY 1").fetchall())
    got = {r.coin_id: r.n_rows_approx for r in audits.approx_top_quoted_assets(spark, d).collect()}
    heavy = {c for c, n in exact.items() if n > 0.05 * total}
    assert heavy <= got.keys()
    assert len(got) <= max(10, len(heavy))
    for coin, n in got.items():
        assert abs(n - exact[coin]) <= 0.01 * total


def test_approx_deviation_quantiles_pick_values_near_the_rank(spark, d):
    rows = add_layers(duck(d)).execute(
        f"SELECT coin_id, pct_change_24h FROM ({reference_sql('full_history_metrics')}) m "
        "WHERE pct_change_24h IS NOT NULL").fetchall()
    values = collections.defaultdict(list)
    for coin, v in rows:
        values[coin].append(v)
    got = {r.coin_id: r for r in audits.approx_deviation_quantiles(spark, d).collect()}
    assert got.keys() == values.keys()
    for coin, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[coin].n == n
        for q, est in ((0.05, got[coin].p05), (0.5, got[coin].p50), (0.95, got[coin].p95)):
            target = math.ceil(q * n)
            allowed = [vs[r - 1] for r in range(1, n + 1) if abs(r - target) <= 0.01 * n]
            assert any(math.isclose(est, a, rel_tol=1e-9, abs_tol=1e-12) for a in allowed)


def _history_status(status, body):
    if status != 200:
        return "http_error"
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    return "ok" if obj else "empty"


def test_payload_failure_summary_counts(spark, d):
    status = {r.payload_id: r.status for r in ingest.snapshot_payload_status(spark, d).collect()}
    con = duck(d)
    want = collections.Counter()
    for pid, fetched in con.execute("SELECT payload_id, fetched_at FROM snapshot_payloads").fetchall():
        want[("snapshot", fetched.date(), status[pid])] += 1
    for st, body in con.execute("SELECT http_status, body FROM history_payloads").fetchall():
        want[("history", None, _history_status(st, body))] += 1
    got = {(r.kind, r.day, r.status): r.n_payloads for r in ingest.payload_failure_summary(spark, d).collect()}
    assert got == dict(want)


def test_backfill_retry_plan(spark, d):
    con = duck(d)
    tracked = [r[0] for r in con.execute("SELECT coin_id FROM tracked_assets").fetchall()]
    attempts = collections.defaultdict(list)
    for pid, coin, chunk, st, body in con.execute(
            "SELECT payload_id, coin_id, chunk_no, http_status, body FROM history_payloads").fetchall():
        attempts[(coin, chunk)].append((pid, _history_status(st, body)))
    want = {}
    for coin in tracked:
        for chunk in range(4):
            tries = sorted(attempts.get((coin, chunk), []))
            if not any(s == "ok" for _, s in tries):
                want[(coin, chunk)] = (len(tries), tries[-1][1] if tries else None)
    got = {(r.coin_id, r.chunk_no): (r.attempts, r.last_status)
           for r in ingest.backfill_retry_plan(spark, d).collect()}
    assert got == want


def test_history_points_count_every_pair(spark, d):
    want = collections.Counter()
    for pid, st, body in duck(d).execute("SELECT payload_id, http_status, body FROM history_payloads").fetchall():
        if _history_status(st, body) == "ok":
            obj = json.loads(body)
            want[(pid, "prices")] = len(obj.get("prices", []))
            want[(pid, "market_caps")] = len(obj.get("market_caps", []))
    got = collections.Counter((r.payload_id, r.series) for r in ingest.history_points(spark, d).collect())
    assert +got == +want
