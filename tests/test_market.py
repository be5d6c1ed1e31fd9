"""Market-wide measures, gap repairs and the quarantine against plain loops over small rows made up for the tests."""

import datetime as dt
import random
import statistics
import time

import pytest

from quotelake.operators import gold, market, planning, quarantine
from quotelake.plans import market as jobs

SCHEMA = "coin_id string, price double, market_cap double, observed_at timestamp_ntz, data_source string"
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
START, END = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 25)
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = {("odd", dt.datetime(1970, 1, 1)): (5.0, 1.0), ("odd", START + HOUR): (0.0, 3.0), ("odd", START + 2 * HOUR): (None, None),
           ("odd", START + 3 * HOUR): (NAN, NAN), ("odd", START + 4 * HOUR): (INF, INF), ("odd", START + 5 * HOUR): (7.0, 0.0),
           ("rising", START): (1.0, 1.0), ("rising", START + DAY): (1.0, 1.0), ("rising", START + 2 * DAY): (2.0, 1.0)}
    for coin, minutes, first, last in (("dense", 40, START - DAY, END), ("twin", 90, START, END), ("joins", 200, START + 5 * DAY, END),
                                       ("leaves", 200, START, START + 9 * DAY), ("rare", 2500, START, END)):
        at = first
        while at < last:
            price = float(rnd.randint(8, 14)) * (rnd.choice([1, 1, 0.2, 4]) if rnd.random() < 0.1 else 1)
            out[coin, at] = (price, rnd.choice([None, 0.0, NAN, rnd.uniform(1, 9), rnd.uniform(1, 9), rnd.uniform(1, 9)]))
            at += dt.timedelta(minutes=rnd.randint(1, 2 * minutes))
    return [(coin, *values, at, "live") for (coin, at), values in sorted(out.items())]


@pytest.fixture(scope="module")
def silver(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def real(value):
    return value is not None and 0 < value < INF


def local_day(at):
    return (at + HOUR).date()


def closes(rows, wanted):
    """Last wanted row of each asset and local day."""
    return {(row[0], local_day(row[3])): row for row in rows if wanted(row) and row[3].year > 1970}


def changes(rows):
    last = closes(rows, lambda row: real(row[1]))
    return {(coin, day): (row[1] / last[coin, day - DAY][1] - 1) * 100 for (coin, day), row in last.items() if (coin, day - DAY) in last}


def test_index(silver, rows):
    last, level = closes(rows, lambda row: real(row[1]) and real(row[2])), 100.0
    got = sorted(market.index(silver, START.date(), END.date() + 3 * DAY).collect())
    assert [row.day for row in got] == [START.date() + i * DAY for i in range(28)]
    for row in got:
        pairs = [(last[coin, row.day - DAY], one) for (coin, day), one in last.items() if day == row.day and (coin, day - DAY) in last]
        weight = sum(before[2] for before, _ in pairs)
        change = sum((one[1] / before[1] - 1) * before[2] for before, one in pairs) / weight * 100 if pairs else 0
        level *= 1 + change / 100 if row.day > START.date() else 1
        assert (row.n_assets, row.return_pct, row.index_value) == (len(pairs), pytest.approx(change), pytest.approx(level))


def test_daily_report(spark, silver, rows):
    quotes = [("a", 100, 5.0), ("a", 90_000, 7.0), ("a", 90_000, 8.0), ("a", 90_001, 0.0), ("b", 90_000, NAN), ("b", 89_000, 1.0)]
    first = int((START - dt.datetime(1970, 1, 1)).total_seconds())
    live = spark.createDataFrame([(coin, first + at, volume) for coin, at, volume in quotes], "coin_id string, timestamp long, total_volume double")
    caps, moved = closes(rows, lambda row: real(row[2])), changes(rows)
    got = sorted(market.daily_report(silver, live, START.date(), END.date() + 3 * DAY).collect())
    assert [row.total_volume for row in got[:3]] == [5.0, 9.0, 0.0] and len(got) == 28
    for row in got:
        today = [(change, coin) for (coin, day), change in moved.items() if day == row.day]
        assert row.total_cap == pytest.approx(sum(one[2] for (_, day), one in caps.items() if day == row.day))
        assert (row.n_up, row.n_down, row.n_flat) == tuple(sum(map(test, today)) for test in (
            lambda move: move[0] > 0, lambda move: move[0] < 0, lambda move: move[0] == 0))
        best, worst = (min(today, key=lambda move: (-move[0], move[1])), min(today)) if today else ((None, None), (None, None))
        assert (row.best_pct, row.best_coin, row.worst_pct, row.worst_coin) == (*best, *worst)


def test_drawdowns(silver, rows):
    got = {row.coin_id: row for row in market.drawdowns(silver).collect()}
    assert set(got) == {row[0] for row in rows}
    for coin, row in got.items():
        seen = [(at + HOUR, price) for name, price, _, at, _ in rows if name == coin and real(price) and at.year > 1970]
        falls = [((price / max(p for _, p in seen[:i + 1]) - 1) * 100, i) for i, (_, price) in enumerate(seen)]
        pct, low = min(falls)
        want = (None,) * 5
        if pct < 0:
            peak = max(p for _, p in seen[:low])
            want = (max(t for t, p in seen[:low] if p == peak), peak, *seen[low], next((t for t, p in seen[low:] if p >= peak), None))
        assert tuple(row)[1:] == (pct, *want)
    assert got["rising"].max_drawdown_pct == 0 and got["dense"].max_drawdown_pct < -50


def test_expected_moves_rest_on_earlier_days(silver, rows):
    moved = {key: abs(change) for key, change in changes(rows).items()}
    first = START.date() + 4 * DAY
    got = {(row.coin_id, row.day): tuple(row)[2:] for row in market.expected_moves(silver, first, END.date(), recent=6).collect()}
    want = {}
    for coin in {coin for coin, _ in moved}:
        for day in (first + i * DAY for i in range(21)):
            past = [change for (name, at), change in sorted(moved.items()) if name == coin and at < day]
            if past:
                want[coin, day] = (pytest.approx(statistics.median(past[-6:])), moved.get((coin, day - DAY)), moved.get((coin, day)))
    assert got == want


def test_ranges_cover_every_gap_once(spark):
    rnd, gaps = random.Random(2), []
    for coin, longest in (("short", 60), ("long", 900), ("one", 5000)):
        at = START
        for _ in range(1 if coin == "one" else 60):
            start = at + rnd.randint(1, 200) * HOUR
            at = start + rnd.randint(3, longest) * HOUR if coin != "one" else start + longest * HOUR
            gaps.append((coin, start, at))
    got = planning.fill_gaps(spark.createDataFrame(gaps, "coin_id string, gap_start timestamp_ntz, gap_end timestamp_ntz"), days=10).collect()
    for coin in ("short", "long", "one"):
        hours = [start + i * HOUR for name, start, end in gaps if name == coin for i in range((end - start) // HOUR)]
        want, left = [], hours
        while left:  # hour by hour: take all that the next range can reach
            inside = [hour for hour in left if hour < left[0] + 10 * DAY]
            n = sum(name == coin and start <= inside[-1] and end > inside[0] for name, start, end in gaps)
            want.append((coin, inside[0], inside[-1] + HOUR, n, float(len(inside))))
            left = left[len(inside):]
        assert sorted(tuple(row) for row in got if row.coin_id == coin) == want


def reasons(rows):
    out = {}
    for coin, price, _, at, _ in rows:
        near = [p for name, p, _, t, _ in rows if name == coin and t != at and abs(t - at) <= 12 * HOUR and real(p) and t.year > 1970]
        if at.year == 1970:
            out[coin, at] = "no_time"
        elif not real(price):
            out[coin, at] = "no_price"
        elif len(near) > 2 and not statistics.median(near) / 2 <= price <= statistics.median(near) * 2:
            out[coin, at] = "spike"
    return out


def test_suspicious_quotes(silver, rows):
    want = reasons(rows)
    got = quarantine.suspicious(silver).collect()
    assert len(got) == len(want) and {(row.coin_id, row.observed_at): row.reason for row in got} == want
    assert set(want.values()) == {"no_time", "no_price", "spike"}


def test_gold_is_built_from_trusted_quotes(spark, sf001, scratch):
    as_of = "2025-12-31 00:00:00"
    aside = {(row.coin_id, row.observed_at) for row in jobs.quote_quarantine(spark, sf001, as_of, "trusted_gold", scratch).collect()}
    silver = jobs.silver_rows(spark, sf001)
    trusted = spark.createDataFrame([row for row in silver.collect() if (row.coin_id, row.observed_at) not in aside], silver.schema)
    want = {(row.coin_id, row.observed_at): row for row in gold.gold(trusted, as_of).collect()}
    got = spark.table("trusted_gold").collect()
    assert len(got) == len(want) > 0
    for row in got:
        assert row.moving_avg_24h == pytest.approx(want[row.coin_id, row.observed_at].moving_avg_24h)


def test_spikes_among_many_quotes_are_found_quickly(spark):
    quotes = spark.range(60_000).selectExpr(
        "'busy' AS coin_id", "if(id = 30000, 5.0D, 1.0D) AS price", "1.0D AS market_cap",
        "timestamp_ntz'2025-03-05 00:00:00' + make_dt_interval(0, 0, 0, id) AS observed_at", "'live' AS data_source")
    start = time.monotonic()
    assert [(row.price, row.reason) for row in quarantine.suspicious(quotes).collect()] == [(5.0, "spike")]
    assert time.monotonic() - start < 60
