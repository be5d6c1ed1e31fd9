"""Price series and risk measures against plain loops over small rows made up for the tests."""

import datetime as dt
import math
import random
import statistics

import pytest

from quotelake.operators import series, summaries

SCHEMA = "coin_id string, price double, market_cap double, observed_at timestamp_ntz, data_source string"
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
START, END = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 20)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = {("odd", dt.datetime(1970, 1, 1)): 5.0, ("odd", START + HOUR): 0.0, ("odd", START + 2 * HOUR): None,
           ("odd", START + 3 * HOUR): float("nan"), ("odd", START + 4 * HOUR): 7.0, ("ended", START - DAY): 3.0}
    for coin, gap in (("dense", 20), ("hourly", 60), ("rare", 3000)):
        at = START - 2 * DAY
        while at < END + DAY:
            out[coin, at] = rnd.uniform(1, 9)
            at += dt.timedelta(minutes=gap if coin == "hourly" else rnd.randint(1, 2 * gap))
    return [(coin, price, price and price * 10, at, "live") for (coin, at), price in out.items()]


@pytest.fixture(scope="module")
def silver(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prices(rows):
    out = {}
    for coin, price, _, at, _ in sorted(rows, key=lambda row: row[3]):
        if price and price == price and at.year > 1970:
            out.setdefault(coin, []).append((at, price))
    return out


def test_hourly_grid(silver, prices):
    want = {}
    for coin, seen in prices.items():
        for hour in (START + i * HOUR for i in range(19 * 24 + 1)):
            past = [one for one in seen if one[0] <= hour]
            if past and hour <= seen[-1][0]:
                want[coin, hour] = (past[-1][1], past[-1][0], hour - past[-1][0] >= HOUR)
    got = series.hourly_grid(silver, START, END).collect()
    assert len(got) == len(want)
    assert {(r.coin_id, r.hour): (r.price, r.source_observed_at, r.is_carried) for r in got} == want


def test_change_24h(silver, prices):
    got = {(r.coin_id, r.observed_at - HOUR): r for r in series.change_24h(silver).collect()}
    assert len(got) == sum(map(len, prices.values()))
    for coin, seen in prices.items():
        for at, price in seen:
            r, old = got[coin, at], [one for one in seen if one[0] <= at - DAY]
            assert r.mean_24h == pytest.approx(statistics.fmean(p for t, p in seen if at - DAY < t <= at))
            assert (r.price_24h_ago, r.observed_24h_ago) == ((old[-1][1], old[-1][0] + HOUR) if old else (None, None))
            assert r.change_pct == (pytest.approx((price / old[-1][1] - 1) * 100) if old else None)


def closes(seen, size):
    """Last price by number of the local hour or day."""
    return {(at + HOUR - dt.datetime(1970, 1, 1)) // size: price for at, price in seen}


def test_volatility(silver, prices):
    got = {(r.coin_id, (r.hour - dt.datetime(1970, 1, 1)) // HOUR): r for r in series.volatility(silver).collect()}
    for coin, seen in prices.items():
        last = closes(seen, HOUR)
        change = {n: (p / last[n - 1] - 1) * 100 for n, p in last.items() if n - 1 in last}
        for n, price in last.items():
            recent, r = [v for m, v in change.items() if n - 168 < m <= n], got.pop((coin, n))
            assert (r.price, r.n_returns) == (price, len(recent))
            assert r.return_pct == (pytest.approx(change[n]) if n in change else None)
            assert r.volatility_7d == (pytest.approx(statistics.stdev(recent)) if len(recent) > 1 else None)
    assert not got


def test_correlations(silver, prices):
    change = {}
    for coin, seen in prices.items():
        last = closes(seen, DAY)
        change[coin] = {n: p / last[n - 1] - 1 for n, p in last.items() if n - 1 in last}
    want = {}
    for a in change:
        for b in change:
            days = sorted(change[a].keys() & change[b].keys())
            if a < b and len(days) > 1:
                want[a, b] = (len(days), pytest.approx(statistics.correlation([change[a][d] for d in days], [change[b][d] for d in days])))
    assert want and {(r.coin_a, r.coin_b): (r.n_days, r.correlation) for r in series.correlations(silver).collect()} == want


def test_dominance(silver, rows):
    want = {}
    for end in (START + i * DAY for i in range(1, 20)):
        caps = {coin: cap for coin, _, cap, at, _ in sorted(rows, key=lambda row: row[3])
                if cap and cap == cap and end - 7 * DAY <= at < end}
        for coin, cap in caps.items():
            rank = 1 + sum(other > cap for other in caps.values())
            want[end, coin] = (cap, pytest.approx(cap / sum(caps.values()) * 100), rank)
    got = {(r.day_end, r.coin_id): (r.market_cap, r.share_pct, r.cap_rank) for r in series.dominance(silver, START + DAY, END).collect()}
    assert got == want


def test_ewma_volatility(silver, prices):
    got = {(r.coin_id, (r.hour - dt.datetime(1970, 1, 1)) // HOUR): r for r in series.ewma_volatility(silver, block=5).collect()}
    for coin, seen in prices.items():
        last, variance = closes(seen, HOUR), None
        for n in sorted(last):
            if n - 1 in last:
                change = (last[n] / last[n - 1] - 1) * 100
                variance = change ** 2 if variance is None else 0.94 * variance + 0.06 * change ** 2
                r = got.pop((coin, n))
                assert (r.return_pct, r.ewma_variance, r.ewma_volatility) == pytest.approx((change, variance, math.sqrt(variance)), rel=1e-11)
    assert not got


def test_candles(silver, prices):
    def start(at, grain):
        day = at.replace(hour=0, minute=0, second=0, microsecond=0)
        return {"hour": day + at.hour * HOUR, "day": day, "week": day - at.weekday() * DAY, "month": day.replace(day=1)}[grain]
    want = {}
    for coin, seen in prices.items():
        for grain in ("hour", "day", "week", "month"):
            for at, price in seen:
                want.setdefault((coin, grain, start(at + HOUR, grain)), []).append(price)
    got = {(r.coin_id, r.grain, r.period_start): (r.open, r.high, r.low, r.close, r.n_rows) for r in series.candles(silver).collect()}
    assert got == {key: (p[0], max(p), min(p), p[-1], len(p)) for key, p in want.items()}


def test_quantiles_of_spans_come_from_daily_summaries(spark, silver, prices, scratch):
    many = [("many", random.Random(i).lognormvariate(0, 2), 1.0, END - i * dt.timedelta(seconds=90), "live") for i in range(1, 30_001)]
    summaries.daily_summaries(silver.unionByName(spark.createDataFrame(many, SCHEMA))).write.parquet(f"{scratch}/days")
    stored = spark.read.parquet(f"{scratch}/days")
    assert stored.where("coin_id = 'many'").count() == 32
    got = {(r.coin_id, r.days): r for r in summaries.span_quantiles(stored, END, spans=(1, 7, 40)).collect()}
    for coin, seen in (prices | {"many": [(at, price) for _, price, _, at, _ in many]}).items():
        for days in (1, 7, 40):
            span = sorted(price for at, price in seen if END - days * DAY <= at < END)
            if not span:
                assert (coin, days) not in got
                continue
            r = got.pop((coin, days))
            assert r.n == len(span)
            for q, price in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                ranks = [rank for rank, value in enumerate(span, 1) if value == price]
                assert min(abs(rank - q * len(span)) for rank in ranks) <= 0.01 * len(span) + 1
    assert not got
    with pytest.raises(ValueError):
        summaries.span_quantiles(stored, END + HOUR)
