"""Silence alerts and response deduplication, cut into batches and restarted at random, against plain loops."""

import datetime as dt
import os
import random
import uuid

import pytest

from quotelake.sources.schemas import LIVE_QUOTES, SNAPSHOT_PAYLOADS
from quotelake.streaming import dedup, silence

START = dt.datetime(2025, 3, 1)


def land(spark, rows, schema, folder, at):
    """One landed file; files are read in the order of their times."""
    path = f"{folder}/{at:03d}.parquet"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_700_000_000 + at, 1_700_000_000 + at))


def quotes(hours):
    """Made-up quotes of assets by ingest hour, in order."""
    rows = []
    for hour, coin in sorted(hours, key=lambda one: one[0]):
        at = START + dt.timedelta(hours=hour)
        rows.append((coin, 1.0, 0.0, 0.0, 0, at.year, at.month, at.day, at.hour))
    return rows


def silences(hours):
    clock = max(hour for hour, _ in hours)
    out = []
    for coin in {coin for _, coin in hours}:
        seen = sorted({hour for hour, name in hours if name == coin})
        for hour, following in zip(seen, [*seen[1:], clock]):
            if following - hour >= 24:
                out.append((coin, START + dt.timedelta(hours=hour), START + dt.timedelta(hours=hour + 24)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_one_alert_per_silence(spark, scratch, seed):
    rng = random.Random(seed)
    hours = [(hour, "steady") for hour in range(0, 200, 5)] + [(0, "once"), (0, "Once"), (10, "edge"), (34, "edge"), (57, "edge"), (199, "new")]
    hours += [(rng.randint(0, 170), f"rare{i % 3}") for i in range(18)]
    rows = quotes(hours + hours[:9])
    out, landing = (f"{scratch}/{uuid.uuid4().hex}" for _ in range(2))
    cuts = sorted(rng.sample(range(1, len(rows)), 5))
    for at, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        land(spark, rows[a:b], LIVE_QUOTES, landing, at)
        if at in (1, 3, 5):  # some runs find two new files, and each run restarts the stream
            got = silence.watch_assets(spark, f"{landing}/*", out, max_files_per_trigger=1)
            clock = [hour for hour in hours if START + dt.timedelta(hours=hour[0]) <= dt.datetime(*rows[b - 1][5:9])]
            assert sorted(map(tuple, got.collect())) == silences(clock)
    assert sorted(map(tuple, silence.watch_assets(spark, f"{landing}/*", out).collect())) == silences(hours)


def test_responses_pass_once(spark, scratch):
    rng = random.Random(4)
    distinct = [(START + dt.timedelta(hours=i // 2), status, body) for i in range(60)
                for status, body in ((200, f'{{"a":{i % 5}}}'), (200, f'{{"a":{i % 5}}} '), (504, None))] + [(None, None, None)]
    landed = distinct * 2 + rng.sample(distinct, 40)
    rng.shuffle(landed)
    rows = [(number, *response) for number, response in enumerate(landed)]
    want = {}
    for number, *response in rows:
        want.setdefault(tuple(response), number)
    out, landing = (f"{scratch}/{uuid.uuid4().hex}" for _ in range(2))
    for at in range(4):
        land(spark, rows[at * 100:(at + 1) * 100 if at < 3 else None], SNAPSHOT_PAYLOADS, landing, at)
        if at != 1:
            got = dedup.dedup_responses(spark, f"{landing}/*", out, max_files_per_trigger=1)
    assert {tuple(row)[1:]: row[0] for row in got.collect()} == want and got.count() == len(want)
    again = spark.createDataFrame(rows[300:], SNAPSHOT_PAYLOADS)
    dedup.pass_new(again, 3, out)  # as after a failure between the write and the end of the batch
    assert {row[0] for row in dedup.read_passed(spark, out).collect()} == set(want.values())


def test_nothing_landed(spark, scratch):
    landing, out = f"{scratch}/empty", f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(landing)
    assert dedup.dedup_responses(spark, landing, f"{out}/a").count() == silence.watch_assets(spark, landing, f"{out}/b").count() == 0
