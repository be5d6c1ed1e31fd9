"""Price regimes, similar weeks, asset trees and outages against plain searches over small made-up data."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from quotelake.operators import outages

START, HOUR = dt.datetime(2025, 1, 1), dt.timedelta(hours=1)


def cost(values, cuts, penalty):
    parts = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
    return sum(penalty + sum((x - sum(part) / len(part)) ** 2 for x in part) for part in parts)


def warped(a, b, shifted):
    """The plain recursion over all cells."""
    best = {(-1, -1): 0.0}
    for i in range(len(a)):
        for j in range(len(b)):
            if abs(i - j) <= shifted:
                best[i, j] = abs(a[i] - b[j]) + min(best.get(cell, math.inf) for cell in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return best[len(a) - 1, len(b) - 1]


@pytest.mark.parametrize("seed", range(4))
def test_outages_in_order_of_time(spark, seed):
    rng = random.Random(seed)
    statuses = ["http_error", "malformed", "bad_metric", "ok", "empty", "ok"]
    rows = [(START + dt.timedelta(minutes=rng.choice([rng.randint(0, 6000), 30 * rng.randint(0, 200)])), rng.choice(statuses)) for _ in range(150)]
    failed = sorted(row for row in rows if row[1] not in ("ok", "empty"))
    stretches = []
    for row in failed:
        if not stretches or row[0] - stretches[-1][-1][0] >= 2 * HOUR:
            stretches.append([])
        stretches[-1].append(row)
    want = []
    for stretch in stretches:
        start, end = stretch[0][0], stretch[-1][0]
        passed = sum(start <= at <= end for at, status in rows if status in ("ok", "empty"))
        want.append((start, end, len(stretch), *[sum(row[1] == status for row in stretch) for status in statuses[:3]], passed))
    df = spark.createDataFrame([*rows, (None, "malformed")], "fetched_at timestamp_ntz, status string")
    assert sorted(map(tuple, outages.outages(df).collect())) == want
    assert outages.outages(df.where("status = 'ok'")).count() == 0
