"""Properties over generated inputs (asset ids and prices are made up here)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import history, silver
from quotelake.operators.rolling import trailing_mean

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2025, 6, 1)
SILVER_SCHEMA = "coin_id string, price double, market_cap double, observed_at timestamp_ntz, data_source string"

prices = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 2.5, 10.0, -3.0]))
observations = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), prices,
              st.one_of(st.none(), st.sampled_from([1.0, 5.0])), st.sampled_from(["live", "historical"])),
    min_size=1, max_size=60)


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def to_rows(obs):
    return [(c, p, m, T0 + dt.timedelta(minutes=t), s) for c, t, p, m, s in obs]


@SETTINGS
@given(observations, st.randoms())
def test_silver_is_unique_idempotent_and_order_free(spark, obs, rnd):
    rows = to_rows(obs)
    once = silver.dedup_by_priority(spark.createDataFrame(rows, SILVER_SCHEMA))
    got = ordered(once.collect())
    assert len({(r.coin_id, r.observed_at) for r in got}) == len(got)
    assert ordered(silver.dedup_by_priority(once).collect()) == got
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    assert ordered(silver.dedup_by_priority(spark.createDataFrame(shuffled, SILVER_SCHEMA)).collect()) == got


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), prices), min_size=1, max_size=200),
       st.integers(1, 24), st.sampled_from([1, 97, 1440, 5000]))
def test_trailing_mean_equals_the_plain_window(spark, points, preceding, minutes_apart):
    rows = [(c, p, None, T0 + dt.timedelta(minutes=i * minutes_apart), "live") for i, (c, p) in enumerate(points)]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    fast = trailing_mean(df, "coin_id", "observed_at", "price", "avg", preceding=preceding)
    plain = df.withColumn("avg", F.avg("price").over(
        Window.partitionBy("coin_id").orderBy("observed_at").rowsBetween(-preceding, 0)))
    got = {(r.coin_id, r.observed_at): r.avg for r in fast.collect()}
    want = {(r.coin_id, r.observed_at): r.avg for r in plain.collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.lists(st.tuples(st.integers(0, 6), st.integers(1, 9)),
                                                       max_size=8)),
                min_size=1, max_size=6),
       st.randoms())
def test_backfill_ignores_payload_order(spark, payloads, rnd):
    rows = []
    for i, (chunk, pairs) in enumerate(payloads):
        body = json.dumps({"prices": [[ms * 1000, float(v)] for ms, v in pairs],
                           "market_caps": [[ms * 1000, float(v * 10)] for ms, v in pairs[::2]]})
        rows.append((100 + i, "aaa", chunk, 200, body))
    schema = "payload_id long, coin_id string, chunk_no int, http_status int, body string"
    first = ordered(history.backfill_rows(history.classify_history(spark.createDataFrame(rows, schema))).collect())
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    again = history.backfill_rows(history.classify_history(spark.createDataFrame(shuffled, schema)))
    assert ordered(again.collect()) == first
    assert len({r.timestamp for r in first}) == len(first)
