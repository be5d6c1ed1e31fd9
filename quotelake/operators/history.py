"""Historical range responses: classify, flatten, attach caps, deduplicate.

A response body is ``{"prices": [[ms, value], ...], "market_caps": [[ms,
value], ...], "total_volumes": [...]}`` for one asset and one request range
(``chunk_no``).  Status, first rule that applies: ``http_error`` (HTTP status
other than 200), ``malformed`` (body NULL, not JSON or not an object),
``empty`` (an object with no keys), else ``ok``.  A missing array counts as
empty.

Backfill rows come from the ``prices`` pairs of ``ok`` payloads.  Each gets the
market cap of the *last* ``market_caps`` pair of the same payload at exactly
the same millisecond (NULL if none); caps at instants without a price give no
row.  One row is kept per asset and instant: the lowest ``chunk_no`` wins,
then the lowest ``payload_id``, then the earlier array position.

Both steps are aggregations over the pairs of one parse: each payload is
reduced to its first price pair and last cap pair per millisecond (no join),
then the winner per ``(coin_id, ts_ms)`` is a ``min`` over a struct; both
combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import number
from quotelake.functions.time import epoch_millis_to_ts
from quotelake.operators.snapshots import strict_json

OK = "ok"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
EMPTY = "empty"

PRICES = "prices"
MARKET_CAPS = "market_caps"

_BODY_SCHEMA = "struct<prices array<array<string>>, market_caps array<array<string>>>"
# One element that is no pair makes its whole series NULL above; read as text, each element stands for itself.
_TEXT_SCHEMA = "struct<prices array<string>, market_caps array<string>>"
_OBJECT = r"^\s*\{"
_EMPTY_OBJECT = r"^\s*\{\s*\}\s*$"


def _array_size(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def classify_history(payloads: DataFrame) -> DataFrame:
    """Add ``status``, ``n_prices`` and ``n_caps`` (NULL unless ``ok``), and the parsed body."""
    parsed, strict, text = F.col("_parsed"), F.col("_strict"), F.col("_text")
    incomplete = strict["body"][PRICES].isNull() | strict["body"][MARKET_CAPS].isNull()
    series = [F.coalesce(strict["body"][name], F.transform(text[name], lambda pair: F.from_json(pair, "array<string>"))).alias(name)
              for name in (PRICES, MARKET_CAPS)]
    # A series that isn't an array and one that holds invalid text both come back NULL; a plainer parse tells them apart.
    unclear = parsed[PRICES].isNull() | parsed[MARKET_CAPS].isNull()
    readable = F.when(unclear, strict_json(F.col("body"), "map<string,string>")["body"].isNotNull()).otherwise(F.lit(True))
    is_object = (strict["valid"] == 1) & F.col("body").rlike(_OBJECT) & readable
    status = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(HTTP_ERROR))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED))
              .when(F.col("body").rlike(_EMPTY_OBJECT), F.lit(EMPTY))
              .otherwise(F.lit(OK)))
    is_ok = F.col("status") == F.lit(OK)
    return (payloads.withColumn("_strict", strict_json(F.col("body"), _BODY_SCHEMA))
            .withColumn("_text", F.when(incomplete, strict_json(F.col("body"), _TEXT_SCHEMA)["body"]))
            .withColumn("_parsed", F.struct(*series))
            .withColumn("status", status)
            .withColumn("n_prices", F.when(is_ok, _array_size(parsed[PRICES])))
            .withColumn("n_caps", F.when(is_ok, _array_size(parsed[MARKET_CAPS])))
            .drop("_strict", "_text"))


def status_report(classified: DataFrame) -> DataFrame:
    return classified.select("payload_id", "coin_id", "chunk_no", "http_status", "status",
                             "n_prices", "n_caps")


def _pairs(ok: DataFrame, series_names=(PRICES, MARKET_CAPS)) -> DataFrame:
    """One row per pair of the named arrays, all exploded from a single parse."""
    arrays = F.array(*[F.struct(F.lit(name).alias("series"), F.col(f"_parsed.{name}").alias("pairs"))
                       for name in series_names])
    per_series = ok.select("payload_id", "coin_id", "chunk_no", F.explode(arrays).alias("s"))
    exploded = per_series.select("payload_id", "coin_id", "chunk_no", F.col("s.series").alias("series"),
                                 F.posexplode(F.col("s.pairs")).alias("pos", "pair"))
    ts_ms = number(F.get(F.col("pair"), 0)).try_cast("long")
    return exploded.select(
        "payload_id", "coin_id", "chunk_no", "series",
        F.col("pos").cast("int").alias("pos"),
        ts_ms.alias("ts_ms"),
        epoch_millis_to_ts(ts_ms).alias("timestamp"),
        number(F.get(F.col("pair"), 1)).alias("value"))


def _ok(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == F.lit(OK))


def history_points(classified: DataFrame) -> DataFrame:
    """One row per price and per market-cap pair of every ``ok`` payload."""
    return _pairs(_ok(classified))


def price_points(classified: DataFrame) -> DataFrame:
    return _pairs(_ok(classified), (PRICES,))


def cap_points(classified: DataFrame) -> DataFrame:
    return _pairs(_ok(classified), (MARKET_CAPS,))


def per_instant(classified: DataFrame) -> DataFrame:
    """Per payload and millisecond: its first price pair, its last cap pair, how many caps.

    One aggregation over both series of one parse replaces a join of prices
    to caps; pairs combine map-side.
    """
    pairs = history_points(classified)
    is_price = F.col("series") == F.lit(PRICES)
    is_cap = F.col("series") == F.lit(MARKET_CAPS)
    return (pairs.groupBy("payload_id", "coin_id", "chunk_no", "ts_ms")
            .agg(F.min(F.when(is_price, F.struct("pos", "value"))).alias("first_price"),
                 F.max(F.when(is_cap, F.struct("pos", "value"))).alias("last_cap"),
                 F.count_if(is_cap).alias("n_caps"),
                 F.first("timestamp").alias("timestamp")))


def caps_per_instant(caps: DataFrame) -> DataFrame:
    """Per ``(payload_id, ts_ms)``: how many cap pairs, and the last one's value."""
    return (caps.groupBy("payload_id", "ts_ms")
            .agg(F.count(F.lit(1)).alias("n_caps"),
                 F.max(F.struct("pos", "value"))["value"].alias("kept_cap")))


def attach_caps(prices: DataFrame, caps: DataFrame) -> DataFrame:
    """Left join of price pairs to the last cap of the same payload and millisecond."""
    lookup = caps_per_instant(caps).select("payload_id", "ts_ms", F.col("kept_cap").alias("market_cap"))
    return prices.join(lookup, ["payload_id", "ts_ms"], "left")


def dedup_history(candidates: DataFrame) -> DataFrame:
    """One row per ``(coin_id, ts_ms)``: lowest chunk, then payload, then position."""
    winner = F.min(F.struct("chunk_no", "payload_id", "pos",
                            F.col("value").alias("price_usd"), "market_cap", "timestamp"))
    return (candidates.groupBy("coin_id", "ts_ms").agg(winner.alias("w"))
            .select("coin_id", F.col("w.timestamp").alias("timestamp"),
                    F.col("w.price_usd").alias("price_usd"), F.col("w.market_cap").alias("market_cap"),
                    F.col("w.chunk_no").alias("chunk_no"), F.col("w.payload_id").alias("payload_id"),
                    F.col("w.pos").alias("pos")))


def backfill_rows(classified: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Bronze history rows from classified range payloads.

    Within one payload only the first price pair at an instant can win, so
    each payload is reduced to one candidate per instant, carrying the cap of
    its last cap pair there, before the winner across payloads is chosen.
    """
    candidates = (per_instant(classified).where(F.col("first_price").isNotNull())
                  .select("coin_id", "payload_id", "chunk_no", "ts_ms", "timestamp",
                          F.col("first_price.pos").alias("pos"),
                          F.col("first_price.value").alias("value"),
                          F.col("last_cap.value").alias("market_cap")))
    rows = dedup_history(candidates)
    if keep_provenance:
        return rows
    return rows.select("coin_id", "timestamp", "price_usd", "market_cap")


def cap_orphans(classified: DataFrame) -> DataFrame:
    """Cap instants the lookup drops (no price) or overrides (more than one cap)."""
    inst = per_instant(classified).where(F.col("n_caps") > 0)
    kind = (F.when(F.col("first_price").isNull(), F.lit("no_price"))
            .when(F.col("n_caps") > 1, F.lit("repeated")))
    return (inst.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("payload_id", "coin_id", "ts_ms", "kind", "n_caps",
                    F.col("last_cap.value").alias("kept_cap")))


def chunk_overlap(classified: DataFrame) -> DataFrame:
    """Price instants returned more than once, with spread and the kept value."""
    prices = price_points(classified)
    return (prices.groupBy("coin_id", "ts_ms")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_distinct("payload_id").alias("n_payloads"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.min(F.struct("chunk_no", "payload_id", "pos", "value"))["value"].alias("kept_value"))
            .where(F.col("n_points") > 1))
