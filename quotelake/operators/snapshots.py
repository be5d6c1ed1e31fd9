"""Live price responses: classify each payload, flatten the usable ones.

A response body is a JSON object from asset id to a metrics object with
``usd``, ``usd_market_cap``, ``usd_24h_vol`` and ``last_updated_at``.  The body
is parsed once as ``map<string,string>`` (nested objects stay as JSON text),
which keeps absent keys apart from JSON ``null`` and lets a price written as a
string convert like a number.  If a key repeats inside one object, the last
occurrence counts.

Status, first rule that applies:

``http_error``  HTTP status other than 200
``malformed``   body NULL, not JSON, or JSON but not an object
``empty``       an object with no keys
``bad_metric``  an asset value that is not an object, or a metric present
                with JSON null or text that does not convert to a number
``ok``          everything else; absent metrics default to 0 when flattened

A payload that is not ``ok`` yields no rows at all, not even for its good
assets.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import number

OK = "ok"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
EMPTY = "empty"
BAD_METRIC = "bad_metric"
FAILED_STATUSES = (HTTP_ERROR, MALFORMED, BAD_METRIC)

# Metric keys of one asset and the bronze columns they become.
METRICS = (("usd", "price"), ("usd_market_cap", "market_cap"),
           ("usd_24h_vol", "total_volume"), ("last_updated_at", "timestamp"))

_TEXT_MAP = "map<string,string>"
_ASSET_MAP = "map<string,map<string,string>>"


def strict_json(body: Column, schema: str) -> Column:
    """``body`` parsed as ``schema`` in field ``body``; field ``valid`` is 1 only for valid JSON.

    The body is parsed as one field with another after it.  That one is only
    reached if nothing is cut off before it.  Text left over after the body's
    value could pass as further fields, so the body must also be the only
    element of an array; no such text fits both places.
    """
    parsed = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"valid":1}')), f"body {schema}, valid int",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, parsed)


def _if_valid(parsed: Column) -> Column:
    return F.when(parsed["valid"] == 1, parsed["body"])


def last_wins(m: Column) -> Column:
    """The map's entries with repeated keys reduced to their last occurrence."""
    entries = F.map_entries(m)

    def later(i: Column) -> Column:
        return F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0)))

    return F.filter(entries, lambda e, i: ~F.exists(later(i), lambda x: x["key"] == e["key"]))


def unique_keys(m: Column) -> Column:
    """``m`` with repeated keys resolved to their last value.

    The quadratic rewrite only runs for the rare map that repeats a key.
    """
    repeated = F.size(F.array_distinct(F.map_keys(m))) != F.size(m)
    return F.when(repeated, F.map_from_entries(last_wins(m))).otherwise(m)


def _bad_metrics(metrics: Column) -> Column:
    """True when the asset value is not an object or a metric does not convert."""
    bad = metrics.isNull()
    for key, _ in METRICS:
        value = F.try_element_at(metrics, F.lit(key))
        bad = bad | (F.map_contains_key(metrics, F.lit(key)) & number(value).isNull())
    return bad


def classify_snapshots(payloads: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_assets`` (top-level keys when the body is an object).

    The body is parsed once as a map of metric maps; only a body that fails
    that parse is parsed again as a flat map, to tell a non-object asset value
    (``bad_metric``) from text that is not a JSON object (``malformed``).
    Also adds ``_assets``, the parsed assets :func:`flatten_snapshots` reads.
    """
    typed = F.col("_typed")
    assets = F.transform_values(unique_keys(typed), lambda k, v: unique_keys(v))
    text = F.when(typed.isNull(), _if_valid(strict_json(F.col("body"), _TEXT_MAP)))
    n_keys = F.when(typed.isNotNull(), F.size(F.array_distinct(F.map_keys(typed)))) \
        .otherwise(F.size(F.array_distinct(F.map_keys(F.col("_text")))))
    status = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(HTTP_ERROR))
              .when(typed.isNull() & F.col("_text").isNull(), F.lit(MALFORMED))
              .when(F.col("n_assets") == 0, F.lit(EMPTY))
              .when(typed.isNull(), F.lit(BAD_METRIC))
              .when(F.exists(F.map_values("_assets"), _bad_metrics), F.lit(BAD_METRIC))
              .otherwise(F.lit(OK)))
    return (payloads
            .withColumn("_typed", _if_valid(strict_json(F.col("body"), _ASSET_MAP)))
            .withColumn("_text", text)
            .withColumn("_assets", assets)
            .withColumn("n_assets", n_keys.cast("int"))
            .withColumn("status", status)
            .drop("_typed", "_text"))


def status_report(classified: DataFrame) -> DataFrame:
    return classified.select("payload_id", "fetched_at", "http_status", "status", "n_assets")


def flatten_snapshots(classified: DataFrame) -> DataFrame:
    """One bronze live row per ``ok`` payload and asset.

    Metrics become doubles, ``last_updated_at`` whole epoch seconds (fraction
    dropped); absent metrics become 0.  ``year``..``hour`` are the calendar
    parts of ``fetched_at``, the ingest time.
    """
    ok = classified.where(F.col("status") == F.lit(OK))
    assets = ok.select("payload_id", "fetched_at", F.explode("_assets").alias("coin_id", "metrics"))
    cols = []
    for key, name in METRICS:
        value = number(F.try_element_at(F.col("metrics"), F.lit(key)))
        if name == "timestamp":
            cols.append(F.coalesce(value.try_cast("long"), F.lit(0).cast("long")).alias(name))
        else:
            cols.append(F.coalesce(value, F.lit(0.0)).alias(name))
    return assets.select(
        "payload_id", "coin_id", *cols,
        F.year("fetched_at").alias("year"), F.month("fetched_at").alias("month"),
        F.dayofmonth("fetched_at").alias("day"), F.hour("fetched_at").alias("hour"))


def first_failure(classified: DataFrame):
    """The failed payload with the lowest id, as ``(payload_id, status)``, or None."""
    row = (classified.where(F.col("status").isin(*FAILED_STATUSES))
           .select("payload_id", "status")
           .orderBy("payload_id").limit(1).first())
    return None if row is None else (row["payload_id"], row["status"])


_JSON_TYPES = {bool: "boolean", float: "number", str: "string", dict: "object", list: "array", type(None): "null"}


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fields of all assets by month, name and JSON type, counted per batch."""
    for batch in batches:
        counts = Counter()
        for month, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for asset in json.loads(body, parse_int=float).values():
                if isinstance(asset, dict):
                    counts.update((month, name, _JSON_TYPES[type(value)]) for name, value in asset.items())
                    counts.update((month, key, "absent") for key, _ in METRICS if key not in asset)
        months, names, types = zip(*counts) if counts else ((), (), ())
        names = [name.encode(errors="replace").decode() for name in names]
        yield pa.record_batch([pa.array(months, pa.date32()), pa.array(names, pa.string()), pa.array(types, pa.string()),
                               pa.array(counts.values(), pa.int64())], ["month", "field", "json_type", "n_values"])


def field_types(classified: DataFrame) -> DataFrame:
    """How often each field of an asset has each JSON type, per month of ``fetched_at``.

    Reads the responses that are objects of assets, with good metrics or bad.
    A metric that an asset lacks counts as type ``absent``.  Spark's JSON
    functions turn quoted numbers into plain text like unquoted ones, so the
    types are read in Python, which returns only counts.
    """
    read = classified.where(F.col("status").isin(OK, BAD_METRIC))
    return (read.select(F.trunc(F.to_date("fetched_at"), "month").alias("month"), "body")
            .mapInArrow(_count_fields, "month date, field string, json_type string, n_values long")
            .groupBy("month", "field", "json_type").agg(F.sum("n_values").alias("n_values")))
