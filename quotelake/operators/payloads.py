"""One entry point to classify either kind of landed payload.

``strict`` turns any failed payload (``http_error``, ``malformed`` or
``bad_metric``; ``empty`` is not a failure) into an error raised while the
rows are computed, naming the payload id and its status, so a fail-fast job
stops inside Spark instead of after collecting statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators import history, snapshots

FAILED = ("http_error", "malformed", "bad_metric")


def classify_payloads(payloads: DataFrame, kind: str = "snapshot", strict: bool = False) -> DataFrame:
    """Add ``status`` (and the kind's size columns) to snapshot or history payloads."""
    if kind == "snapshot":
        classified = snapshots.classify_snapshots(payloads)
    elif kind == "history":
        classified = history.classify_history(payloads)
    else:
        raise ValueError(f"unknown payload kind {kind!r}")
    if not strict:
        return classified
    message = F.concat(F.lit(f"{kind} payload "), F.col("payload_id").cast("string"),
                       F.lit(" is "), F.col("status"))
    return classified.withColumn(
        "status", F.when(F.col("status").isin(*FAILED), F.raise_error(message).cast("string"))
                   .otherwise(F.col("status")))
