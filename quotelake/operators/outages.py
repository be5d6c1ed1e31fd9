"""Outages of live ingest: stretches of failed responses that follow one another closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import hours_between, ts_to_epoch_seconds
from quotelake.operators.snapshots import FAILED_STATUSES


def outages(classified: DataFrame, hours: int = 2) -> DataFrame:
    """One row per stretch of failed responses less than ``hours`` hours apart, at least one.

    Takes responses with their ``status``.  Returns ``started_at`` and
    ``ended_at``, the first and last failure; the failures ``n_failed`` and
    their number by status; and ``n_passed``, the other responses from start to
    end.  Landing order doesn't matter; responses without a time are left out.

    Failures of one hour always belong together, so responses are reduced to
    one row per hour, and only these, whose number the calendar bounds, are
    compared in order.
    """
    if hours < 1:
        raise ValueError("failures of one hour must belong to one outage")
    by_status = {f"n_{status}": F.count_if(F.col("status") == status) for status in FAILED_STATUSES}
    failed = sum((F.col(name) for name in by_status), F.lit(0))
    moments = (classified.where("fetched_at IS NOT NULL").groupBy("fetched_at")
               .agg(F.count("*").alias("n"), *[count.alias(name) for name, count in by_status.items()])
               .withColumns({"n_failed": failed, "n_passed": F.col("n") - failed, "hour": F.floor(ts_to_epoch_seconds("fetched_at") / 3600)}))
    in_hour = Window.partitionBy("hour")
    fault = F.when(F.col("n_failed") > 0, F.col("fetched_at"))
    moments = moments.withColumns({"first": F.min(fault).over(in_hour), "last": F.max(fault).over(in_hour)})

    def passed(when) -> F.Column:
        return F.sum(F.when(when, F.col("n_passed")).otherwise(0))
    since, until = F.col("fetched_at") >= F.col("first"), F.col("fetched_at") <= F.col("last")
    counts = ["n_failed", *by_status]
    rows = moments.groupBy("hour", "first", "last").agg(
        *[F.sum(name).alias(name) for name in counts], F.sum("n_passed").alias("all_passed"), passed(since).alias("since"),
        passed(until).alias("until"), passed(since & until).alias("within"))

    in_order = Window.orderBy("hour")
    before = F.last("last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("first").isNotNull() & (before.isNull() | (hours_between(before, "first") >= hours))
    rows = rows.withColumn("starts", starts).withColumn("outage", F.count_if("starts").over(in_order)).where("outage > 0")
    final = F.max(F.when(F.col("first").isNotNull(), F.col("hour"))).over(Window.partitionBy("outage"))
    opens, closes = F.col("starts"), F.col("hour") == final
    n_passed = (F.when(F.col("hour") > final, 0).when(opens & closes, F.col("within")).when(opens, F.col("since")).when(closes, F.col("until"))
                .otherwise(F.col("all_passed")))
    return (rows.withColumn("n_passed", n_passed).groupBy("outage")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 *[F.sum(name).alias(name) for name in (*counts, "n_passed")]).drop("outage"))
