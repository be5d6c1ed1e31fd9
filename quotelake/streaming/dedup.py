"""Pass every landed live response on once, however late it is delivered again.

Copies of a response share the time it was fetched at.  Passed responses are
stored by the day of that time, so a batch is compared only with the stored days
it touches, and no state grows with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import new_work_dir
from quotelake.sources.schemas import SNAPSHOT_PAYLOADS
from quotelake.streaming.ingest import file_stream, table_files

RESPONSE = ("fetched_at", "http_status", "body")
PASSED = T.StructType(SNAPSHOT_PAYLOADS.fields + [T.StructField("batch_id", T.LongType()), T.StructField("day", T.StringType())])


def read_passed(spark: SparkSession, out: str) -> DataFrame:
    """All responses passed so far, with the ``batch_id`` and ``day`` they are stored under."""
    return spark.read.schema(PASSED).parquet(f"{out}/responses")


def pass_new(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store those responses of a batch that no earlier batch has passed, the lowest ``payload_id`` of each.

    Writes one folder per batch and never looks at that folder, so a batch that
    is run again after a failure gives the same rows in the same place.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("none"))
    days = [row[0] for row in batch.select(day).distinct().collect()]
    new = batch.groupBy(*RESPONSE).agg(F.min("payload_id").alias("payload_id")).withColumn("day", day)
    old = read_passed(spark, out).where((F.col("batch_id") < batch_id) & F.col("day").isin(*days))
    (new.join(old, [new[name].eqNullSafe(old[name]) for name in ("day", *RESPONSE)], "left_anti").select(*SNAPSHOT_PAYLOADS.fieldNames(), "day").repartitionByRange("fetched_at")
     .write.mode("overwrite").partitionBy("day").parquet(f"{out}/responses/batch_id={batch_id}"))


def dedup_responses(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain landed responses, in landing order, into ``out``; returns every response once.

    Two payloads are the same response if time, status and body are equal, null
    included.  Batches are compared with stored responses of the same days, and
    the list of these days is all that reaches the driver.
    """
    spark.createDataFrame([], PASSED).write.mode("ignore").partitionBy("batch_id", "day").parquet(f"{out}/responses")
    payloads = file_stream(spark, landing, SNAPSHOT_PAYLOADS, glob, max_files_per_trigger)
    query = (payloads.writeStream.foreachBatch(lambda batch, batch_id: pass_new(batch, batch_id, out))
             .option("checkpointLocation", f"{out}/_checkpoints/responses").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_passed(spark, out).select(*SNAPSHOT_PAYLOADS.fieldNames())


def live_dedup_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every response of ``snapshot_payloads`` once, though some were delivered twice."""
    out = out or new_work_dir(spark, "live_dedup_stream")
    return dedup_responses(spark, table_files(data_dir, "snapshot_payloads"), out, glob="*")
