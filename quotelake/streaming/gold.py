"""Gold kept current from a live-quote stream, equal to a full rebuild after each batch.

History quotes seed a stored silver table.  Each micro-batch of live quotes
is merged into stored silver by key (live beats history), and gold is rebuilt
for the asset groups that the batch touched only, from their stored silver: a
late quote of any age changes every average it falls into, exactly as a full
rebuild would.  Merges and rebuilds are idempotent, so a restart from the
checkpoint that replays a batch neither loses nor doubles a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.operators import gold as gold_ops
from quotelake.operators import silver as silver_ops
from quotelake.plans.common import AS_OF
from quotelake.plans.merges import merge_silver
from quotelake.session import new_work_dir
from quotelake.sources import keyed_store, tables
from quotelake.sources.schemas import GOLD, LIVE_QUOTES, SILVER
from quotelake.streaming.ingest import file_stream, table_files


# Written once gold is complete: the report time that it was last built for as a whole.
SEEDED = StructType([StructField("as_of", StringType())])


def rebuild_gold(spark: SparkSession, silver_path: str, gold_path: str, as_of,
                 assets: DataFrame | None = None) -> None:
    """Recompute and store gold for the partition groups of ``assets`` (all when None).

    A group's gold is replaced whole, so an asset without recent rows leaves it.
    """
    groups = {f"g{number}" for number in range(keyed_store.GROUPS)}
    if assets is not None:
        groups = keyed_store.touched_parts(assets, keyed_store.asset_group())
    silver = keyed_store.read_store(spark, silver_path, SILVER, lambda part: part.split("-")[0] in groups)
    keyed_store.replace_parts(spark, gold_path, gold_ops.gold(silver, as_of), keyed_store.asset_group(), groups)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return keyed_store.read_store(spark, gold_path, GOLD)


def incremental_gold(spark: SparkSession, history: DataFrame, landing: str, out: str, as_of=AS_OF,
                     glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                     reseed: bool = False) -> DataFrame:
    """Seed silver with ``history``, then keep gold current from landed live files.

    The seed (merging all of ``history`` and building gold for every asset)
    runs until it has once been completed, or when ``reseed`` asks for it after
    history changed.  A new ``as_of`` rebuilds gold for every asset, since
    rows of untouched assets may have left its seven days.  A restart
    otherwise just continues the stream from its checkpoint.
    """
    silver_path, gold_path = f"{out}/silver", f"{out}/gold"
    built_for = [row["as_of"] for row in keyed_store.read_or_empty(spark, f"{out}/seeded", SEEDED).collect()]
    if reseed or not built_for:
        merge_silver(spark, silver_path, silver_ops.standardize_history(history))
    if reseed or built_for != [str(as_of)]:
        rebuild_gold(spark, silver_path, gold_path, as_of)
        spark.createDataFrame([(str(as_of),)], SEEDED).coalesce(1).write.mode("overwrite").parquet(f"{out}/seeded")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_silver(spark, silver_path, silver_ops.standardize_live(batch))
            assets = batch.select("coin_id").distinct()
            rebuild_gold(spark, silver_path, gold_path, as_of, assets)
        finally:
            batch.unpersist()

    live = file_stream(spark, landing, LIVE_QUOTES, glob, max_files_per_trigger)
    query = (live.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{out}/_checkpoints/gold")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_gold(spark, gold_path)


def gold_incremental_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                            as_of=AS_OF) -> DataFrame:
    """Gold from ``history_quotes`` plus the landed ``live_quotes`` of ``data_dir``."""
    out = out or new_work_dir(spark, "gold_incremental_stream")
    return incremental_gold(spark, tables.history_quotes(spark, data_dir), table_files(data_dir, "live_quotes"), out, as_of,
                            glob="*")
