"""Partitioned Parquet tables that are updated by merge and safe to stop at any point.

A table folder holds ``data`` and ``log``.  Every update writes the partitions
that it changes, whole, into a new folder under ``data``, and then adds one
small file to ``log`` that names them.  That file appears in one rename, so a
reader sees all of an update or nothing of it, and an update that stops half
way leaves the stored rows as they were.  Replaced folders stay for readers
that still use them; how long to keep them is left to the operator.

Assets are dealt to ``GROUPS`` partitions by hash, with the id kept in the
files, so any text is a valid id.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUPS = 16
PART = "part"
LOG = "version long, update string, part string, filled boolean"


def asset_group() -> Column:
    """Name of the asset's partition group: ``g0`` to ``g15``."""
    return F.concat(F.lit("g"), F.pmod(F.xxhash64("coin_id"), F.lit(GROUPS)))


def asset_month(time: str) -> Column:
    """Partition of an asset group and a month of ``time``, such as ``g3-2025-12``."""
    return F.concat_ws("-", asset_group(), F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none")))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files at ``path``, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _newest(spark: SparkSession, path: str) -> dict:
    """Log entry of each partition's last update: one per asset group and month."""
    last = F.max(F.struct("version", "update", "filled")).alias("last")
    rows = read_or_empty(spark, f"{path}/log", LOG).groupBy(PART).agg(last).collect()
    return {row[PART]: row["last"] for row in rows}


def read_store(spark: SparkSession, path: str, schema: T.StructType,
               wanted: Callable[[str], bool] = lambda part: True) -> DataFrame:
    """The stored table; only folders of ``wanted`` partitions are opened."""
    folders = [f"{path}/data/update={entry['update']}/{PART}={part}"
               for part, entry in sorted(_newest(spark, path).items()) if entry["filled"] and wanted(part)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def replace_parts(spark: SparkSession, path: str, rows: DataFrame, part: Column, replaced: set[str], label: str = "",
                  few_files: bool = False) -> None:
    """Store ``rows`` as the whole content of the ``replaced`` partitions; ``label`` begins the update's name.

    Rows are dealt evenly to all write tasks, or with ``few_files`` to as many
    as files of the advisory partition size need.
    """
    update = label + uuid.uuid4().hex
    folder = f"{path}/data/update={update}"
    # Ranges over a hash of the row split a large partition evenly over several tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = rows.withColumn(PART, part)
    dealt = parted.hint("rebalance", PART) if few_files else parted.repartitionByRange(tasks, PART, F.xxhash64(*rows.columns))
    dealt.write.partitionBy(PART).parquet(folder)
    filled = {row[PART] for row in read_or_empty(spark, folder, f"{PART} string").distinct().collect()}
    version = 1 + max((entry["version"] for entry in _newest(spark, path).values()), default=0)
    entries = [(version, update, name, name in filled) for name in sorted(replaced | filled)]
    if entries:
        spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def touched_parts(rows: DataFrame, part: Column) -> set[str]:
    """Partitions that ``rows`` belong to: at most one per asset group and month."""
    return {row[PART] for row in rows.select(part.alias(PART)).distinct().collect()}


def merge_into(spark: SparkSession, path: str, schema: T.StructType, new_rows: DataFrame,
               part: Column, resolve: Callable[[DataFrame], DataFrame], label: str = "", few_files: bool = False) -> None:
    """Merge ``new_rows`` into the table at ``path`` with the ``resolve`` rule.

    ``resolve`` maps the stored and new rows of the touched partitions to the
    rows to keep, with all columns of ``schema``.  When the rule is a maximum
    or minimum over a total order, merging the same rows twice, or batches in
    another order, gives the same table.
    """
    new_rows = new_rows.select(*schema.fieldNames()).persist()
    try:
        touched = touched_parts(new_rows, part)
        stored = read_store(spark, path, schema, touched.__contains__)
        replace_parts(spark, path, resolve(stored.unionByName(new_rows)).select(*schema.fieldNames()), part, touched, label, few_files)
    finally:
        new_rows.unpersist()


def add_batch(spark: SparkSession, path: str, schema: T.StructType, new_rows: DataFrame, part: Column, batch_id: int) -> None:
    """Add a stream's batch to the table at ``path``, repeated rows included.

    A stream that stopped right after an update sends the same batch again.
    The update's name holds the batch, so it is recognised and added once.
    """
    label = f"batch-{batch_id}-"
    if any(entry["update"].startswith(label) for entry in _newest(spark, path).values()):
        return
    merge_into(spark, path, schema, new_rows, part, lambda rows: rows, label, few_files=True)
