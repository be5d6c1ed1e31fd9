"""Reproducible global shuffle and sharding by a Feistel permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
WALKS = 64          # most steps of one cycle walk; see permuted()
BUCKETS = 4_096     # groups that are numbered side by side


def _half(value: Column, size: Column, turn: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(value, turn, F.lit(seed)), size)


def _scrambled(number: Column, wide: Column, high: Column, seed: int) -> Column:
    """One pass of the permutation over the numbers below ``wide * high``."""
    def step(pair: Column, turn: Column) -> Column:
        left = F.pmod(pair["left"] + _half(pair["right"], wide, turn, seed), wide)
        return F.struct(left.alias("left"),
                        F.pmod(pair["right"] + _half(left, high, turn, seed), high).alias("right"))

    start = F.struct(F.pmod(number, wide).alias("left"), F.floor(number / wide).cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda pair: pair["right"] * wide + pair["left"])


def permuted(number: Column, total: Column, seed: int) -> Column:
    """Where the row with this number from 0 to ``total - 1`` goes; no two rows meet.

    The numbers fill a rectangle of two nearly equal sides, which a Feistel
    network permutes.  A number that leaves the range is permuted again until
    it is back.  Fewer than one in ``sqrt(total)`` leaves it each time, so
    :data:`WALKS` steps always suffice for small totals and, for larger ones,
    fail with a probability below ``64 ** -64``, which would raise an error.
    """
    wide = F.greatest(F.ceil(F.sqrt(total)), F.lit(1)).cast("long")
    high = F.greatest(F.ceil(total / wide), F.lit(1)).cast("long")
    first = _scrambled(number, wide, high, seed)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), first,
                         lambda at, _: F.when(at < total, at).otherwise(_scrambled(at, wide, high, seed)))
    return F.when(first < total, first).when(walked < total, walked).otherwise(
        F.raise_error(F.lit("a cycle walk did not end")).cast("long"))


def numbered(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``row_number`` from 0 without gaps, and ``row_total``.

    The number depends on the values of ``keys`` alone, not on files,
    partitions or cluster.  Rows are numbered within buckets of their hash, and
    each bucket starts where the one before ends, so only one number per bucket
    meets in one place.  Rows equal in all keys take any order among themselves.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    df = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("row_total"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    return (df.withColumn("_inside", inside).join(F.broadcast(starts), "_bucket")
            .withColumn("row_number", F.col("_start") + F.col("_inside")).drop("_bucket", "_inside", "_start"))


def assign_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0 to ``shards - 1``, and ``slot``, gapless from 0 within its shard.

    Rows are shuffled globally and dealt out in turn, so the sizes of shards
    differ by one row at most.  The same rows, keys and seed always give the
    same places.  ``keys`` should identify a row.  An input column named
    ``shard``, ``slot``, ``row_number`` or ``row_total`` is replaced.
    """
    placed = numbered(rows.drop("shard", "slot", "row_number", "row_total"), *keys).withColumn(
        "_place", permuted(F.col("row_number"), F.col("row_total"), seed))
    return (placed.withColumns({"shard": F.pmod("_place", F.lit(shards)).cast("int"),
                                "slot": F.floor(F.col("_place") / F.lit(shards)).cast("long")})
            .drop("_place", "row_number", "row_total"))
