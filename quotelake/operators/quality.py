"""Data-quality checks and extract profiling.

The not-null checks are the project's tests on silver and gold: each is one
aggregation pass over its table (all columns counted together), turned into
one report row per checked column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILVER_CHECKS = ("coin_id", "price", "observed_at")
GOLD_CHECKS = ("coin_id", "moving_avg_24h")


def not_null_checks(df: DataFrame, model: str, columns) -> DataFrame:
    """``(model, column_name, failures, passed)``: NULL count per column.

    NaN is a value, not a NULL, so it does not fail a check.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    report = counts.unpivot([], list(columns), "column_name", "failures")
    return report.select(F.lit(model).alias("model"), "column_name", "failures",
                         (F.col("failures") == 0).alias("passed"))


def layer_checks(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """All five checks: three on silver, two on gold."""
    return not_null_checks(silver, "silver", SILVER_CHECKS).unionByName(
        not_null_checks(gold, "gold", GOLD_CHECKS))


def profile(df: DataFrame) -> DataFrame:
    """Row and column count of an extract."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def preview(df: DataFrame, order_cols, n: int = 15) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order, numbered from 1.

    A top-n sort (``TakeOrderedAndProject``): each task keeps only its own
    first ``n`` rows before anything is merged.
    """
    first = df.orderBy(*order_cols).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order_cols)).cast("int").alias("row_no"),
                        *df.columns)


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and exact copies of one table, in one pass.

    Grouping by every column treats NULL as equal to NULL and NaN as equal to
    NaN; the group count is the distinct-row count and the summed group
    sizes the row count.  Copies combine map-side before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_distinct"))
    return totals.select(F.lit(table_name).alias("table_name"), "n_rows", "n_distinct",
                         (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"))


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
