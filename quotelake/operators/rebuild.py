"""What a batch of new quotes changes in silver and gold, and so what stored copies must rewrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import ts_literal
from quotelake.operators import gold as gold_ops
from quotelake.operators import silver as silver_ops
from quotelake.operators.rolling import over_recent_rows


def changed_silver(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Silver after ``batch``, each row marked with what the batch changed in it.

    Both inputs are standardized rows.  One grouping finds the winner of each
    key with the batch and without it; a key without an earlier winner is new,
    and all of its values count as changed.
    """
    rows = before.withColumn("_late", F.lit(False)).unionByName(batch.withColumn("_late", F.lit(True)))
    winners = rows.groupBy(*silver_ops.KEY).agg(
        F.max(silver_ops.priority()).alias("now"), F.max(F.when(~F.col("_late"), silver_ops.priority())).alias("was"))

    def changed(name: str) -> Column:
        return F.col("was").isNull() | ~F.col(f"now.{name}").eqNullSafe(F.col(f"was.{name}"))

    return winners.select(*silver_ops.KEY, changed("price").alias("price_changed"), changed("market_cap").alias("cap_changed"),
                          changed("data_source").alias("source_changed"))


def changed_gold(silver: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Gold's rows for ``as_of`` with ``changed``: a new cap, or a new price among those averaged."""
    since = gold_ops.since_utc(as_of, days)
    averaged = gold_ops.FRAME_ROWS - 1

    def new_price(window):
        return F.max("price_changed").over(window.rowsBetween(-averaged, Window.currentRow))

    rows = over_recent_rows(gold_ops.rows_for_averages(silver, since), "coin_id", "observed_at", averaged, {"new_price": new_price})
    return (rows.where(F.col("observed_at") >= ts_literal(since))
            .select("coin_id", (F.col("observed_at") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("observed_at"),
                    (F.col("new_price") | F.col("cap_changed")).alias("changed")))


def rebuild_plan(before: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """One row per layer, asset and month that holds a row changed by ``batch``, with the rows changed and all rows."""
    silver = changed_silver(before, batch)
    layers = {"silver": silver.select(*silver_ops.KEY, (F.col("price_changed") | F.col("cap_changed") | F.col("source_changed")).alias("changed")),
              "gold": changed_gold(silver, as_of)}
    counts = [rows.groupBy("coin_id", F.trunc(F.to_date("observed_at"), "month").alias("month"))
              .agg(F.count_if("changed").alias("n_changed"), F.count("*").alias("n_rows")).where("n_changed > 0")
              .select(F.lit(layer).alias("layer"), "coin_id", "month", "n_changed", "n_rows") for layer, rows in layers.items()]
    return counts[0].unionByName(counts[1])
