"""Dashboard views over gold: freshness, picker, asset detail and composition.

Each view is a DataFrame; the selected asset is an argument.  Per-asset
"latest row" selection is an aggregation (``max`` of a struct led by
``observed_at``), which combines map-side, so a hot asset costs no more than
any other.  Views that need a total over all assets (market share) join one
aggregated row back, which is a broadcast of a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import (billions_label, capitalize, money_label,
                                      pct_change_label, whole_money_label)
from quotelake.functions.time import wat_label
from quotelake.operators.gold import GOLD_COLUMNS
from quotelake.operators.rolling import with_global_ordinal

OTHER_ASSETS = "Other Assets"
OTHERS_COMBINED = "Others Combined"


def latest_per_asset(gold: DataFrame) -> DataFrame:
    """Each asset's whole newest gold row, even when cap or deviation is NULL."""
    rest = [c for c in GOLD_COLUMNS if c not in ("coin_id", "observed_at")]
    latest = F.max(F.struct(F.col("observed_at").alias("observed_at"), *[F.col(c) for c in rest]))
    return (gold.groupBy("coin_id").agg(latest.alias("r"))
            .select("coin_id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.observed_at"))
            .select(*GOLD_COLUMNS))


def newest_first(gold: DataFrame) -> DataFrame:
    """All gold rows with 1-based ``row_no``: newest first, then ``coin_id`` ascending.

    Numbered with a distributed global ordinal instead of an unpartitioned
    window, so no single task receives the whole table.
    """
    ordered = with_global_ordinal(gold, [F.col("observed_at").desc(), F.col("coin_id").asc()],
                                  out="_g")
    return ordered.select((F.col("_g") + 1).alias("row_no"), *GOLD_COLUMNS)


def freshness(gold: DataFrame) -> DataFrame:
    """Latest ``observed_at`` over all assets and its caption label."""
    return (gold.agg(F.max("observed_at").alias("latest_observed_at"))
            .select("latest_observed_at", wat_label("latest_observed_at").alias("label")))


def asset_list(gold: DataFrame, preferred: str = "bitcoin") -> DataFrame:
    """Distinct assets in byte order with 1-based ``position``; one default row.

    The default is ``preferred`` when present, else the first asset.
    """
    assets = gold.where(F.col("coin_id").isNotNull()).select("coin_id").distinct()
    ranked = with_global_ordinal(assets, ["coin_id"], out="_g").select("coin_id", (F.col("_g") + 1).cast("int").alias("position"))
    found = ranked.agg(F.coalesce(F.bool_or(F.col("coin_id") == F.lit(preferred)), F.lit(False)).alias("_found"))
    return ranked.crossJoin(F.broadcast(found)).select(
        "coin_id", "position",
        F.when(F.col("_found"), F.col("coin_id") == F.lit(preferred))
         .otherwise(F.col("position") == F.lit(1)).alias("is_default"))


def asset_history(gold: DataFrame, coin_id: str) -> DataFrame:
    """One asset's gold rows with 1-based ``row_no`` in ascending time order."""
    one = gold.where(F.col("coin_id") == F.lit(coin_id))
    ordered = with_global_ordinal(one, [F.col("observed_at").asc()], out="_g")
    return ordered.select((F.col("_g") + 1).alias("row_no"), *GOLD_COLUMNS)


def asset_kpis(gold: DataFrame, coin_id: str) -> DataFrame:
    """The selected asset's newest row: time, price, deviation and cap."""
    one = gold.where(F.col("coin_id") == F.lit(coin_id))
    return latest_per_asset(one).select("coin_id", "observed_at", "price",
                                        "pct_change_24h", "market_cap")


def asset_series(gold: DataFrame, coin_id: str) -> DataFrame:
    """Price and moving average of one asset in long form, NULL values kept."""
    one = gold.where(F.col("coin_id") == F.lit(coin_id)).select("observed_at", "price", "moving_avg_24h")
    return one.unpivot("observed_at", ["price", "moving_avg_24h"], "metric", "usd")


def selected_vs_others(latest: DataFrame, coin_id: str) -> DataFrame:
    """Two rows: the selected asset's latest cap and all others' combined.

    An empty or all-NULL side sums to 0.
    """
    is_sel = F.col("coin_id") == F.lit(coin_id)
    sums = latest.agg(
        F.coalesce(F.sum(F.when(is_sel, F.col("market_cap"))), F.lit(0.0)).alias("sel"),
        F.coalesce(F.sum(F.when(~is_sel | F.col("coin_id").isNull(), F.col("market_cap"))),
                   F.lit(0.0)).alias("oth"))
    return sums.select(F.inline(F.array(
        F.struct(capitalize(F.lit(coin_id)).alias("category"), F.col("sel").alias("value")),
        F.struct(F.lit(OTHERS_COMBINED).alias("category"), F.col("oth").alias("value")))))


def market_dominance(latest: DataFrame) -> DataFrame:
    """Each asset's percent share of the total of non-NULL latest caps."""
    total = latest.agg(F.sum("market_cap").alias("_total"))
    return (latest.crossJoin(F.broadcast(total))
            .select("coin_id", "market_cap",
                    (F.try_divide(F.col("market_cap"), F.col("_total")) * F.lit(100.0)).alias("share_pct")))


def with_cap_rank(latest: DataFrame) -> DataFrame:
    """Add ``cap_rank``: 1..n by cap descending, NULL last, ties by ``coin_id`` byte order."""
    order = [F.col("market_cap").desc_nulls_last(), F.col("coin_id").asc()]
    return with_global_ordinal(latest, order, out="_g").withColumn("cap_rank", (F.col("_g") + 1).cast("int"))


def cap_ranking(latest: DataFrame) -> DataFrame:
    """Assets ranked by latest cap, with the cap in billions and its label."""
    billions = F.col("market_cap") / F.lit(1e9)
    return with_cap_rank(latest).select(
        "coin_id", "cap_rank", "market_cap",
        billions.alias("market_cap_billions"),
        billions_label(billions).alias("cap_label"))


def highlight(latest: DataFrame, coin_id: str) -> DataFrame:
    """Colour group per asset: the selected id capitalized or 'Other Assets'."""
    return latest.select(
        "coin_id", "market_cap",
        F.when(F.col("coin_id") == F.lit(coin_id), capitalize(F.lit(coin_id)))
         .otherwise(F.lit(OTHER_ASSETS)).alias("color_group"))


def kpi_labels(latest: DataFrame) -> DataFrame:
    """Display text of name, price, deviation and cap for every latest row.

    The cap shows only when above 0; NULL, NaN, 0 and negative caps show 'N/A'.
    """
    cap = F.col("market_cap")
    cap_ok = cap.isNotNull() & ~F.isnan(cap) & (cap > F.lit(0.0))
    return latest.select(
        "coin_id",
        capitalize("coin_id").alias("name_label"),
        money_label("price").alias("price_label"),
        pct_change_label("pct_change_24h").alias("change_label"),
        F.when(cap_ok, whole_money_label(cap)).otherwise(F.lit("N/A")).alias("cap_label"))


def composition(latest: DataFrame, coin_id: str) -> DataFrame:
    """The composition panel in one pass: cap, share, rank and selection flag."""
    ranked = with_cap_rank(latest)
    total = ranked.agg(F.sum("market_cap").alias("_total"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "coin_id", "observed_at", "market_cap",
        (F.try_divide(F.col("market_cap"), F.col("_total")) * F.lit(100.0)).alias("share_pct"),
        "cap_rank",
        F.col("coin_id").eqNullSafe(F.lit(coin_id)).alias("is_selected"))


def top_deviation(latest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` assets whose latest price lies furthest from its average."""
    w = Window.orderBy(F.abs("pct_change_24h").desc(), F.col("coin_id").asc())
    return (latest.where(F.col("pct_change_24h").isNotNull())
            .select(F.row_number().over(w).cast("int").alias("dev_rank"),
                    "coin_id", "observed_at", "pct_change_24h")
            .where(F.col("dev_rank") <= n))


def deviation_alerts(gold: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Gold rows deviating from their average by ``threshold_pct`` or more."""
    dev = F.col("pct_change_24h")
    return (gold.where(dev.isNotNull() & (F.abs(dev) >= F.lit(threshold_pct)))
            .select("coin_id", "observed_at", "price", "moving_avg_24h", "pct_change_24h",
                    F.when(dev > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")))
