"""Windows that look back a bounded number of rows per key, and global row numbers.

``AVG(v) OVER (PARTITION BY key ORDER BY t ROWS BETWEEN n PRECEDING AND CURRENT
ROW)`` sends every row of a key to one task.  When one asset holds a third of
all rows, that task holds a third of the data.  :func:`over_recent_rows` cuts
each key into calendar days instead.  The last ``n`` rows of every day are
found with a row limit that runs before the shuffle; each day then gets the
``n`` rows before it as extra rows, the window runs over ``(key, day)``, and
the extra rows are dropped.  The result equals the plain window.

All of it is one lazy plan: nothing is counted or collected to choose it, and
it is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import ensure_checkpoint_dir

_PID = "_rl_pid"
_MID = "_rl_mid"
_G = "_rl_g"
_PART = "_rl_part"
_RANK = "_rl_rank"
_LOOKBACK = "_rl_lookback"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_ordinal(df: DataFrame, order_cols, partitions: int | None = None,
                        out: str = _G) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order_cols`` order.

    One range shuffle sorts the rows and numbers them inside each partition;
    that numbered result is checkpointed to the shared checkpoint folder, so
    the per-partition counts and the rows come from the same materialized
    partitions (a second range shuffle would sample different bounds) and an
    executor loss later on cannot renumber anything.  The counts hold one row
    per partition, so their broadcast is bounded by the partition count.
    Rows that tie on all order columns get distinct, arbitrary positions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = _partition_count(df, partitions)
    rows = (df.repartitionByRange(n_parts, *order_cols)
            .sortWithinPartitions(*order_cols)
            .withColumn(_MID, F.monotonically_increasing_id())
            .checkpoint(eager=True)
            .withColumn(_PID, F.shiftright(F.col(_MID), 33)))
    counts = rows.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rl_n"))
    starts = counts.select(
        _PID,
        F.coalesce(F.sum("_rl_n").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rl_start"))
    local = F.col(_MID) - F.shiftleft(F.col(_PID), 33)
    return (rows.join(F.broadcast(starts), _PID)
            .withColumn(out, F.col("_rl_start") + local)
            .drop(_PID, _MID, "_rl_start"))


def over_recent_rows(df: DataFrame, key: str, order: str, preceding: int, columns, part=None) -> DataFrame:
    """Add window columns that look at most ``preceding`` rows back per ``key``.

    ``columns`` maps output names to functions of a window spec ordered within
    the key, e.g. ``lambda w: F.lag("t").over(w)``.  The expressions must not
    look further back than ``preceding`` rows or forward at all.  ``part``
    cuts a key's rows into consecutive parts of ``order``; the default is the
    calendar day.
    """
    own = df.withColumn(_PART, F.to_date(order) if part is None else part)
    newest = Window.partitionBy(key, _PART).orderBy(F.col(order).desc())
    ends = (own.withColumn(_RANK, F.row_number().over(newest)).where(F.col(_RANK) <= preceding)
            .groupBy(key, _PART)
            .agg(F.sort_array(F.collect_list(F.struct((-F.col(_RANK)).alias("at"), F.struct(*df.columns).alias("row"))))
                 .alias("_rl_rows")))
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(-preceding, -1)
    before = ends.select(_PART, F.flatten(F.collect_list("_rl_rows").over(earlier)).alias("_rl_rows"))
    first = F.greatest(F.size("_rl_rows") - preceding + 1, F.lit(1))
    carried = (before.select(_PART, F.explode(F.slice("_rl_rows", first, preceding)).alias("_rl_one"))
               .select("_rl_one.row.*", _PART, F.lit(True).alias(_LOOKBACK)))
    window = Window.partitionBy(key, _PART).orderBy(order)
    out = own.withColumn(_LOOKBACK, F.lit(False)).unionByName(carried)
    for name, make in columns.items():
        out = out.withColumn(name, make(window))
    return out.where(~F.col(_LOOKBACK)).drop(_PART, _LOOKBACK)


def trailing_mean(df: DataFrame, key: str, order: str, value: str, out: str,
                  preceding: int = 24, part=None) -> DataFrame:
    """Add ``out`` = mean of non-NULL ``value`` over the current row and the
    ``preceding`` rows before it with the same ``key``, in ``order`` order."""
    def mean(w):
        return F.avg(value).over(w.rowsBetween(-preceding, Window.currentRow))

    return over_recent_rows(df, key, order, preceding, {out: mean}, part)
