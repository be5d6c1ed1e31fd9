"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = 8                    # largest mean of one Poisson draw; larger means are sums of several draws
TERMS = 64                  # counts that one draw can give; higher ones have a probability below 1e-30
GROUPS = 1 << 16            # sources told apart when each is weighed by its size
BLOCK_BYTES = 32_000_000    # original text that is put in random order together
PASSES = 8                  # passes over the corpus that a document's copies are dealt out to


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2 ... events for a Poisson mean of up to :data:`PART`."""
    none = F.exp(-mean)
    start = F.struct(none.alias("term"), F.array(none).alias("sums"))

    def step(made: Column, count: Column) -> Column:
        term = made["term"] * mean / count
        return F.struct(term.alias("term"), F.concat(made["sums"], F.array(F.element_at(made["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda made: made["sums"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, rest: float, epochs: float) -> DataFrame:
    """Per group of sources, the Poisson distribution of a document's copies; in every row, the ``blocks`` of the result.

    Groups are those of :func:`_group`, so their number has a bound.
    """
    sizes = (docs.groupBy(_group(weights).alias("group"))
             .agg(F.sum(F.greatest(F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1)))
                  .cast("double").alias("size")))
    weight = F.sqrt("size") if weights is None else F.lit(float(rest))
    for number, value in enumerate((weights or {}).values()):
        weight = F.when(F.col("group") == number, F.lit(float(value))).otherwise(weight)
    totals = sizes.withColumn("weight", weight).agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(float(epochs)) * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")
    return (sizes.withColumn("weight", weight).crossJoin(F.broadcast(totals))
            .select("group", rate.alias("rate"), F.ceil(F.col("all_size") / BLOCK_BYTES).alias("blocks"))
            .withColumn("draws", F.greatest(F.ceil(F.col("rate") / PART), F.lit(1)).cast("int"))
            .withColumn("sums", _cumulative(F.col("rate") / F.col("draws"))).drop("rate"))


def _group(weights: dict[str, float] | None) -> Column:
    """Number of a listed source, -1 for all others; without weights, a hash of the source."""
    if weights is None:
        return F.pmod(F.xxhash64("source"), F.lit(GROUPS))
    group = F.lit(-1)
    for number, name in enumerate(weights):
        group = F.when(F.col("source") == name, number).otherwise(group)
    return group.cast("long")


def _uniform(*values: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the hash of ``values`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, rest: float = 1.0, epochs: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources take their target shares of the text.

    ``weights`` gives the relative share of each listed source; ``rest`` is that
    of all other documents together, null sources included.  Sources without
    documents give their share to the others.  Without ``weights`` every source,
    whatever its name, weighs the square root of its measured size, which holds
    large sources back and repeats small ones more often.  (Sources are told
    apart by one of :data:`GROUPS` hashes; two with the same one count as one.)

    The result has about ``epochs`` times the bytes of ``docs``, in random order,
    with all columns of ``docs`` and ``copy``, numbered from 1 (an input column
    of that name is replaced).

    Each document's count follows a Poisson distribution with the mean of its
    source, read off at a number that the hash of ``seed``, ``doc_id`` and text
    gives.  The choice is the same in every run and needs no other document.  A
    document is left out with a chance of ``exp(-mean)``: more epochs lose fewer.

    The result is :data:`PASSES` passes over the shuffled corpus, one after
    another.  A document's copies are dealt out to the passes in turn, from one
    that its hash names, so they lie far apart; only a document with more copies
    than passes has several in one.  All passes read the same shuffle, so every
    text is moved once however often it is repeated.  Each document has a block
    of about :data:`BLOCK_BYTES` of original text, named by its hash, and every
    pass puts the documents of a block in another random order.  The only table
    that is broadcast has one row of some 600 bytes per group of sources.
    """
    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, turn: total + F.size(
        F.filter("sums", lambda sum_: sum_ <= _uniform(F.lit(seed), turn, "hash"))))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.floor(F.col("block") * tasks / F.col("blocks")).cast("int")
    shuffled = (docs.select(F.struct(docs.drop("copy")["*"]).alias("doc"), F.xxhash64("doc_id", "text").alias("hash"), _group(weights).alias("group"))
                .join(F.broadcast(repetition_rates(docs, weights, rest, epochs)), "group")
                .withColumn("count", count).where("count > 0")
                .withColumn("block", F.floor(_uniform(F.lit(seed), F.lit("block"), "hash") * F.col("blocks")))
                .select("doc", "hash", "count", "block", task.alias("task"))
                .repartitionById(tasks, F.col("task")))

    def one_pass(number: int) -> DataFrame:
        copies = F.filter(F.sequence(F.lit(1), F.col("count")), lambda copy: (F.pmod("hash", F.lit(PASSES)) + copy) % PASSES == number)
        return (shuffled.withColumn("copy", F.explode(copies))
                .withColumn("place", F.xxhash64(F.lit(seed), "copy", "hash"))
                .sortWithinPartitions("block", "place", "doc.doc_id", "copy")
                .select("doc.*", "copy"))

    return reduce(DataFrame.union, map(one_pass, range(PASSES)))
