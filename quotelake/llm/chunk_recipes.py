"""Exact duplicates by content-defined chunk recipes.

Each text, white space removed, is cut where its own bytes say so.  Equal
chunks, told by length and SHA-256, share one number, and a document is then
the ordered list of its chunks' numbers: 8 bytes for some 4,000 of text.  Texts
are equal when their lists are.  The texts themselves are read where they lie
and never shuffled to find copies.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.bloom import bloom_filter, possible
from quotelake.llm.tables import keeping_columns, map_slices, stored

WHITE = b"\t\n\x0b\x0c\r "
LEAST, MEAN_BITS, MOST = 1_024, 12, 65_536    # chunk sizes in bytes; a cut falls on one place in 2**MEAN_BITS
CHUNKS = pa.list_(pa.struct([("digest", pa.binary()), ("length", pa.int32())]))


def cuts(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end.  Each cut depends only on the bytes since the previous one."""
    if len(data) <= LEAST:
        return [len(data)]
    places = []
    for at in range(0, len(data) - 7, 1 << 20):
        window = np.frombuffer(data, np.uint8)[at:at + (1 << 20) + 7].astype(np.uint64)
        for step in (1, 2, 4):  # eight neighbouring bytes as one number
            window = window[:-step] | (window[step:] << np.uint64(8 * step))
        marked = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEAN_BITS) == 0
        places.append(np.flatnonzero(marked) + at + 8)
    ends, last = [], 0
    for place in [*np.concatenate(places).tolist(), len(data)]:
        while place - last > MOST:
            last += MOST
            ends.append(last)
        if place - last >= LEAST or (place == len(data) and place > last):
            last = place
            ends.append(last)
    return ends


def _cut_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    points, chunks, digests = [], [], []
    for text in batch.column(1).to_pylist():
        data = (text or "").encode().translate(None, WHITE)
        ends = cuts(data)
        chunks.append([{"digest": sha256(data[a:b]).digest(), "length": b - a} for a, b in zip([0, *ends], ends)])
        points.append(len(text or ""))
        digests.append(sha256(data).hexdigest())
    return pa.record_batch([batch.column(0), pa.array(points, pa.int64()), pa.array(chunks, CHUNKS), pa.array(digests)],
                           ["doc_id", "n_points", "chunks", "text_sha256"])


def recipes(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the ordered list ``recipe`` of its chunks' numbers.

    Returns ``doc_id, n_points, text_sha256, recipe``.  Numbers hold within one
    call.  Both numberings are written before use, so that a task that runs
    again can't change them.
    """
    texts = stored(map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _cut_texts,
                              "doc_id long, n_points long, chunks array<struct<digest: binary, length: int>>, text_sha256 string")
                   .withColumn("row", F.monotonically_increasing_id()), "chunked-texts")
    places = texts.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.digest", "chunk.length")
    numbers = stored(places.select("digest", "length").distinct().withColumn("number", F.monotonically_increasing_id()), "chunk-numbers")
    lists = (places.join(numbers, ["digest", "length"]).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("place", "number")))["number"].alias("recipe")))
    return texts.drop("chunks").join(lists, "row").drop("row")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is removed.

    Reads ``doc_id`` and ``text`` (null counts as empty) and returns one row per
    input row: ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``.
    Of equal texts the one with the most characters stays, then the one with the
    smallest ``doc_id``, null last.  Rows that repeat both text and ``doc_id``
    can't be told apart and are all marked kept; :func:`without_copies` leaves one.

    Copies combine before the shuffle, and adaptive execution splits hot groups
    in the joins.
    """
    rows = stored(recipes(docs), "recipes")
    best = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id")))
    groups = (rows.groupBy("recipe").agg(F.count("*").alias("group_size"), best.alias("best"))
              .select("recipe", "group_size", "best.keep_id"))
    return (rows.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", F.size("recipe").alias("n_chunks")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each group of equal texts.

    Only the ids of copies are joined to the documents, and a Bloom filter of
    these ids tells which documents need that join.  All others stay where they
    are, however long the list is.  Rows that repeat both text and ``doc_id``
    are the only ones grouped with their texts.
    """
    def leave_one(rows: DataFrame) -> DataFrame:
        key = ["digest", "id"]
        id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
        copies = stored(exact_duplicates(rows).groupBy(F.col("text_sha256").alias("digest"), id_text.alias("id"))
                        .agg(F.bool_or("kept").alias("repeated"), F.count("*").alias("n")).where("n > 1 OR NOT repeated")
                        .drop("n"), "copies")
        text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE.decode(), "")
        listed = possible(bloom_filter(copies.select(F.col("id").alias("key")).distinct()), id_text)
        keyed = rows.where(listed).withColumns({"digest": F.sha2(text, 256), "id": id_text})
        repeated = keyed.join(copies.where("repeated"), key, "left_semi").dropDuplicates(key)
        left = keyed.join(copies, key, "left_anti").unionByName(repeated)
        return rows.where(~listed).unionByName(left.drop(*key))

    return keeping_columns(docs, leave_one)
