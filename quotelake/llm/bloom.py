"""Blocked Bloom filters of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # 64-bit words of the largest filter: 8 MB
BLOCK_WORDS = 8         # a key sets its bits within one block, one cache line
PROBES = 8              # bits of a key
KEY_BITS = 16           # bits of the filter per key, as far as FILTER_WORDS allows


def _places(key: str, blocks: int) -> tuple[int, list[int]]:
    """The block of a key, and its bits there."""
    digest = xxhash.xxh3_128_intdigest(key)
    return (digest & 0xFFFFFFFF) % blocks, [(digest >> (32 + 9 * probe)) & 511 for probe in range(PROBES)]


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter of all ``key`` strings, at most 8 MB.

    Spark combines its words, and the driver gets each of them once.  Beyond
    some four million keys the filter lets more and more other keys through.
    """
    blocks = min(max(entries.count() * KEY_BITS // (64 * BLOCK_WORDS), 1), FILTER_WORDS // BLOCK_WORDS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, masks = [], []
            for key in batch.column(0).to_pylist():
                block, bits = _places(key, blocks)
                words += [block * BLOCK_WORDS + bit // 64 for bit in bits]
                masks += [1 << bit % 64 for bit in bits]
            yield pa.record_batch([pa.array(words, pa.int64()), pa.array(np.array(masks, np.uint64).view(np.int64))],
                                  ["word", "mask"])

    rows = (entries.select("key").mapInArrow(work, "word long, mask long")
            .groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow())
    words = np.zeros(blocks * BLOCK_WORDS, dtype=np.int64)
    words[rows["word"].to_numpy()] = rows["mask"].to_numpy()
    return words.view(np.uint64)


def may_contain(words: np.ndarray, key: str) -> bool:
    """False only for keys that aren't in the filter."""
    block, bits = _places(key, len(words) // BLOCK_WORDS)
    return all(int(words[block * BLOCK_WORDS + bit // 64]) >> bit % 64 & 1 for bit in bits)


def possible(words: np.ndarray, key: Column) -> Column:
    """Whether each row's ``key`` string may be in the filter; only keys are handed to Python.

    Splits a table by a list of keys too long to be sent to every task: rows
    that can't be listed stay where they are, and only the others need a join.
    """
    def work(keys: pa.Array) -> pa.Array:
        return pa.array([may_contain(words, one) for one in keys.to_pylist()], pa.bool_())

    return F.arrow_udf(work, "boolean")(key)
