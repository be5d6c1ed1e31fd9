"""Quality filter: an isolation forest over rule statistics.

Documents whose statistics are unusual are separated by few random splits.
Their short paths give a high anomaly score, and labelled documents set the
score above which a document goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import map_slices
from quotelake.llm.text_stats import COUNTS, text_stats

SAMPLE = 8_192      # most labelled documents that the forest and its threshold learn from
TREES = 200
TREE_SAMPLE = 16    # documents that one tree divides; few, so that unusual ones don't hide each other
SPARED = 0.995      # share of the good labelled documents that the threshold keeps


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Word length, and the shares of symbols, repeated lines and repeated passages, one row per document.

    The root of the share of symbols spreads the small values, where most documents lie.
    """
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    return np.stack([stats["word_chars"] / words, np.sqrt(stats["n_symbols"] / chars),
                     stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1), stats["n_repeat_words"] / words], axis=1)


def _usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    harmonic = np.log(np.maximum(n - 1, 1)) + 0.5772156649
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


class Forest:
    """Random splits; ``tables`` has one row per node: feature, split value, left child, path length if a leaf."""

    def __init__(self, points: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.size = min(TREE_SAMPLE, len(points))
        self.depth = int(np.ceil(np.log2(max(self.size, 2))))
        self.tables = [self._grow(points[random.permutation(len(points))[:self.size]], random) for _ in range(TREES)]

    def _grow(self, points: np.ndarray, random: np.random.Generator) -> np.ndarray:
        nodes, waiting = [[-1, 0.0, 0, 0.0]], [(0, points, 0)]
        while waiting:
            at, rows, depth = waiting.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth == self.depth or not len(varied):
                nodes[at] = [-1, 0.0, at, depth + float(_usual_path(len(rows)))]
                continue
            feature = int(random.choice(varied))
            split = random.uniform(low[feature], high[feature])
            left = rows[:, feature] <= split
            nodes[at] = [feature, split, len(nodes), 0.0]
            waiting += [(len(nodes), rows[left], depth + 1), (len(nodes) + 1, rows[~left], depth + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        return np.array(nodes)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; about 0.5 is usual."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for table in self.tables:
            at = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                feature = table[at, 0].astype(np.int64)
                right = points[rows, np.maximum(feature, 0)] > table[at, 1]
                at = np.where(feature < 0, at, table[at, 2].astype(np.int64) + right)
            total += table[at, 3]
        return 2.0 ** (-total / len(self.tables) / max(float(_usual_path(self.size)), 1.0))


def fails_base(stats: dict[str, np.ndarray], least_words: int, most_repeated_pct: int) -> np.ndarray:
    """Texts of too few words, or with too many of them in repeated passages."""
    return (stats["n_words"] < least_words) | (100 * stats["n_repeat_words"] > most_repeated_pct * stats["n_words"])


def fit(docs: DataFrame, labels: DataFrame, least_words: int, most_repeated_pct: int) -> tuple[Forest, float] | None:
    """Grow a forest and choose its threshold from at most ``SAMPLE`` labelled documents.

    Only documents that pass the base rules count, since the forest judges no
    others.  The threshold keeps the share ``SPARED`` of those labelled good.
    Returns None when none is labelled good.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select(F.col("doc_id").cast("long"), "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE))
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    width = len(features(text_stats(pa.array(["a"])))[0])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = text_stats(batch.column(1))
        found = pa.record_batch([batch.column(0), batch.column(2), pa.array(list(features(stats)), pa.list_(pa.float64()))],
                                ["doc_id", "quality", "point"])
        return found.filter(pa.array(~fails_base(stats, least_words, most_repeated_pct)))

    rows = map_slices(sample.select("doc_id", "text", F.col("quality").cast("int")), work,
                      "doc_id long, quality int, point array<double>").collect()
    rows.sort()
    good = np.array([row["quality"] == 1 for row in rows], dtype=bool)
    if not good.any():
        return None
    points = np.array([row["point"] for row in rows]).reshape(-1, width)
    forest = Forest(points)
    return forest, float(np.quantile(forest.scores(points[good]), SPARED))


def filter_by_rules(docs: DataFrame, labels: DataFrame, least_words: int = 20, most_repeated_pct: int = 30) -> DataFrame:
    """Judge every document by its rule statistics.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id, quality`` of
    ``labels``.  Returns for every row ``doc_id``, the counts of
    :data:`~quotelake.llm.text_stats.COUNTS`, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated_pct`` % of them in
    repeated passages), ``anomaly`` (the forest's score) and ``kept``.  Null
    texts have no words and fail.  Without usable labels the forest judges
    nothing: ``anomaly`` is null and only the base rules count.
    """
    model = fit(docs, labels, least_words, most_repeated_pct)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = text_stats(batch.column(1))
        failed = fails_base(stats, least_words, most_repeated_pct)
        scores = model[0].scores(features(stats)) if model else np.full(len(failed), np.nan)
        kept = ~failed & ~(scores > (model[1] if model else 1.0))
        counts = [pa.array(stats[name], pa.int64()) for name in COUNTS]
        return pa.record_batch([batch.column(0), *counts, pa.array(failed), pa.array(scores, from_pandas=True),
                                pa.array(kept)], ["doc_id", *COUNTS, "base_failed", "anomaly", "kept"])

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS),
                        "base_failed boolean, anomaly double, kept boolean"])
    return map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), work, schema)
