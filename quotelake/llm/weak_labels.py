"""Quality classifier trained without hand-made labels.

Several rough rules vote on each document.  Expectation-maximisation estimates
from their agreement how often each of them is right, and so how likely a
document is good.  A rule may overlook faults but seldom blames a good text;
without that bound, documents with one glaring fault would pass as good, since
all other rules praise them.  The likelihoods train a linear scorer over hashed
letter groups and the votes, which judges all documents, also where most rules
abstain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import map_slices
from quotelake.llm.text_stats import text_stats
from quotelake.llm.words import mix, text_bytes

SAMPLE = 8_192      # most documents that the scorer is trained on
BUCKETS = 1 << 17   # weights of the scorer
STEPS = 150         # of the scorer's training
ROUNDS = 60         # of expectation-maximisation
BLAME = 0.001       # largest share of good documents that a rule is taken to call bad
# Rules: statistic, the statistic it is divided by, and the bounds of good and of bad values.
# Between the bounds a rule abstains, as it does on texts without words.  Being short is no fault.
RULES = {
    "words": ("n_words", None, (40, np.inf), (0, 0)),
    "word_length": ("word_chars", "n_words", (3, 8), (11, np.inf)),
    "symbols": ("n_symbols", "word_chars", (0, 0.01), (0.05, 1)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0, 0.1), (0.3, 1)),
    "repeated_passages": ("n_repeat_words", "n_words", (0, 0.1), (0.3, 1)),
    "capitals": ("n_capitals", "word_chars", (0, 0.1), (0.3, 1)),
    "sentence_ends": ("n_stops", "n_words", (0.02, 0.25), (0.5, np.inf)),
}
BAD, ABSTAIN, GOOD = 0, 1, 2


def votes(stats: dict[str, np.ndarray]) -> np.ndarray:
    """One row of votes per text, a column per rule."""
    columns = []
    for name, per, good, bad in RULES.values():
        value = stats[name] / np.maximum(stats[per], 1) if per else stats[name]
        vote = np.full(len(value), ABSTAIN)
        vote[(value >= good[0]) & (value <= good[1])] = GOOD
        vote[(value >= bad[0]) & (value <= bad[1]) & (vote != GOOD)] = BAD
        vote[stats["n_words"] == 0] = ABSTAIN
        columns.append(vote)
    return np.stack(columns, axis=1)


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely a document is good, for each pattern of votes seen ``counts`` times."""
    good = ((patterns == GOOD).sum(axis=1) + 0.5) / ((patterns != ABSTAIN).sum(axis=1) + 1)
    for _ in range(ROUNDS):
        score = np.zeros((2, len(patterns)))
        for side, weight in enumerate((counts * (1 - good), counts * good)):
            score[side] = np.log(weight.sum() + 1)
            for rule in range(patterns.shape[1]):
                share = np.bincount(patterns[:, rule], weight, 3) + 1
                share = share / share.sum()
                if side:
                    share[BAD] = min(share[BAD], BLAME)
                score[side] += np.log(share)[patterns[:, rule]]
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return good


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed groups of three bytes of each text, and where each text's start."""
    data, bounds = text_bytes(texts)
    wide = data.astype(np.uint64)
    groups = (mix(wide[:-2] | (wide[1:-1] << np.uint64(8)) | (wide[2:] << np.uint64(16))) % np.uint64(BUCKETS)).astype(np.int32)
    found = [np.unique(groups[a:max(b - 2, a)]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate([*found, np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum([len(x) for x in found])])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[first])


def score(groups: np.ndarray, first: np.ndarray, cast: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How good each text looks, from 0 to 1, by its letter groups and the votes ``cast`` on it."""
    size = np.sqrt(np.maximum(np.diff(first), 1))
    return 1 / (1 + np.exp(-np.clip(_sums(weights[groups], first) / size + weights[_places(cast)].sum(axis=1), -50, 50)))


def _places(cast: np.ndarray) -> np.ndarray:
    """Where the weights of votes are: after those of the letter groups, three for each rule."""
    return BUCKETS + 3 * np.arange(len(RULES)) + cast


def train(groups: np.ndarray, first: np.ndarray, cast: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer that reproduces the likelihoods ``target``, both classes counting alike."""
    weights = np.zeros(BUCKETS + 3 * len(RULES))
    speed = np.full(len(weights), 1e-8)
    size = np.sqrt(np.maximum(np.diff(first), 1))
    balance = target / max(target.sum(), 1) + (1 - target) / max((1 - target).sum(), 1)
    texts, places = np.repeat(np.arange(len(target)), np.diff(first)), _places(cast)
    for _ in range(STEPS):
        error = (score(groups, first, cast, weights) - target) * balance
        slope = np.bincount(groups, (error / size)[texts], len(weights)) + 1e-6 * weights
        slope += np.bincount(places.ravel(), np.repeat(error, len(RULES)), len(weights))
        speed += slope ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
    return weights


def classify_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score the quality of every document.

    Reads ``doc_id`` and ``text`` and returns for every row ``doc_id``,
    ``votes`` (one letter per rule of :data:`RULES`: g, b or - for none),
    ``rule_score`` (likelihood from the votes), ``score`` (of the trained
    scorer) and ``kept``, true from ``threshold`` on.  A text without words has
    no votes, score 0, and isn't kept.

    All documents' votes count in the estimate; they reach the driver as one
    count per pattern, of which there are at most ``3 ** len(RULES)``.  The
    scorer learns from the ``SAMPLE`` documents with the lowest hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, count = np.unique(votes(text_stats(batch.column(1))), axis=0, return_counts=True)
        return pa.record_batch([pa.array(list(rows), pa.list_(pa.int64())), pa.array(count, pa.int64())], ["votes", "n"])

    seen = map_slices(docs, vote, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    patterns = np.array([row["votes"] for row in seen], dtype=np.int64).reshape(-1, len(RULES))
    good = dict(zip(map(bytes, patterns.astype(np.uint8)), estimate(patterns, np.array([row["n"] for row in seen], float))))

    def learn(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups, first = letter_groups(batch.column(1))
        cast = [bytes(row) for row in votes(text_stats(batch.column(1))).astype(np.uint8)]
        parts = [groups[a:b].tobytes() for a, b in zip(first, first[1:])]
        return pa.record_batch([batch.column(0), pa.array(cast, pa.binary()), pa.array(parts, pa.binary())], ["mark", "votes", "groups"])

    # Rows that repeat a document have one mark, and teach once.
    marked = docs.select(F.xxhash64("doc_id", "text").alias("mark"), "text")
    chosen = marked.select("mark").distinct().orderBy("mark").limit(SAMPLE)
    rows = sorted(map_slices(marked.join(F.broadcast(chosen), "mark"), learn, "mark long, votes binary, groups binary")
                  .dropDuplicates(["mark"]).collect(), key=lambda row: row["mark"])
    parts = [np.frombuffer(row["groups"], np.int32) for row in rows]
    cast = np.frombuffer(b"".join(row["votes"] for row in rows), np.uint8).reshape(-1, len(RULES))
    weights = train(np.concatenate([*parts, np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum([*map(len, parts)])]).astype(int),
                    cast, np.array([good[bytes(row["votes"])] for row in rows], float)).astype(np.float32)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = text_stats(batch.column(1))
        rows = votes(stats).astype(np.uint8)
        result = np.where(stats["n_words"] > 0, score(*letter_groups(batch.column(1)), rows, weights), 0.0)
        return pa.record_batch([batch.column(0), pa.array([bytes(row).translate(b"b-g" + bytes(253)).decode() for row in rows]),
                                pa.array([good[bytes(row)] for row in rows]), pa.array(result),
                                pa.array((result >= threshold) & (stats["n_words"] > 0))],
                               ["doc_id", "votes", "rule_score", "score", "kept"])

    return map_slices(docs, judge, "doc_id long, votes string, rule_score double, score double, kept boolean")
