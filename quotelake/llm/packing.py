"""Pack tokenised documents into training windows of several lengths.

Short documents go to short windows and long ones to long windows.  Gaps in
long windows take whole documents of the shorter tiers that fit, and only then
the head of one more document, so windows are full and few documents are cut.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TIERS = (128, 256, 512, 1024)
HELD = 4_096            # documents that wait in a task for a window
GROUP_TOKENS = 65_536   # tokens of one training step
END = 0                 # token after each document
# How byte-level vocabularies divide a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]    # bytes that stand for themselves in a vocabulary file


load_tokenizer = cache(Tokenizer.from_file)    # for the rare text that needs it; python workers keep it in memory


@cache
def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file of the ``tokenizers`` library.

    It gives the ids that ``Tokenizer.encode`` gives without added special
    tokens, in a quarter of the time.
    """
    tokenizer = Tokenizer.from_file(path)
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    hidden = [byte for byte in range(256) if byte not in PRINTED]
    letters = {chr(byte): byte for byte in PRINTED} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    ranks = {bytes(letters[letter] for letter in word): number
             for word, number in tokenizer.get_vocab(with_added_tokens=False).items() if word not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str | None, encoder: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text and :data:`END`, as little-endian 32-bit integers."""
    try:
        ids = encoder.encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the pattern search gives up on about a million spaces in a row
        ids = load_tokenizer(encoder.name).encode(text, add_special_tokens=False).ids
    return np.append(ids, END).astype("<u4")


class Packer:
    """Windows of one task.  Waiting pieces are kept by length: (length, number, doc_id, start, ids, doc_tokens)."""

    def __init__(self, task: int):
        self.waiting: list[tuple] = []
        self.numbers = iter(range(1 << 62))
        self.sequence = task << 33
        self.group, self.group_tokens = task << 33, 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Full longest windows are closed at once; what is left waits."""
        whole = len(ids) - len(ids) % TIERS[-1]
        for start in range(0, whole, TIERS[-1]):
            self._close([(0, 0, doc_id, start, ids[start:start + TIERS[-1]], len(ids))], TIERS[-1])
        if whole < len(ids):
            self._wait(doc_id, whole, ids[whole:].copy(), len(ids))    # a slice would keep the whole document in memory
        while len(self.waiting) > HELD:
            self._window(self._tier(len(self.waiting[-1][4])))

    def finish(self) -> None:
        """Close all windows; the last tokens, fewer than the shortest tier, stay a short one."""
        while self.waiting:
            left = sum(piece[0] for piece in self.waiting)
            fitting = [tier for tier in TIERS if tier <= left]
            self._window(min(fitting[-1], self._tier(self.waiting[-1][0])) if fitting else left)

    def _tier(self, length: int) -> int:
        return next(tier for tier in TIERS if tier >= length)

    def _wait(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        insort(self.waiting, (len(ids), next(self.numbers), doc_id, start, ids, total))

    def _window(self, size: int) -> None:
        """Fill one window: the longest pieces that fit, then the head of the shortest."""
        pieces, gap = [], size
        while gap and self.waiting:
            at = bisect_right(self.waiting, (gap, 1 << 62)) - 1
            length, _, doc_id, start, ids, total = self.waiting.pop(max(at, 0))
            if length > gap:
                self._wait(doc_id, start + gap, ids[gap:], total)
                ids = ids[:gap]
            pieces.append((0, 0, doc_id, start, ids, total))
            gap -= len(ids)
        self._close(pieces, size)

    def _close(self, pieces: list[tuple], size: int) -> None:
        if self.group_tokens + size > GROUP_TOKENS:
            self.group, self.group_tokens = self.group + 1, 0
        self.group_tokens += size
        offset = 0
        for _, _, doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset, size, self.group))
            offset += len(ids)
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        """The pieces of all windows closed since the last call."""
        columns = list(zip(*self.rows)) if self.rows else [[]] * len(COLUMNS)
        self.rows = []
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, COLUMNS.values())], list(COLUMNS))


COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
           "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int32(), "step_group": pa.int64()}


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise ``docs`` and pack every token into windows of the lengths in :data:`TIERS`.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library that every executor can read.  Null texts count as empty; every document ends with token 0.
    Returns one row per piece of a document: ``doc_id``, its first token
    ``start``, its ``length``, the ``ids`` as little-endian 32-bit integers,
    ``doc_tokens`` of the whole document, ``sequence_id`` and ``offset`` of its
    window, the ``window`` length, and ``step_group``, windows that hold
    ``GROUP_TOKENS`` tokens together and make one training step.

    Each partition packs its own documents, so nothing is shuffled.  At most
    ``HELD`` documents wait in a task, and each partition may end with one
    window that isn't full.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()    # what earlier steps left in this worker
        encoder, packer = load_encoder(tokenizer), Packer(TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):    # one text at a time as a Python string
                packer.add(doc_id.as_py(), encode(text.as_py(), encoder))
                if len(packer.rows) >= 1_000:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "window int, step_group long")
