"""Rule statistics of whole texts: counts of words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quotelake.llm.words import SPACE, text_bytes, windows_of, words_of

PASSAGE = 8     # words in a passage that counts as repeated when it occurs twice
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPES = ["n_lines", "n_digits", "n_capitals", "n_stops"]


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SYMBOLS = _marks(b"#*$%&|<>")
DIGITS = _marks(b"0123456789")
CAPITALS = _marks(bytes(range(65, 91)))
STOPS = _marks(b".!?")


def _repeated(words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a passage found twice or more in that text."""
    hashes, first = windows_of(words, PASSAGE, short=False)
    texts = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(first))
    hashes = hashes ^ (texts * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    at = at + (words.first[:-1] - first[:-1])[texts[at].astype(np.int64)]
    size = len(words.hashes) + 1
    covered = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + PASSAGE, minlength=size)) > 0
    return _per_text(covered[:-1], words.first)


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Integer counts per text, by name; null texts have none of anything.

    ``n_words`` runs of characters other than ASCII white space, ``word_chars``
    characters in them, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in eight-word passages that the text repeats, first
    occurrence included; then lines with a word, ASCII digits, ASCII capitals
    and sentence ends.
    """
    data, bounds = text_bytes(texts)
    words = words_of(data, bounds)
    lines, distinct = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        filled = [line for line in data[a:b].tobytes().split(b"\n") if line and not line.isspace()]
        lines[i], distinct[i] = len(filled), len(set(filled))
    return {"n_words": np.diff(words.first),
            "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": _per_text(SYMBOLS[data], bounds),
            "n_dup_lines": lines - distinct,
            "n_repeat_words": _repeated(words, len(texts)),
            "n_lines": lines,
            "n_digits": _per_text(DIGITS[data], bounds),
            "n_capitals": _per_text(CAPITALS[data], bounds),
            "n_stops": _per_text(STOPS[data], bounds)}
