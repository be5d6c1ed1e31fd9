"""Format conversations as training windows of a limited number of tokens.

Running sums of the turns' tokens choose where a window ends, always between two
turns.  Every later window repeats the system turn and a limited stretch of the
turns before it, so that no answer stands without its question.  Each answer is
a target once; where a turn is repeated, it is context only.

A template marks where turns begin and end.  Its marks can't occur inside a text
or role: what looks like one gets a backslash more, and loses it when read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.packing import encode, load_encoder

BUDGET = 2_048         # tokens of a window
HISTORY = 512          # tokens of earlier turns that a window may repeat, besides the system turn
TARGET = "assistant"   # the role whose texts are targets
PART = 256             # turn numbers of a conversation that one task handles together
CARRIED = 8            # last turn numbers of a part that the next part may repeat
HELD = 1_024           # turns that a task holds at once
NO_NUMBER = -(1 << 62)  # part of turns without a number, before all others

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_FIRST_HEAD, _LATER_HEAD, _REPEATED, _OWN = range(4)


def escape(text: str) -> str:
    """``text`` without ``<|``: one backslash more in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass(slots=True)
class Turn:
    role: str
    text: str       # with marks
    tokens: int
    start: int      # where the turn's own text lies in it
    length: int


def format_turn(role: str | None, text: str | None, encoder) -> Turn:
    one_line = escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")
    head, body = f"{OPEN}{one_line}\n", escape(text or "")
    whole = head + body + CLOSE
    return Turn(role or "", whole, len(encode(whole, encoder)) - 1, len(head), len(body))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted window."""
    def role(one_line: str) -> str:
        return unescape(re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], one_line))
    return [(role(name), unescape(body)) for name, body in _TURN.findall(text)]


def choose_spans(tokens: list[int], first: int, room: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Cut turns ``first`` and later into spans; yields where each one's repeated turns, own turns and end are.

    A span and the turns it repeats hold at most ``room`` tokens.  A turn that
    leaves no room for earlier ones repeats none, and one that is longer than
    ``room`` has a span to itself.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    at = first
    while at < len(tokens):
        begin = int(np.searchsorted(sums, sums[at] - history))
        stop = int(np.searchsorted(sums, sums[begin] + room, side="right")) - 1
        if stop <= at:
            begin, stop = at, max(int(np.searchsorted(sums, sums[at] + room, side="right")) - 1, at + 1)
        yield begin, at, stop
        at = stop


def _part_windows(rows: Iterable[tuple], encoder, budget: int, history: int) -> Iterator[tuple]:
    """Windows of one part of a conversation: ``split, repeated, n_tokens, text, targets``."""
    split = opening = False
    system, turns, first, begun = None, [], 0, False

    def close() -> Iterator[tuple]:
        always = system if system and system.tokens <= budget // 2 else None
        skipped = 1 if always and turns[0] is always else 0
        for begin, own, stop in choose_spans([turn.tokens for turn in turns], first, budget - (always.tokens if always else 0), history):
            again = always is not None and own >= skipped
            if again:
                begin = max(begin, skipped)
            chosen = ([always] if again else []) + turns[begin:stop]
            repeated, place, targets = len(chosen) - (stop - own), 0, []
            for number, turn in enumerate(chosen):
                if number >= repeated and turn.role == TARGET:
                    targets.append({"start": place + turn.start, "length": turn.length})
                place += len(turn.text)
            yield split, repeated, sum(turn.tokens for turn in chosen), "".join(turn.text for turn in chosen), targets

    for kind, role, text in rows:
        if kind in (_FIRST_HEAD, _LATER_HEAD):
            split, opening = True, kind == _LATER_HEAD
            system = format_turn(role, text, encoder) if role is not None else None
            continue
        turn = format_turn(role, text, encoder)
        if kind == _OWN and not begun:
            begun, first = True, len(turns)
            if not opening and not turns and turn.role == "system":
                system = turn
        turns.append(turn)
        if len(turns) >= HELD:
            if begun:
                yield from close()
            turns = turns[-CARRIED:]
            first = len(turns)
    if begun and first < len(turns):
        yield from close()


WINDOWS = {"conv_id": pa.int64(), "part": pa.int64(), "window": pa.int64(), "split": pa.bool_(), "repeated": pa.int64(),
           "n_tokens": pa.int64(), "text": pa.string(), "targets": pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def _in_batches(rows: Iterator[tuple], kinds: dict[str, pa.DataType], rows_each: int = 256) -> Iterator[pa.RecordBatch]:
    held = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [()] * len(kinds)
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, kinds.values())], list(kinds))

    for row in rows:
        held.append(row)
        if len(held) == rows_each:
            yield batch()
            held.clear()
    yield batch()


def format_windows(conversations: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of at most ``budget`` tokens that hold every turn of every conversation.

    Reads ``conv_id, turn, role, text``; ``tokenizer`` is the path of a
    byte-level BPE file that every executor can read.  Turns follow one another
    by ``turn``, null first, and equal numbers by role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty, and rows
    without ``conv_id`` form one conversation.

    Returns a row per window: ``conv_id, part, window``, which order a
    conversation's windows; ``split``, whether it has several parts;
    ``repeated``, the number of leading turns that only give context;
    ``n_tokens``; the formatted ``text``; and ``targets``, the character ranges
    of the text to learn.  Windows of one part stay together and in order.

    A system turn counts if it comes first; one of more than half the budget
    isn't repeated.  A turn longer than the budget has a longer window of its
    own, as turns are never cut.  Long conversations are handled in parts of
    :data:`PART` turn numbers, so that no task needs a whole one; the next part
    repeats the last turns and the system turn like any other window.  Texts
    are shuffled once.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(NO_NUMBER))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                                F.col("text").cast("string")).withColumn("part", part)
    own = F.struct(F.col("part"), F.lit(_OWN).alias("kind"))
    again = F.struct((F.col("part") + 1).alias("part"), F.lit(_REPEATED).alias("kind"))
    placed = F.when(F.pmod("turn", F.lit(PART)) >= PART - CARRIED, F.array(own, again)).otherwise(F.array(own))
    turns = rows.select("conv_id", "turn", "role", "text", F.explode(placed).alias("place")).select("conv_id", "place.*", "turn", "role", "text")

    several = (rows.groupBy("conv_id").agg(F.min(F.struct("turn")).alias("opens"), F.sort_array(F.collect_set("part")).alias("parts"))
               .where(F.size("parts") > 1))
    system = (rows.where("role = 'system'").groupBy("conv_id", F.struct("turn").alias("opens")).agg(F.min("text").alias("text")))
    heads = (several.join(system, several["conv_id"].eqNullSafe(system["conv_id"]) & (several["opens"] == system["opens"]), "left")
             .select(several["conv_id"], F.posexplode("parts").alias("at", "part"), F.coalesce("text", F.lit("")).alias("text"),
                     system["opens"].isNotNull().alias("found"))
             .select("conv_id", "part", F.when(F.col("at") == 0, _FIRST_HEAD).otherwise(_LATER_HEAD).alias("kind"),
                     F.lit(None).cast("long").alias("turn"), F.expr("CASE WHEN at > 0 AND found THEN 'system' END").alias("role"),
                     F.expr("CASE WHEN at > 0 THEN text END").alias("text")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)

        def windows() -> Iterator[tuple]:
            for key, group in groupby(_rows(batches), key=lambda row: row[:2]):
                for number, window in enumerate(_part_windows((row[2:] for row in group), encoder, budget, history)):
                    yield *key, number, *window
        return _in_batches(windows(), WINDOWS)

    return (turns.unionByName(heads).repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", "kind", "turn", "role", "text")
            .select("conv_id", "part", "kind", "role", "text")
            .mapInArrow(work, "conv_id long, part long, window long, split boolean, repeated long, n_tokens long, text string, "
                              "targets array<struct<start: long, length: long>>"))


class _Digest:
    """Counts and hashes of what a conversation's windows teach."""

    def __init__(self):
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, n_turns: int, turns: str, loss: str, formatted_chars: int) -> None:
        self.n_turns += n_turns
        self.turns.update(turns.encode())
        self.loss_chars += len(loss)
        self.loss.update(loss.encode())
        self.formatted_chars += formatted_chars

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_READ = {"conv_id": pa.int64(), "part": pa.int64(), "window": pa.int64(), "turns": pa.string(), "loss": pa.string()}
_DIGEST = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
           "formatted_chars": pa.int64()}


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per unsplit conversation; texts of split ones as they are, a row per window."""
    def read(row: tuple) -> tuple[int, str, str, int]:
        repeated, text, targets = row[4], row[6], row[7]
        own = read_turns(text)[repeated:]
        loss = "".join(unescape(text[span["start"]:span["start"] + span["length"]]) for span in targets)
        return len(own), "".join(f"{role}\n{said}\n" for role, said in own), loss, len(text)

    def rows() -> Iterator[tuple]:
        for (conv_id, part), windows in groupby(_rows(batches), key=lambda row: row[:2]):
            digest = _Digest()
            for row in windows:
                n_turns, turns, loss, chars = read(row)
                if row[3]:
                    yield conv_id, part, row[2], turns, loss, n_turns, None, None, None, chars
                else:
                    digest.add(n_turns, turns, loss, chars)
            if digest.n_turns:
                yield conv_id, part, 0, None, None, *digest.row()
    return _in_batches(rows(), _READ | _DIGEST)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, windows in groupby(_rows(batches), key=lambda row: row[0]):
            digest = _Digest()
            for _, _, _, turns, loss, n_turns, *rest in windows:
                if turns is None:
                    yield conv_id, n_turns, *rest
                else:
                    digest.add(n_turns, turns, loss, rest[-1])
            if digest.n_turns:
                yield conv_id, *digest.row()
    return _in_batches(rows(), {"conv_id": pa.int64()} | _DIGEST)


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text, to compare with the source.

    Takes the result of :func:`format_windows` as it comes.  Returns ``conv_id,
    n_turns``; ``turns_sha256`` of role and text of every turn, each followed by
    a line feed; ``loss_chars`` and ``loss_sha256`` of all targets in order; and
    ``formatted_chars`` of all windows.  Repeated turns count once.  Only
    conversations of several parts are shuffled again: a SHA-256 runs over its
    text in order, so their windows pass through one task, one at a time.
    """
    digests = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return (windows.mapInArrow(_read_back, f"conv_id long, part long, window long, turns string, loss string, {digests}")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part", "window")
            .mapInArrow(_join_parts, f"conv_id long, {digests}"))
