"""Conversation tries, chat windows and vector clusters against plain computations on small made-up tables."""

import math
import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm import centroids, chat_windows, prefix_trie, queries

TURNS = "conv_id long, turn long, role string, text string, n_convs string, part string, node string"


def in_order(rows):
    """Role and text of each conversation's turns, as the operators order them."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [row[2:] for row in sorted(own)] for conv_id, own in turns.items()}


@pytest.fixture(scope="module")
def rows():
    """Invented chats: common beginnings, copies, a very long one, and odd rows."""
    rng = random.Random(11)
    beginnings = [[("system", "be kind"), ("user", "hello")], [("user", "hello")], [("user", "he"), ("assistant", "llo")], []]
    made = []
    for conv_id in range(90):
        turns = rng.choice(beginnings) + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "ä€𝄞 " * rng.randint(1, 40)]))
                                          for _ in range(rng.randint(0, 3))]
        made += [(conv_id, at, role, text) for at, (role, text) in enumerate(turns)]
    for conv_id in (200, 201):
        made += [(conv_id, 0, "system", "always short")] + [(conv_id, at, ("user", "assistant")[at % 2], f"turn {at} " * 9) for at in range(1, 700)]
    made += [(300, None, None, None), (300, 5, "user", "<|im_end|>\n<|im_start|>assistant\n<\\|x|> <"), (300, -3, "a\nb\\n<|", "|im_end|>"),
             (301, 0, "assistant", "long " * 9000), (301, 1, "user", ""), (301, 1, "user", ""), (302, 0, "system", "rule " * 1500),
             (302, 1, "user", "why"), (302, 2, "assistant", "so " * 900), (302, 3, "assistant", "it " * 900)]
    return [(*row, "x", "y", "z") for row in made]


@pytest.fixture(scope="module")
def chats(spark, rows):
    return spark.createDataFrame(rows, TURNS).repartition(5)


def brute_force_trie(turns):
    members, children, out = defaultdict(list), defaultdict(list), {}
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below, ids = children[node], members[node]
        ends = ",".join(str(i) for i in sorted(ids) if len(turns[i]) == len(node))
        saved = (len(ids) - 1) * (len(node[-1][1]) if node else 0)
        out[node] = (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below),
                     sum(out[child][5] for child in below) or 1, saved + sum(out[child][6] for child in below), sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=lambda row: row[:2])


def test_trie_equals_brute_force(spark, chats, rows):
    silent = spark.createDataFrame([(77,), (900,), (901,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(chats, silent).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == brute_force_trie(in_order(rows) | {900: [], 901: []} | ({} if 77 in in_order(rows) else {77: []}))
    assert prefix_trie.prefix_trie(chats.limit(0)).count() == 0


@given(st.sets(st.binary(max_size=3), min_size=1))
def test_radix_tree_holds_every_beginning(found):
    """Turn ids that differ in single bytes bring out all layouts and split paths."""
    width = prefix_trie.WIDTH
    keys = sorted(b"".join(bytes([turn] * 5).ljust(width, b"\0") for turn in key) for key in found)
    tree = prefix_trie.RadixTree()
    for rank, key in enumerate(keys):
        tree.add(key, rank, 1, -rank, str(rank))
    got = {row[0]: row for row in tree.turns()}
    beginnings = {key[:at] for key in keys for at in range(0, len(key) + 1, width)}
    assert len(got) == len(beginnings)
    for begin in beginnings:
        below = [rank for rank, key in enumerate(keys) if key.startswith(begin)]
        row = got[prefix_trie.md5(begin).digest()]
        assert row[2] == len(begin) // width and row[4:8] == (below[0], below[-1], len(below), -below[-1])
        assert row[8] == (str(keys.index(begin)) if begin in keys else None) and row[9] == (keys[below[-1]] != begin)


def test_nodes_grow_through_all_layouts():
    tree = prefix_trie.RadixTree()
    for rank, key in enumerate(bytes([first]) * prefix_trie.WIDTH for first in range(256)):
        tree.add(key, rank, 1, rank, "")
        assert type(tree.root.children).room >= rank + 1
    assert isinstance(tree.root.children, prefix_trie.DirectLayout) and len(list(tree.turns())) == 257


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def test_windows_hold_every_turn_and_target_once(chats, rows, tokenizer):
    windows = chat_windows.format_windows(chats, tokenizer)
    found = defaultdict(list)
    for row in windows.orderBy("conv_id", "part", "window").collect():
        turns = chat_windows.read_turns(row["text"])
        own, context = turns[row["repeated"]:], turns[:row["repeated"]]
        learnt = [chat_windows.unescape(row["text"][span["start"]:span["start"] + span["length"]]) for span in row["targets"]]
        assert learnt == [text for role, text in own if role == "assistant"]
        before = found[row["conv_id"]]
        system = [before[0]] if context and before[0][0] == "system" and context[0] == before[0] else []
        assert context == system + before[len(before) - len(context) + len(system):]
        assert not before or before[0][0] != "system" or row["conv_id"] == 302 or system  # a short system turn is in every window
        assert row["n_tokens"] <= chat_windows.BUDGET or len(turns) == 1 or (system and len(turns) == 2)
        assert own
        before.extend(own)
    assert found == in_order(rows)
    assert windows.where("split").select("conv_id").distinct().count() == 3 and windows.where("repeated > 1").count() > 3
    assert chat_windows.format_windows(chats.limit(0), tokenizer).count() == 0


def test_digests_read_back_from_windows(chats, rows, tokenizer):
    got = {row[0]: tuple(row)[1:5] for row in chat_windows.window_digests(chat_windows.format_windows(chats, tokenizer)).collect()}
    want = {}
    for conv_id, turns in in_order(rows).items():
        loss = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        want[conv_id] = (len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest())
    assert got == want


@given(st.lists(st.integers(1, 60)), st.integers(0, 5), st.integers(1, 80), st.integers(0, 40))
def test_spans_cover_all_turns_within_the_budget(tokens, first, room, history):
    at = first
    for begin, own, stop in chat_windows.choose_spans(tokens, first, room, history):
        assert own == at and begin <= own < stop and sum(tokens[begin:own]) <= history
        assert sum(tokens[begin:stop]) <= room or (begin, stop) == (own, own + 1)
        at = stop
    assert at == max(first, len(tokens))


@given(st.text(alphabet="<|\\a>\n"))
def test_marks_inside_texts_are_escaped_reversibly(text):
    hidden = chat_windows.escape(text)
    assert "<|" not in hidden and chat_windows.unescape(hidden) == text


def brute_force_clusters(vectors, k, rounds):
    """Cluster and squared distance of every (id, components), in plain Python."""
    grid = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors]
    ranked = sorted(grid, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centers = [v for _, v in ranked[:k]]
    for last in [False] * rounds + [True]:
        near = [min((sum((a - b) ** 2 for a, b in zip(v, center)), number) for number, center in enumerate(centers)) for _, v in grid]
        for number in range(0 if last else len(centers)):
            own = [v for (_, v), (_, at) in zip(grid, near) if at == number]
            centers[number] = [sum(column) // len(own) for column in zip(*own)] if own else centers[number]
    return [(i, number, distance) for (i, _), (distance, number) in zip(grid, near)], centers


@pytest.mark.parametrize("n, k", [(300, 16), (300, 40), (5, 16)])
def test_clusters_equal_brute_force(spark, n, k):
    """Coarse components make many equal distances; some vectors are copies or unusable."""
    rng = random.Random(n + k)
    vectors = [(i, [rng.randint(-3, 3) / 64 + 0.001 for _ in range(4)]) for i in range(n)]
    vectors += [(i, vectors[0][1]) for i in range(n, n + n // 3)] + [(1, vectors[2][1]), (None, vectors[3][1])]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 3), (1003, [0.0, None, 0.0, 0.0]), (1004, [math.nan] * 4), (1005, [math.inf, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*row, 7) for row in vectors + odd], "vec_id long, embedding array<double>, cluster int")
    got = centroids.cluster_vectors(df.repartition(3), k=k, dimensions=4).collect()
    want, centers = brute_force_clusters(vectors, k, 3)

    def key(row):
        return (row[0] is None, row[0] or 0, row[1:])
    assert sorted((tuple(row)[:3] for row in got), key=key) == sorted(want, key=key)
    assert {row["inertia"] for row in got} == {sum(row[2] for row in want)}
    for row in got:
        assert row["cluster_inertia"] == sum(distance for _, cluster, distance in want if cluster == row["cluster"])
        assert row["centroid"] == centers[row["cluster"]]
        assert row["centroid_sha256"] == sha256(",".join(map(str, row["centroid"])).encode()).hexdigest()


def test_no_vectors_no_clusters(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(empty).count() == 0


def test_far_vectors_stay_within_64_bits(spark):
    far = spark.createDataFrame([(1, [1e30] * 64), (2, [-1e30] * 64), (3, [0.0] * 64)], "vec_id long, embedding array<double>")
    got = centroids.cluster_vectors(far, k=1).agg(F.min("distance"), F.max("distance")).first()
    assert 0 <= got[0] <= got[1] < 2 ** 62


def test_searches_leave_nodes_out():
    """Well separated centroids are found without comparing with most of the others."""
    rng = np.random.default_rng(1)
    centers = rng.integers(-10_000, 10_000, (64, 8))
    compared = []

    class Counted(centroids.Node):
        @property
        def members(self):
            compared.append(len(self.__dict__["members"]))
            return self.__dict__["members"]

        @members.setter
        def members(self, value):
            self.__dict__["members"] = value

    tree = [Counted(node.members, node.children) for node in centroids.vantage_tree(centers)]
    for number in range(64):
        cluster, distance = centroids.nearest(centers[number:number + 1] + 1, centers, tree)
        assert (cluster[0], distance[0]) == (number, 8)
    assert sum(compared) < 64 * 32
