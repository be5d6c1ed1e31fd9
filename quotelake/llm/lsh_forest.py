"""Near-duplicate documents from a MinHash forest.

Every document gets a MinHash signature of its word shingles.  The forest sorts
all signatures in several different orders of their positions; documents whose
signatures share a long prefix in one of the orders are candidates.  Where many
documents share a prefix, longer prefixes divide them.  Candidates are then
compared on their full shingle sets, and linked documents form groups.

A first, small forest compares the similar documents of a region with a central
one only, which joins most copies into groups.  The whole forest then carries
every document's group and tells which groups have similar signatures.  Groups
that hang together in this way are a neighbourhood.  Within a neighbourhood,
every document is compared with all those of other groups, so no link between
candidates is left out, and no list of candidate pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.bloom import bloom_filter, may_contain
from quotelake.llm.components import components
from quotelake.llm.tables import map_slices, stored
from quotelake.llm.words import LOWER, text_bytes, windows_of, words_of

POSITIONS = 128      # MinHash values of a signature
ORDERS = 112         # sorted orders; at full depth they miss as few similar pairs (1 in 20,000 at 0.8) as 24 would at the least
FIRST = 24           # orders of the first forest
SHALLOW = 4          # least prefix, in signature positions, that candidates share
DEPTH = 8            # longest prefix that an order sorts by
CROWDED = 256        # documents sharing a prefix above which the next position divides them
HELD = 1_000_000     # rows of one region that a task looks at together
HUB_PAIRS = 512      # comparisons with one document that a task makes; further ones go to other tasks
BLOCK = 1 << 19      # shingles, on average, that a task compares with as many others; larger neighbourhoods take more tasks

_seeds = np.random.default_rng(20240229)
_FACTORS = (_seeds.integers(0, 1 << 31, POSITIONS).astype(np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 1 << 32, POSITIONS).astype(np.uint32)
_ORDERS = np.array([_seeds.permutation(POSITIONS)[:DEPTH] for _ in range(ORDERS)])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A to Z lower-cased."""
    data, bounds = text_bytes(texts)
    hashes, first = windows_of(words_of(LOWER[data], bounds), width, short=True)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(hashes[a:b])


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set, reduced to 16 bits each."""
    least = np.full(POSITIONS, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        hashed = _FACTORS[:, None] * values[None, at:at + 4096] + _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    least = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (least >> np.uint32(16)).astype(np.uint16)


def _sketch(width: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1), width):
            sizes.append(len(shingles))
            keys.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            signatures.append(signature(shingles).tobytes() if len(shingles) else b"")
        return pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()),
                                pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                               ["doc_id", "n_shingles", "set_key", "signature"])
    return work


def _sorted_keys(batches: Iterator[pa.RecordBatch], orders: int = ORDERS) -> Iterator[pa.RecordBatch]:
    """One row per document and order: its prefix in two integers, one bit per position, and its group if it has one.

    The bits start at another position in every order, so rows that share a
    whole prefix can be sorted by them and lie differently each time.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, POSITIONS)
        odd = (values & 1).astype(np.uint8)
        for order, positions in enumerate(_ORDERS[:orders]):
            bits = np.packbits(np.roll(odd, order, axis=1), axis=1).view(">i8").astype(np.int64)
            prefix = values[:, positions].astype(np.uint64)
            high, low = (sum(prefix[:, at + k] << np.uint64(48 - 16 * k) for k in range(4)).view(np.int64)
                         for at in (0, 4))
            yield pa.record_batch([pa.array(np.full(len(values), order, np.int32)), pa.array(high),
                                   pa.array(low), pa.array(np.ascontiguousarray(bits[:, 0])),
                                   pa.array(np.ascontiguousarray(bits[:, 1])), batch.column(0),
                                   *batch.columns[2:]],
                                  ["tree", "high", "low", "bits_a", "bits_b", "node", "root"][:4 + batch.num_columns])


def _apart(bits: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits ^ one).sum(axis=1)


def _hub_pairs(nodes: np.ndarray, bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, int]]:
    """Pair the similar documents of one region with the most central of them, both as places in the region."""
    left = np.arange(len(nodes))
    while len(left) > 1:
        near = left[_apart(bits[left], bits[left[0]]) <= most]
        if len(near) < 2:
            left = left[1:]
            continue
        middle = np.packbits(np.unpackbits(bits[near].view(np.uint8), axis=1).mean(axis=0) >= 0.5)
        rank = _apart(bits[near], middle.view(np.uint64)) // 4
        hub = near[np.lexsort((nodes[near], rank))[0]]
        members = near[(_apart(bits[near], bits[hub]) <= most) & (near != hub)]
        yield members, hub
        left = np.setdiff1d(left, np.concatenate([members, [hub, left[0]]]), assume_unique=False)


def _similar(bits: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
    """For each row of ``bits`` the place of a similar one in ``others``, or -1."""
    found = np.full(len(bits), -1)
    if len(bits) <= len(others):
        for row, one in enumerate(bits):
            near = _apart(others, one) <= most
            if near.any():
                found[row] = near.argmax()
    else:
        for place, one in enumerate(others):
            found[_apart(bits, one) <= most] = place
    return found


def _bridges(bits: np.ndarray, root: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connect all groups of a region that have similar documents, by fewer pairs than there are groups.

    Starts from the largest group and goes on from those it reaches, so a
    document is compared with those of groups not reached yet and no others.
    """
    left = np.arange(len(root))
    while len(left) > 1:
        groups, group, size = np.unique(root[left], return_inverse=True, return_counts=True)
        if len(groups) < 2:
            return
        own = group == size.argmax()
        edge, left = left[own], left[~own]
        while len(edge) and len(left):
            partner = _similar(bits[left], bits[edge], most)
            met = np.flatnonzero(partner >= 0)
            reached, first = np.unique(root[left[met]], return_index=True)
            yield reached, root[edge[partner[met[first]]]]
            now = np.isin(root[left], reached)
            edge, left = left[now], left[~now]


def _regions(prefix: np.ndarray, a: int, b: int, depth: int) -> Iterator[tuple[int, int]]:
    """Divide rows a to b, which share ``depth`` positions, until regions are small or prefixes end."""
    if b - a <= CROWDED or depth == DEPTH:
        yield a, b
        return
    value = prefix[a:b] >> np.uint64(16 * (DEPTH - 1 - depth))
    cuts = [a, *(np.flatnonzero(value[1:] != value[:-1]) + a + 1).tolist(), b]
    for x, y in zip(cuts, cuts[1:]):
        if y - x > 1:
            yield from _regions(prefix, x, y, depth + 1)


def _search(find, names: list[str], most: int):
    """Apply ``find`` to every region of sorted rows in which similar documents may be.

    Rows of one region may arrive in several batches, so those after the last
    change of prefix wait for the next batch, up to :data:`HELD` rows.  A region
    that is cut there or between two tasks is searched in pieces.  Every order
    sorts it by other bits of the signatures, so documents that are apart in one
    are together in another.
    """
    def pairs(rows: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        tree, high, low, a, b, *others = (column.to_numpy() for column in rows.columns)
        change = np.flatnonzero((tree[1:] != tree[:-1]) | (high[1:] != high[:-1])) + 1
        stop = len(tree) if last or (not len(change) and len(tree) >= HELD) else int(change[-1]) if len(change) else 0
        cuts = np.concatenate([[0], change[change < stop], [stop]]) if stop else np.zeros(1, np.int64)
        bits = np.stack([a, b], axis=1).view(np.uint64)
        size = np.diff(cuts)
        region = np.repeat(np.arange(len(size)), size)
        hit = size > 8
        for shift in range(1, 8):  # small regions without any similar pair need no closer look
            if stop > shift:
                same = np.flatnonzero(region[shift:] == region[:-shift])
                same = same[np.bitwise_count(bits[same] ^ bits[same + shift]).sum(axis=1) <= most]
                hit[region[same]] = True
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for r in np.flatnonzero(hit).tolist():
            for x, y in _regions(low.view(np.uint64), int(cuts[r]), int(cuts[r + 1]), SHALLOW):
                if y - x > 1:
                    found.extend(find(bits[x:y], *(other[x:y] for other in others)))
        return pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*found)], names), rows.slice(stop)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows > 1:
                found, held = pairs(held.combine_chunks(), last=False)
                yield found
        if held is not None and held.num_rows > 1:
            yield pairs(held.combine_chunks(), last=True)[0]
    return work


def _to_hubs(most: int):
    """Pairs of a document and a central one."""
    def find(bits: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for members, hub in _hub_pairs(nodes, bits, most):
            yield nodes[members], np.full(len(members), nodes[hub])
    return _search(find, ["node", "hub"], most)


def _to_other_groups(most: int):
    """Pairs of groups that have similar documents."""
    def find(bits: np.ndarray, nodes: np.ndarray, root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return _bridges(bits, root, most)
    return _search(find, ["node", "hub"], most)


def _candidates(rows: DataFrame, find, orders: int = ORDERS) -> DataFrame:
    """Candidate pairs ``node, hub`` of ``rows`` (``node, signature``), or of their groups if they have a ``root``."""
    root = ", root long" if "root" in rows.columns else ""
    order = ["tree", "high", "low", "bits_a", "node"]
    return (rows.mapInArrow(lambda batches: _sorted_keys(batches, orders),
                            f"tree int, high long, low long, bits_a long, bits_b long, node long{root}")
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(find, "node long, hub long").distinct())


def _confirm(width: int, similarity_pct: int):
    """Compare each hub's shingles with those of the documents that follow it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_sets = None, []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                nodes, hubs = [], []
                for node, key, member, shingles in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                                       part.column(2).to_pylist(),
                                                       shingle_sets(part.column(3), width)):
                    if key != hub:
                        hub, hub_sets = key, []
                    if not member:
                        hub_sets.append(shingles)
                        continue
                    for other in hub_sets:
                        both = len(np.intersect1d(shingles, other, assume_unique=True))
                        if 100 * both >= similarity_pct * (len(shingles) + len(other) - both):
                            nodes.append(node)
                            hubs.append(key)
                            break
                yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(hubs, pa.int64())], ["node", "hub"])
    return work


def _holding(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Documents whose id may be in a Bloom filter, so that few texts besides the candidates' are shuffled."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([may_contain(wanted, str(doc_id)) for doc_id in batch.column(0).to_pylist()], pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def _links(docs: DataFrame, pairs: DataFrame, shingle_words: int, similarity_pct: int) -> DataFrame:
    """Those of ``pairs`` (``node, hub``) whose full shingle sets are similar enough."""
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_PAIRS).alias("parts"))
    pairs = stored(pairs.join(parts, "hub")
                   .select("node", "hub", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")), "comparisons")
    wanted = (pairs.select(F.col("node").alias("doc_id"), "hub", "part", F.lit(1).alias("member"))
              .union(pairs.select("hub", "hub", "part", F.lit(0)).distinct()))
    return (_holding(docs, bloom_filter(wanted.select(F.col("doc_id").cast("string").alias("key")).distinct()))
            .join(wanted, "doc_id")
            .repartition("hub", "part").sortWithinPartitions("hub", "part", "member")
            .select("doc_id", "hub", "member", "text")
            .mapInArrow(_confirm(shingle_words, similarity_pct), "node long, hub long"))


class _Held:
    """Shingle sets of several groups, looked up by shingle."""

    def __init__(self, sets: list[np.ndarray], roots: list[int]):
        self.sizes, self.roots = np.array([len(one) for one in sets]), np.array(roots)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles = shingles[order]
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]

    def linked(self, shingles: np.ndarray, similarity_pct: int) -> np.ndarray:
        """Groups with a set that is similar enough to ``shingles``."""
        start, end = (np.searchsorted(self.shingles, shingles, side) for side in ("left", "right"))
        count = end - start
        places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        both = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.unique(self.roots[100 * both >= similarity_pct * (len(shingles) + self.sizes - both)])


def _link_groups(width: int, similarity_pct: int):
    """Compare the held documents of each block with each other and with those that follow; returns linked groups.

    Links between groups that earlier ones of the block connect are left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sets, roots, index, joined = None, [], [], None, {}

        def top(root: int) -> int:
            while root in joined:
                root = joined[root]
            return root

        def links(shingles: np.ndarray, root: int) -> Iterator[tuple[int, int]]:
            for other in index.linked(shingles, similarity_pct).tolist():
                a, b = top(root), top(other)
                if a != b:
                    joined[max(a, b)] = min(a, b)
                    yield root, other

        def among_held() -> Iterator[tuple[int, int]]:
            for shingles, root in zip(sets, roots):
                yield from links(shingles, root)

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([pair[at] for pair in found], pa.int64()) for at in (0, 1)], ["node", "hub"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, found = batch.slice(at, 256), []
                *keys, root_ids, held = (column.to_pylist() for column in part.columns[:5])
                for key, root, hold, shingles in zip(zip(*keys), root_ids, held, shingle_sets(part.column(5), width)):
                    if key != block:
                        if sets and index is None:
                            index = _Held(sets, roots)
                            found.extend(among_held())
                        block, sets, roots, index, joined = key, [], [], None, {}
                    if not len(shingles):
                        continue
                    if hold:
                        sets.append(shingles)
                        roots.append(root)
                        continue
                    if sets and index is None:
                        index = _Held(sets, roots)
                        found.extend(among_held())
                    if index is not None:
                        found.extend(links(shingles, root))
                yield batch_of(found)
        if sets and index is None:
            index = _Held(sets, roots)
            yield batch_of(list(among_held()))
    return work


def _links_between_groups(docs: DataFrame, grouped: DataFrame, near: DataFrame, shingle_words: int,
                          similarity_pct: int) -> DataFrame:
    """Links ``node, hub`` between groups, found by comparing all documents of different groups in a neighbourhood.

    ``grouped`` has ``node, n_shingles, root``, and ``near`` pairs of groups
    with similar documents.  Documents outside a neighbourhood's largest group
    are held in parts of about :data:`BLOCK` shingles, and each part meets all
    documents in slices of that size, so neither grows with the neighbourhood.
    """
    hoods = components(near).select(F.col("node").alias("root"), F.col("root").alias("hood"))
    hoods = hoods.union(hoods.select("hood", "hood").distinct())
    members = stored(grouped.groupBy("node", "root").agg(F.sum("n_shingles").alias("size")).join(hoods, "root"), "neighbours")
    shape = (members.groupBy("hood", "root").agg(F.sum("size").alias("size"))
             .groupBy("hood").agg(F.sum("size").alias("all"), F.max(F.struct("size", "root")).alias("largest"))
             .select("hood", F.col("largest.root").alias("main"), F.ceil(F.col("all") / BLOCK).alias("slices"),
                     F.ceil((F.col("all") - F.col("largest.size")) / BLOCK).alias("parts")))
    placed = (members.join(shape, "hood")
              .withColumns({"outside": F.col("root") != F.col("main"), "part": F.pmod(F.xxhash64("node"), "parts"),
                            "slice": F.pmod(F.xxhash64("node", F.lit(1)), "slices")}))
    held = placed.where("outside").select("node", "hood", "part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
                                          "root", F.lit(True).alias("held"))
    met = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .where("NOT outside OR other != part").select("node", "hood", "other", "slice", "root", F.lit(False)))
    wanted = held.union(met).withColumnRenamed("node", "doc_id")
    block = ["hood", "part", "slice"]
    return (_holding(docs, bloom_filter(members.select(F.col("node").cast("string").alias("key")).distinct()))
            .join(wanted, "doc_id")
            .repartition(*block).sortWithinPartitions(*block, F.desc("held"))
            .select(*block, "root", "held", "text")
            .mapInArrow(_link_groups(shingle_words, similarity_pct), "node long, hub long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_pct: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity_pct`` %.

    Reads ``doc_id`` (an integer) and ``text`` and returns ``doc_id,
    n_shingles, component_id, kept`` for every row: ``component_id`` is the
    smallest ``doc_id`` reachable over links, and ``kept`` is true for the
    document that has it.  A text of fewer words than a shingle counts as one
    shingle.  Null and wordless texts are linked with nothing.  Rows that
    repeat a ``doc_id`` are one document with several texts.  A null ``doc_id``
    can't be linked: its ``component_id`` is null and the row is kept.

    Documents with equal shingle sets enter the forest once, so large groups of
    copies cost no more than one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(map_slices(docs, _sketch(shingle_words),
                                 "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches")
    sets = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("set_key", "signature", "n_shingles").agg(F.min("doc_id").alias("node")))

    differ = (1 - similarity_pct / 100) / 2
    most = int(POSITIONS * differ + 4 * (POSITIONS * differ * (1 - differ)) ** 0.5)
    nodes = stored(sets.select("node", "signature", "n_shingles"), "signatures")
    compared = _candidates(nodes.select("node", "signature"), _to_hubs(most), FIRST)
    roots = components(_links(docs, compared, shingle_words, similarity_pct))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    near = _candidates(grouped.select("node", "signature", "root"), _to_other_groups(most))
    more = _links_between_groups(docs, grouped, near, shingle_words, similarity_pct)
    roots = components(roots.select("node", F.col("root").alias("hub")).union(more))
    classes = sets.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
