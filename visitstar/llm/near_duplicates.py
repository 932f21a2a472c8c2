"""Near duplicates by a chosen-path similarity join over word shingles.

Each text becomes the set of its five-word shingles, and each set a row of minwise tokens:
two sets agree in one token with a probability equal to their similarity. A tree puts
sets that agree in a chosen token into one node and branches nodes that are still large by
further tokens; the chosen tokens depend on the path alone. Small nodes are compared
exhaustively, and independent trees repeat this until a pair of the least similarity is
missed with a chance below one in a million if its first nodes are small. Branching can part
a pair: when all its nodes stay large, one of the least similarity is missed about once in
14,000 times after one level, 1,100 after two, 260 after three and 100 after four.

Equal sets are one set from the start. A node that no branching makes small is a dense
cluster or shares a long passage: it is compared in blocks, and whatever did not join the
node's main component is then divided into parts, each compared with every block in a group
of its own. So nothing is left out, and no task holds a whole node whose sets are unlike.
Links only matter between components, so a comparison ends once a node is one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_checked, materialize
from .common import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TOKENS = 48
# A pair at the threshold shares no root node with a chance of 0.25 ** 12.
TREES = 12
MAX_DEPTH = 4
# Estimated from 48 tokens, a similarity of 0.75 falls below this once in a million times.
ESTIMATE_FROM = 0.42
SLICE_BYTES = 1 << 20
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POWER = 0x9E3779B97F4A7C15
INVERSE = pow(POWER, -1, 1 << 64)


@dataclass(frozen=True)
class NodeLimits:
    """What one task compares at once, unless a node has only two sets."""

    sets: int = 2000
    shingles: int = 4_000_000


class ShingleHasher:
    """Hashes every run of words of a text from running sums over its bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.empty(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) <= size:
            steps = np.full(max(size + 1, SLICE_BYTES // 16), POWER, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = INVERSE
            self.inverses = np.cumprod(steps)

    def _runs(self, data: bytes, words: int) -> np.ndarray:
        """Hashes of all runs of ``words`` words; the words of ``data`` are one space apart."""
        self._grow(len(data))
        values = np.frombuffer(data, np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[values] * self.powers[: len(data)], out=sums[1:])
        gaps = np.flatnonzero(values == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.concatenate([gaps, [len(data)]])
        starts, ends = starts[: len(starts) - words + 1], ends[words - 1 :]
        found = (sums[ends] - sums[starts]) * self.inverses[starts]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted distinct shingles; fewer words than a shingle make a single one."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(words) <= SHINGLE_WORDS:
            return self._runs(b" ".join(words), len(words))
        # Slices of a huge text overlap by one word less than a shingle.
        step = len(words) if len(text) <= SLICE_BYTES else max(1, SLICE_BYTES * len(words) // len(text))
        parts = [
            self._runs(b" ".join(words[i : i + step + SHINGLE_WORDS - 1]), SHINGLE_WORDS)
            for i in range(0, len(words) - SHINGLE_WORDS + 1, step)
        ]
        return np.unique(np.concatenate(parts) if len(parts) > 1 else parts[0])


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    least = np.full(TOKENS, 2**32 - 1, np.uint64)
    for begin in range(0, len(shingles), 4096):
        block = (shingles[begin : begin + 4096, None] * MULTIPLIERS) >> np.uint64(32)
        least = np.minimum(least, block.min(axis=0))
    return least.astype(np.uint32).view(np.int32)


def _describe(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document the size, key and minwise tokens of its set of shingles."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for value in batch.column("text"):
                found = hasher.shingles(value.as_py())
                sizes.append(len(found))
                keys.append(set_key(found) if len(found) else None)
                tokens.append(minwise_tokens(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.list_(pa.int32()))],
                names=["id", "size", "key", "tokens"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, size bigint, key binary, tokens array<int>")


def _sized(members: DataFrame, limits: NodeLimits) -> DataFrame:
    """Members of nodes with two or more sets, and whether a node is ``large``."""
    counts = members.groupBy("node").agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("shingles")).where("sets > 1")
    large = (F.col("sets") > limits.sets) | ((F.col("shingles") > limits.shingles) & (F.col("sets") > 2))
    return members.join(counts.select("node", "sets", "shingles", large.alias("large")), "node")


def _pieces(limits: NodeLimits) -> Column:
    """How many pieces of half the limits hold ``sets`` and ``shingles``, so that two fit a task."""
    return F.ceil(F.greatest(F.col("sets") / limits.sets, F.col("shingles") / limits.shingles) * 2).cast("int")


def _outside_with_blocks(placed: DataFrame, limits: NodeLimits) -> DataFrame:
    """``node`` and ``key`` of groups that compare sets outside a node's main component with all others.

    ``placed`` has the ``block`` and component (``root``) of every set of a node. Each
    group is one block and one part of the sets outside.
    """
    main = placed.groupBy("node", "root").count().groupBy("node").agg(F.max_by("root", "count").alias("main"))
    outside = placed.join(main, "node").where(F.col("root") != F.col("main"))
    totals = outside.groupBy("node").agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("shingles"))
    parted = outside.join(totals.select("node", _pieces(limits).alias("parts")), "node").select(
        "node", "key", F.pmod(F.xxhash64("key", "node"), "parts").alias("part"),
        F.sequence(F.lit(0), F.col("blocks") - 1).alias("all_blocks"),
    )
    pairs = parted.select("node", "part", "all_blocks").distinct().select("node", "part", F.explode("all_blocks").alias("block"))
    return (
        placed.select("node", "key", "block").join(pairs, ["node", "block"]).select("node", "key", "block", "part")
        .union(parted.select("node", "key", F.explode("all_blocks"), "part"))
        .select(F.xxhash64("node", "block", "part").alias("node"), "key")
        .distinct()
    )


def _branch(large: DataFrame, sets: DataFrame, depth: int) -> DataFrame:
    """Members of the nodes below ``large`` ones: one further token, or two for a third of them.

    In the mean that is one over the least similarity, so a similar pair stays together in
    one branch on average however deep the path.
    """

    def below(turn: int) -> Column:
        place = F.pmod(F.xxhash64("node", F.lit(depth), F.lit(turn)), F.lit(TOKENS)).cast("int")
        return F.xxhash64("node", place, F.get("tokens", place))

    second = F.when(F.pmod(F.xxhash64("node", F.lit(-depth)), F.lit(3)) == 0, below(1))
    return (
        large.select("node", "key", "size")
        .join(sets.select("key", "tokens"), "key")
        .select("key", "size", F.explode(F.array_compact(F.array(below(0), second))).alias("node"))
        .distinct()
    )


def _by_group(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """Group number, keys and values of rows that arrive ordered by group."""
    group, keys, values = None, [], []
    for batch in batches:
        for number, key, value in zip(*(batch.column(c).to_pylist() for c in ("node", "key", column))):
            if number != group:
                if len(keys) > 1:
                    yield group, keys, values
                group, keys, values = number, [], []
            keys.append(key)
            values.append(value)
    if len(keys) > 1:
        yield group, keys, values


def connected(size: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component of each of ``size`` items; ``partners(i, others)`` tells which of ``others`` link to i.

    Each item is compared with those outside its component, until all are one.
    """
    label = np.arange(size)
    for i in range(size):
        others = np.flatnonzero(label != label[i])
        if not len(others):
            break
        for other in np.unique(label[others[partners(i, others)]]):
            label[label == other] = label[i]
    return label


def _likely_groups(members: DataFrame) -> DataFrame:
    """Split groups by estimated similarity; ``node`` and ``key`` of sets with a likely partner.

    A group is named by its members, so one that several trees find is compared once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, tokens in _by_group(batches, "tokens"):
            order = sorted(range(len(keys)), key=keys.__getitem__)
            table = np.array([tokens[i] for i in order], np.int32)
            label = connected(len(keys), lambda i, others: (table[others] == table[i]).mean(axis=1) >= ESTIMATE_FROM)
            nodes, found = [], []
            for part in np.unique(label):
                inside = [keys[order[i]] for i in np.flatnonzero(label == part)]
                if len(inside) > 1:
                    name = int.from_bytes(hashlib.blake2b(b"".join(inside), digest_size=8).digest(), "big", signed=True)
                    nodes += [name] * len(inside)
                    found += inside
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.binary())], names=["node", "key"])

    ordered = members.select("node", "key", "tokens").repartition("node").sortWithinPartitions("node")
    return ordered.mapInArrow(run, "node bigint, key binary").distinct()


def _confirmed_links(groups: DataFrame, contents: DataFrame) -> DataFrame:
    """``a`` and ``b``: keys of linked sets that join the components inside each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, values in _by_group(batches, "shingles"):
            sets = [np.frombuffer(v, np.uint64) for v in values]
            sizes = np.array([len(s) for s in sets])
            distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            marked = np.zeros(len(distinct), bool)
            links: list[tuple[bytes, bytes]] = []

            def partners(i: int, others: np.ndarray) -> np.ndarray:
                own = places[starts[i] : starts[i] + sizes[i]]
                marked[own] = True
                if len(others) * 8 < len(sets):
                    shared = np.array([np.count_nonzero(marked[places[starts[o] : starts[o] + sizes[o]]]) for o in others])
                else:
                    shared = np.add.reduceat(marked[places], starts, dtype=np.int64)[others]
                marked[own] = False
                linked = 100 * shared >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - shared)
                links.extend((keys[i], keys[o]) for o in others[linked])
                return linked

            connected(len(sets), partners)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], names=["a", "b"])

    ordered = groups.join(contents, "key").repartition("node").sortWithinPartitions("node")
    return ordered.mapInArrow(run, "a binary, b binary")


def _contents(docs: DataFrame, id_col: str, text_col: str, needed: DataFrame) -> DataFrame:
    """``key`` and whole set of ``shingles`` of the sets in ``needed`` (key, and id of a document)."""
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("binary").alias("text")).join(
        broadcast_checked(needed, what="sets with a likely partner"), F.col("__id").eqNullSafe(F.col("id"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            keys, sets = [], []
            for key, text in zip(batch.column("key"), batch.column("text")):
                found = hasher.shingles(text.as_py() or b"")
                if set_key(found) == key.as_py():  # not another text with a repeated id
                    keys.append(key.as_py())
                    sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], names=["key", "shingles"])

    return texts.select("key", "text").mapInArrow(run, "key binary, shingles binary").dropDuplicates(["key"])


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root`` (the smallest key reachable) for every key in ``links`` (a, b).

    Every key points to a smaller one. In each round keys and their parents take the
    smallest grandparent of any neighbour, and all paths get shorter, so the number of
    rounds grows with the logarithm of the longest path.
    """
    edges = materialize(links.union(links.select("b", "a")).distinct())
    parents = materialize(edges.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        above = parents.select(F.col("key").alias("root"), F.col("root").alias("grand"))
        grand = parents.join(above, "root").select("key", "root", "grand")
        near = (
            edges.join(grand.select(F.col("key").alias("b"), F.col("grand").alias("near")), "b")
            .groupBy(F.col("a").alias("key")).agg(F.min("near").alias("near"))
        )
        seen = grand.join(near, "key")
        offers = seen.select("key", F.least("grand", "near").alias("offer")).union(seen.select("root", "near"))
        changed = materialize(
            offers.groupBy("key").agg(F.min("offer").alias("offer"))
            .join(parents, "key")
            .select("key", F.least("root", "offer").alias("root"), (F.col("offer") < F.col("root")).alias("moved"))
        )
        parents = changed.select("key", "root")
        if changed.where("moved").isEmpty():
            return parents


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: NodeLimits = NodeLimits()
) -> DataFrame:
    """Groups of texts linked by a similarity of 0.75 or more, one row per row of ``docs``.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that links
    reach, the document's own included) and ``kept`` (whether that is its own). Texts
    without words have no shingles and are linked with nothing. Links are confirmed on
    whole sets. Null ids are never the smallest unless all of a group are null.
    """
    described = materialize(_describe(docs, id_col, text_col))
    sets = materialize(
        described.where("size > 0").groupBy("key")
        .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("tokens").alias("tokens"))
    )
    roots = F.array(*[F.xxhash64(F.lit(t), F.get("tokens", F.lit(t))) for t in range(TREES)])
    nodes = materialize(_sized(sets.select("key", "size", F.explode(roots).alias("node")), limits))
    small, large = [nodes.where("not large")], nodes.where("large")
    for depth in range(1, MAX_DEPTH + 1):
        if large.isEmpty():
            break
        nodes = materialize(_sized(_branch(large, sets, depth), limits))
        small.append(nodes.where("not large"))
        large = nodes.where("large")
    members = small[0].select("node", "key")
    for more in small[1:]:
        members = members.union(more.select("node", "key"))
    dense = large.withColumn("blocks", _pieces(limits)).select(
        "node", "key", "size", "blocks", F.pmod(F.xxhash64("node", "key"), "blocks").cast("int").alias("block")
    )

    def links_of(groups: DataFrame) -> DataFrame:
        likely = materialize(_likely_groups(groups.join(sets.select("key", "tokens"), "key")))
        needed = materialize(likely.select("key").distinct().join(sets.select("key", "id"), "key"))
        return materialize(_confirmed_links(likely, _contents(docs, id_col, text_col, needed)))

    links = links_of(members.union(dense.select(F.xxhash64("node", "block").alias("node"), "key")))
    joined = components(links)
    if not large.isEmpty():
        placed = materialize(dense.join(joined, "key", "left").withColumn("root", F.coalesce("root", "key")))
        joined = components(links.union(links_of(_outside_with_blocks(placed, limits))))
    smallest = joined.join(sets.select("key", "id"), "key").groupBy("root").agg(F.min("id").alias("least"))
    found = joined.join(smallest, "root").select("key", "least")
    own = sets.select("key", F.col("id").alias("set_least")).join(found, "key", "left")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.coalesce("least", "set_least"))
    return described.select("id", "size", "key").join(own, "key", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.

    Rows that repeat an id count as one document and go only when all of them are copies.
    """
    verdicts = near_duplicates(docs, id_col, text_col).groupBy(F.col(id_col).alias("__id")).agg(F.bool_or("kept").alias("__kept"))
    dropped = materialize(verdicts.where("not __kept").select("__id"))
    return docs.join(broadcast_checked(dropped, what="near copies"), F.col(id_col).eqNullSafe(F.col("__id")), "left_anti")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
