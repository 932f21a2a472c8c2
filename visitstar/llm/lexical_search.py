"""Rank documents for search items by shared words, with an exact dual-tree search.

A document's score for an item is a sum over the item's words, each of which adds its
weight times a share between 0 and 1,000,000 that grows with its count in the document.
So items and documents are vectors of non-negative numbers, and a score is their product.
Both are put into trees whose nodes hold the greatest value of every coordinate. The
product of two nodes bounds every score between them: when it is below the weakest k-th
score among the node's items, the whole batch of pairs is left out. Only pairs that no
bound excludes are scored.

Each task searches its own documents, in trees of bounded size. Scores of a small share
of the documents, found first, give every task a valid lower bound to start from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import in_blocks, read_table, word_slices

BEST = 10
# Text of search items whose words are looked up at once in one pass over the documents.
BLOCK_BYTES = 4 << 20
ITEMS_PER_GROUP = 256
TERMS_PER_GROUP = 1 << 14
LEAF_ITEMS = 8
LEAF_DOCUMENTS = 32
DOCUMENTS_PER_TREE = 4096
# Coordinates that all nodes of one tree may hold together.
TREE_CELLS = 1 << 25
FIRST_LOOK = 0.01
# Sums of whole numbers are exact in double precision below this.
EXACT_BELOW = 2**53
FULL_SHARE = 1_000_000


@dataclass
class Node:
    """Members ``begin`` to ``end`` of a tree's order and their greatest coordinates."""

    begin: int
    end: int
    greatest: np.ndarray
    children: tuple["Node", ...] = ()


@dataclass
class ItemGroup:
    """Items searched together: ``weights`` has a row for each term and a column for each item."""

    items: list[int]
    terms: np.ndarray
    weights: np.ndarray
    root: Node
    best: list[list[tuple]] = field(default_factory=list)
    weakest: np.ndarray = field(default_factory=lambda: np.empty(0))


def word_counts(text: bytes) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for words in word_slices(text):
        counts.update(words)
    return counts


def divide(matrix: np.ndarray, members: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Order rows of ``matrix`` so that like ones stand together; halves along the widest axis."""
    if len(members) <= leaf:
        return [members]
    part = matrix[members]
    part = part - part.mean(axis=0)
    axis = part[np.argmax((part**2).sum(axis=1))]
    for _ in range(4):  # power iteration
        axis = (part @ axis) @ part
        axis = axis / (np.linalg.norm(axis) or 1.0)
    order = members[np.argsort(part @ axis, kind="stable")]
    half = len(order) // 2
    return divide(matrix, order[:half], leaf) + divide(matrix, order[half:], leaf)


def tree(leaves: list[Node]) -> Node:
    """Pair neighbouring nodes until one is left."""
    while len(leaves) > 1:
        pairs = [leaves[i : i + 2] for i in range(0, len(leaves), 2)]
        leaves = [
            Node(p[0].begin, p[-1].end, np.maximum(p[0].greatest, p[-1].greatest), tuple(p)) if len(p) > 1 else p[0]
            for p in pairs
        ]
    return leaves[0]


def item_groups(counts: list[dict[int, int]], weights: np.ndarray) -> Iterator[ItemGroup]:
    """Divide items, given as counts of their terms, into groups that are small enough to search at once."""
    group: list[int] = []
    terms: set[int] = set()
    for number, own in enumerate([*counts, {}]):
        last = number == len(counts)
        if group and (last or len(group) == ITEMS_PER_GROUP or len(terms | own.keys()) > TERMS_PER_GROUP):
            yield _item_group(group, np.array(sorted(terms), np.int64), counts, weights)
            group, terms = [], set()
        if own:  # items without terms find nothing
            group.append(number)
            terms |= own.keys()


def _item_group(group: list[int], terms: np.ndarray, counts: list[dict[int, int]], weights: np.ndarray) -> ItemGroup:
    table = np.zeros((len(group), len(terms)), np.int64)
    for row, number in enumerate(group):
        own = counts[number]
        table[row, np.searchsorted(terms, list(own))] = list(own.values())
    table *= weights[terms]
    if int(table.sum(axis=1).max()) * FULL_SHARE < EXACT_BELOW:
        table = table.astype(np.float64)
    leaves, order = [], []
    for members in divide(table.astype(np.float64), np.arange(len(group)), LEAF_ITEMS):
        leaves.append(Node(len(order), len(order) + len(members), table[members].max(axis=0)))
        order += members.tolist()
    return ItemGroup([group[i] for i in order], terms, np.ascontiguousarray(table[order].T), tree(leaves))


class DocumentTree:
    """Some documents as sparse vectors over one item group's terms, and their tree."""

    def __init__(self, vectors: list[tuple[Any, np.ndarray, np.ndarray]], group: ItemGroup):
        # Documents whose heaviest terms are alike share leaves.
        importance = group.weights.max(axis=1)
        heaviest = [int(terms[np.argmax(importance[terms] * shares)]) for _, terms, shares in vectors]
        self.vectors = [vectors[i] for i in np.argsort(heaviest, kind="stable")]
        leaves = []
        for begin in range(0, len(vectors), LEAF_DOCUMENTS):
            members = self.vectors[begin : begin + LEAF_DOCUMENTS]
            greatest = np.zeros(len(group.terms), group.weights.dtype)
            for _, terms, shares in members:
                greatest[terms] = np.maximum(greatest[terms], shares)
            leaves.append(Node(begin, begin + len(members), greatest))
        self.root = tree(leaves)


def place(score: int, document: Any) -> tuple:
    """Sort key of a hit: highest score first, then ascending id, null last."""
    return (-score, document is None, document)


def search(group: ItemGroup, documents: DocumentTree, best: int) -> None:
    """Bring the hits of ``group`` up to date with ``documents``."""

    def bound(items: Node, docs: Node) -> float:
        # Rounding must never make a bound too small.
        return float(items.greatest @ docs.greatest) * (1 + 1e-9)

    def alive(items: list[tuple[float, Node]]) -> list[Node]:
        return [node for b, node in items if b > 0 and b >= group.weakest[node.begin : node.end].min()]

    def score(items: list[Node], docs: Node) -> None:
        columns = np.concatenate([np.arange(n.begin, n.end) for n in items])
        for document, terms, shares in documents.vectors[docs.begin : docs.end]:
            scores = shares @ group.weights[terms][:, columns]
            for i in np.flatnonzero((scores >= group.weakest[columns]) & (scores > 0)):
                item = columns[i]
                hits = group.best[item]
                hits.append(place(int(scores[i]), document))
                hits.sort()
                del hits[best:]
                if len(hits) == best:
                    group.weakest[item] = max(group.weakest[item], -hits[-1][0])

    # Each entry is a node of documents with the item nodes that may still find better hits in it.
    open_nodes = [(documents.root, [(bound(group.root, documents.root), group.root)])]
    while open_nodes:
        docs, bounded = open_nodes.pop()
        items = alive(bounded)
        if not items:
            continue
        if not docs.children:
            inner = [child for n in items for child in n.children]
            while inner:  # down to the leaves of the items
                items = [n for n in items if not n.children] + alive([(bound(n, docs), n) for n in inner])
                inner = [child for n in items for child in n.children]
            if items := [n for n in items if not n.children]:
                score(items, docs)
            continue
        finer = [child for n in items for child in (n.children or (n,))]
        nearer = [(d, [(bound(n, d), n) for n in finer]) for d in docs.children]
        # The most promising documents come first and raise the bar for the others.
        open_nodes += sorted(nearer, key=lambda entry: max(b for b, _ in entry[1]))


def _term_vectors(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of words, and which of the terms ``numbers`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = word_counts(text.as_py())
                own = {known[w]: n for w, n in words.items() if w in known}
                sizes.append(words.total())
                terms.append(list(own))
                counts.append(list(own.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "n", "terms", "counts"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(count, f"id {id_type}, n bigint, terms array<int>, counts array<bigint>")


def shares(counts: np.ndarray, n: int, documents: int, words: int) -> np.ndarray:
    """What each term of a document of ``n`` words adds, of ``FULL_SHARE``; long documents count less."""
    length = 25 + 75 * n * documents // words
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def _hits(
    vectors: DataFrame, groups: Any, totals: tuple[int, int], best: int, floors: dict[int, int]
) -> DataFrame:
    """The best documents of each task for every item."""
    id_type = vectors.schema["id"].dataType.simpleString()
    n_documents, n_words = totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[ItemGroup] = groups.value
        places = []
        for group in found:
            group.best = [[] for _ in group.items]
            group.weakest = np.array([floors.get(i, 1) for i in group.items], group.weights.dtype)
            # Where each term stands in the group's vectors, or -1.
            at = np.full(max(int(g.terms[-1]) for g in found) + 1, -1)
            at[group.terms] = np.arange(len(group.terms))
            places.append(at)
        for batch in batches:
            rows = []
            for row_id, n, terms, counts in zip(*[batch.column(c) for c in ("id", "n", "terms", "counts")]):
                values = shares(np.asarray(counts.values, np.int64), n.as_py(), n_documents, n_words)
                rows.append((row_id.as_py(), np.asarray(terms.values), values))
            for group, at in zip(found, places):
                own = []
                for row_id, terms, values in rows:
                    where = at[np.minimum(terms, len(at) - 1)]
                    held = where >= 0
                    if held.any():
                        own.append((row_id, where[held], values[held].astype(group.weights.dtype)))
                size = max(LEAF_DOCUMENTS, min(DOCUMENTS_PER_TREE, TREE_CELLS // len(group.terms)))
                for begin in range(0, len(own), size):
                    search(group, DocumentTree(own[begin : begin + size], group), best)
        hits = [(i, -h[0], h[2]) for g in found for i, kept in zip(g.items, g.best) for h in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array([h[0] for h in hits], pa.int32()), pa.array([h[1] for h in hits], pa.int64()), pa.array([h[2] for h in hits], batch_type)],
            names=["item", "score", "id"],
        )

    batch_type = _arrow_type(vectors, "id")
    return vectors.where("size(terms) > 0").mapInArrow(run, f"item int, score bigint, id {id_type}")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    best: int = BEST,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``best`` highest-scoring documents of each row of ``items``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Only scores above 0
    count; equal scores are ranked by ascending id, a null id last. Rows of ``docs`` or
    ``items`` that repeat are taken one by one. Texts without words, null or empty, find
    nothing and are not found. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    results = []
    for block in in_blocks(items, item_col, item_text_col, block_bytes):
        counted = [word_counts(text) for _, text in block]
        numbers = {word: i for i, word in enumerate(dict.fromkeys(w for own in counted for w in own))}
        path = new_work_dir(spark, "lexical-search")
        _term_vectors(docs, id_col, text_col, numbers).write.option("compression", "zstd").parquet(path)
        vectors = spark.read.parquet(path)
        n_documents, n_words = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        # One row for each term of the block.
        holding = dict(map(tuple, vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect()))
        weights = np.array(
            [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))],
            np.int64,
        )
        groups = list(item_groups([{numbers[w]: n for w, n in own.items()} for own in counted], weights))
        if not groups or not n_documents:
            continue
        shared = spark.sparkContext.broadcast(groups)
        totals = (n_documents, n_words)
        by_item = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        first = _hits(vectors.sample(FIRST_LOOK, seed=5), shared, totals, best, {}).withColumn("rank", F.row_number().over(by_item))
        floors = {r.item: r.score for r in first.where(F.col("rank") == best).collect()}
        ranked = _hits(vectors, shared, totals, best, floors).withColumn("rank", F.row_number().over(by_item))
        names = spark.createDataFrame(
            [(i, item) for i, (item, _) in enumerate(block)], f"item int, item_id {items.schema[item_col].dataType.simpleString()}"
        )
        results.append(ranked.where(F.col("rank") <= best).join(F.broadcast(names), "item").select(
            "item_id", "rank", F.col("id").alias("doc_id"), "score"
        ))
    if not results:
        types = [f"{n} {t.dataType.simpleString()}" for n, t in (("item_id", items.schema[item_col]), ("doc_id", docs.schema[id_col]))]
        return spark.createDataFrame([], f"{types[0]}, rank int, {types[1]}, score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
