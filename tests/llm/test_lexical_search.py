import math
import random
import re
from collections import Counter

import numpy as np

from visitstar.llm import lexical_search as search

from .samples import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def expected(docs, items, best=10):
    """Every document scored for every item."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 100 - 75 + (75 * counts.total() * len(held)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text)
            )
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def table(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def found(docs, items, **options):
    return sorted(map(tuple, search.best_documents(docs, items, **options).collect()))


def made_up(count, seed):
    chance = random.Random(seed)
    vocabulary = [f"w{int(chance.paretovariate(0.4)) % 400}" for _ in range(600)]
    return [" ".join(chance.choices(vocabulary, k=chance.randrange(1, 60))) for _ in range(count)]


def test_ranks_match_brute_force_with_ties_and_odd_texts(spark):
    texts = made_up(400, 1) + [None, "", "...", "W1 w2", "w1 w2", "É é w3", "w1 " * 3000]
    items = list(enumerate(made_up(30, 2) + [None, "", "É", "w1 w1 w1", "nowhere"]))
    want = expected(list(enumerate(texts)), items)
    assert found(documents(spark, texts), table(spark, items)) == want
    assert found(documents(spark, texts), table(spark, items), block_bytes=2500) == want


def test_odd_tables_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    items = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert found(docs, items) == want


def test_most_pairs_are_pruned():
    texts = [f"topic{i % 40} " * 5 + f"word{i}" for i in range(2000)]
    counted = [search.word_counts(t.encode()) for t in texts]
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for c in counted for w in c))}
    weights = np.full(len(numbers), 1000)
    (group,) = search.item_groups([{numbers[w]: n for w, n in c.items()} for c in counted[:40]], weights)
    group.best, group.weakest = [[] for _ in group.items], np.ones(40)
    vectors = []
    for i, own in enumerate(counted):
        at = np.array([numbers[w] for w in own if numbers[w] in group.terms])
        if len(at):
            vectors.append((i, np.searchsorted(group.terms, at), np.full(len(at), 1000.0)))
    tree = search.DocumentTree(vectors, group)
    scored = []
    tree.vectors = Recorded(tree.vectors, scored)
    search.search(group, tree, 10)
    assert all(len(best) == 10 for best in group.best)
    assert 0 < sum(scored) <= 2000


class Recorded(list):
    """Notes how many documents each look into a leaf takes."""

    def __init__(self, rows, seen):
        super().__init__(rows)
        self.seen = seen

    def __getitem__(self, at):
        rows = super().__getitem__(at)
        self.seen.append(len(rows))
        return rows


def test_empty_tables(spark):
    assert found(documents(spark, []), table(spark, [(1, "a")])) == []
    assert found(documents(spark, ["a"]), table(spark, [])) == []
