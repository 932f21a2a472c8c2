import re
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from visitstar.llm import source_mixing as mixing

from .samples import documents


def expected_targets(sizes, weights=(5, 2, 1), times=3):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(times * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        share = {s: times * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and share[s] > times * sizes[s]}
        if not above:
            return share
        full |= above


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_mix_reaches_targets(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    rows = docs.select("doc_id", "text", "source").collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^ \t-\r]+", r.text or ""))
    target = expected_targets(sizes)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter(
        (r.doc_id, len(re.findall(r"[^ \t-\r]+", r.text or ""))) for r in rows
    )
    by_target, largest = defaultdict(int), max(r["size"] for r in got)
    for r in got:
        by_target[r.source_size, round(r.target, 6)] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    wanted = Counter()
    for s, t in target.items():
        wanted[sizes[s], round(t, 6)] += 1
    assert set(by_target) == set(wanted)
    assert all(abs(taken - key[1] * wanted[key]) <= largest * wanted[key] for key, taken in by_target.items())
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, ["a b c d", "e f", None, ""], sources=["s", "big", "s", None])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in taken.items() if v})
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(documents(spark, [None, ""])).count() == 2


def test_repeated_ids_are_taken_as_planned(spark):
    texts = [f"{'word ' * (i % 7)}{i}" for i in range(300)] + ["same text"] * 200
    docs = documents(spark, texts, sources=["a" if i % 3 else "b" for i in range(500)], ids=[7] * 400 + list(range(100)))
    docs = docs.withColumns({"size": F.lit("x"), "copies": F.lit(1), "id": F.lit(2), "key": F.lit(3)})
    planned = mixing.mix_sources(docs).agg(F.sum("taken"), F.sum("copies")).first()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert tuple(mixed.agg(F.sum(mixing.word_count(F.col("text"))), F.count(F.lit(1))).first()) == tuple(planned)
