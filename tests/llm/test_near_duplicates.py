import random
import re

from visitstar.llm import near_duplicates as near

from .samples import documents


def shingle_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    """Component and set size of each id, by comparing all pairs that share a shingle."""
    sets = {key: shingle_set(text) for key, text in rows}
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for key in sorted(sets):
        rivals = {k for s in sets[key] for k in holders.get(s, ())}
        for other in rivals:
            a, b = sets[key], sets[other]
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(key), find(other)))
                root[high] = low
        for s in sets[key]:
            holders.setdefault(s, []).append(key)
    return {key: (len(sets[key]), find(key)) for key in sets}


def compare(docs, **options):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = expected(rows)
    got = near.near_duplicates(docs, **options).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def clusters(seed):
    """Texts with graded edits of a few originals, in which many pairs lie near the threshold."""
    rng = random.Random(seed)
    texts = []
    for _ in range(4):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for edits in range(40):
            changed = list(words)
            for _ in range(edits % 5):
                changed[rng.randrange(120)] = f"n{rng.random()}"
            texts.append(" ".join(changed))
    return texts


ODD = [None, "", " \n", "one two", "ONE  two", "one two three four five", "a b c d e f", "é b c d e f"]


def test_components_match_brute_force(spark):
    compare(documents(spark, ODD + clusters(1)))


def test_dense_clusters_larger_than_a_task(spark):
    compare(documents(spark, ODD + clusters(2)), limits=near.NodeLimits(sets=8, shingles=1500))


def test_unlike_texts_with_a_common_passage_stay_in_small_groups(spark, monkeypatch):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(160))
    texts = [f"{passage} " + " ".join(f"n{rng.random()}" for _ in range(40)) for _ in range(120)]
    texts += [f"{text} end" for text in texts[:5]]
    sizes, likely_groups = [], near._likely_groups

    def watched(members):
        sizes.append(max(r["count"] for r in members.groupBy("node").count().collect()))
        return likely_groups(members)

    monkeypatch.setattr(near, "_likely_groups", watched)
    compare(documents(spark, texts), limits=near.NodeLimits(sets=12))
    assert len(sizes) == 2 and max(sizes) <= 24


def test_whole_table_matches_brute_force(spark, data_root):
    compare(spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id is not null"))


def test_tables_without_links(spark):
    assert near.near_duplicates(documents(spark, [])).count() == 0
    got = near.near_duplicates(documents(spark, ["x y", None, "x y"], ids=[4, None, 4])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (4, 4), (4, 4)]


def test_slices_give_the_same_shingles(monkeypatch):
    rng = random.Random(9)
    text = " ".join(str(rng.randrange(10**6)) for _ in range(3000)).encode()
    whole = near.ShingleHasher().shingles(text)
    monkeypatch.setattr(near, "SLICE_BYTES", 1000)
    assert (near.ShingleHasher().shingles(text) == whole).all()
    assert len(whole) == len(shingle_set(text.decode()))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c", "A b  c", None, "d", ""], ids=[3, 2, 9, 5, 7])
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7, 9]
