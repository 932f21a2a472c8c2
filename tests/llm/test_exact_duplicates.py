import hashlib
from collections import defaultdict

from visitstar.llm import exact_duplicates as exact

from .samples import documents


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    return sorted(
        (
            key,
            max(groups[text or ""]),
            len(groups[text or ""]),
            key == max(groups[text or ""]),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for key, text in rows
    )


TEXTS = ["a b", None, "", "a b", "a  b", "long " * 9000, "long " * 9000, "long " * 8999 + "lonh ", "é", "é", "a b"]


def test_groups_match_brute_force(spark):
    got = sorted(map(tuple, exact.exact_duplicates(documents(spark, TEXTS)).collect()))
    assert got == expected(list(enumerate(TEXTS)))


def test_colliding_fingerprints_do_not_merge_texts(spark):
    texts = [f"t{i % 7}" for i in range(30)]
    got = exact.exact_duplicates(documents(spark, texts), moduli=(2, 1))
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(texts)))


def test_whole_table_matches_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = exact.exact_duplicates(docs).collect()
    want = {(k, s): (keep, n, stays) for k, keep, n, stays, s in expected([r for r in rows if r[0] is not None])}
    assert len(got) == len(rows)
    if all(k is not None for k, _ in rows):
        assert all(want[r.doc_id, r.text_sha256] == (r.keep_id, r.group_size, r.kept) for r in got)


def test_chunk_hashes_combine():
    powers = exact.power_table()
    data = bytes(range(256)) * 300
    left, right = data[:50000], data[50000:]
    halves = [(h >> 31, h & (2**31 - 1)) for h in (exact.fingerprint(x, powers) for x in (left, right))]
    joined = exact.combine(*halves, len(right))
    assert joined[0] << 31 | joined[1] == exact.fingerprint(data, powers)


def test_dropping_keeps_one_row_of_each_text(spark):
    docs = documents(spark, ["x", "x", "y", None, "", "y"], ids=[1, 2, 5, 4, 3, 5])
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(2, "x"), (4, ""), (5, "y")]
    assert exact.drop_exact_duplicates(docs.limit(0)).count() == 0
