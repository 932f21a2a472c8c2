import hashlib
import re

from pyspark.sql import functions as F

from visitstar.llm import benchmark_overlap as overlap
from visitstar.llm.common import word_slices

from .samples import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = "One two three four five six seven eight nine ten eleven twelve."


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items, size=10):
    """Number of words, hit words and items by trying every position."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        wanted = words(item_text)
        if not wanted:
            continue
        for n in range(max(1, len(wanted) - size + 1)):
            window = wanted[n : n + size]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def table(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


ITEMS = [(1, PASSAGE), (12, "Short ITEM, here"), (3, None), (4, "..."), (2, PASSAGE + " thirteen"), (7, "É"), (1, PASSAGE)]
TEXTS = [
    f"before {PASSAGE.upper()} after",
    "one, two; three\nfour five six seven eight nine",
    f"{PASSAGE} {PASSAGE} short item here",
    "a short item here and short item, here é",
    "É",
    None,
    "",
    "filler " * 30 + PASSAGE + " thirteen" + " filler" * 30,
]


def found(rows):
    return [(r.n_words, r.n_hit, r["items"]) for r in rows]


def measured(docs, benchmark, **options):
    result = overlap.with_overlaps(docs, benchmark, **options)
    return found(
        result.select("doc_id", "overlap.*", overlap.hit_words(F.col("overlap")).alias("n_hit")).orderBy("doc_id").collect()
    )


def test_overlaps_match_brute_force(spark):
    want = [expected(t, ITEMS) for t in TEXTS]
    assert measured(documents(spark, TEXTS), table(spark, ITEMS)) == want


def test_a_benchmark_in_blocks_gives_the_same_overlaps(spark):
    want = [expected(t, ITEMS) for t in TEXTS]
    assert measured(documents(spark, TEXTS), table(spark, ITEMS), block_bytes=60) == want


def test_windows_reach_over_slices_of_long_texts():
    text = ("filler, " * 40 + PASSAGE).encode() * 5
    assert [w for part in word_slices(text, 50) for w in part] == [w.encode() for w in words(text.decode())]
    assert [w for part in word_slices(b" " + b"x" * 200 + b" y", 50) for w in part] == [b"x" * 200, b"y"]
    scanner = overlap.WindowScanner(overlap.benchmark_windows([(1, PASSAGE.encode()), (2, b"filler one")]))
    # Longer than a slice; the first word of a window's passage touches the filler before it.
    long = b"filler " * 200_000 + PASSAGE.encode()
    n, spans, items = scanner.scan(long + b" " + long)
    assert (n, items) == (400_024, {"1", "2"})
    assert spans == [(199_999, 200_012), (400_011, 400_024)]


def test_odd_tables_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").orderBy("doc_id").limit(40)
    items = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    item_rows = [(r.item_id, r.text) for r in items.collect()]
    rows = docs.collect()
    assert sorted(measured(docs, items)) == sorted(expected(r.text, item_rows) for r in rows)


def test_query_digest_lists_items_as_text(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in overlap.find_benchmark_leaks(spark, str(tmp_path)).collect()}
    assert rows[2].items_sha256 == hashlib.sha256(b"1,12,2").hexdigest()
    assert (rows[2].n_items, rows[2].contaminated, rows[5].contaminated, rows[5].n_words) == (3, True, False, 0)
    assert rows[5].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_leaked_documents_or_passages_are_taken_out(spark):
    docs = documents(spark, ["keep this", f"so: {PASSAGE} And on", None]).withColumn("overlap", F.lit(1)).withColumn("c0", F.lit(2))
    benchmark = table(spark, ITEMS)
    kept = overlap.drop_leaked_documents(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2}
    cut = overlap.cut_leaked_passages(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "keep this", 1: "so: . And on", 2: None}


def test_empty_tables(spark):
    none = table(spark, [])
    assert measured(documents(spark, ["a b"]), none) == [(2, 0, [])]
    assert measured(documents(spark, []), table(spark, ITEMS)) == []
