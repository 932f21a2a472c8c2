import re
import zlib
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from visitstar.llm import quality_model, quality_rules

from .samples import documents


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


REPEATING = ["a " * 30, "one two three four five six seven eight nine " * 3, "x y\nx y\n \n \nx y", None, "", " \n ", "é ñ 漢 #% " * 9]


def check(spark, docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    judged = quality_rules.apply_quality_rules(docs).collect()
    assert len(judged) == docs.count()
    for r in judged:
        want = counts(rows[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    return judged


def test_counts_match_brute_force(spark, data_root):
    check(spark, documents(spark, REPEATING))
    check(spark, spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id is not null"))
    assert quality_rules.apply_quality_rules(documents(spark, [])).count() == 0


def test_rules_keep_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = quality_rules.judge_documents(spark, folder).collect()
    good = [r for r in judged if labels.get(r.doc_id) == 1 and not r.base_failed]
    bad = [r for r in judged if labels.get(r.doc_id) == 0]
    assert all(r.kept for r in good)
    assert sum(r.kept for r in bad) < 0.1 * len(bad)


def test_prose_without_spaces_between_words_is_kept(spark):
    # Made up for the test: one sentence a line, each about another thing.
    chinese = "\n".join(f"今天早上我们在{x}边看见许多人，他们带着孩子和食物，坐下来谈论天气，直到下午才慢慢走回家。" for x in "山河湖海桥路城村林田井塔门窗船车花草石泉沙雪")
    thai = "\n".join(f"เมื่อเช้านี้เราเดินไปที่ตลาด{x}และพบเพื่อนเก่าหลายคนกำลังซื้อผลไม้" for x in "กขคงจฉชซญดตถทธนบปผพฟมย")
    unbroken = "\n".join(f"{x}" * 40 for x in "abcdefghijklmnopqrstuvwxyz")
    judged = quality_rules.apply_quality_rules(documents(spark, [chinese, thai, unbroken])).collect()
    assert [(r.base_failed, r.kept) for r in sorted(judged)] == [(False, True), (False, True), (False, False)]


def test_rule_order_changes_no_verdict(spark):
    docs = documents(spark, REPEATING + ["WORD! " * 5 + " ".join(f"W{i}!" for i in range(40))])
    rules = quality_rules.default_rules()
    verdicts = [
        sorted((r.doc_id, r.kept) for r in quality_rules.text_statistics(docs).select("doc_id", quality_rules.passes(order).alias("kept")).collect())
        for order in (rules, rules[::-1])
    ]
    assert verdicts[0] == verdicts[1]


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    numbers, values = rng.permutation(50)[:9], rng.normal(size=9)
    pairs = sum(
        model.vectors[numbers[i]] @ model.vectors[numbers[j]] * values[i] * values[j] for i in range(9) for j in range(i)
    )
    assert np.isclose(model.margin(numbers, values), 0.3 + model.weights[numbers] @ values + pairs)


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_model.classify_document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good = [p for p, q in held if q == 1]
    bad = [p for p, q in held if q == 0]
    assert sum(good) > 0.99 * len(good)
    assert sum(bad) < 0.1 * len(bad)


def test_odd_rows_are_scored(spark):
    docs = documents(spark, [None, "", "some text", "some text"], ids=[1, None, 3, 3])
    labels = spark.createDataFrame([(3, 1), (3, 0), (None, 1), (1, None)], "doc_id bigint, quality int")
    model = quality_model.train_quality_model(docs, labels)
    assert quality_model.score_quality(docs, model).count() == 4
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_columns_of_any_name_and_repeated_ids_do_not_matter(spark):
    texts = ["good plain words"] * 20 + ["zz#$ qq"] * 20
    docs = documents(spark, texts, ids=[i // 2 for i in range(40)])
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(20)], "doc_id bigint, quality int")
    model = quality_model.train_quality_model(docs, labels)
    clashing = docs.withColumns({c: F.lit("x") for c in ("label", "quality", "id", "metadata", "score", "row", "one")})
    same = quality_model.train_quality_model(clashing, labels)
    assert (same.vectors == model.vectors).all()
    assert quality_model.keep_good_documents(clashing, same, accept_from=0.5).columns == clashing.columns
    assert {r.score > 0.5 for r in quality_model.score_quality(clashing, same).collect() if r.doc_id < 10} == {True}
