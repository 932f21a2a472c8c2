import corpus_pipeline

from .samples import documents


def test_stages_keep_the_columns_and_good_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    counts = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        if number == len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == first.columns
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number == 0:
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert all(key in kept for key, quality in labels.items() if quality == 1)
        elif number < 3:
            texts = before.select("text").distinct().count()
            assert docs.count() <= texts
    assert first.count() > counts[0] > counts[1] > counts[2] > 0
    assert counts[-1] == counts[-2]


def test_stages_take_odd_and_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    odd = documents(spark, [None, "", "a b", "a b"], sources=[None, "x", "x", "x"], ids=[None, 1, 2, 2])
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() <= 12
