"""Small document tables made up for the tests."""

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, sources=None, ids=None):
    """A documents table of ``texts``; ids count from 0 unless given."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, DOC_SCHEMA)
