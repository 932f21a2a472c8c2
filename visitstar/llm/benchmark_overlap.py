"""Find passages of evaluation benchmarks in training documents, and take them out.

Every run of ten words of a benchmark item is a window; a shorter item is one window.
All windows go to the tasks as a hash set, which each task looks its documents' words up
in. The set holds the windows themselves, so a hit is a real match and never a collision.
A benchmark that is larger than a broadcast may be is taken in blocks, each of which is
held against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .common import in_blocks, read_table, word_slices

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Benchmark text whose windows are broadcast at once; they take some 50 times its size.
BLOCK_BYTES = 4 << 20
OVERLAP_TYPE = "struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>>"
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

Windows = dict[bytes, list[str]]
Span = tuple[int, int]


def benchmark_windows(items: Iterable[tuple[Any, bytes]], size: int = WINDOW_WORDS) -> Windows:
    """Each window with the ids of its items, as text; items without an id are not listed."""
    windows: Windows = {}
    for item, text in items:
        words = [w for part in word_slices(text) for w in part]
        for i in range(max(1, len(words) - size + 1) if words else 0):
            owners = windows.setdefault(b" ".join(words[i : i + size]), [])
            if item is not None and (not owners or owners[-1] != str(item)):
                owners.append(str(item))
    return windows


def merged(spans: Iterable[Span]) -> list[Span]:
    """Spans in order, those that touch or overlap as one."""
    found: list[Span] = []
    for first, end in sorted(spans):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


class WindowScanner:
    """Looks up every run of words of a text in a set of windows."""

    def __init__(self, windows: Windows):
        self.windows = windows
        words = [w.split(b" ") for w in windows]
        self.lengths = sorted({len(w) for w in words})
        # Only a position with a window's first words is looked at closely.
        self.singles = {w[0] for w in words if len(w) == 1}
        self.pairs = {(w[0], w[1]) for w in words if len(w) > 1}

    def _hits(self, words: list[bytes]) -> Iterator[tuple[Span, list[str]]]:
        pairs, singles = self.pairs, self.singles
        starts = [i for i, pair in enumerate(zip(words, islice(words, 1, None))) if pair in pairs]
        if singles:
            starts += [i for i, word in enumerate(words) if word in singles]
        for i in starts:
            for length in self.lengths:
                owners = self.windows.get(b" ".join(words[i : i + length])) if i + length <= len(words) else None
                if owners is not None:
                    yield (i, i + length), owners

    def scan(self, text: bytes) -> tuple[int, list[Span], set[str]]:
        """Number of words, spans of words inside a window, and the items they belong to."""
        spans: list[Span] = []
        items: set[str] = set()
        before = 0
        carried: list[bytes] = []
        for part in word_slices(text):
            words = carried + part
            for (first, end), owners in self._hits(words):
                spans.append((before + first, before + end))
                items.update(owners)
            # Windows may reach over the end of a slice.
            carried = words[max(0, len(words) - max(self.lengths, default=1) + 1) :]
            before += len(words) - len(carried)
        return before + len(carried), merged(spans), items


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    overlap_col: str = "overlap",
    keep: Iterable[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and what each text shares with ``benchmark``.

    ``overlap_col`` is a struct of ``n_words``, ``spans`` (first word and end, exclusive,
    from 0) and ``items`` (distinct ids as text). It takes the place of a column of that
    name. Null and empty texts have no words and share nothing, nor do such items. Rows
    that repeat are looked at one by one, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c != overlap_col]
    found = docs.select(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("t"),
        F.lit(None).cast(OVERLAP_TYPE).alias("o"),
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)],
    )
    for number, block in enumerate(in_blocks(benchmark, item_col, item_text_col, block_bytes)):
        shared = spark.sparkContext.broadcast(benchmark_windows(block))

        def scan(batches: Iterator[pa.RecordBatch], shared: Any = shared) -> Iterator[pa.RecordBatch]:
            scanner = WindowScanner(shared.value)
            for batch in batches:
                counts, spans, items = [], [], []
                for text, earlier in zip(batch.column("t"), batch.column("o")):
                    n, hits, names = scanner.scan(text.as_py())
                    if earlier.is_valid:
                        known = earlier.as_py()
                        hits = merged(hits + [(s["first"], s["end"]) for s in known["spans"]])
                        names |= set(known["items"])
                    counts.append(n)
                    spans.append([{"first": a, "end": b} for a, b in hits])
                    items.append(sorted(names))
                overlap = pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                    names=["n_words", "spans", "items"],
                )
                yield batch.set_column(1, "o", overlap)

        # Between blocks the findings are stored, so that tasks hold one block's windows at a time.
        found = (found if number == 0 else materialize(found)).mapInArrow(scan, found.schema)
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], F.col("o").alias(overlap_col))


def hit_words(overlap: Column) -> Column:
    """How many words of a text lie inside a benchmark window."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that share a window with ``benchmark``."""
    found = with_overlaps(docs, benchmark, text_col, overlap_col="__overlap")
    return found.where(F.size("__overlap.spans") == 0).drop("__overlap")


def cut_leaked_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with shared passages cut out of their texts, from first to last word."""
    found = with_overlaps(docs, benchmark, text_col, overlap_col="__overlap")

    names, at = docs.columns, docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, overlap in zip(batch.column(at), batch.column(len(names))):
                spans = overlap.as_py()["spans"]
                texts.append(without_words(text.as_py(), [(s["first"], s["end"]) for s in spans]) if spans else text.as_py())
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return found.mapInArrow(cut, docs.schema)


def without_words(text: str, spans: list[Span]) -> str:
    """``text`` without the given runs of words and what stands between their words."""
    words = [m.span() for m in re.finditer(WORD, text)]
    left, begin = [], 0
    for first, end in spans:
        left.append(text[begin : words[first][0]])
        begin = words[end - 1][1]
    return "".join(left) + text[begin:]


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_overlaps(docs, read_table(spark, folder, "benchmark"), keep=["doc_id"])
    overlap = F.col("overlap")
    return found.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        hit_words(overlap).alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(overlap["spans"]) > 0).alias("contaminated"),
    )
