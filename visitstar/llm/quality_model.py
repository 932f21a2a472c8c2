"""Document quality scored by a factorisation machine.

Features are hashed words, binned statistics of a text's structure, and binned
metadata. Every feature has a weight and a short vector; the interaction of two features
is the product of their vectors. All pairs together cost linear time, as the sum over
pairs is half of (sum of vectors) squared minus the sum of squared vectors.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

WORD_BUCKETS = 1 << 16
STAT_BINS = 16
# In order: words, word length, capitals, symbols, exclamation marks, other punctuation,
# digits, distinct words, the most frequent word, repeated lines, line length.
STATISTICS = 11
META_BUCKETS = 256
N_FEATURES = WORD_BUCKETS + STATISTICS * STAT_BINS + META_BUCKETS
FACTORS = 4

# The model is fitted on at most this many labelled documents, chosen by hash.
MAX_TRAINING_DOCUMENTS = 6000
EPOCHS = 6
ACCEPT_FROM = 0.3


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for number, members in enumerate(
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"!", b".,;:?'\"()[]{}-_/\\@^~`+=", b"0123456789"), 1
    ):
        classes[list(members)] = number
    return classes


def features(text: str, metadata: list[str | None], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; an empty text has statistics only."""
    data = text.encode()
    words = data.split()
    counts = Counter(words)
    size, total = len(words), max(1, len(data))
    shares = np.bincount(classes[np.frombuffer(data, np.uint8)], minlength=6) / total
    lines = [line for line in data.split(b"\n") if line.strip()]

    def fine(share: float) -> int:
        return min(STAT_BINS - 1, int(1.5 * math.log2(1 + 1000 * share)))

    bins = [
        min(STAT_BINS - 1, size.bit_length()),
        min(STAT_BINS - 1, int(sum(map(len, words)) / max(1, size))),
        *map(fine, shares[1:6]),
        int((STAT_BINS - 1) * len(counts) / max(1, size)),
        int((STAT_BINS - 1) * max(counts.values(), default=0) / max(1, size)),
        int((STAT_BINS - 1) * (len(lines) - len(set(lines))) / max(1, len(lines))),
        min(STAT_BINS - 1, int(math.log2(1 + total / max(1, len(lines))))),
    ]
    first = WORD_BUCKETS
    stats = [first + i * STAT_BINS + b for i, b in enumerate(bins)]
    first += STATISTICS * STAT_BINS
    stats += [first + zlib.crc32(f"{i}={value}".encode()) % META_BUCKETS for i, value in enumerate(metadata)]
    numbers = np.array([zlib.crc32(word) % WORD_BUCKETS for word in counts] + stats, np.int32)
    weights = 1 + np.log(np.fromiter(counts.values(), np.float32, len(counts)))
    norm = math.sqrt(float(weights @ weights)) or 1.0
    return numbers, np.concatenate([weights / norm, np.full(len(stats), 0.5)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Score before the logistic function, in time linear in the features."""
        rows = self.vectors[numbers] * values[:, None]
        total = rows.sum(axis=0)
        return self.bias + float(self.weights[numbers] @ values) + 0.5 * float(total @ total - (rows * rows).sum())

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(numbers, values)))))


def fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = 0.15, penalty: float = 1e-4
) -> FactorisationMachine:
    """Fit by stochastic gradient steps scaled per feature; the same examples give the same model."""
    rng = np.random.default_rng(11)
    share = (sum(label for *_, label in examples) + 1) / (len(examples) + 2)
    model = FactorisationMachine(
        math.log(share / (1 - share)),
        np.zeros(N_FEATURES, np.float32),
        rng.normal(0, 0.02, (N_FEATURES, FACTORS)).astype(np.float32),
    )
    seen_w = np.full(N_FEATURES, 1e-2, np.float32)
    seen_v = np.full((N_FEATURES, FACTORS), 1e-2, np.float32)
    for _ in range(epochs):
        for place in rng.permutation(len(examples)):
            # A bucket shared by two words of a text gets one of their steps.
            numbers, values, label = examples[place]
            slope = model.score(numbers, values) - label
            rows = model.vectors[numbers]
            total = values @ rows
            step_w = slope * values + penalty * model.weights[numbers]
            step_v = slope * values[:, None] * (total - rows * values[:, None]) + penalty * rows
            seen_w[numbers] += step_w**2
            seen_v[numbers] += step_v**2
            model.weights[numbers] -= rate * step_w / np.sqrt(seen_w[numbers])
            model.vectors[numbers] -= rate * 0.3 * step_v / np.sqrt(seen_v[numbers])
    return model


def _source(docs: DataFrame, text_col: str, metadata: Mapping[str, Column], *more: Column) -> DataFrame:
    return docs.select(
        *more,
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.array(*[value.cast("string") for value in metadata.values()]).cast("array<string>").alias("metadata"),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Mapping[str, Column] | None = None,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> FactorisationMachine:
    """Fit the model on ``labels`` (id and 0/1 label), at most ``max_documents`` of them.

    Rows without id or label are left out; of repeated ids the larger label and one text count.
    Without any label the model gives every document the score 0.5.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("__id"))
        .agg(F.max(label_col).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(max_documents)
    )
    rows = _source(docs, text_col, metadata or {}, F.col(id_col).alias("id")).join(F.broadcast(chosen), F.col("id") == F.col("__id"))
    source = rows.groupBy("id", F.col("__label").alias("label")).agg(F.min(F.struct("text", "metadata")).alias("one")).select("id", "label", "one.*")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _byte_classes()
        for batch in batches:
            found = [features(t.as_py(), m.as_py(), classes) for t, m in zip(batch.column("text"), batch.column("metadata"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([n.tobytes() for n, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary())],
                names=["id", "label", "numbers", "values"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    sample = source.mapInArrow(extract, f"id {id_type}, label int, numbers binary, values binary").collect()
    sample.sort(key=lambda r: (r.id, r.numbers))
    return fit([(np.frombuffer(r.numbers, np.int32), np.frombuffer(r["values"], np.float32), r.label) for r in sample])


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    A null text is scored as an empty one; null metadata is a value of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors))
    source = _source(docs, text_col, metadata or {}, F.col(id_col).alias("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, classes = FactorisationMachine(*shared.value), _byte_classes()
        for batch in batches:
            scores = [
                machine.score(*features(text.as_py(), values.as_py(), classes))
                for text, values in zip(batch.column("text"), batch.column("metadata"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=[id_col, "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {id_type}, score double")


def keep_good_documents(
    docs: DataFrame,
    model: FactorisationMachine,
    text_col: str = "text",
    metadata: Mapping[str, Column] | None = None,
    accept_from: float = ACCEPT_FROM,
) -> DataFrame:
    """The rows of ``docs`` whose score is ``accept_from`` or more, as they are."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors))
    source = _source(docs, text_col, metadata or {}, F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, classes = FactorisationMachine(*shared.value), _byte_classes()
        for batch in batches:
            good = [
                machine.score(*features(text.as_py(), values.as_py(), classes)) >= accept_from
                for text, values in zip(batch.column("text"), batch.column("metadata"))
            ]
            yield pa.RecordBatch.from_struct_array(batch.column("row").filter(pa.array(good, pa.bool_())))

    return source.mapInArrow(run, docs.schema)


def length_metadata() -> dict[str, Column]:
    """The recorded length of a document, in powers of two."""
    return {"length": F.floor(F.log2(F.col("n_chars") + 1))}


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> FactorisationMachine:
    """The model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return train_quality_model(docs, labels, metadata=length_metadata())


def classify_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, document_quality_model(spark, folder, docs), metadata=length_metadata())
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")
    )
