"""Exact duplicate documents by composable polynomial fingerprints.

A text is hashed in chunks, all chunks of a text at once. The hash of two
adjoining pieces follows from their own hashes and the length of the second,
``h(ab) = h(a) * base ** len(b) + h(b)``, so a huge text never needs one long
sequential pass. Texts with equal fingerprints are then compared with each other
chunk by chunk, so that a collision never merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_checked, materialize
from .common import read_table

# A byte times a power below 2**31 is below 2**39, so sums over 2**14 bytes stay
# exact in double precision and one matrix product hashes all chunks.
HASH_CHUNK_BYTES = 1 << 14
MODULI = (2147483647, 2147483629)
BASES = (1000003, 1500450271)

# Texts are compared in pieces of this size, so no task holds two whole huge texts.
COMPARE_CHUNK_BYTES = 1 << 20
# Copies compared with one replica of the text that stays.
COPIES_PER_REPLICA = 2000


def power_table(moduli: Sequence[int] = MODULI) -> np.ndarray:
    """Powers of both bases, highest first, for one chunk."""
    table = np.empty((HASH_CHUNK_BYTES, len(moduli)))
    for column, (base, modulus) in enumerate(zip(BASES, moduli)):
        value = 1
        for row in range(HASH_CHUNK_BYTES - 1, -1, -1):
            table[row, column] = value
            value = value * base % modulus
    return table


def combine(
    left: Sequence[int], right: Sequence[int], right_length: int, moduli: Sequence[int] = MODULI
) -> tuple[int, ...]:
    """The hash of two adjoining pieces from the hashes of each."""
    return tuple(
        (a * pow(base, right_length, m) + b) % m for a, b, base, m in zip(left, right, BASES, moduli)
    )


def fingerprint(data: bytes, powers: np.ndarray, moduli: Sequence[int] = MODULI) -> int:
    """One number for ``data``: its hashes under both moduli side by side."""
    values = np.frombuffer(data, dtype=np.uint8)
    whole = len(values) // HASH_CHUNK_BYTES
    state: tuple[int, ...] = (0,) * len(moduli)
    if whole:
        for begin in range(0, whole, 64):  # a million bytes at a time as doubles
            block = values[begin * HASH_CHUNK_BYTES : min(begin + 64, whole) * HASH_CHUNK_BYTES]
            hashes = block.reshape(-1, HASH_CHUNK_BYTES).astype(np.float64) @ powers
            for row in hashes:
                state = combine(state, [int(x) for x in row], HASH_CHUNK_BYTES, moduli)
    rest = values[whole * HASH_CHUNK_BYTES :]
    if len(rest):
        row = rest.astype(np.float64) @ powers[-len(rest) :]
        state = combine(state, [int(x) for x in row], len(rest), moduli)
    return state[0] << 31 | state[1]


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, moduli: Sequence[int] = MODULI) -> DataFrame:
    """Per document ``id``, ``fingerprint``, ``n_bytes`` and ``text_sha256``; a null text counts as empty."""
    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("content")
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = power_table(moduli)
        for batch in batches:
            prints, sizes, digests = [], [], []
            for value in batch.column("content"):
                data = value.as_py()
                prints.append(fingerprint(data, powers, moduli))
                sizes.append(len(data))
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=["id", "fingerprint", "n_bytes", "text_sha256"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(
        hash_batches, f"id {id_type}, fingerprint bigint, n_bytes bigint, text_sha256 string"
    )


def _differing(docs: DataFrame, id_col: str, text_col: str, members: DataFrame) -> DataFrame:
    """Members of groups whose text is not that of the member that stays.

    Rows of ``docs`` are matched with ``members`` by id and digest, so ids that
    repeat with other texts do not mix. The text that stays is replicated for
    every ``COPIES_PER_REPLICA`` copies, so one huge group spreads over many tasks.
    """
    listed = members.select(
        "id", "text_sha256", "fingerprint", "n_bytes", "level", "keep_id", "group_size"
    ).distinct()
    texts = (
        docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
        .join(broadcast_checked(listed, what="copies"), F.col("__id").eqNullSafe(F.col("id")))
        .where(F.sha2(F.col("__text").cast("binary"), 256) == F.col("text_sha256"))
    )
    replicas = F.ceil(F.col("group_size") / COPIES_PER_REPLICA).cast("int")
    content = F.col("__text").cast("binary")
    pieces = F.greatest(F.lit(1), F.ceil(F.col("n_bytes") / COMPARE_CHUNK_BYTES)).cast("int")
    chunks = texts.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).withColumn(
        "chunk", F.substring(content, F.col("piece") * COMPARE_CHUNK_BYTES + 1, F.lit(COMPARE_CHUNK_BYTES))
    )
    group = ["fingerprint", "n_bytes", "level", "piece", "replica"]
    stays = F.col("id").eqNullSafe(F.col("keep_id"))
    kept = (
        chunks.where(stays)
        .dropDuplicates(["fingerprint", "n_bytes", "level", "piece"])
        .withColumn("replica", F.explode(F.sequence(F.lit(0), replicas - 1)))
        .select(*group, F.col("chunk").alias("kept_chunk"))
    )
    copies = chunks.where(~stays).withColumn(
        "replica", F.pmod(F.xxhash64("id", "text_sha256"), replicas).cast("int")
    )
    return copies.join(kept, group).where(F.col("chunk") != F.col("kept_chunk")).select("id", "text_sha256").distinct()


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", moduli: Sequence[int] = MODULI
) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Returns ``id_col``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one. A null id never
    stays where another id has the same text. Rows that repeat an id and its text are
    counted one by one and share the verdict. An empty table gives an empty result.
    """
    stored = materialize(with_fingerprints(docs, id_col, text_col, moduli)).withColumn("level", F.lit(0))
    key = ["fingerprint", "n_bytes", "level"]
    while True:
        groups = stored.groupBy(*key).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        members = stored.join(groups, key)
        copied = members.where("group_size > 1")
        different = materialize(_differing(docs, id_col, text_col, copied))
        if different.isEmpty():
            break
        # Texts that only share the fingerprint form a group of their own and are compared again.
        moved = different.withColumn("moved", F.lit(1))
        stored = materialize(
            stored.alias("s")
            .join(
                moved.alias("m"),
                F.col("s.id").eqNullSafe(F.col("m.id")) & (F.col("s.text_sha256") == F.col("m.text_sha256")),
                "left",
            )
            .select(
                "s.id", "s.fingerprint", "s.n_bytes", "s.text_sha256", (F.col("s.level") + F.coalesce("moved", F.lit(0))).alias("level")
            )
        )
    return members.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id.

    Only copies are looked up, so documents without any are never moved while the list
    of copies is small enough to broadcast.
    """
    verdicts = materialize(
        exact_duplicates(docs, id_col, text_col)
        .groupBy(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha"), "kept")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where("not kept or __rows > 1")
    )
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)

    def listed(rows: DataFrame, how: str, source: DataFrame) -> DataFrame:
        same = F.col(id_col).eqNullSafe(F.col("__id")) & (digest == F.col("__sha"))
        return source.join(broadcast_checked(rows.select("__id", "__sha"), what="copies"), same, how)

    staying = listed(verdicts.where("not kept"), "left_anti", docs)
    repeated = verdicts.where("kept")
    if repeated.isEmpty():
        return staying
    once = listed(repeated, "left_semi", staying).withColumn("__digest", digest).dropDuplicates([id_col, "__digest"])
    return listed(repeated, "left_anti", staying).unionByName(once.drop("__digest"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
