"""Token ids in fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary, least significant bit first.
A block holds the ids of whole documents, in ascending document order, with the ids and
lengths of those documents beside it, and knows its offset in its shard. Numpy unpacks a
block, or any range of it, in one vectorised step, and a reader finds the block of any
token or document from the offsets alone. Blocks are rows of a Parquet table, so Spark's
writer commits them as a whole on any store, also when tasks are run again.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_work_dir
from .byte_pairs import WORD_END, read_tokenizer
from .common import read_table, worker_object
from .word_pieces import PieceEncoder

BLOCK_TOKENS = 1 << 18
WORDS_AT_ONCE = 1000
BLOCK_SCHEMA = (
    "shard int, block int, block_start bigint, n_tokens bigint, bits int, payload binary, "
    "doc_ids array<{id_type}>, doc_tokens array<bigint>"
)


def bits_for(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side, ``bits`` bits each, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on, without unpacking what lies before them."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(payload, f"<u{width}", count, start * width).astype(np.uint32)
    first = start * bits
    data = np.frombuffer(payload, np.uint8)[first // 8 : (first + count * bits + 7) // 8]
    flat = np.unpackbits(data, bitorder="little")[first % 8 :][: count * bits]
    return flat.reshape(count, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def _library_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _library_pieces(tokenizer: Tokenizer) -> PieceEncoder:
    """Words as their ids by the tokenizers library, which sees each distinct word once.

    Many words are encoded as one text, since the last token of each is a word end.
    """
    size = tokenizer.get_vocab_size()
    ends = np.array([(tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)])

    def of_text(text: str) -> tuple[bytes]:
        # The fast form leaves out character offsets.
        return (np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes(),)

    def of_words(words: list[str]) -> Iterator[tuple[bytes]]:
        lists = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for some in lists:
            data = of_text(" ".join(some))[0]
            edges = [0, *(4 * np.flatnonzero(ends[np.frombuffer(data, "<u4")]) + 4).tolist()]
            if len(edges) == len(some) + 1:
                yield from ((data[a:b],) for a, b in zip(edges, edges[1:]))
            else:
                yield from map(of_text, some)

    # Every special token starts with this, so most pieces need one short look.
    special = os.path.commonprefix([t.content for t in tokenizer.get_added_tokens_decoder().values()])
    return PieceEncoder(of_words, of_text, special)


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    vocabulary_size: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every text and write the ids below ``path``, documents in ascending id order.

    ``end_id`` closes every document, so a null or empty text has that one id. Null ids
    come first; rows that repeat an id follow each other. Shards are ranges of ids.
    """
    bits = bits_for(vocabulary_size)
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept_as = "tokenizer_" + hashlib.sha256(tokenizer_json.encode()).hexdigest()
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id", F.length("text"))
        .sortWithinPartitions("id", F.length("text"), "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        pieces = _library_pieces(worker_object(kept_as, lambda: _library_tokenizer(shared.value)))
        shard = TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        block, start, waiting, held, ids, lengths, schema = 0, 0, 0, [], [], [], None

        def packed() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), "<u4")
            row = [[shard], [block], [start], [len(tokens)], [bits], [pack(tokens, bits)], [ids], [lengths]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, schema.types)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema(
                [("shard", pa.int32()), ("block", pa.int32()), ("block_start", pa.int64()), ("n_tokens", pa.int64()), ("bits", pa.int32()), ("payload", pa.binary()), ("doc_ids", pa.list_(batch.schema.field("id").type)), ("doc_tokens", pa.list_(pa.int64()))]
            )
            keys = batch.column("id").to_pylist()
            for place, parts in groupby(pieces.encode(v.as_py() for v in batch.column("text")), itemgetter(0)):
                size = 1
                for _, (tokens,) in parts:
                    held.append(tokens)
                    size += len(tokens) // 4
                held.append(end)
                ids.append(keys[place])
                lengths.append(size)
                waiting += size
                if waiting >= block_tokens:
                    yield packed()
                    block, start, waiting, held, ids, lengths = block + 1, start + waiting, 0, [], [], []
        if ids:
            yield packed()

    ordered.mapInArrow(run, BLOCK_SCHEMA.format(id_type=id_type)).write.parquet(path)


def with_offsets(blocks: DataFrame) -> DataFrame:
    """Blocks with ``offset``: the tokens of all shards and blocks before each."""
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, so its running sum is small whatever the corpus holds.
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("offset", F.col("shard_start") + F.col("block_start"))


def read_token_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per stored document its place, length and checksum, read back from the blocks.

    Returns ``id_col``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    blocks = with_offsets(spark.read.parquet(path))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                tokens = unpack(at["payload"].as_py(), at["bits"].as_py(), 0, at["n_tokens"].as_py()).astype("<u4")
                lengths = np.array(at["doc_tokens"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[end - size : end]) for end, size in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [at["doc_ids"].values, pa.array(ends - lengths + at["offset"].as_py()), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("offset", "bits", "n_tokens", "payload", "doc_ids", "doc_tokens").mapInArrow(
        run, f"`{id_col}` {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def read_token_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` of the whole store; only their blocks are read."""
    rows = (
        with_offsets(spark.read.parquet(path))
        .where((F.col("offset") < start + count) & (F.col("offset") + F.col("n_tokens") > start))
        .select("offset", "n_tokens", "bits", "payload")
        .orderBy("offset")
        .collect()
    )
    parts = []
    for row in rows:
        first = max(0, start - row.offset)
        parts.append(unpack(row.payload, row.bits, first, min(row.n_tokens, start + count - row.offset) - first))
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document in packed blocks and report what the files hold."""
    import json

    text = read_tokenizer()
    spec = json.loads(text)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]
    path = new_work_dir(spark, "token-blocks")
    write_token_blocks(read_table(spark, folder, "documents"), path, text, max(ids) + 1, end_id=1)
    return read_token_documents(spark, path)
