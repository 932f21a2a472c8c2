"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw table ``name`` of ``folder``; later selections prune its columns."""
    return spark.read.parquet(table_path(folder, name))


def worker_object(name: str, make: Callable[[], Any]) -> Any:
    """An object made once in a Python worker process and kept for its later tasks.

    It holds only what can be made again at any time, such as a loaded
    vocabulary or a bounded cache, never results.
    """
    store = sys.modules.setdefault("_visitstar_worker", types.ModuleType("_visitstar_worker"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int) -> int:
    """At least the session's shuffle partitions, more when ``rows`` call for it."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_partition))


# Words are runs of digits, letters and characters beyond ASCII; only A-Z is lower-cased.
# In UTF-8 this is a matter of single bytes.
_LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SLICE_BYTES = 1 << 20


def word_slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The lower-case words of a text in UTF-8, as lists that each cover about ``size`` bytes."""
    lowered = text.translate(_LOWER_WORDS)
    begin = 0
    while len(lowered) - begin > size and (end := lowered.find(b" ", begin + size)) >= 0:
        yield lowered[begin:end].split()
        begin = end
    yield lowered[begin:].split()


def in_blocks(rows: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[Any, bytes]]]:
    """Id and text of all ``rows``, as lists that each hold at most ``block_bytes`` of text or one row.

    For a set of queries that is held against all documents: the driver and a broadcast
    never hold more than one block. Null texts are left out.
    """
    found = rows.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    block: list[tuple[Any, bytes]] = []
    size = 0
    for row in found.toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.id, bytes(row.text)))
        size += len(row.text)
    yield block
