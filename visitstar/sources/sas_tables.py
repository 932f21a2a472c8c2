"""Distributed reading of SAS7BDAT files held in a table, one task per file.

A file counts only when it is whole: it must be of this format and hold as many records
as its header declares. Records are decoded in chunks and stored as they come; a file
that turns out to be damaged is left out when the stored records are read back, so no
task has to keep a whole decoded file in memory.
"""

from __future__ import annotations

import codecs
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ids import stable_row_ids
from ..operators.sizing import broadcast_checked

DAMAGE = T.StructField("damage", T.StringType())


def _encoding(declared: str | None) -> str:
    """The encoding a file declares, or Latin-1 when Python does not know it."""
    try:
        return codecs.lookup(declared or "latin-1").name
    except LookupError:
        return "latin-1"


def _column(values: pd.Series | None, field: T.StructField, rows: int, encoding: str) -> pd.Series:
    if values is None:
        return pd.Series([None] * rows, dtype="object")
    if not isinstance(field.dataType, T.StringType):
        return values.astype("float64")

    def text(value):
        if isinstance(value, bytes):
            value = value.decode(encoding, "replace").rstrip(" \0")
        return None if pd.isna(value) or value == "" else str(value)

    return pd.Series([text(v) for v in values], dtype="object")


def decode_file(name: str, content: bytes, schema: T.StructType, chunk_rows: int) -> Iterator[pd.DataFrame]:
    """Records of one file in ``schema``; a last row names the damage if it is not whole."""
    rows, damage = 0, None
    try:
        reader = pd.read_sas(io.BytesIO(content), format="sas7bdat", chunksize=chunk_rows)
        reader.convert_dates = False  # dates stay day numbers
        encoding = _encoding(reader.inferred_encoding)
        for chunk in reader:
            found = {str(c).strip().lower(): chunk[c].reset_index(drop=True) for c in chunk.columns}
            columns = {f.name: _column(found.get(f.name.lower()), f, len(chunk), encoding) for f in schema.fields}
            rows += len(chunk)
            yield pd.DataFrame({"source_file": name, **columns, "damage": None})
        if rows != reader.row_count:
            damage = f"ends after {rows} of {reader.row_count} records"
    except Exception as error:  # a broken file can fail anywhere in the decoder
        damage = f"unreadable after {rows} records: {error}"
    if damage:
        yield pd.DataFrame({"source_file": [name], **{f.name: [None] for f in schema.fields}, "damage": [damage]})


def load_sas_tables(
    files: DataFrame, schema: T.StructType, out: str, chunk_rows: int = 50_000
) -> tuple[DataFrame, DataFrame]:
    """Decode ``files`` (``file_name``, unique, and ``content``) into ``out``.

    Returns the records of all whole files, with ``source_file`` before the columns of
    ``schema``, and the damaged files with the reason. File columns bind by name in any
    case; absent ones and missing values are NULL. Text is decoded by the encoding the
    file declares and loses trailing blanks only.
    """
    spark = files.sparkSession
    count = max(1, files.count())
    numbered = broadcast_checked(stable_row_ids(files.select("file_name"), [F.col("file_name")], "number"), what="files")
    apart = files.join(numbered, "file_name").repartitionById(count, F.col("number").cast("int"))
    stored = T.StructType([T.StructField("source_file", T.StringType()), *schema.fields, DAMAGE])
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need only pandas

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                yield from decode_file(name, content, schema, chunk_rows)

    apart.select("file_name", "content").mapInPandas(decode, stored).write.parquet(out)
    decoded = spark.read.schema(stored).parquet(out)
    damaged = decoded.where(F.col("damage").isNotNull()).select("source_file", "damage")
    records = decoded.where(F.col("damage").isNull()).drop("damage").join(damaged, "source_file", "left_anti")
    return records, damaged.select(F.col("source_file").alias("file_name"), F.col("damage").alias("reason"))
