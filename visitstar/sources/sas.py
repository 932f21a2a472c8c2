"""Distributed ingest of SAS transport (XPORT) files.

The file list is the only thing the driver sees. Spark spreads the files over
tasks, one file per task, and each task streams its file through
``pandas.read_sas`` in chunks of ``chunk_rows`` records, so a task never
holds more than one chunk and the job scales with the number of files.
Variables bind to the declared schema by their label (SAS names are limited
to eight characters) or, failing that, by name, case-insensitively.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SAS_EPOCH = pd.Timestamp("1960-01-01")

# pandas decodes an IBM float zero as the smallest IBM magnitude, 16 ** -65;
# no other IBM value is that small, so it is read back as zero.
IBM_ZERO_AS_DECODED = 16.0**-65


def _open(path: str):
    """Open a file URI for streaming reads on any file system pyarrow supports."""
    from urllib.parse import unquote, urlparse

    from pyarrow import fs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _binding(reader, schema: T.StructType) -> dict[str, str]:
    """Map each file variable to a schema column, by label first, then by name."""
    wanted = {n.lower(): n for n in schema.fieldNames()}
    binding = {}
    for field in reader.fields:
        name = field["name"].decode() if isinstance(field["name"], bytes) else field["name"]
        label = field.get("label", b"")
        label = label.decode(errors="replace") if isinstance(label, bytes) else label
        for key in (label.strip().lower(), name.strip().lower()):
            if key in wanted:
                binding[name.strip()] = wanted[key]
                break
    return binding


def _to_schema(chunk: pd.DataFrame, binding: dict[str, str], schema: T.StructType) -> pd.DataFrame:
    out = {}
    renamed = chunk.rename(columns=lambda c: binding.get(str(c).strip(), c))
    for f in schema.fields:
        if f.name not in renamed.columns:
            out[f.name] = pd.Series([None] * len(chunk), dtype="object")
            continue
        col = renamed[f.name]
        if isinstance(f.dataType, T.StringType):
            text = col.map(lambda v: v.decode("utf-8") if isinstance(v, bytes) else v)
            text = text.map(lambda v: v.rstrip(" ") if isinstance(v, str) else v)
            out[f.name] = text.map(lambda v: None if v is None or v == "" or v != v else v)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            seconds = col.astype("float64")
            seconds = seconds.mask(seconds.abs() <= IBM_ZERO_AS_DECODED * 1.0000001, 0.0)
            micros = (seconds * 1_000_000).round()
            stamps = SAS_EPOCH + pd.to_timedelta(micros, unit="us")
            out[f.name] = stamps.astype("datetime64[us]")
        else:
            numbers = col.astype("float64")
            out[f.name] = numbers.mask(numbers.abs() <= IBM_ZERO_AS_DECODED * 1.0000001, 0.0)
    return pd.DataFrame(out)


def read_xport_partition(
    paths: Iterator[pd.DataFrame], schema: T.StructType, chunk_rows: int
) -> Iterator[pd.DataFrame]:
    """Decode every file named in a partition, chunk by chunk."""
    for batch in paths:
        for path in batch["path"]:
            with _open(path) as handle:
                reader = pd.read_sas(handle, format="xport", chunksize=chunk_rows)
                binding = _binding(reader, schema)
                for chunk in reader:
                    yield _to_schema(chunk, binding, schema)
                reader.close()


def one_task_per_path(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Paths as rows, each in a partition of its own."""
    numbered = spark.createDataFrame(list(enumerate(paths)), "number int, path string")
    return numbered.repartitionById(len(paths), "number").select("path")


def scan_sas_xport(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.xpt",
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Read every transport file in ``folder`` into ``schema``, one task per file.

    Missing numeric values come back as NULL, text keeps its case and loses
    only the blanks the format pads it with, and datetime variables (seconds
    since 1960-01-01) become timestamps.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )
    paths = [r["path"] for r in listing.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    files = one_task_per_path(spark, paths)
    # Ship this module's code with the task, so workers need only pandas.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def decode(batches):
        return read_xport_partition(batches, schema, chunk_rows)

    return files.mapInPandas(decode, schema)
