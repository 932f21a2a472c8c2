"""File sources and sinks.

Known inputs are always read with a declared schema (no inference pass and
no surprises from partition-value inference); inference is available where a
caller asks for it explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir

# A task sorts the rows of one file, which take many times its bytes in memory.
SORTED_FILE_BYTES = 32 << 20


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options
) -> DataFrame:
    """Read a file, folder or glob of JSON lines.

    With a schema, fields outside it are ignored and missing ones are NULL.
    Without one, Spark infers the schema from all records
    (``samplingRatio`` 1.0), which costs a full extra pass.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        return reader.schema(schema).json(path)
    return reader.option("samplingRatio", 1.0).json(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    sep: str = ",",
    **options,
) -> DataFrame:
    """Read CSV. A declared schema binds columns by position, not by header name."""
    reader = spark.read.options(header=header, sep=sep, **options)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", True).csv(path)
    return reader.option("inferSchema", True).csv(path)


def partition_text(value: Column) -> Column:
    """Text as it can name a partition folder, where an empty text and NULL would be the same.

    A "~" goes before an empty text, a "~", and the "__" that starts the folder name of NULL.
    """
    return F.when(value.rlike("^(~|__|$)"), F.concat(F.lit("~"), value)).otherwise(value)


def from_partition_text(value: Column) -> Column:
    """The text that ``partition_text`` was given."""
    return F.regexp_replace(value, "^~", "")


def sink_parquet_partitioned(
    df: DataFrame, path: str, partition_by: str | None, gathered: bool = False, sort_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with Parquet files partitioned by one column.

    The rebalance hint shuffles rows by the partition column first, so each
    partition value is written by few tasks (few files) and adaptive
    execution splits a value that holds a large share of the rows. Rows that were
    ``gathered`` so before are not shuffled again. Rows are sorted by ``sort_by`` in
    each file, so like values lie together and take less room. Text values come back
    unchanged from ``read_stored`` with the same ``partition_by``.
    """
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
        return
    if isinstance(df.schema[partition_by].dataType, T.StringType):
        df = df.withColumn(partition_by, partition_text(F.col(partition_by)))
    if not gathered:
        df = df.hint("rebalance", partition_by)
    if sort_by:
        df = df.sortWithinPartitions(partition_by, *sort_by)
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path, compression="zstd")


def sink_json(df: DataFrame, path: str, compression: str = "none", rows_per_file: int = 0) -> None:
    """Overwrite ``path`` with JSON lines; NULL fields are left out of each line.

    Readers recognise compressed files by their names. One task reads a whole compressed
    file, so ``rows_per_file`` (0: no bound) keeps a large table readable by many tasks.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).json(path, compression=compression)


def inferred_schema(spark: SparkSession, path: str, infer_timestamp: bool = False) -> DataFrame:
    """Columns and types a schema-on-read of JSON lines gives, scanning every record.

    One row per inferred top-level field, in Spark's (name) order:
    position (1-based), column_name, data_type. Fields that are absent or
    NULL in every record do not appear.
    """
    df = (
        spark.read.option("samplingRatio", 1.0)
        .option("inferTimestamp", infer_timestamp)
        .option("prefersDecimal", False)
        .json(path)
    )
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def read_stored(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> DataFrame:
    """Read a stored Parquet table back with its declared schema.

    Partition values come back with their declared types (a port '007' stays
    '007'), and columns come back in schema order. ``partition_by`` names the column
    that ``sink_parquet_partitioned`` made folders of; a filter on it reads only the
    folders that match.
    """
    stored = spark.read.schema(schema).parquet(path)
    if partition_by is not None and isinstance(schema[partition_by].dataType, T.StringType):
        stored = stored.withColumn(partition_by, from_partition_text(F.col(partition_by)))
    return stored.select(*schema.fieldNames())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the Parquet files in ``path`` that hold rows."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def sink_sorted_parquet(
    df: DataFrame, path: str, column: str, tiebreak: str | None = None, file_bytes: int = SORTED_FILE_BYTES
) -> None:
    """Overwrite ``path`` with Parquet range-partitioned and sorted by ``column``.

    File i holds the i-th key range, sorted, NULLs first, so each key lies in
    a contiguous run of files and Parquet min/max statistics let a filter on
    the column skip every other file. A ``tiebreak`` column extends the range
    key, so a key holding a large share of the rows is split over several
    files instead of one task. The rows are stored once before, which tells their
    size: files come near ``file_bytes`` whatever the session's settings are.
    """
    spark = df.sparkSession
    unsorted = new_work_dir(spark, "unsorted")
    df.write.parquet(unsorted)
    files = max(1, round(stored_bytes(spark, unsorted) / file_bytes))
    keys = [F.col(c).asc_nulls_first() for c in (column, tiebreak) if c is not None]
    (
        spark.read.schema(df.schema)
        .parquet(unsorted)
        .repartitionByRange(files, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .parquet(path)
    )
