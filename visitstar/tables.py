"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema.

    No inference pass runs, and only the columns a query later selects are
    read from the files (Parquet column pruning).
    """
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(folder, name))


class RawTables:
    """Lazy accessors for the raw inputs kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)
