"""Delivering tables to an external SQL database over JDBC and reading them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace ``table``'s rows with ``df``: truncate and insert, keeping the table's DDL.

    Each Spark task writes its partition over its own connection, in
    batches; the table is truncated first, so a rerun leaves no duplicates.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", True)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def published_rows(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish every table, read each back, and list the rows as (table_name, row_key, row_json).

    ``row_key`` is the table's first column as text and ``row_json`` the
    whole row as JSON with keys in column order and NULLs written as null.
    """
    out = None
    for name, df in tables.items():
        publish_jdbc(df, url, name, properties)
        back = read_jdbc(spark, url, name, properties)
        first = back.columns[0]
        rows = back.select(
            F.lit(name).alias("table_name"),
            F.col(first).cast("string").alias("row_key"),
            F.to_json(F.struct(*back.columns), {"ignoreNullFields": "false"}).alias("row_json"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
