"""Reducing raw arrival records: exact repeats and corrected versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULL equal to NULL.

    Spark plans this as a hash aggregate with a map-side partial step, so
    repeats are dropped before the shuffle.
    """
    return df.distinct()


def current_records(
    df: DataFrame,
    key: str | Sequence[str] = "cicid",
    version: str = "landed_at",
    columns: Sequence[str] | None = None,
    through: str | None = None,
) -> DataFrame:
    """Keep one row per ``key`` (one column or several): the latest ``version``, ties broken by content.

    Among rows with the greatest ``version``, the row that is greatest when
    compared column by column in ``columns`` order wins (NULL lowest), so
    identical rows collapse and the result never depends on input order or
    partitioning. It is one sort-based aggregate with a partial (map-side)
    step: each task orders its rows by key and reduces them before the shuffle,
    so repeated or hot keys cost no more than their distinct versions.

    Rows are compared column by column, so a column never decides between rows
    that differ before it. A caller that only needs the columns up to
    ``through`` names the last one, and the others are neither read, sorted nor
    shuffled.
    """
    cols = list(columns or df.columns)
    if through is not None:
        cols = cols[: cols.index(through) + 1]
    ordering = F.struct(F.col(version).alias("__version"), *[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.max(ordering).alias("__latest"))
        .select(*[F.col(f"__latest.{c}").alias(c) for c in cols])
    )
