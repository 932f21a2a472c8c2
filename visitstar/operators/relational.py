"""Projections, filters, lookups, counts and inspection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping; other columns are kept."""
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append (or replace) computed columns."""
    return df.withColumns(dict(columns))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a literal (case-sensitive; NULL never equals)."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column differs from a literal; NULLs are dropped."""
    return df.where(F.col(column) != F.lit(value))


def split_by_predicate(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (rows where predicate is true, rows where it is false).

    Rows where the predicate is NULL land in neither side, as SQL filters do.
    """
    return df.where(predicate), df.where(~predicate)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose column is one of ``values``; NULLs are dropped as well."""
    return df.where(~F.col(column).isin(list(values)))


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[Column | str, str]],
    take: Mapping[str, str],
) -> DataFrame:
    """Left-join ``right`` onto ``left`` and copy columns from it.

    ``on`` pairs a left column or expression with a right column name; NULL
    never matches. ``take`` maps right column -> output name. Every match
    gives a row (the right side is not deduplicated), and a left row with no
    match keeps NULLs. The right side is expected to be small; wrap it in
    ``broadcast_checked`` first so the left side never shuffles.
    """
    names = [r for _, r in on] + list(take)
    r = right.select(*[F.col(n).alias(f"__r_{n}") for n in dict.fromkeys(names)])
    cond = None
    for lcol, rname in on:
        lc = F.col(lcol) if isinstance(lcol, str) else lcol
        term = lc == F.col(f"__r_{rname}")
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, "left")
    return joined.select(
        *[left[c] for c in left.columns],
        *[F.col(f"__r_{src}").alias(dst) for src, dst in take.items()],
    )


def row_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """Row count of a relation as a one-row DataFrame (``name``, ``rows``)."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    if name is None:
        return counted
    return counted.select(F.lit(name).alias("name"), "rows")


def left_join_row_count(left: DataFrame, joins: Sequence[tuple[DataFrame, Sequence[tuple[Column | str, str]]]]) -> DataFrame:
    """How many rows ``left`` has after ``lookup`` with each of ``joins``, as a row ``rows``.

    Each join is a right side and its pairs of left column or expression and right column.
    Only how often each key occurs is counted and joined, so the joined rows, which may
    be many times those of either side, are never made.
    """
    keys = [[F.col(c) if isinstance(c, str) else c for c, _ in on] for _, on in joins]
    named = [c.alias(f"k{i}_{j}") for i, own in enumerate(keys) for j, c in enumerate(own)]
    counted = left.groupBy(*named).agg(F.count(F.lit(1)).alias("rows"))
    for i, (right, on) in enumerate(joins):
        matches = right.groupBy(*[F.col(r).alias(f"r{i}_{j}") for j, (_, r) in enumerate(on)]).agg(F.count(F.lit(1)).alias(f"matches{i}"))
        same = reduce(and_, [F.col(f"k{i}_{j}") == F.col(f"r{i}_{j}") for j in range(len(on))])
        counted = counted.join(matches, same, "left").withColumn("rows", F.col("rows") * F.coalesce(f"matches{i}", F.lit(1)))
    return counted.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """A repeatable first ``n`` rows: the smallest by ``order_by`` (NULLs first).

    Spark plans this as a top-k (TakeOrderedAndProject): each task keeps its
    own ``n`` best rows, so no task ever sorts the whole input.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def describe_schema(df: DataFrame) -> DataFrame:
    """The relation's columns as rows: position (1-based), column_name, data_type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    spark = df.sparkSession
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
