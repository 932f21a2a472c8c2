"""Mix documents of several sources to target weights.

Every document gets a hash-random key. Within a source, documents are ordered by
that key, and the mix takes them from the front until the source's token budget is
reached, going round again when the budget exceeds what the source has. The order is
a distributed one: documents fall into key ranges, a prefix sum over the ranges gives
each range its offset, and only a range's own rows are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ids import stable_row_ids
from ..operators.sizing import broadcast_checked, materialize
from ..session import new_work_dir
from .common import read_table

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
DOCUMENTS_PER_RANGE = 5_000
KEY_BITS = 40
ROW = "__mixed_row"


def word_count(text: Column) -> Column:
    """Words of a text, divided by ASCII white space; a null text has none."""
    starts = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++"))
    return F.coalesce(starts, F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = DEFAULT_WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Targets for ``sizes`` (source, source_size, documents).

    Sources by code point, null last, have the given weights in turn and share the sum
    of all sizes. A target stops at ``max_epochs`` times its source's size; the excess
    is shared by weight among the others until none is above.
    """
    numbered = stable_row_ids(sizes, [F.col("source").isNull(), F.col("source")], "place").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    )
    settled = materialize(numbered.withColumn("full", F.lit(False)))
    limit = F.col("source_size") * max_epochs
    while True:
        left, weight = settled.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(F.col("full"), limit)), F.lit(0)),
            F.sum(F.when(~F.col("full"), F.col("weight"))),
        ).first()
        if not weight:
            share = F.lit(0.0)
            break
        share = F.col("weight") * F.lit(float(left)) / F.lit(float(weight))
        above = ~F.col("full") & (share > limit)
        if settled.where(above).isEmpty():
            break
        settled = materialize(settled.withColumn("full", F.col("full") | above))
    return settled.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(share)).drop(
        "place", "weight", "full"
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    seed: int = 17,
    carry: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (both of the
    source), ``copies`` and ``taken`` (words, repeats counted). Documents are taken
    whole; the last one of a source is taken when that brings the source nearer its
    target. Rows that repeat id and text stand next to each other in the order and are
    taken one by one. Documents without words add nothing and are taken once when their
    source has a target of zero, else as their place in the order says. Columns in
    ``carry`` are returned with their rows, under names of their own.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.expr(f"shiftrightunsigned(xxhash64({seed}, `{id_col}`, length(`{text_col}`)), {64 - KEY_BITS})").alias("key"),
            *carry,
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = materialize(source_targets(totals, weights))
    ranges = F.ceil(F.col("documents") / DOCUMENTS_PER_RANGE)
    placed = (
        sized.alias("d")
        .join(broadcast_checked(targets.alias("t"), what="sources"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select(
            "id", "d.source", "size", "key", "source_size", "target", *carry,
            F.floor(F.col("key") * ranges / F.lit(2.0**KEY_BITS)).alias("key_range"),
        )
    )
    by_range = placed.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_range.select(
        F.col("source").alias("o_source"),
        F.col("key_range").alias("o_range"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"),
    )
    within = Window.partitionBy("source", "key_range").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ended = placed.withColumn("end", F.sum("size").over(within)).join(
        broadcast_checked(offsets, what="key ranges"),
        F.col("source").eqNullSafe(F.col("o_source")) & (F.col("key_range") == F.col("o_range")),
    )
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.col("target") - rounds * F.col("source_size")
    # Nearest whole-document cut: the middle of the last document decides.
    middle = F.col("offset") + F.col("end") - F.col("size") / 2
    copies = (rounds + F.when(middle < rest, 1).otherwise(0)).cast("int")
    return ended.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), *carry
    )


def mixed_documents(docs: DataFrame, weights: Sequence[int] = DEFAULT_WEIGHTS) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    # Ids may repeat, so the rows are numbered, and stored once for the numbers to stay.
    path = new_work_dir(docs.sparkSession, "source-mixing")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    plan = mix_sources(numbered, weights=weights, carry=[ROW]).where("copies > 0")
    picked = materialize(plan.select(F.col(ROW).alias("__taken"), F.col("copies").alias("__copies")))
    return (
        numbered.join(broadcast_checked(picked, what="documents taken"), F.col(ROW) == F.col("__taken"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*docs.columns)
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the weighted mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "copies"
    )
