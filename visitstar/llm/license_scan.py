"""Find licence notices by exact phrases and by an exact set-similarity join.

A run of words is a set of words, and so is every notice template. A run little longer than
a template matches when it holds a given share of the template's words, among them those
that tell the licence from others, and no word that makes it another licence. Line breaks do
not count. Texts without any telling word are left out first. The others are cut into blocks
that overlap by more than the longest run, so every run lies whole in a block.

Words are ordered by how many blocks have them, rarest first; a match must share one of the
first few words of the template in that order, so an index of those few words finds every
candidate. Blocks with too few template words, and pairs whose first common word stands too
late for enough others to follow, are dropped before the runs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .common import read_table

# After lower-casing, everything but ASCII digits and letters and all other scripts.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A short notice as authors write it; ``needs`` are words it cannot do without, the rarest first.

    Any of ``bars`` makes it the notice of another licence.
    """

    text: str
    label: str
    needs: tuple[str, ...]
    bars: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return sorted(set(self.text.split(" ")))

    def run_length(self, threshold: float) -> int:
        """Words among which the notice must stand; as many may be added as may be missing."""
        return math.floor(len(self.text.split(" ")) / threshold + 1e-9)


NOTICES = (
    Notice("released under the mit license", "mit", ("license", "mit")),
    Notice(
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "mit", ("hereby", "permission", "granted"),
    ),
    Notice("licensed under the apache license version 2 0", "apache-2", ("apache", "2")),
    Notice(
        "this work is licensed under the gnu general public license version 3",
        "gpl-3", ("gnu", "general", "3"), ("lesser", "library", "affero"),
    ),
    Notice("licensed under the gnu lesser general public license", "lgpl", ("lesser", "gnu")),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", ("nc", "cc")),
    Notice(
        "licensed under a creative commons attribution 4 0 international license",
        "cc-by", ("creative", "attribution"),
        ("noncommercial", "non", "sharealike", "share", "noderivatives", "noderivs", "no"),
    ),
    Notice("licensed under the mozilla public license version 2 0", "mpl-2", ("mozilla", "2")),
    Notice(
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation either version 3 of the license or at your option "
        "any later version",
        "gpl-3", ("redistribute", "gnu", "3"), ("lesser", "library", "affero"),
    ),
    Notice("gnu affero general public license version 3", "agpl-3", ("affero", "3")),
    Notice("spdx license identifier mit", "mit", ("spdx", "mit")),
    Notice("spdx license identifier apache 2 0", "apache-2", ("spdx", "apache", "2")),
    Notice("spdx license identifier gpl 3 0", "gpl-3", ("spdx", "gpl", "3")),
    Notice("cc by sa 4 0", "cc-by-sa", ("cc", "sa"), ("nc",)),
    Notice(
        "licensed under a creative commons attribution sharealike 4 0 international license",
        "cc-by-sa", ("creative", "attribution", "sharealike"), ("noncommercial", "non"),
    ),
    Notice(
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "isc", ("fee", "permission", "hereby"),
    ),
    Notice(
        "redistribution and use in source and binary forms with or without modification are permitted",
        "bsd", ("redistribution", "binary"),
    ),
)
CONTAINMENT = 0.8


def _phrase_places(words: Column, padded: Column, phrase: str) -> Column:
    """Starts, from 0, of every place where the words of ``phrase`` stand in a row."""
    parts = phrase.split(" ")

    def stands(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for offset, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + offset) == part)
        return found

    return F.when(
        padded.contains(f" {phrase} "), F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), stands)
    ).otherwise(F.array().cast("array<int>"))


def _scan(docs: DataFrame, id_col: str, text_col: str, phrases: Mapping[str, str], telling: Sequence[str], step: int) -> DataFrame:
    """One pass over the texts: phrase places, and blocks of the words of texts with a ``telling`` word.

    A block starts every ``step`` words and is twice as long.
    """
    # Lower-casing other scripts changes neither the division into words nor ASCII words
    # of the phrases, so the fast built-in function serves.
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    words = lowered.withColumn("words", F.array_remove(F.split("text", BETWEEN_WORDS), "")).withColumn(
        "padded", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    )
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    blocks = F.transform(starts, lambda start: F.slice("words", start, 2 * step))
    return words.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.size("words").alias("n_words"),
        F.array(
            *[
                F.struct(F.lit(label).alias("label"), _phrase_places(F.col("words"), F.col("padded"), phrase).alias("places"))
                for phrase, label in phrases.items()
            ]
        ).alias("found"),
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, telling))), blocks).alias("blocks"),
    )


def _matching_notices(scanned: DataFrame, notices: Sequence[Notice], threshold: float) -> DataFrame:
    """``row``, ``label`` and ``containment`` of every block and template that match."""
    spark = scanned.sparkSession
    vocabulary = sorted({word for notice in notices for word in notice.words})
    known = F.array(*map(F.lit, vocabulary))
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "words")).withColumn("known", F.array_intersect("words", known))
    # Block frequency of every template word; a few hundred rows at most.
    frequency = {r.word: r["count"] for r in blocks.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    ranks = {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    order = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    index, rows = [], []
    for number, notice in enumerate(notices):
        ordered = sorted(ranks[w] for w in notice.words)
        needed = math.ceil(threshold * len(ordered) - 1e-9)
        rows.append((number, notice.label, notice.words, needed, notice.needs, notice.bars, notice.run_length(threshold)))
        index += [(number, rank, place) for place, rank in enumerate(ordered[: len(ordered) - needed + 1])]
    prefixes = spark.createDataFrame(index, "template int, rank int, template_place int")
    templates = spark.createDataFrame(
        rows,
        "template int, label string, template_words array<string>, needed int, needs array<string>, bars array<string>, run_length int",
    )

    by_rank = blocks.where(F.size("known") >= min(r[3] for r in rows)).select(
        "row", "block", "words", F.array_sort(F.transform("known", lambda w: order[w])).alias("block_ranks")
    )
    # Both sides below are parameters, not data, so they are always small enough to broadcast.
    first_common = (
        by_rank.select("row", "block", "words", F.size("block_ranks").alias("n_known"), F.posexplode("block_ranks").alias("block_place", "rank"))
        .join(F.broadcast(prefixes), "rank")
        .groupBy("row", "block", "template")
        .agg(
            F.min("block_place").alias("block_place"), F.min("template_place").alias("template_place"),
            F.first("n_known").alias("n_known"), F.first("words").alias("words"),
        )
    )

    def shared(words: Column) -> Column:
        right = (F.size(F.array_except("needs", words)) == 0) & ~F.arrays_overlap("bars", words)
        return F.when(right, F.size(F.array_intersect(words, "template_words"))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("run_length") + 1, F.lit(1)))
    best = F.array_max(F.transform(starts, lambda start: shared(F.slice("words", start, F.col("run_length")))))
    size = F.size("template_words")
    return (
        first_common.join(F.broadcast(templates), "template")
        .where(F.least(F.col("n_known") - F.col("block_place"), size - F.col("template_place")) >= F.col("needed"))
        .where(F.size(F.array_intersect("words", "template_words")) >= F.col("needed"))
        .withColumn("shared", best)
        .where(F.col("shared") >= F.col("needed"))
        .select("row", "label", (F.col("shared") / size).alias("containment"))
    )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    threshold: float = CONTAINMENT,
) -> DataFrame:
    """Licence labels for every row of ``docs``; a null or empty text has none.

    Returns ``id_col``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (smallest and largest start, else null),
    ``base_labels`` (of the phrases), ``labels`` (also those of matching notices) and
    ``score``: 1 with a phrase, else the best containment of a matching notice, else 0.
    """
    telling = sorted({notice.needs[0] for notice in notices})
    step = max(notice.run_length(threshold) for notice in notices)
    scanned = materialize(_scan(docs, id_col, text_col, phrases, telling, step))
    similar = (
        _matching_notices(scanned, notices, threshold)
        .groupBy(F.col("row").alias("match_row"))
        .agg(F.collect_set("label").alias("similar"), F.max("containment").alias("best"))
    )
    places = F.flatten(F.transform("found", lambda x: x["places"]))
    base = F.array_distinct(F.transform(F.filter("found", lambda x: F.size(x["places"]) > 0), lambda x: x["label"]))
    joined = scanned.select("row", "id", "n_words", places.alias("places"), base.alias("base")).join(
        similar, F.col("row") == F.col("match_row"), "left"
    )
    none = F.array().cast("array<string>")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("similar", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def label_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
