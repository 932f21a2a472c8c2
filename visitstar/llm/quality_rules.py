"""Rule-based quality filter that stops at the first rule a document breaks.

All rules together decide; their order only decides the cost. A sample shows how long
each rule takes and how many documents it rejects, and the rule that rejects most per
second goes first, so most bad documents never meet the expensive rules.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
# Everything but letters of scripts that put no space between words.
SPACED = (
    r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
    r"\p{IsJavanese}\p{IsBalinese}\p{IsTai_Tham}\p{IsNew_Tai_Lue}\p{IsYi}]+"
)
WINDOW = 8
# Rows that cost and selectivity are estimated on. They set the order of the rules only.
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to drop; it may use any column of ``text_statistics``."""

    name: str
    rejects: Column


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, n_words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text.

    Windows are hashed. Only texts with an equal pair of hashes sort them; equal
    neighbours then give the places, and places closer than a window overlap.
    """
    windows = F.transform(F.sequence(F.lit(1), n_words - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            repeated = F.filter(
                s,
                lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | (F.when(k > 0, F.get(s, k - 1)["h"]) == x["h"]),
            )
            return F.array_sort(F.transform(repeated, lambda x: x["i"]))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(let(ordered, places), total))

    return F.when(n_words <= WINDOW, F.lit(0)).otherwise(let(windows, covered))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts the rules need, one row per row of ``docs``; a null text has none of anything.

    ``word_chars`` are code points in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        F.col(id_col), text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words")
    ).withColumn("n_words", F.size("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return words.select(
        id_col,
        "text",
        "n_words",
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.char_length(F.regexp_replace("text", SYMBOLS, "")).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        _repeated_words(F.col("words"), F.col("n_words")).alias("n_repeat_words"),
    ).select(
        "*", F.col("lines.n").alias("n_lines"), F.col("lines.dup").alias("n_dup_lines")
    ).drop("lines")


def base_failure() -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Signs of text that no person wrote to be read. Ordinary prose of any language passes."""
    letters = F.col("word_chars")
    # White space tells the length of words only where most letters belong to scripts that use it.
    spaced = 2 * F.char_length(F.regexp_replace("text", SPACED, "")) <= letters
    return [
        Rule("symbols", 100 * F.col("n_symbols") > 6 * letters),
        Rule("repeated lines", 100 * F.col("n_dup_lines") > 40 * F.col("n_lines")),
        Rule("word length", ((letters > 25 * F.col("n_words")) & spaced) | (10 * letters < 15 * F.col("n_words"))),
        Rule("capitals", 2 * F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")) > letters),
        Rule("digits", 2 * F.char_length(F.regexp_replace("text", r"[^0-9]+", "")) > letters),
        Rule("exclamations", 10 * F.char_length(F.regexp_replace("text", r"[^!]+", "")) > letters),
    ]


def order_by_rejection_per_cost(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Rules in the order that rejects most documents of ``sample`` per second first."""
    held = sample.persist()
    held.count()
    gains = {}
    for rule in rules:
        begin = time.perf_counter()
        rejected = held.agg(F.count_if(rule.rejects)).first()[0]
        gains[rule.name] = rejected / (time.perf_counter() - begin)
    held.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def passes(rules: Sequence[Rule]) -> Column:
    """True when no rule rejects; a rule runs only where all before it passed."""
    return reduce(
        lambda rest, rule: F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(False)).otherwise(rest),
        reversed(rules),
        F.lit(True),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Statistics and verdict for every row of ``docs``; empty and null texts are too short."""
    statistics = text_statistics(docs, id_col, text_col)
    ordered = order_by_rejection_per_cost(statistics.limit(sample_rows), rules or default_rules())
    judged = statistics.withColumn("base_failed", base_failure())
    return judged.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(ordered)))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in counts], "base_failed", "kept"
    )
