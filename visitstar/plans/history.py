"""Versions of arrival records over time, and who was in the country on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.codes import SAS_EPOCH, clean_text
from ..operators.records import current_records
from ..session import new_work_dir
from ..tables import RawTables
from .sql_common import CURRENT_ARRIVALS, sql_with


def arrival_versions(arrivals: DataFrame) -> DataFrame:
    """Every version of every record: all raw columns, its validity and what changed.

    Rows of one record and landing time are one version; the greatest row, compared
    column by column, stands for them.
    """
    columns = schemas.ARRIVAL_COLUMNS
    compared = [c for c in columns if c not in ("cicid", "landed_at")]
    versions = (
        arrivals.groupBy("cicid", "landed_at")
        .agg(F.max(F.struct(*compared)).alias("row"))
        .withColumn("previous", F.lag("row").over(Window.partitionBy("cicid").orderBy("landed_at")))
        .withColumn("version", F.row_number().over(Window.partitionBy("cicid").orderBy("landed_at")))
        .withColumn("valid_to", F.lead("landed_at").over(Window.partitionBy("cicid").orderBy("landed_at")))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in compared])
    )
    return versions.select(
        *[F.col(c) if c in ("cicid", "landed_at") else F.col(f"row.{c}").alias(c) for c in columns],
        "version",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.when(F.col("version") > 1, F.array_join(differing, ",")).alias("changed"),
    )


def build_arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history of all arrival records and return its main columns."""
    path = new_work_dir(spark, "arrival_history")
    history = arrival_versions(RawTables(spark, folder).arrivals)
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(
        "cicid", "version", "valid_from", "valid_to", "changed", "i94port", "arrdate", "depdate", "count"
    )


def visitors_present_per_day(
    spark: SparkSession, folder: str, first: str = "2016-01-01", last: str = "2017-12-31"
) -> DataFrame:
    """Visitors staying in each state on every day from ``first`` to ``last``.

    Each stay adds its visitors on its first day and takes them away after its last, so
    the work grows with the stays and not with their lengths. Running sums over these
    daily changes, at most one row per state and day, give the numbers present.
    """
    current = current_records(RawTables(spark, folder).arrivals, through="count").where("arrdate is not null")
    records = current.select(clean_text("i94addr").alias("state"), "arrdate", "depdate", F.col("count").alias("visitors"))
    day_one, day_end = F.lit(first).cast("date"), F.lit(last).cast("date")
    offset = F.date_diff(day_one, F.lit(SAS_EPOCH).cast("date"))
    length = F.date_diff(day_end, day_one)
    known = F.col("depdate").isNotNull()
    # Days are counted from the first one; a fraction of a day covers the whole days inside.
    stays = (
        records.withColumn("start", F.greatest(F.ceil("arrdate") - offset, F.lit(0)))
        .withColumn("stop", F.floor("depdate") - offset + 1)
        .where((F.col("start") <= length) & (~known | ((F.col("depdate") >= F.col("arrdate")) & (F.col("stop") > F.col("start")))))
    )
    none, one = F.lit(0.0), F.lit(1)
    changes = stays.select(
        "state",
        F.explode(
            F.array(
                F.struct(
                    F.col("start").alias("day"),
                    F.when(known, F.col("visitors")).otherwise(none).alias("present"),
                    F.when(known, none).otherwise(F.col("visitors")).alias("unknown"),
                    one.alias("records"),
                ),
                F.struct(
                    F.when(known & (F.col("stop") <= length), F.col("stop")).alias("day"),
                    (-F.col("visitors")).alias("present"),
                    none.alias("unknown"),
                    (-one).alias("records"),
                ),
            )
        ).alias("change"),
    ).where("change.day IS NOT NULL")
    daily = changes.groupBy("state", F.col("change.day").alias("day")).agg(
        *[F.sum(f"change.{c}").alias(c) for c in ("present", "unknown", "records")]
    )
    by_day = Window.partitionBy("state").orderBy("day")
    running = daily.select(
        "state",
        "day",
        (F.coalesce(F.lead("day").over(by_day), length + 1) - 1).alias("until"),
        *[F.sum(c).over(by_day).alias(c) for c in ("present", "unknown", "records")],
    ).where("records > 0")
    return running.select(
        "state", F.explode(F.sequence("day", "until")).alias("day"), "present", "unknown"
    ).select(
        "state",
        F.date_add(day_one, F.col("day").cast("int")).alias("day"),
        "present",
        F.col("unknown").alias("departure_unknown"),
    )


# ---------------------------------------------------------------- reference SQL
_COMPARED = [c for c in schemas.ARRIVAL_COLUMNS if c not in ("cicid", "landed_at")]
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in _COMPARED)
_CHANGED = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER versions THEN '{c}' END" for c in _COMPARED
)

BUILD_ARRIVAL_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cicid, landed_at ORDER BY {_GREATEST_FIRST}) AS place FROM arrivals)
SELECT cicid, row_number() OVER versions AS version, landed_at AS valid_from,
       lead(landed_at) OVER versions AS valid_to,
       CASE WHEN row_number() OVER versions > 1 THEN concat_ws(',', {_CHANGED}) END AS changed,
       i94port, arrdate, depdate, count
FROM ranked WHERE place = 1 WINDOW versions AS (PARTITION BY cicid ORDER BY landed_at)"""

VISITORS_PRESENT_PER_DAY_SQL = sql_with(
    CURRENT_ARRIVALS,
    """days AS (SELECT CAST(range AS DATE) AS day, date_diff('day', DATE '1960-01-01', CAST(range AS DATE)) AS number
  FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 DAY))""",
    """SELECT upper(trim(i94addr)) AS state, day,
       coalesce(sum(count) FILTER (depdate IS NOT NULL), 0) AS present,
       coalesce(sum(count) FILTER (depdate IS NULL), 0) AS departure_unknown
FROM current_arrivals JOIN days ON arrdate <= number AND (depdate IS NULL OR depdate >= number)
GROUP BY 1, 2""",
)
