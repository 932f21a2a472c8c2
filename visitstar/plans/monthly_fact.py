"""The visits fact, updated month by month as records land.

The stored fact holds one row per record id: its latest landed version. Each update
writes only the arrival months that landed records touch, new ones and those a corrected
record leaves, as new versions beside the old ones. One log says which version of a month
counts and what every landing month changed; an update is part of the store once its log
entry is written. So a stop in the middle leaves the fact as it was, and the next run goes
on with the first landing month that is not in the log.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import current_records, materialize, store_columns
from ..session import new_work_dir
from ..tables import RawTables
from . import star
from .quality import QualityCheckError
from .sql_common import sql_with

# ``stored_rows`` and ``stored_visits`` are set on the last entry of an arrival month that
# an update wrote, ``landing_month`` on entries that say what a landing month changed.
LOG_SCHEMA = (
    "sequence bigint, data string, landing_month date, year int, month int, inserted bigint, corrected bigint, "
    "visits double, stored_rows bigint, stored_visits double"
)
# A monthly run applies one month; a backlog is applied in steps of this many.
MONTHS_PER_UPDATE = 12


def _log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(posixpath.join(root, "log"))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def update_log(spark: SparkSession, root: str) -> DataFrame:
    """What each landing month changed in each arrival month, and that month's visits afterwards."""
    entries = _log(spark, root).where("landing_month is not null")
    return entries.select("landing_month", "year", "month", "inserted", "corrected", "visits")


def _live_months(spark: SparkSession, root: str) -> dict[tuple[int, int], tuple[str, float]]:
    """Folder and visits of the counting version of every arrival month; one entry a calendar month."""
    written = _log(spark, root).where("stored_rows is not null").groupBy("year", "month")
    newest = written.agg(F.max(F.struct("sequence", "data", "stored_rows", "stored_visits")).alias("last")).collect()
    return {
        (r.year, r.month): (posixpath.join(root, r.last.data, f"year={r.year}", f"month={r.month}"), r.last.stored_visits)
        for r in newest
        if r.last.stored_rows
    }


def _read_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schemas.VISITS_FACT)
    return spark.read.schema(schemas.VISITS_FACT).parquet(*paths)


def read_monthly_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact."""
    return _read_months(spark, [path for path, _ in _live_months(spark, root).values()])


def _arrival_month(year: str, month: str) -> list:
    return [F.col(year).cast("int").alias("year"), F.col(month).cast("int").alias("month")]


def _apply(spark: SparkSession, landed: DataFrame, temperatures: DataFrame, root: str) -> None:
    """Apply the records of one or more landing months in one update."""
    live = _live_months(spark, root)
    held = _read_months(spark, [path for path, _ in live.values()])
    # The latest version of each record in each landing month.
    monthly = landed.withColumn("landing_month", F.trunc("landed_at", "month"))
    versions = current_records(monthly, key=["cicid", "landing_month"], columns=schemas.ARRIVAL_COLUMNS)
    by_record = Window.partitionBy("cicid").orderBy("landed_at")
    before = held.select(
        F.col("i94rec").alias("held_id"),
        F.struct(*_arrival_month("i94_year", "i94_month"), F.col("count").alias("visits")).alias("held"),
    )
    moved = versions.withColumn("is_last", F.lead("cicid").over(by_record).isNull()).withColumn(
        "earlier", F.lag(F.struct(*_arrival_month("i94yr", "i94mon"), F.col("count").alias("visits"))).over(by_record)
    )
    changes = store_columns(
        moved.join(before, F.col("cicid") == F.col("held_id"), "left")
        .withColumn("earlier", F.coalesce("earlier", "held"))
        .select(*schemas.STAGE_RENAMES, "landed_at", "is_last", "earlier"),
        "monthly_changes",
    )

    # Visits move from the month a record was in to the month it is in now.
    landing = F.trunc("landed_at", "month").cast("date").alias("landing_month")
    arrived = changes.select(
        landing, *_arrival_month("i94yr", "i94mon"), F.col("count").alias("visits"),
        F.col("earlier").isNull().cast("long").alias("inserted"), F.col("earlier").isNotNull().cast("long").alias("corrected"),
    )
    left = changes.where("earlier is not null").select(
        landing, "earlier.year", "earlier.month", (-F.col("earlier.visits")).alias("visits"),
        F.lit(0).cast("long").alias("inserted"), F.lit(0).cast("long").alias("corrected"),
    )
    # One row for each landing month and arrival month, a few for each month of travel.
    moves = arrived.unionByName(left).groupBy("landing_month", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ("inserted", "corrected", "visits")]
    ).orderBy("landing_month").collect()
    touched = {(r.year, r.month) for r in moves}

    latest = changes.where("is_last")
    unchanged = _read_months(spark, [path for key, (path, _) in live.items() if key in touched]).join(
        latest.select(F.col("cicid").alias("i94rec")), "i94rec", "left_anti"
    )
    fact = star.visits_fact(star.stage_visits(latest), temperatures, one_row_per_visit=True)
    data = f"update-{uuid.uuid4().hex}"
    (
        fact.unionByName(unchanged.select(*fact.columns))
        .select("*", *_arrival_month("i94_year", "i94_month"))
        .hint("rebalance", "year", "month")
        .write.partitionBy("year", "month")
        .parquet(posixpath.join(root, data))
    )
    written = {(r.year, r.month): r for r in _check(spark, posixpath.join(root, data))}

    visits = {key: total or 0.0 for key, (_, total) in live.items()}
    sequence = (_log(spark, root).agg(F.max("sequence")).first()[0] or 0) + 1
    entries = []
    for r in moves:
        key = (r.year, r.month)
        visits[key] = visits.get(key, 0.0) + (r.visits or 0.0)
        if r.inserted + r.corrected:
            entries.append((sequence, data, r.landing_month, *key, r.inserted, r.corrected, visits[key], None, None))
    for key in sorted(touched):
        stored = written.get(key)
        entries.append((sequence, data, None, *key, None, None, None, stored.rows if stored else 0, stored.visits if stored else 0.0))
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(posixpath.join(root, "log"))


def _check(spark: SparkSession, path: str) -> list:
    """Rows and visits of each written arrival month, after checking keys and non-emptiness."""
    counts = (
        spark.read.schema(f"{schemas.VISITS_FACT.simpleString()[7:-1].replace(':', ' ')}, year int, month int").parquet(path)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("count").alias("visits"),
            F.count_if(F.col("i94rec").isNull()).alias("null_keys"),
        )
        .collect()
    )
    failed = ["visits_fact.not_empty"] if not counts else []
    if any(r.null_keys for r in counts):
        failed.append("visits_fact.not_null:i94rec")
    if failed:
        raise QualityCheckError(failed, counts)
    return counts


def pending_months(spark: SparkSession, arrivals: DataFrame, root: str) -> list[dt.date]:
    """Landing months of ``arrivals`` after the last one that the log has, oldest first."""
    done = _log(spark, root).agg(F.max("landing_month")).first()[0]
    months = arrivals.select(F.trunc("landed_at", "month").alias("m")).distinct().where("m is not null").collect()
    return sorted(r.m for r in months if done is None or r.m > done)


def refresh_fact(
    spark: SparkSession, arrivals: DataFrame, temperatures: DataFrame, root: str, months_per_update: int = MONTHS_PER_UPDATE
) -> DataFrame:
    """Apply every landing month of ``arrivals`` that the fact under ``root`` does not have yet.

    The log and the fact are the same whatever ``months_per_update`` is; more months in
    one update write an arrival month less often. Arrival months without landed or
    corrected records stay as they are. ``temperatures`` is a stored climate dimension.
    Returns the log.
    """
    pending = pending_months(spark, arrivals, root)
    for i in range(0, len(pending), months_per_update):
        first, last = pending[i], pending[min(i + months_per_update, len(pending)) - 1]
        after = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        # A plain range, which the scan of the arrivals can use.
        landed = arrivals.where((F.col("landed_at") >= F.lit(str(first)).cast("timestamp_ntz")) & (F.col("landed_at") < F.lit(str(after)).cast("timestamp_ntz")))
        _apply(spark, landed, temperatures, root)
    return update_log(spark, root)


def refresh_star_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored fact from the whole history of landed records and return its log."""
    t = RawTables(spark, folder)
    temperatures = materialize(star.temperatures_dim(t.temperature_readings, t.location_codes))
    return refresh_fact(spark, t.arrivals, temperatures, new_work_dir(spark, "monthly_fact"))


# ---------------------------------------------------------------- reference SQL
_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ["landed_at", *schemas.ARRIVAL_COLUMNS])

REFRESH_STAR_MONTHLY_SQL = sql_with(
    f"""versions AS (
  SELECT *, lag(landing_month) OVER (PARTITION BY cicid ORDER BY landing_month) AS earlier,
         lead(landing_month) OVER (PARTITION BY cicid ORDER BY landing_month) AS until
  FROM (SELECT cicid, i94yr, i94mon, count, CAST(date_trunc('month', landed_at) AS DATE) AS landing_month,
               row_number() OVER (PARTITION BY cicid, date_trunc('month', landed_at) ORDER BY {_LATEST_FIRST}) AS place
        FROM arrivals)
  WHERE place = 1)""",
    """changed AS (
  SELECT landing_month, i94yr, i94mon, count(*) FILTER (earlier IS NULL) AS inserted,
         count(*) FILTER (earlier IS NOT NULL) AS corrected
  FROM versions GROUP BY ALL)""",
    """SELECT c.landing_month, CAST(c.i94yr AS INTEGER) AS year, CAST(c.i94mon AS INTEGER) AS month,
       c.inserted, c.corrected, sum(v.count) AS visits
FROM changed c JOIN versions v ON v.i94yr = c.i94yr AND v.i94mon = c.i94mon
  AND v.landing_month <= c.landing_month AND (v.until IS NULL OR v.until > c.landing_month)
GROUP BY ALL""",
)
