"""Incremental maintenance: merging corrections, adding a month, port-local reads.

The current-state store keeps what landed as a series of change sets and a log.
Merging reduces the landed rows to one per record id and appends them; a change set
counts only once its log entry is committed, so a stop leaves the table as it was. Now
and then all change sets are compacted into one, and the log starts anew with a summary,
so neither grows with the number of merges. The current state is, per id, the
greatest version under a total order (latest landing, then row content), so merging
days together, in any order, or twice gives the same table. The log also says how many
rows of each landing day are merged, which tells days apart that are complete, open or
have received late rows.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import current_records, materialize
from ..session import new_work_dir
from ..sources.files import read_stored, sink_parquet_partitioned, sink_sorted_parquet
from ..tables import RawTables
from . import star
from .build import BUILD_VISITS_FACT_ONE_PER_VISIT_SQL
from .sql_common import CURRENT_ARRIVALS, sql_with

LOG_SCHEMA = "sequence bigint, data string, tag string, landing_day date, rows bigint"
DAYS_PER_COMMIT = 180
# Change sets a read has to combine before they are compacted.
MAX_CHANGE_SETS = 8


def _generation(spark: SparkSession, root: str) -> int:
    """The newest part of the log; every compaction starts one. File names tell, no file is read."""
    try:
        files = spark.read.schema(LOG_SCHEMA).parquet(posixpath.join(root, "log")).inputFiles()
    except AnalysisException:
        return 0
    return max((int(n) for f in files for n in re.findall(r"/generation=([0-9]+)/[^/]*$", f)), default=0)


def _log_path(root: str, generation: int) -> str:
    return posixpath.join(root, "log", f"generation={generation}")


def _log(spark: SparkSession, root: str) -> DataFrame:
    """The newest part of the log: a summary of all before the last compaction, and every merge since."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root, _generation(spark, root)))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _live_sets(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Sequence and folder of the last compacted set and every change set after it."""
    return sorted(tuple(r) for r in _log(spark, root).select("sequence", "data").distinct().collect())


def _commit(spark: SparkSession, root: str, data: str, entries: DataFrame, generation: int) -> None:
    """Make a written set part of the store. One writer at a time is assumed.

    ``entries`` hold ``tag``, ``landing_day`` and ``rows``. They become visible as one file.
    """
    last = _log(spark, root).agg(F.max("sequence")).first()[0]
    rows = entries.select(
        F.lit((last or 0) + 1).cast("long").alias("sequence"),
        F.lit(data).alias("data"),
        F.col("tag").cast("string").alias("tag"),
        "landing_day",
        F.col("rows").cast("long").alias("rows"),
    )
    rows.coalesce(1).write.mode("append").parquet(_log_path(root, generation))


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions of records; ``current_records`` of them is the current state."""
    folders = [posixpath.join(root, data) for _, data in _live_sets(spark, root)]
    if not folders:
        return spark.createDataFrame([], schemas.ARRIVALS)
    return spark.read.schema(schemas.ARRIVALS).parquet(*folders)


def read_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The stored current-state table (all raw arrival columns)."""
    versions = stored_versions(spark, root)
    return versions if len(_live_sets(spark, root)) < 2 else current_records(versions, columns=schemas.ARRIVAL_COLUMNS)


def landing_days(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(F.to_date("landed_at").alias("landing_day")).agg(F.count(F.lit(1)).alias("rows"))


def merge_batch(
    spark: SparkSession, root: str, batch: DataFrame, tag: str | None = None, days: DataFrame | None = None
) -> None:
    """Add ``batch`` (raw arrival rows) to the store.

    A ``tag`` names the batch: when it is already in the log nothing happens, so a
    replayed batch is counted once. ``days`` overrides the row counts to log.
    """
    if tag is not None and not _log(spark, root).where(F.col("tag") == tag).isEmpty():
        return
    data = f"changes-{uuid.uuid4().hex}"
    latest = current_records(batch, columns=schemas.ARRIVAL_COLUMNS)
    latest.write.parquet(posixpath.join(root, data))
    counted = days if days is not None else landing_days(batch)
    _commit(spark, root, data, counted.withColumn("tag", F.lit(tag)), _generation(spark, root))
    if len(_live_sets(spark, root)) > MAX_CHANGE_SETS:
        compact(spark, root)


def compact(spark: SparkSession, root: str) -> None:
    """Store the current state as one set that replaces all before it, and sum up the log.

    The summary keeps the merged rows of each landing day and the tags of all batches. Sets
    and log files from before are no longer read; they stay until the store's owner removes them.
    """
    log = _log(spark, root)
    if log.isEmpty():
        return
    data = f"compacted-{uuid.uuid4().hex}"
    read_current_state(spark, root).write.parquet(posixpath.join(root, data))
    days = log.groupBy("landing_day").agg(F.sum("rows").alias("rows")).withColumn("tag", F.lit(None).cast("string"))
    tags = log.where("tag is not null").select("tag").distinct()
    summary = days.unionByName(tags.select("tag", F.lit(None).cast("date").alias("landing_day"), F.lit(0).cast("long").alias("rows")))
    _commit(spark, root, data, summary, _generation(spark, root) + 1)


def merge_progress(spark: SparkSession, arrivals: DataFrame, root: str) -> DataFrame:
    """Per landing day of ``arrivals`` its merged and waiting rows, and where a restart resumes."""
    merged = _log(spark, root).groupBy(F.col("landing_day").alias("day")).agg(F.sum("rows").alias("merged"))
    days = landing_days(arrivals).join(merged, F.col("landing_day").eqNullSafe(F.col("day")), "left")
    done = F.least(F.coalesce("merged", F.lit(0)), F.col("rows"))
    counted = days.select("landing_day", done.alias("merged_rows"), (F.col("rows") - done).alias("pending_rows"))
    first = counted.where("pending_rows > 0").agg(F.min("landing_day").alias("first"))
    return counted.crossJoin(F.broadcast(first)).select(
        "landing_day",
        "merged_rows",
        "pending_rows",
        F.when(F.col("pending_rows") == 0, "merged").when(F.col("merged_rows") == 0, "pending").otherwise("partial").alias("status"),
        F.coalesce(F.col("landing_day") == F.col("first"), F.lit(False)).alias("resumes_here"),
    )


def merge_landings(
    spark: SparkSession, arrivals: DataFrame, root: str, days_per_commit: int = DAYS_PER_COMMIT
) -> DataFrame:
    """Merge landed arrivals into the current-state store at ``root``, in landing-day order.

    A day is pending while ``arrivals`` holds more of its rows than the log has merged, so
    a rerun resumes at the first unmerged day and also takes rows that came late for an
    earlier one; such a day is merged again as a whole, which changes nothing else. A daily
    feed has one pending day. A backlog is committed every ``days_per_commit`` days.
    Returns the stored table.
    """
    pending = (
        merge_progress(spark, arrivals, root).where("pending_rows > 0")
        .select("landing_day", "pending_rows").orderBy("landing_day").collect()
    )
    for i in range(0, len(pending), days_per_commit):
        chunk = spark.createDataFrame(pending[i : i + days_per_commit], "landing_day date, rows bigint")
        day = F.to_date("landed_at").eqNullSafe(F.col("landing_day"))
        merge_batch(spark, root, arrivals.join(F.broadcast(chunk), day, "left_semi"), days=chunk)
    return read_current_state(spark, root)


def upsert_arrival_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed arrivals into a fresh current-state store and return it."""
    root = new_work_dir(spark, "current_state")
    return merge_landings(spark, RawTables(spark, folder).arrivals, root)


# ---------------------------------------------------------------- stored fact
FACT_PARTITIONS = ["i94_year", "i94_month"]


def write_fact_months(fact: DataFrame, root: str) -> None:
    """Write fact rows partitioned by arrival year and month, replacing only those months.

    The rebalance hint groups rows by month before writing, and adaptive
    execution splits a large month over several tasks and files.
    """
    (
        fact.hint("rebalance", *FACT_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(root)
    )


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, root, schemas.VISITS_FACT)


def add_month(
    spark: SparkSession,
    arrivals: DataFrame,
    temperatures: DataFrame,
    root: str,
    year: int,
    month: int,
) -> None:
    """Build one month's fact rows from the unchanged dimension and overwrite that month only.

    Rerunning the same month rewrites the same partition with the same rows.
    """
    month_rows = arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    fact = star.visits_fact(star.stage_visits(month_rows), temperatures, one_row_per_visit=True)
    write_fact_months(fact, root)


def most_frequent_port(arrivals: DataFrame) -> str | None:
    """The most frequent non-NULL port code as stored (ties to the smallest)."""
    top = (
        arrivals.where(F.col("i94port").isNotNull())
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("i94port"))
        .first()
    )
    return None if top is None else top["i94port"]


def read_fact_for_port(spark: SparkSession, folder: str) -> DataFrame:
    """Store the one-row-per-visit fact partitioned by port and read back one port.

    The port filter is on the partition column, so only that port's folder
    is listed and read; the declared schema keeps partition values exactly
    as stored (leading zeros, case).
    """
    t = RawTables(spark, folder)
    root = new_work_dir(spark, "fact_by_port")
    temps = materialize(star.temperatures_dim(t.temperature_readings, t.location_codes))
    fact = star.visits_fact(star.stage_visits(t.arrivals), temps, one_row_per_visit=True)
    sink_parquet_partitioned(fact, root, "i94_port_of_entry")
    port = most_frequent_port(t.arrivals)
    stored = read_stored(spark, root, schemas.VISITS_FACT, "i94_port_of_entry")
    return stored.where(F.col("i94_port_of_entry") == F.lit(port)).select(
        "i94rec", "i94_month", "count", "i94_residence_temp_id", "i94_port_temp_id"
    )


def write_sorted_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact range-partitioned and sorted by port, then read it back."""
    t = RawTables(spark, folder)
    root = new_work_dir(spark, "sorted_fact")
    temps = materialize(star.temperatures_dim(t.temperature_readings, t.location_codes))
    fact = star.visits_fact(star.stage_visits(t.arrivals), temps, one_row_per_visit=True)
    sink_sorted_parquet(fact, root, "i94_port_of_entry", tiebreak="i94rec")
    return read_stored(spark, root, schemas.VISITS_FACT).select(
        "i94rec", "i94_port_of_entry", "i94_month", "count", "i94_residence_temp_id", "i94_port_temp_id"
    )


# ---------------------------------------------------------------- reference SQL
UPSERT_ARRIVAL_CORRECTIONS_SQL = sql_with(CURRENT_ARRIVALS, "SELECT * FROM current_arrivals")

_ONE_PER_VISIT = "fact AS (" + BUILD_VISITS_FACT_ONE_PER_VISIT_SQL + ")"

READ_FACT_FOR_PORT_SQL = f"""WITH {_ONE_PER_VISIT}
SELECT i94rec, i94_month, count, i94_residence_temp_id, i94_port_temp_id FROM fact
WHERE i94_port_of_entry = (SELECT i94port FROM arrivals WHERE i94port IS NOT NULL
                           GROUP BY i94port ORDER BY count(*) DESC, i94port LIMIT 1)"""

WRITE_SORTED_FACT_SQL = f"""WITH {_ONE_PER_VISIT}
SELECT i94rec, i94_port_of_entry, i94_month, count, i94_residence_temp_id, i94_port_temp_id
FROM fact"""
