"""Streaming jobs over landed arrival files.

Every job reads the landing folder as a file stream with the declared raw
schema, keeps its progress in a checkpoint folder, and writes results so a
restart from the checkpoint neither loses nor repeats rows:

* file sinks (dedupe, enrichment) are exactly-once by Spark's sink log;
* ``foreachBatch`` outputs are versioned by batch id and committed last, so a
  replayed batch is recognised and skipped;
* merges into the current-state store are idempotent.

Jobs run with ``availableNow`` triggers: they process everything landed so
far in bounded micro-batches and stop, which suits a scheduled run; the same
code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import clean_port
from ..operators import broadcast_checked, current_records
from ..plans import incremental, star
from ..plans.profiles import lateness_micros

DAY_MICROS = 86_400_000_000


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Arrival files as they land, read with the declared raw schema."""
    return (
        spark.readStream.schema(schemas.ARRIVALS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_available(writer) -> None:
    """Start a stream writer, process all available input, and wait until it stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- batch-versioned tables
def _commits(root: str) -> str:
    return posixpath.join(root, "_commits")


def last_batch(spark: SparkSession, root: str) -> int | None:
    """Id of the newest committed batch of a batch-versioned table."""
    try:
        return spark.read.parquet(_commits(root)).agg(F.max("batch")).first()[0]
    except AnalysisException:
        return None


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    batch = last_batch(spark, root)
    if batch is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(posixpath.join(root, "versions", f"batch={batch}"))


def commit_version(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> None:
    """Write a new full version for ``batch_id``, then commit it."""
    df.write.mode("overwrite").parquet(posixpath.join(root, "versions", f"batch={batch_id}"))
    marker = spark.createDataFrame([(batch_id,)], "batch bigint")
    marker.write.mode("overwrite").parquet(posixpath.join(_commits(root), f"b={batch_id}"))


def versioned_batch(root: str, update: Callable[[SparkSession, DataFrame, int], None]):
    """A foreachBatch function that skips batches already committed to ``root``.

    A skipped batch is still computed: the stream goes on from the state it leaves.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = last_batch(spark, root)
        if done is not None and batch_id <= done:
            batch.write.format("noop").mode("overwrite").save()
            return
        update(spark, batch, batch_id)

    return handle


# ---------------------------------------------------------------- current state
def stream_current_state(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    store: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Merge every landed micro-batch into the current-state store keyed by record id.

    A batch is read from its files each time it is used: held in memory, its rows take
    several times as many bytes.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_batch(batch.sparkSession, store, batch, tag=str(batch_id))

    run_available(
        landed_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return incremental.read_current_state(spark, store)


# ---------------------------------------------------------------- exact repeats
def stream_dedupe(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sink: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Emit each distinct arrival row once, however late its repeat lands.

    Streaming deduplication keeps every row seen so far in the state store,
    which is the price of "however late"; on a cluster use the RocksDB state
    store provider so that state lives on local disk, not on the heap.
    """
    deduped = landed_stream(spark, landing, files_per_batch).dropDuplicates()
    run_available(
        deduped.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return spark.read.schema(schemas.ARRIVALS).parquet(sink)


# ---------------------------------------------------------------- late rows
LATE_SCHEMA = T.StructType(schemas.ARRIVALS.fields + [T.StructField("late_days", T.LongType())])


def stream_route_late_rows(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    max_late_days: int = 30,
    files_per_batch: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Send rows landing more than ``max_late_days`` after arrival to a quarantine.

    Each micro-batch writes its on-time and late rows under its batch id, so
    a replayed batch overwrites its own output. Both writes read the landed files, as
    rows held in memory take several times as many bytes. Returns (on-time, quarantine).
    """
    late = lateness_micros()
    stream = landed_stream(spark, landing, files_per_batch).withColumns(
        {
            "__late": late,
            "late_days": F.greatest(F.floor(late / DAY_MICROS), F.lit(0)).cast("long"),
        }
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("__late") > max_late_days * DAY_MICROS
        for name, rows in (("quarantine", batch.where(is_late)), ("on_time", batch.where(~is_late))):
            rows.drop("__late").write.mode("overwrite").parquet(
                posixpath.join(out, name, f"batch={batch_id}")
            )

    run_available(stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint))
    read = spark.read.schema(LATE_SCHEMA)
    return (
        read.parquet(posixpath.join(out, "on_time")).select(*LATE_SCHEMA.fieldNames()),
        read.parquet(posixpath.join(out, "quarantine")).select(*LATE_SCHEMA.fieldNames()),
    )


# ---------------------------------------------------------------- enrichment
def stream_enrich(
    spark: SparkSession,
    landing: str,
    temperatures: DataFrame,
    checkpoint: str,
    sink: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Append landed arrivals to the visits fact with temperature ids and landed_at.

    The dimension is static and small: each lookup is reduced to one row per
    key and broadcast once, so every micro-batch joins without a shuffle.
    """
    stream = landed_stream(spark, landing, files_per_batch)
    staged = stream.select(
        *[F.col(old).alias(new) for old, new in schemas.STAGE_RENAMES.items()], "landed_at"
    )
    fact = star.visits_fact(staged, temperatures, one_row_per_visit=True)
    run_available(
        fact.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    schema = T.StructType(schemas.VISITS_FACT.fields + [T.StructField("landed_at", T.TimestampNTZType())])
    return spark.read.schema(schema).parquet(sink)


# ---------------------------------------------------------------- landing quality
QUALITY_SCHEMA = T.StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("landing_day", "date"),
                ("rows", "long"),
                ("null_port", "long"),
                ("unknown_port", "long"),
                ("null_departure", "long"),
                ("bad_age", "long"),
            ]
        ],
    }
)


def stream_landing_quality(
    spark: SparkSession,
    landing: str,
    locations: DataFrame,
    checkpoint: str,
    out: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Running data-quality counts per landing day, updated every micro-batch.

    The running counts live in the stream's state; each micro-batch emits
    the days it changed, and they replace those days in a batch-versioned
    table.
    """
    codes = broadcast_checked(
        locations.where(F.col("state_code").isNotNull()).select(F.col("state_code").alias("__code")).distinct(),
        what="location state codes",
    )
    stream = landed_stream(spark, landing, files_per_batch)
    flagged = stream.join(codes, stream["i94port"] == codes["__code"], "left")
    counts = flagged.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("i94port").isNull()).alias("null_port"),
        F.count_if(F.col("i94port").isNotNull() & F.col("__code").isNull()).alias("unknown_port"),
        F.count_if(F.col("depdate").isNull()).alias("null_departure"),
        F.count_if(F.col("i94bir").isNull() | (F.col("i94bir") < 0)).alias("bad_age"),
    )

    def replace_days(spark_: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # used twice, and its state must advance once
        old = read_latest(spark_, out, QUALITY_SCHEMA)
        kept = old.join(batch.select("landing_day"), "landing_day", "left_anti")
        commit_version(spark_, out, batch_id, kept.unionByName(batch.select(*QUALITY_SCHEMA.fieldNames())))
        batch.unpersist()

    run_available(
        counts.writeStream.outputMode("update")
        .foreachBatch(versioned_batch(out, replace_days))
        .option("checkpointLocation", checkpoint)
    )
    return read_latest(spark, out, QUALITY_SCHEMA)


# ---------------------------------------------------------------- port-month counts
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("port", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("visits", T.DoubleType()),
        T.StructField("records", T.LongType()),
    ]
)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        clean_port("i94port").alias("port"),
        F.col("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
        (F.col("count") * sign).alias("visits"),
        F.lit(sign).cast("long").alias("records"),
    )


def current_changes(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Count changes a batch causes: new current versions in, replaced versions out.

    The batch is reduced to one version per record id and compared with the
    stored current versions of the same ids; an id whose current version changes contributes +1 for its new
    version and -1 for its old one. Exact repeats change nothing.
    """
    cols = schemas.ARRIVAL_COLUMNS
    latest = current_records(batch)
    ids = latest.select("cicid")
    stored = incremental.stored_versions(spark, store).join(ids, "cicid", "left_semi")
    old = current_records(stored, columns=cols)
    new = current_records(old.unionByName(latest))
    same = F.struct(*[F.col(f"n.{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"o.{c}") for c in cols]))
    paired = new.alias("n").join(old.alias("o"), F.col("n.cicid") == F.col("o.cicid"), "left")
    changed = paired.where(~same)
    added = changed.select("n.*")
    removed = changed.where(F.col("o.cicid").isNotNull()).select("o.*")
    return _contributions(added, 1).unionByName(_contributions(removed, -1))


def stream_port_month_counts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Running visits and records per port and month over current records.

    Each micro-batch is compared with the current-state store: when a later
    version of a record lands, its old contribution is subtracted and the
    new one added, so corrections replace earlier versions, exact repeats
    change nothing, and late rows still update their month. The batch's
    changes are added to a batch-versioned counts table, which is committed
    before the store is merged; a replayed batch finds its counts committed
    and only repeats the (idempotent) store merge.
    """
    store = posixpath.join(out, "current_state")
    counts = posixpath.join(out, "counts")
    keys = ["port", "year", "month"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        done = last_batch(spark_, counts)
        if done is None or batch_id > done:
            changes = current_changes(spark_, store, batch)
            old = read_latest(spark_, counts, COUNT_SCHEMA)
            summed = old.unionByName(changes).groupBy(*keys).agg(
                F.sum("visits").alias("visits"), F.sum("records").cast("long").alias("records")
            )
            commit_version(spark_, counts, batch_id, summed.where(F.col("records") != 0))
        incremental.merge_batch(spark_, store, batch, tag=str(batch_id))

    run_available(
        landed_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return read_latest(spark, counts, COUNT_SCHEMA)


__all__ = [
    "stream_current_state",
    "stream_dedupe",
    "stream_enrich",
    "stream_landing_quality",
    "stream_port_month_counts",
    "stream_route_late_rows",
]
