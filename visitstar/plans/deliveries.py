"""Loading arrivals as they are delivered: monthly SAS files and dates in several forms."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.codes import SAS_EPOCH, clean_text
from ..session import new_work_dir
from ..sources.sas_tables import load_sas_tables
from ..tables import RawTables, table_path

# The delivered files have every arrival column but the landing time.
FILE_COLUMNS = T.StructType([f for f in schemas.ARRIVALS.fields if f.name != "landed_at"])


def load_arrival_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all whole monthly files; damaged files go to a quarantine with the reason."""
    files = spark.read.schema("file_name string, content binary").parquet(table_path(folder, "arrival_files"))
    root = new_work_dir(spark, "arrival_files")
    records, damaged = load_sas_tables(files, FILE_COLUMNS, posixpath.join(root, "decoded"))
    damaged.write.parquet(posixpath.join(root, "damaged"))
    return records


# ---------------------------------------------------------------- dates
# Forms a text date may have, tried in turn, and how each becomes yyyy-mm-dd.
DATE_FORMS = (
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),
    (r"^([0-9]{2})([0-9]{2})([0-9]{4})$", "$3-$1-$2"),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", "$1-$2-$3"),
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2"),
)
# Day numbers, counted from 1960-01-01, of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -715509, 2936549


def text_date(text: Column) -> Column:
    """A trimmed text as the date of the first form that gives a real one, else NULL."""

    def read(form: str, order: str) -> Column:
        iso = F.regexp_replace(text, form, order)
        return F.when(text.rlike(form) & ~iso.startswith("0000"), iso.try_cast("date"))

    return F.coalesce(*[read(*form) for form in DATE_FORMS])


def day_number_date(number: Column) -> Column:
    """A whole day number as its date; NULL when it has a fraction or leaves years 1 to 9999."""
    whole = (number == F.floor(number)) & number.between(FIRST_DAY, LAST_DAY)
    return F.when(whole, F.date_add(F.lit(SAS_EPOCH).cast("date"), number.try_cast("int")))


def arrivals_with_dates(arrivals: DataFrame) -> DataFrame:
    """Every arrival with its four dates and the first unreadable column, if any."""
    added, until = (F.nullif(clean_text(c), F.lit("")) for c in ("dtadfile", "dtaddto"))
    open_ended = F.coalesce(until == "D/S", F.lit(False))
    until = F.when(~open_ended, until)
    # Each date is read once, in a step of its own that later uses only refer to.
    dated = arrivals.select(
        "cicid",
        "landed_at",
        day_number_date(F.col("arrdate")).alias("arrival_day"),
        day_number_date(F.col("depdate")).alias("departure_day"),
        text_date(added).alias("added_day"),
        text_date(until).alias("admitted_until"),
        open_ended.alias("open_ended"),
        F.array(
            *[F.when(given.isNotNull(), name) for name, given in
              (("arrdate", F.col("arrdate")), ("depdate", F.col("depdate")), ("dtadfile", added), ("dtaddto", until))]
        ).alias("given"),
    )
    days = ("arrival_day", "departure_day", "added_day", "admitted_until")
    fault = F.coalesce(*[F.when(F.col(day).isNull(), F.col("given")[i]) for i, day in enumerate(days)])
    return dated.select("cicid", "landed_at", *days, "open_ended", fault.alias("rejected_for"))


def load_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals with recognised dates; rows with an unreadable one are stored apart.

    One write puts readable rows and the others, with the column at fault, in folders of
    their own. Returns the rows of both.
    """
    dated = arrivals_with_dates(RawTables(spark, folder).arrivals)
    root = new_work_dir(spark, "arrival_dates")
    outcome = F.when(F.col("rejected_for").isNull(), "loaded").otherwise("quarantine")
    dated.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(root)
    return spark.read.schema(dated.schema).parquet(root).select(*dated.columns)


# ---------------------------------------------------------------- reference SQL
def _text_date_sql(text: str) -> str:
    forms = [
        (r"^(\d{4})(\d{2})(\d{2})$", r"\1-\2-\3"),
        (r"^(\d{2})(\d{2})(\d{4})$", r"\3-\1-\2"),
        (r"^(\d{4})-(\d{2})-(\d{2})$", r"\1-\2-\3"),
        (r"^(\d{2})/(\d{2})/(\d{4})$", r"\3-\1-\2"),
    ]
    tries = [f"CASE WHEN regexp_matches({text}, '{f}') THEN TRY_CAST(regexp_replace({text}, '{f}', '{o}') AS DATE) END" for f, o in forms]
    return f"coalesce({', '.join(tries)})"


def _day_sql(number: str) -> str:
    return f"CASE WHEN {number} = floor({number}) AND {number} BETWEEN {FIRST_DAY} AND {LAST_DAY} THEN DATE '1960-01-01' + CAST({number} AS INT) END"


LOAD_ARRIVAL_DATES_SQL = f"""
WITH texts AS (
  SELECT *, nullif(trim(dtadfile), '') AS added, upper(trim(dtaddto)) = 'D/S' AS open,
         CASE WHEN upper(trim(dtaddto)) <> 'D/S' THEN nullif(trim(dtaddto), '') END AS until
  FROM arrivals),
dated AS (
  SELECT *, {_day_sql('arrdate')} AS arrival_day, {_day_sql('depdate')} AS departure_day,
         {_text_date_sql('added')} AS added_day, {_text_date_sql('until')} AS admitted_until
  FROM texts)
SELECT cicid, landed_at, arrival_day, departure_day, added_day, admitted_until,
       coalesce(open, false) AS open_ended,
       CASE WHEN arrdate IS NOT NULL AND arrival_day IS NULL THEN 'arrdate'
            WHEN depdate IS NOT NULL AND departure_day IS NULL THEN 'depdate'
            WHEN added IS NOT NULL AND added_day IS NULL THEN 'dtadfile'
            WHEN until IS NOT NULL AND admitted_until IS NULL THEN 'dtaddto' END AS rejected_for
FROM dated"""
