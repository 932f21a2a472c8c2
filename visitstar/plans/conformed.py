"""Staged visits converted to the fact's declared types, with a quarantine of rejects."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import new_work_dir
from ..tables import RawTables
from . import star
from .warehouse import conform


def conformed_and_rejected(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged arrivals split into rows that convert cleanly and rejected rows with a reason.

    Integer columns accept whole numbers in range, the two country codes
    become whole-number text, and a row without a record id is rejected.
    """
    staged = star.stage_visits(RawTables(spark, folder).arrivals)
    return conform(staged, schemas.CONFORMED_ARRIVALS, strict_codes=True)


def conform_arrivals(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Accepted, typed visits; rejected rows are written to a quarantine with their reason."""
    accepted, rejected = conformed_and_rejected(spark, folder)
    root = quarantine_root or new_work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(posixpath.join(root, "rejected_arrivals"))
    return accepted


def quarantine_rejected_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rejected staged visit: its record id as staged and the first failure."""
    _, rejected = conformed_and_rejected(spark, folder)
    return rejected.select("i94rec", "reason")


# ---------------------------------------------------------------- reference SQL
_INT_COLUMNS = ("i94rec", "i94_year", "i94_month", "arrival_mode", "i94_age", "travel_purpose",
                "count", "birth_year")


def _converts(column: str) -> str:
    if column in _INT_COLUMNS:
        return (f"({column} IS NULL OR ({column} = floor({column}) "
                f"AND {column} BETWEEN -2147483648 AND 2147483647))")
    if column in ("i94_citizenship", "i94_residence"):
        return f"({column} IS NULL OR {column} = floor({column}))"
    return "TRUE"


_STAGED = """staged AS (SELECT cicid AS i94rec, i94yr AS i94_year, i94mon AS i94_month,
  i94cit AS i94_citizenship, i94res AS i94_residence, i94port AS i94_port_of_entry,
  arrdate AS arrival_date, i94mode AS arrival_mode, i94addr AS arrival_state,
  depdate AS departure_date, i94bir AS i94_age, i94visa AS travel_purpose, count,
  biryear AS birth_year, gender, visatype AS visa_type FROM arrivals)"""

_REASON = (
    "CASE WHEN i94rec IS NULL THEN 'null_key' "
    + " ".join(
        f"WHEN NOT {_converts(f.name)} THEN 'bad_value:{f.name}'"
        for f in schemas.CONFORMED_ARRIVALS.schema.fields
        if _converts(f.name) != "TRUE"
    )
    + " END"
)

CONFORM_ARRIVALS_SQL = f"""WITH {_STAGED}
SELECT CAST(i94rec AS INTEGER) AS i94rec, CAST(i94_year AS INTEGER) AS i94_year,
       CAST(i94_month AS INTEGER) AS i94_month,
       CAST(CAST(i94_citizenship AS DECIMAL(38,0)) AS VARCHAR) AS i94_citizenship,
       CAST(CAST(i94_residence AS DECIMAL(38,0)) AS VARCHAR) AS i94_residence,
       i94_port_of_entry, arrival_date, CAST(arrival_mode AS INTEGER) AS arrival_mode,
       arrival_state, departure_date, CAST(i94_age AS INTEGER) AS i94_age,
       CAST(travel_purpose AS INTEGER) AS travel_purpose, CAST(count AS INTEGER) AS count,
       CAST(birth_year AS INTEGER) AS birth_year, gender, visa_type
FROM staged WHERE ({_REASON}) IS NULL"""

QUARANTINE_REJECTED_ARRIVALS_SQL = f"""WITH {_STAGED}
SELECT i94rec, reason FROM (SELECT i94rec, {_REASON} AS reason FROM staged)
WHERE reason IS NOT NULL"""
