"""Data-quality checks: NULL keys, empty tables, SQL expectations, duplicate keys.

Every check yields rows of a report DataFrame; checks on one table are
combined into one aggregate (one scan), and tables are combined with
``unionByName``. ``quality_gate`` runs every check before it raises, and then
raises one error that carries the whole report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..tables import RawTables
from . import star
from .build import AIRPORTS_DIM
from .sql_common import FOREIGN_COUNTRIES, TEMPERATURES_DIM, US_PORTS, sql_with

# The first (required) column of each raw input table.
RAW_REQUIRED_COLUMNS = {
    "arrivals": "cicid",
    "location_codes": "location_code_id",
    "temperature_readings": "dt",
    "city_demographics": "city",
    "airport_codes": "ident",
    "travel_modes": "travel_mode_code",
    "travel_purposes": "travel_purpose_code",
    "visa_types": "visa_code",
}


class QualityCheckError(RuntimeError):
    """Raised after all checks ran, when at least one failed; carries the report rows."""

    def __init__(self, failed: Sequence[str], report: list):
        super().__init__("data quality checks failed: " + ", ".join(failed))
        self.failed = list(failed)
        self.report = report


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_table(df: DataFrame, table_name: str, required: str) -> DataFrame:
    """NULL-key and non-empty checks of one table in a single aggregate, as two report rows."""
    agg = df.agg(
        F.count_if(F.col(required).isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows")
    )
    rows = F.array(
        F.struct(
            F.lit(f"not_null:{required}").alias("check_name"),
            F.col("nulls").alias("observed"),
            F.lit(0).cast("long").alias("expected"),
            (F.col("nulls") == 0).alias("passed"),
        ),
        F.struct(
            F.lit("not_empty").alias("check_name"),
            F.col("rows").alias("observed"),
            F.lit(1).cast("long").alias("expected"),
            (F.col("rows") >= 1).alias("passed"),
        ),
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.explode(rows).alias("c")).select(
        "table_name", "c.*"
    )


def quality_report(tables: Mapping[str, DataFrame], required: Mapping[str, str]) -> DataFrame:
    """NULL-key and non-empty check rows for every table."""
    return _union([check_table(df, name, required[name]) for name, df in tables.items()])


def enforce(report: DataFrame) -> list:
    """Collect a (small) report; raise one error naming every failed check."""
    rows = report.collect()
    failed = [f"{r['table_name']}.{r['check_name']}" for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckError(failed, rows)
    return rows


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the required column of each raw input table (repeats counted)."""
    t = RawTables(spark, folder)
    parts = []
    for name, column in RAW_REQUIRED_COLUMNS.items():
        df = getattr(t, name)
        parts.append(
            df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "null_rows",
                (F.col("null_rows") == 0).alias("passed"),
            )
        )
    return _union(parts)


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each raw input table, passing when at least one row."""
    t = RawTables(spark, folder)
    parts = [
        getattr(t, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count", (F.col("row_count") >= 1).alias("passed"))
        for name in RAW_REQUIRED_COLUMNS
    ]
    return _union(parts)


@dataclass(frozen=True)
class SqlCheck:
    """A user-supplied SQL check: the first cell of ``sql`` must equal ``expected``."""

    name: str
    sql: str
    expected: str


def run_sql_checks(spark: SparkSession, checks: Sequence[SqlCheck]) -> DataFrame:
    """Run SQL checks and compare each first result cell (as text) with its expectation.

    A query that returns no row, or a NULL first cell, fails. Each check is
    one lazy query that reads only its first row.
    """
    parts = []
    for check in checks:
        first = spark.sql(check.sql).limit(1)
        cell = first.select(first.columns[0]).select(F.col(first.columns[0]).cast("string").alias("v"))
        observed = cell.agg(F.first("v").alias("observed"))
        parts.append(
            observed.select(
                F.lit(check.name).alias("check_name"),
                "observed",
                F.lit(check.expected).alias("expected"),
                F.coalesce(F.col("observed") == F.lit(check.expected), F.lit(False)).alias("passed"),
            )
        )
    return _union(parts)


# Checks on the raw arrivals: every visa type known, no negative age, and one
# query that returns no row at all (which must fail).
ARRIVAL_SQL_CHECKS = (
    SqlCheck(
        "unknown_visa",
        "SELECT count(*) FROM arrivals a "
        "WHERE NOT EXISTS (SELECT 1 FROM visa_types v WHERE v.visa_code = a.visatype)",
        "0",
    ),
    SqlCheck("negative_age", "SELECT count(*) FROM arrivals WHERE i94bir < 0", "0"),
    SqlCheck("no_rows", "SELECT cicid FROM arrivals WHERE 1 = 0", "0"),
)


def check_sql_expectation(spark: SparkSession, folder: str) -> DataFrame:
    """The arrival SQL checks over views of the raw tables."""
    t = RawTables(spark, folder)
    t.arrivals.createOrReplaceTempView("arrivals")
    t.visa_types.createOrReplaceTempView("visa_types")
    return run_sql_checks(spark, ARRIVAL_SQL_CHECKS)


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values occurring in two or more rows (NULL keys grouped as one value)."""
    return (
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


RAW_KEYS = {
    "location_codes": "location_code_id",
    "travel_modes": "travel_mode_code",
    "travel_purposes": "travel_purpose_code",
    "visa_types": "visa_code",
}


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate values of declared keys in the raw code tables and the built dimensions."""
    t = RawTables(spark, folder)
    parts = [duplicate_keys(getattr(t, name), name, key) for name, key in RAW_KEYS.items()]
    parts.append(
        duplicate_keys(
            star.temperatures_dim(t.temperature_readings, t.location_codes),
            "build_temperatures_dim",
            "temperature_id",
        )
    )
    parts.append(
        duplicate_keys(
            star.state_demographics_dim(t.city_demographics, t.location_codes),
            "build_state_demographics_dim",
            "i94_state_code",
        )
    )
    parts.append(
        duplicate_keys(
            star.airports_dim(t.airport_codes, t.location_codes),
            "build_airports_dim",
            "i94_port_code",
        )
    )
    return _union(parts)


def star_required_columns() -> dict[str, str]:
    return {name: spec.required for name, spec in schemas.STAR_TABLES.items()}


# ---------------------------------------------------------------- reference SQL
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {column} IS NULL) = 0 AS passed FROM {table}"
    for table, column in RAW_REQUIRED_COLUMNS.items()
)

CHECK_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM {table}"
    for table in RAW_REQUIRED_COLUMNS
)

CHECK_SQL_EXPECTATION_SQL = """SELECT 'unknown_visa' AS check_name, CAST(count(*) AS VARCHAR) AS observed,
       '0' AS expected, count(*) = 0 AS passed
FROM arrivals a WHERE NOT EXISTS (SELECT 1 FROM visa_types v WHERE v.visa_code = a.visatype)
UNION ALL
SELECT 'negative_age', CAST(count(*) AS VARCHAR), '0', count(*) = 0 FROM arrivals WHERE i94bir < 0
UNION ALL
SELECT 'no_rows', CAST(NULL AS VARCHAR), '0', false"""


def _duplicate_keys_sql(table_name: str, source: str, key: str) -> str:
    return (
        f"SELECT '{table_name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
        f"count(*) AS occurrences FROM {source} GROUP BY {key} HAVING count(*) >= 2"
    )


CHECK_PRIMARY_KEYS_SQL = sql_with(
    US_PORTS,
    FOREIGN_COUNTRIES,
    TEMPERATURES_DIM,
    AIRPORTS_DIM,
    """state_demographics_dim AS (
  SELECT p.state_code AS i94_state_code
  FROM (SELECT DISTINCT state_code FROM city_demographics) g
  LEFT JOIN us_ports p ON p.state = g.state_code)""",
    "\nUNION ALL\n".join(
        [_duplicate_keys_sql(name, name, key) for name, key in RAW_KEYS.items()]
        + [
            _duplicate_keys_sql("build_temperatures_dim", "temperatures_dim", "temperature_id"),
            _duplicate_keys_sql(
                "build_state_demographics_dim", "state_demographics_dim", "i94_state_code"
            ),
            _duplicate_keys_sql("build_airports_dim", "airports_dim", "i94_port_code"),
        ]
    ),
)
