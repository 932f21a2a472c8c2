"""Profiles of the raw inputs: missing values, duplicates, code matches, lateness.

Each profile scans a table once: all per-column counts are computed in one
aggregate and only then turned into rows, and code lookups join the small,
size-checked code tables onto pre-aggregated values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import arrival_day, clean_text, code_text
from ..operators import broadcast_checked, distinct_rows, row_count
from ..operators import preview_rows as top_rows
from ..session import new_work_dir
from ..tables import RawTables
from . import star
from .build import AIRPORTS_DIM, VISITS_FACT, stored_temperatures, write_visits_fact
from .quality import _union
from .sql_common import FOREIGN_COUNTRIES, TEMPERATURES_DIM, US_PORTS, sql_with
from .sql_common import code_text as code_text_sql

PROFILED_TABLES = ("arrivals", "location_codes", "temperature_readings", "city_demographics", "airport_codes")


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: total rows, NULLs, blank strings, NULL share; one scan of ``df``."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b__{f.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n__{f.name}").alias("null_rows"),
                F.col(f"b__{f.name}").alias("blank_rows"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select("__total", F.explode(rows).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        F.col("__total").alias("total_rows"),
        "c.null_rows",
        "c.blank_rows",
        F.when(F.col("__total") > 0, F.col("c.null_rows") / F.col("__total")).alias("null_share"),
    )


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return _union([missing_values(getattr(t, name), name) for name in PROFILED_TABLES])


# Key columns used to find repeated keys in each raw table.
DUPLICATE_KEYS = {
    "arrivals": ["cicid"],
    "temperature_readings": ["country", "state", "dt"],
    "city_demographics": ["city", "state_code", "race"],
    "airport_codes": ["ident"],
    "location_codes": ["location_code_id"],
}


def duplicates(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Total and distinct rows, distinct keys, and keys with several distinct rows."""
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("table_name", F.lit(table_name))
    per_key = (
        distinct_rows(df)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("variants"))
        .agg(
            F.sum("variants").cast("long").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("variants") >= 2).alias("keys_with_variants"),
        )
        .withColumn("table_name", F.lit(table_name))
    )
    j = total.join(per_key, "table_name")
    return j.select(
        "table_name",
        "total_rows",
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        (F.col("total_rows") - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
        F.lit(",".join(keys)).alias("key_columns"),
        "distinct_keys",
        "keys_with_variants",
    )


def duplicate_record_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return _union([duplicates(getattr(t, n), n, k) for n, k in DUPLICATE_KEYS.items()])


def _code_set(df: DataFrame, column: str, what: str) -> DataFrame:
    return broadcast_checked(df.select(F.col(column).alias("__code")).where("__code IS NOT NULL").distinct(), what=what)


def lookup_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of arrival codes finding a row in each lookup table (one arrivals scan).

    Arrivals are first reduced to distinct code combinations with their row
    counts, so the six lookups join aggregated rows, not raw records.
    """
    t = RawTables(spark, folder)
    locs = t.location_codes
    lookups = {
        "residence_country": (F.col("i94res"), _code_set(locs, "country_code", "country codes")),
        "citizenship_country": (F.col("i94cit"), _code_set(locs, "country_code", "country codes")),
        "port": (
            F.col("i94port"),
            _code_set(star.ports_of(locs), "state_code", "port codes"),
        ),
        "mode": (code_text("i94mode"), _code_set(t.travel_modes, "travel_mode_code", "modes")),
        "purpose": (code_text("i94visa"), _code_set(t.travel_purposes, "travel_purpose_code", "purposes")),
        "visa_type": (F.col("visatype"), _code_set(t.visa_types, "visa_code", "visa types")),
    }
    codes = t.arrivals.select(*[c.alias(f"k_{name}") for name, (c, _) in lookups.items()])
    combos = codes.groupBy(*codes.columns).agg(F.count(F.lit(1)).alias("__rows"))
    for name, (_, keys) in lookups.items():
        flag = keys.select(F.col("__code").alias(f"m_{name}"))
        combos = combos.join(flag, combos[f"k_{name}"] == flag[f"m_{name}"], "left")
    aggs = []
    for name in lookups:
        aggs += [
            F.sum(F.when(F.col(f"k_{name}").isNull(), F.col("__rows")).otherwise(0)).alias(f"null_{name}"),
            F.sum(F.when(F.col(f"m_{name}").isNotNull(), F.col("__rows")).otherwise(0)).alias(f"match_{name}"),
        ]
    wide = combos.agg(F.sum("__rows").alias("total"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("lookup"),
                F.col(f"null_{name}").cast("long").alias("rows_null"),
                F.col(f"match_{name}").cast("long").alias("rows_matched"),
            )
            for name in lookups
        ]
    )
    out = wide.select(F.coalesce("total", F.lit(0)).cast("long").alias("rows_total"), F.explode(rows).alias("c"))
    usable = F.col("rows_total") - F.col("c.rows_null")
    return out.select(
        "c.lookup",
        "rows_total",
        F.coalesce("c.rows_null", F.lit(0)).cast("long").alias("rows_null"),
        F.coalesce("c.rows_matched", F.lit(0)).cast("long").alias("rows_matched"),
        F.when(usable != 0, F.col("c.rows_matched") / usable).alias("match_rate"),
    )


def unmatched_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Port codes used by arrivals that no location code has, with their row counts."""
    t = RawTables(spark, folder)
    codes = _code_set(t.location_codes, "state_code", "location state codes")
    used = t.arrivals.where(F.col("i94port").isNotNull()).groupBy(F.col("i94port").alias("port_code")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    missing = used.join(codes, used["port_code"] == codes["__code"], "left_anti")
    norm = codes.select(F.col("__code").alias("__norm"))
    j = missing.join(norm, clean_text(missing["port_code"]) == norm["__norm"], "left")
    return j.groupBy("port_code", "rows").agg(F.count("__norm").alias("__n")).select(
        "port_code", "rows", (F.col("__n") > 0).alias("normalized_match")
    )


def unknown_codes_in_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rows per code column and value that its code table does not list."""
    t = RawTables(spark, folder)
    pairs = F.array(
        F.struct(F.lit("i94mode").alias("code_column"), code_text("i94mode").alias("code_value")),
        F.struct(F.lit("i94visa").alias("code_column"), code_text("i94visa").alias("code_value")),
        F.struct(F.lit("visatype").alias("code_column"), F.col("visatype").alias("code_value")),
        F.struct(F.lit("i94cit").alias("code_column"), code_text("i94cit").alias("code_value")),
        F.struct(F.lit("i94res").alias("code_column"), code_text("i94res").alias("code_value")),
    )
    used = (
        t.arrivals.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("code_value").isNotNull())
        .groupBy("code_column", "code_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    country = t.location_codes.select(F.col("country_code").cast("string").alias("code"))
    known = _union(
        [
            t.travel_modes.select(F.lit("i94mode").alias("code_column"), F.col("travel_mode_code").alias("code")),
            t.travel_purposes.select(
                F.lit("i94visa").alias("code_column"), F.col("travel_purpose_code").alias("code")
            ),
            t.visa_types.select(F.lit("visatype").alias("code_column"), F.col("visa_code").alias("code")),
            country.select(F.lit("i94cit").alias("code_column"), "code"),
            country.select(F.lit("i94res").alias("code_column"), "code"),
        ]
    ).where(F.col("code").isNotNull()).distinct()
    known = broadcast_checked(known, what="known codes")
    return used.join(
        known,
        (used["code_column"] == known["code_column"]) & (used["code_value"] == known["code"]),
        "left_anti",
    )


def lateness_micros() -> F.Column:
    """Microseconds from the end of the arrival day (the next midnight) to landing.

    Both ends are timestamps without time zone, so the difference does not
    depend on the session time zone or daylight saving.
    """
    end = F.date_add(arrival_day("arrdate"), 1).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", end, F.col("landed_at"))


DAY_MICROS = 86_400_000_000


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival month, how many records landed late, to size reprocessing."""
    a = RawTables(spark, folder).arrivals
    day = arrival_day("arrdate")
    late = lateness_micros()
    after_month = F.col("landed_at") >= F.add_months(F.trunc(day, "month"), 2).cast("timestamp_ntz")
    return a.groupBy(
        F.col("i94yr").cast("int").alias("i94yr"), F.col("i94mon").cast("int").alias("i94mon")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late > 7 * DAY_MICROS).alias("late_7d"),
        F.count_if(late > 30 * DAY_MICROS).alias("late_30d"),
        F.count_if(after_month).alias("late_after_month"),
        F.max(F.greatest(F.floor(late / DAY_MICROS), F.lit(0))).cast("long").alias("max_late_days"),
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw inputs and of every derived star relation."""
    t = RawTables(spark, folder)
    countries, ports = star.split_locations(t.location_codes)
    # Rows are counted without the ids that a stored dimension has.
    temps = star.temperature_rows(t.temperature_readings, t.location_codes)
    relations = {name: getattr(t, name) for name in PROFILED_TABLES}
    relations.update(
        {
            "countries": countries,
            "ports": ports,
            "build_temperatures_dim": temps,
            "build_ethnicity_dim": star.ethnicity_dim(t.city_demographics, t.location_codes),
            "build_state_demographics_dim": star.state_demographics_dim(t.city_demographics, t.location_codes),
            "build_airports_dim": star.airports_dim(t.airport_codes, t.location_codes),
        }
    )
    fact = star.visits_fact_row_count(star.stage_visits(t.arrivals), temps)
    return _union(
        [row_count(df, name) for name, df in relations.items()]
        + [fact.select(F.lit("build_visits_fact").alias("name"), "rows")]
    )


def fact_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows whose temperature ids are missing from the stored dimension."""
    root = new_work_dir(spark, "integrity")
    dim = stored_temperatures(spark, folder, root, with_json=False)
    staged = star.stage_visits(RawTables(spark, folder).arrivals)
    fact = write_visits_fact(spark, staged, dim, root, with_json=False)
    ids = broadcast_checked(dim.select(F.col("temperature_id").alias("__id")), what="temperature ids")
    parts = []
    for role, column in (("residence", "i94_residence_temp_id"), ("port", "i94_port_temp_id")):
        j = fact.where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("__id"), "left")
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("non_null_ids"), F.count_if(F.col("__id").isNull()).alias("missing_ids")
            ).select(F.lit(role).alias("role"), "non_null_ids", "missing_ids")
        )
    return _union(parts)


def dedupe_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rows with exact repeats removed; corrected versions all stay."""
    return distinct_rows(RawTables(spark, folder).arrivals)


PREVIEW_COLUMNS = ["cicid", "i94port", "arrdate", "i94visa", "visatype", "landed_at"]


def preview_rows(spark: SparkSession, folder: str, n: int = 25, port: str = "XXX") -> DataFrame:
    """The first ``n`` arrivals at one port code, by record id and landing time."""
    a = RawTables(spark, folder).arrivals.where(F.col("i94port") == port)
    return top_rows(a, n, ["cicid", "landed_at"]).select(*PREVIEW_COLUMNS)


# ---------------------------------------------------------------- reference SQL
def _missing_values_sql(table: str) -> str:
    parts = []
    for f in schemas.RAW_TABLES[table].fields:
        blank = (
            f"count(*) FILTER (WHERE regexp_matches({f.name}, '^\\s*$'))"
            if isinstance(f.dataType, T.StringType)
            else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows, {blank} AS blank_rows, "
            f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS DOUBLE) / count(*) AS null_share "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(_missing_values_sql(t) for t in PROFILED_TABLES)


def _duplicates_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
         AS repeated_rows,
       '{",".join(keys)}' AS key_columns,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table})
                              GROUP BY {k} HAVING count(*) >= 2)) AS keys_with_variants"""


DUPLICATE_RECORD_PROFILE_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(t, k) for t, k in DUPLICATE_KEYS.items()
)

_LOOKUP_CODES = {
    "residence_country": ("i94res", "SELECT country_code FROM location_codes"),
    "citizenship_country": ("i94cit", "SELECT country_code FROM location_codes"),
    "port": (
        "i94port",
        "SELECT state_code FROM location_codes WHERE country = 'United States'",
    ),
    "mode": (code_text_sql("i94mode"), "SELECT travel_mode_code FROM travel_modes"),
    "purpose": (code_text_sql("i94visa"), "SELECT travel_purpose_code FROM travel_purposes"),
    "visa_type": ("visatype", "SELECT visa_code FROM visa_types"),
}

LOOKUP_MATCH_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT lookup, rows_total, rows_null, rows_matched,
       CASE WHEN rows_total - rows_null <> 0
            THEN CAST(rows_matched AS DOUBLE) / (rows_total - rows_null) END AS match_rate
FROM (SELECT '{name}' AS lookup, count(*) AS rows_total,
             count(*) FILTER (WHERE {code} IS NULL) AS rows_null,
             count(*) FILTER (WHERE {code} IN ({codes})) AS rows_matched
      FROM arrivals)"""
    for name, (code, codes) in _LOOKUP_CODES.items()
)

UNMATCHED_PORTS_SQL = """SELECT i94port AS port_code, count(*) AS rows,
       upper(trim(i94port)) IN (SELECT state_code FROM location_codes WHERE state_code IS NOT NULL)
         AS normalized_match
FROM arrivals
WHERE i94port IS NOT NULL
  AND i94port NOT IN (SELECT state_code FROM location_codes WHERE state_code IS NOT NULL)
GROUP BY i94port"""

_UNKNOWN_CODES = {
    "i94mode": (code_text_sql("i94mode"), "SELECT travel_mode_code FROM travel_modes"),
    "i94visa": (code_text_sql("i94visa"), "SELECT travel_purpose_code FROM travel_purposes"),
    "visatype": ("visatype", "SELECT visa_code FROM visa_types"),
    "i94cit": (code_text_sql("i94cit"), "SELECT CAST(country_code AS VARCHAR) FROM location_codes"),
    "i94res": (code_text_sql("i94res"), "SELECT CAST(country_code AS VARCHAR) FROM location_codes"),
}

UNKNOWN_CODES_IN_VISITS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS code_column, {code} AS code_value, count(*) AS rows FROM arrivals
WHERE {code} IS NOT NULL AND {code} NOT IN (SELECT c FROM ({codes}) t(c) WHERE c IS NOT NULL)
GROUP BY 2"""
    for column, (code, codes) in _UNKNOWN_CODES.items()
)

LATE_LANDING_REPORT_SQL = """SELECT CAST(i94yr AS INTEGER) AS i94yr, CAST(i94mon AS INTEGER) AS i94mon,
       count(*) AS rows,
       count(*) FILTER (WHERE late > 7 * 86400000000) AS late_7d,
       count(*) FILTER (WHERE late > 30 * 86400000000) AS late_30d,
       count(*) FILTER (WHERE landed_at >= CAST(date_trunc('month', day) + INTERVAL 2 MONTH AS TIMESTAMP))
         AS late_after_month,
       CAST(max(greatest(floor(late / 86400000000), 0)) AS BIGINT) AS max_late_days
FROM (SELECT *, DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS day,
             epoch_us(landed_at)
               - epoch_us(CAST(DATE '1960-01-01' + CAST(arrdate AS INTEGER) + 1 AS TIMESTAMP)) AS late
      FROM arrivals)
GROUP BY 1, 2"""

TABLE_ROW_COUNTS_SQL = sql_with(
    US_PORTS,
    FOREIGN_COUNTRIES,
    TEMPERATURES_DIM,
    AIRPORTS_DIM,
    VISITS_FACT,
    "\nUNION ALL\n".join(
        [f"SELECT '{t}' AS name, count(*) AS rows FROM {t}" for t in PROFILED_TABLES]
        + [
            "SELECT 'countries', count(*) FROM foreign_countries",
            "SELECT 'ports', count(*) FROM us_ports",
            "SELECT 'build_temperatures_dim', count(*) FROM temperatures_dim",
            """SELECT 'build_ethnicity_dim', count(*) FROM
                 (SELECT DISTINCT state_code, race FROM city_demographics) g
                 LEFT JOIN us_ports p ON p.state = g.state_code""",
            """SELECT 'build_state_demographics_dim', count(*) FROM
                 (SELECT DISTINCT state_code FROM city_demographics) g
                 LEFT JOIN us_ports p ON p.state = g.state_code""",
            "SELECT 'build_airports_dim', count(*) FROM airports_dim",
            "SELECT 'build_visits_fact', count(*) FROM visits_fact",
        ]
    ),
)

FACT_REFERENTIAL_INTEGRITY_SQL = sql_with(
    US_PORTS,
    FOREIGN_COUNTRIES,
    TEMPERATURES_DIM,
    VISITS_FACT,
    """SELECT 'residence' AS role, count(i94_residence_temp_id) AS non_null_ids,
       count(*) FILTER (WHERE i94_residence_temp_id IS NOT NULL AND i94_residence_temp_id NOT IN
                        (SELECT temperature_id FROM temperatures_dim)) AS missing_ids
FROM visits_fact
UNION ALL
SELECT 'port', count(i94_port_temp_id),
       count(*) FILTER (WHERE i94_port_temp_id IS NOT NULL AND i94_port_temp_id NOT IN
                        (SELECT temperature_id FROM temperatures_dim))
FROM visits_fact""",
)

DEDUPE_ARRIVALS_SQL = "SELECT DISTINCT * FROM arrivals"

PREVIEW_ROWS_SQL = f"""SELECT {", ".join(PREVIEW_COLUMNS)} FROM arrivals WHERE i94port = 'XXX'
ORDER BY cicid NULLS FIRST, landed_at NULLS FIRST LIMIT 25"""
