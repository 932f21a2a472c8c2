"""Visits against destination demographics, ethnicity and airport access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import broadcast_checked, current_records
from ..tables import RawTables
from . import star
from .build import AIRPORTS_DIM, STATE_FIGURES
from .sql_common import CURRENT_ARRIVALS, US_PORTS, sql_with
from .visitors import PORT_STATES, port_states

ACCESS_RANK = {"large_airport": 4, "medium_airport": 3, "small_airport": 2}
ACCESS_LABEL = {4: "large", 3: "medium", 2: "small", 1: "other"}


def visits_by_state(t: RawTables, by_month: bool = False) -> DataFrame:
    """Current visits per destination state (the state of the exact port code)."""
    ports = broadcast_checked(port_states(t.location_codes), what="port states")
    r = current_records(t.arrivals, through="count")
    j = r.join(ports, r["i94port"] == ports["state_code"], "inner")
    keys = [F.col("port_state").alias("state")]
    if by_month:
        keys += [F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month")]
    return j.groupBy(*keys).agg(F.sum("count").alias("visits"))


def state_figures(t: RawTables) -> DataFrame:
    """Corrected state demographics, one row per state (ports not attached)."""
    d = star.state_demographics_dim(
        t.city_demographics, t.location_codes, median_age="avg", one_row_per_city=True
    )
    return d.drop("i94_state_code").distinct()


def visits_vs_state_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Visits arriving in each state against its population and foreign-born share."""
    t = RawTables(spark, folder)
    v = visits_by_state(t)
    d = state_figures(t).select("state", "total_population", "foreign_born")
    j = v.join(d, "state", "full_outer")
    pop = F.col("total_population")
    return j.select(
        "state",
        F.coalesce("visits", F.lit(0.0)).alias("visits"),
        "total_population",
        "foreign_born",
        F.when(pop != 0, F.coalesce("visits", F.lit(0.0)) * 1000 / pop).alias("visits_per_1000"),
        F.when(pop != 0, F.col("foreign_born") / pop).alias("foreign_born_share"),
    )


def visits_vs_ethnicity_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination state with visits: the largest ethnic group among residents."""
    t = RawTables(spark, folder)
    v = visits_by_state(t)
    races = (
        t.city_demographics.distinct()
        .where(F.col("race").isNotNull())
        .groupBy("state_code", "race")
        .agg(F.sum("count").alias("total"))
    )
    w = Window.partitionBy("state_code")
    top = (
        races.withColumn("all_races", F.sum("total").over(w))
        .withColumn("rn", F.row_number().over(w.orderBy(F.desc("total"), F.asc("race"))))
        .where(F.col("rn") == 1)
        .select(
            F.col("state_code").alias("state"),
            F.col("race").alias("top_race"),
            (F.col("total") / F.col("all_races")).alias("top_race_share"),
        )
    )
    return v.join(top, "state", "left").select("state", "visits", "top_race", "top_race_share")


def visits_foreign_born_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, Pearson correlation across states of visits per capita and foreign-born share.

    States without visits in a month count as 0 visits. The correlation is
    assembled from per-month sums over states with visits plus per-state
    constants, so no state x month grid is ever built.
    """
    t = RawTables(spark, folder)
    d = (
        state_figures(t)
        .where(
            F.col("total_population").isNotNull()
            & (F.col("total_population") != 0)
            & F.col("foreign_born").isNotNull()
        )
        .select(
            "state",
            F.col("total_population").cast("double").alias("pop"),
            (F.col("foreign_born") / F.col("total_population")).alias("y"),
        )
    )
    # Three numbers over all states: the per-state constants of the sums.
    n, sy, syy = d.agg(
        F.count(F.lit(1)), F.sum("y"), F.sum(F.col("y") ** 2)
    ).first()
    v = visits_by_state(t, by_month=True)
    months = v.select("year", "month").distinct()
    per = v.join(broadcast_checked(d, what="state figures"), "state").select(
        "year", "month", (F.col("visits") * 1000 / F.col("pop")).alias("x"), "y"
    )
    sums = per.groupBy("year", "month").agg(
        F.sum("x").alias("sx"),
        F.sum(F.col("x") ** 2).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    m = months.join(sums, ["year", "month"], "left")
    sx, sxx, sxy = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("sx", "sxx", "sxy"))
    nn, sy, syy = float(n), float(sy or 0.0), float(syy or 0.0)
    vy = nn * syy - sy * sy
    vx = F.lit(nn) * sxx - sx * sx
    cov = F.lit(nn) * sxy - sx * F.lit(sy)
    # Relative tolerance: a constant column gives a variance of rounding size.
    usable = (F.lit(n) >= 3) & (vx > F.lit(1e-12) * F.lit(nn) * sxx) & F.lit(vy > 1e-12 * nn * syy)
    r = F.when(usable, cov / F.sqrt(vx * F.lit(vy)))
    return m.select("year", "month", F.lit(n).cast("long").alias("states"), r.alias("pearson_r"))


def port_access(airports_dim: DataFrame) -> DataFrame:
    """Access class per port: the largest kept airport type serving it."""
    rank = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in ACCESS_RANK.items() for x in kv]), F.col("type")),
        F.lit(1),
    )
    best = airports_dim.groupBy("i94_port_code").agg(F.max(rank).alias("rank"))
    label = F.element_at(F.create_map(*[F.lit(x) for kv in ACCESS_LABEL.items() for x in kv]), F.col("rank"))
    return best.select("i94_port_code", label.alias("access"))


def visits_by_airport_access(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly visits by the size of the largest usable airport at the port of entry."""
    t = RawTables(spark, folder)
    access = broadcast_checked(
        port_access(star.airports_dim(t.airport_codes, t.location_codes)), what="port access"
    )
    r = current_records(t.arrivals, through="count")
    j = r.join(access, r["i94port"] == access["i94_port_code"], "left")
    return j.groupBy(
        F.coalesce("access", F.lit("none")).alias("access"),
        F.col("i94yr").cast("int").alias("i94yr"),
        F.col("i94mon").cast("int").alias("i94mon"),
    ).agg(F.sum("count").alias("visits"), F.count_distinct("i94port").alias("ports"))


def airport_types_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Airports of each type serving each port; city and state compared ignoring case."""
    t = RawTables(spark, folder)
    a = star.airports_dim(t.airport_codes, t.location_codes, excluded_types=None, ignore_case=True)
    return a.groupBy(
        F.col("i94_port_code").alias("port"), F.coalesce("type", F.lit("unknown")).alias("type")
    ).agg(F.count_distinct("ident").alias("airports"))


# ---------------------------------------------------------------- reference SQL
STATE_VISITS = """state_visits AS (
  SELECT p.port_state AS state, sum(a.count) AS visits
  FROM current_arrivals a JOIN port_states p ON p.state_code = a.i94port GROUP BY 1)"""

VISITS_VS_STATE_DEMOGRAPHICS_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_STATES,
    STATE_VISITS,
    STATE_FIGURES,
    """SELECT coalesce(v.state, f.state) AS state, coalesce(v.visits, 0.0) AS visits,
       f.total_population, f.foreign_born,
       CASE WHEN f.total_population <> 0
            THEN coalesce(v.visits, 0.0) * 1000 / f.total_population END AS visits_per_1000,
       CASE WHEN f.total_population <> 0
            THEN CAST(f.foreign_born AS DOUBLE) / f.total_population END AS foreign_born_share
FROM state_visits v FULL OUTER JOIN state_figures f ON f.state = v.state""",
)

VISITS_VS_ETHNICITY_MIX_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_STATES,
    STATE_VISITS,
    """races AS (
  SELECT state_code, race, sum(count) AS total
  FROM (SELECT DISTINCT * FROM city_demographics) WHERE race IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT state_code, race AS top_race,
         CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY state_code) AS top_race_share,
         row_number() OVER (PARTITION BY state_code ORDER BY total DESC, race) AS rn
  FROM races)""",
    """SELECT v.state, v.visits, t.top_race, t.top_race_share
FROM state_visits v LEFT JOIN (SELECT * FROM top WHERE rn = 1) t ON t.state_code = v.state""",
)

VISITS_FOREIGN_BORN_CORRELATION_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_STATES,
    STATE_FIGURES,
    """usable_states AS (
  SELECT state, CAST(total_population AS DOUBLE) AS pop,
         CAST(foreign_born AS DOUBLE) / total_population AS y
  FROM state_figures
  WHERE total_population IS NOT NULL AND total_population <> 0 AND foreign_born IS NOT NULL),
month_visits AS (
  SELECT p.port_state AS state, CAST(a.i94yr AS INTEGER) AS year,
         CAST(a.i94mon AS INTEGER) AS month, sum(a.count) AS visits
  FROM current_arrivals a JOIN port_states p ON p.state_code = a.i94port GROUP BY 1, 2, 3),
grid AS (
  SELECT m.year, m.month, s.state, coalesce(v.visits, 0.0) * 1000 / s.pop AS x, s.y
  FROM (SELECT DISTINCT year, month FROM month_visits) m CROSS JOIN usable_states s
  LEFT JOIN month_visits v ON v.state = s.state AND v.year = m.year AND v.month = m.month)""",
    """SELECT year, month, count(*) AS states,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS pearson_r
FROM grid GROUP BY year, month""",
)

VISITS_BY_AIRPORT_ACCESS_SQL = sql_with(
    CURRENT_ARRIVALS,
    US_PORTS,
    AIRPORTS_DIM,
    """access AS (
  SELECT i94_port_code,
         CASE max(CASE type WHEN 'large_airport' THEN 4 WHEN 'medium_airport' THEN 3
                            WHEN 'small_airport' THEN 2 ELSE 1 END)
           WHEN 4 THEN 'large' WHEN 3 THEN 'medium' WHEN 2 THEN 'small' ELSE 'other' END AS access
  FROM airports_dim GROUP BY 1)""",
    """SELECT coalesce(x.access, 'none') AS access, CAST(a.i94yr AS INTEGER) AS i94yr,
       CAST(a.i94mon AS INTEGER) AS i94mon, sum(a.count) AS visits,
       count(DISTINCT a.i94port) AS ports
FROM current_arrivals a LEFT JOIN access x ON x.i94_port_code = a.i94port
GROUP BY 1, 2, 3""",
)

AIRPORT_TYPES_PER_PORT_SQL = sql_with(
    US_PORTS,
    """SELECT p.state_code AS port, coalesce(a.type, 'unknown') AS type,
       count(DISTINCT a.ident) AS airports
FROM airport_codes a
JOIN us_ports p ON upper(trim(p.state)) = upper(trim(substring(a.iso_region, 4, 2)))
               AND upper(trim(p.city)) = upper(trim(a.municipality))
WHERE a.iso_country = 'US'
GROUP BY 1, 2""",
)
