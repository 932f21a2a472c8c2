"""Port traffic analytics over current arrival records.

Every query starts from the current records (one row per record id, the
latest landing winning) and aggregates with map-side partial aggregation, so
a port holding a large share of all rows is pre-aggregated in every task
before the shuffle. Windows and calendars only ever run over aggregated
(port, day) or (port, month) rows, whose number does not grow with visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import arrival_day, clean_port, code_text
from ..operators import broadcast_checked, current_records
from ..tables import RawTables
from .sql_common import CURRENT_ARRIVALS, code_text as code_text_sql, sql_with

FIRST_DAY = dt.date(2016, 1, 1)
LAST_DAY = dt.date(2017, 12, 31)
FIRST_YEAR, LAST_YEAR = 2016, 2017


def current(spark: SparkSession, folder: str, through: str = "count") -> DataFrame:
    """Current records with the arrival columns up to ``through``."""
    return current_records(RawTables(spark, folder).arrivals, through=through)


def with_port(df: DataFrame) -> DataFrame:
    return df.withColumn("port", clean_port("i94port"))


def port_month_visits(records: DataFrame) -> DataFrame:
    """Visits, records and distinct admissions per cleaned port, year and month."""
    return with_port(records).groupBy(
        "port",
        F.col("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
    ).agg(
        F.sum("count").alias("visits"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("admnum").alias("admissions"),
    )


def monthly_port_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per port of entry and month; port codes cleaned of case and spaces."""
    return port_month_visits(current(spark, folder, through="admnum"))


def _known_port_months(spark: SparkSession, folder: str) -> DataFrame:
    return (
        with_port(current(spark, folder))
        .where(F.col("port").isNotNull())
        .groupBy(
            "port",
            F.col("i94yr").cast("int").alias("year"),
            F.col("i94mon").cast("int").alias("month"),
        )
        .agg(F.sum("count").alias("visits"))
    )


def top_ports_per_month(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest ports in each month; ties at the cut are all kept."""
    pm = _known_port_months(spark, folder)
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("visits")))
    return (
        pm.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select("year", "month", "port", "visits", F.col("rank").cast("int"))
    )


def country_names(locations: DataFrame) -> DataFrame:
    """One country name per country code (the smallest, should a code repeat)."""
    return (
        locations.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.min("country").alias("country"))
    )


def top_origins_per_port(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` largest countries of residence at each port, ties kept."""
    t = RawTables(spark, folder)
    v = (
        with_port(current_records(t.arrivals, through="count"))
        .where(F.col("port").isNotNull() & F.col("i94res").isNotNull())
        .groupBy("port", F.col("i94res").cast("int").alias("residence_code"))
        .agg(F.sum("count").alias("visits"))
    )
    ranked = v.withColumn(
        "rank", F.rank().over(Window.partitionBy("port").orderBy(F.desc("visits")))
    ).where(F.col("rank") <= n)
    names = broadcast_checked(country_names(t.location_codes), what="country names")
    joined = ranked.join(names, ranked["residence_code"] == names["country_code"], "left")
    return joined.select(
        "port",
        "residence_code",
        F.col("country").alias("residence_country"),
        "visits",
        F.col("rank").cast("int"),
    )


def _month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per known port and calendar month over all years, every month 1-12 present."""
    pm = (
        with_port(current(spark, folder))
        .where(F.col("port").isNotNull())
        .select("port", F.col("i94mon").cast("int").alias("month"), "count")
    )
    visits = pm.groupBy("port", "month").agg(F.sum("count").alias("visits"))
    # Every port gets all twelve months: zero rows are added and summed away
    # in one aggregate instead of a join against a port x month grid.
    zeros = (
        visits.select("port")
        .distinct()
        .select(
            "port",
            F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
            F.lit(0.0).alias("visits"),
        )
    )
    return visits.unionByName(zeros).groupBy("port", "month").agg(F.sum("visits").alias("visits"))


def port_seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each port's visits in each calendar month, scaled so 12 months sum to 12."""
    m = _month_totals(spark, folder)
    total = F.sum("visits").over(Window.partitionBy("port"))
    return m.select("port", "month", "visits", (F.col("visits") * 12 / total).alias("index"))


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def visits_by_port_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per port with visits per calendar month (m01..m12) and the total."""
    pm = (
        with_port(current(spark, folder))
        .where(F.col("port").isNotNull())
        .select("port", F.col("i94mon").cast("int").alias("month"), "count")
    )
    wide = pm.groupBy("port").pivot("month", list(range(1, 13))).agg(F.sum("count"))
    months = [F.coalesce(F.col(str(m)), F.lit(0.0)).alias(name) for m, name in zip(range(1, 13), MONTH_COLUMNS)]
    wide = wide.select("port", *months)
    total = sum((F.col(c) for c in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0]))
    return wide.withColumn("total", total)


def _month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per known port for every month of the arrival period, 0 when none."""
    pm = _known_port_months(spark, folder)
    first = F.lit(FIRST_DAY).cast("date")
    last = F.lit(dt.date(LAST_YEAR, 12, 1)).cast("date")
    zeros = (
        pm.select("port")
        .distinct()
        .select("port", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("d"))
        .select(
            "port",
            F.year("d").alias("year"),
            F.month("d").alias("month"),
            F.lit(0.0).alias("visits"),
        )
    )
    return pm.unionByName(zeros).groupBy("port", "year", "month").agg(F.sum("visits").alias("visits"))


def port_month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each port's visits against the previous calendar month, over all 24 months."""
    g = _month_grid(spark, folder).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    prev = F.lag("visits").over(Window.partitionBy("port").orderBy("year", "month"))
    g = g.withColumn("prev_visits", prev).withColumn("change", F.col("visits") - F.col("prev_visits"))
    pct = F.when(F.col("prev_visits") != 0, F.col("change") / F.col("prev_visits"))
    return g.select("port", "year", "month", "visits", "prev_visits", "change", pct.alias("pct_change"))


def port_year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each port's 2017 visits per month against the same month of 2016."""
    g = _month_grid(spark, folder)
    v16 = F.sum(F.when(F.col("year") == FIRST_YEAR, F.col("visits")).otherwise(0.0))
    v17 = F.sum(F.when(F.col("year") == LAST_YEAR, F.col("visits")).otherwise(0.0))
    y = g.groupBy("port", "month").agg(v16.alias("visits_2016"), v17.alias("visits_2017"))
    growth = F.when(
        F.col("visits_2016") != 0,
        (F.col("visits_2017") - F.col("visits_2016")) / F.col("visits_2016"),
    )
    return y.select("port", "month", "visits_2016", "visits_2017", growth.alias("growth"))


def daily_port_visits(records: DataFrame) -> DataFrame:
    """Visits and same-day departures per cleaned port and calendar arrival day."""
    return (
        with_port(records)
        .groupBy("port", arrival_day("arrdate").alias("arrival_day"))
        .agg(
            F.sum("count").alias("visits"),
            F.count_if(F.col("depdate") == F.col("arrdate")).alias("departures_same_day"),
        )
    )


def daily_arrivals_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival day numbers decoded into dates, with daily visits per port."""
    d = daily_port_visits(current(spark, folder))
    return d.select(
        "port",
        "arrival_day",
        (F.weekday("arrival_day") + 1).alias("weekday"),
        "visits",
        "departures_same_day",
    )


def daily_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per known port for every day of the arrival period, 0 when none."""
    d = (
        daily_port_visits(current(spark, folder))
        .where(F.col("port").isNotNull())
        .select("port", F.col("arrival_day").alias("day"), "visits")
    )
    days = F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    zeros = d.select("port").distinct().select(
        "port", F.explode(days).alias("day"), F.lit(0.0).alias("visits")
    )
    in_period = d.where(F.col("day").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
    return in_period.unionByName(zeros).groupBy("port", "day").agg(F.sum("visits").alias("visits"))


def rolling_7day_port_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day visits per port for every calendar day of the period."""
    g = daily_grid(spark, folder)
    w = Window.partitionBy("port").orderBy("day").rowsBetween(-6, 0)
    return g.select("port", "day", "visits", F.sum("visits").over(w).alias("rolling_7d"))


def detect_arrival_spikes(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Port-days at least ``threshold`` population standard deviations above the weekday mean.

    With n days, S the sum and Q the sum of squares of a (port, weekday),
    z >= t is tested as (n*v - S)^2 >= t^2 * (n*Q - S^2) with n*v > S. For
    whole-number visits every term is exact in double arithmetic, so a day
    exactly at the threshold is never lost to rounding.
    """
    g = daily_grid(spark, folder).withColumn("weekday", F.weekday("day"))
    w = Window.partitionBy("port", "weekday")
    g = (
        g.withColumn("n", F.count(F.lit(1)).over(w).cast("double"))
        .withColumn("s", F.sum("visits").over(w))
        .withColumn("q", F.sum(F.col("visits") * F.col("visits")).over(w))
    )
    dev = F.col("n") * F.col("visits") - F.col("s")
    spread = F.col("n") * F.col("q") - F.col("s") * F.col("s")
    spike = (spread > 0) & (dev > 0) & (dev * dev >= F.lit(threshold * threshold) * spread)
    return g.where(spike).select(
        "port",
        "day",
        "visits",
        (F.col("s") / F.col("n")).alias("mean"),
        (dev / F.sqrt(spread)).alias("z"),
    )


def _share_of(partition: list[str]) -> Column:
    return F.col("visits") / F.sum("visits").over(Window.partitionBy(*partition))


def airline_volume_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Air arrivals by carrier at each port, distinct flights, and the carrier's share."""
    air = with_port(current(spark, folder, through="fltno")).where(
        (F.col("i94mode") == 1) & F.col("port").isNotNull()
    )
    a = air.groupBy("port", "airline").agg(
        F.sum("count").alias("visits"),
        F.count_distinct("fltno", "arrdate").alias("flights"),
    )
    return a.select("port", "airline", "visits", "flights", _share_of(["port"]).alias("share"))


def flight_arrivals_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers and residence countries per flight, day and port."""
    f = with_port(current(spark, folder, through="fltno")).where(
        F.col("airline").isNotNull() & F.col("fltno").isNotNull() & (F.col("fltno") != "UNKNOWN")
    )
    return f.groupBy(
        "airline", "fltno", arrival_day("arrdate").alias("arrival_day"), "port"
    ).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_distinct("i94res").alias("residence_countries"),
    )


def mode_mix_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """How visitors reach each port: travel mode label ('unknown' if NULL or unmatched)."""
    t = RawTables(spark, folder)
    r = with_port(current_records(t.arrivals, through="count")).where(F.col("port").isNotNull())
    modes = broadcast_checked(
        t.travel_modes.groupBy("travel_mode_code").agg(F.min("mode").alias("mode_label")),
        what="travel modes",
    )
    j = r.join(modes, code_text("i94mode") == modes["travel_mode_code"], "left")
    m = j.groupBy("port", F.coalesce("mode_label", F.lit("unknown")).alias("mode")).agg(
        F.sum("count").alias("visits")
    )
    return m.select("port", "mode", "visits", _share_of(["port"]).alias("share"))


def approx_distinct_admissions(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct admission numbers per port and month, from HLL sketches.

    Each task keeps one bounded sketch per group (2^``lg_k`` registers at
    most), so memory and shuffle do not grow with the number of admissions.
    Small groups stay exact: the sketch keeps individual hash coupons until
    a group is large, and only then switches to registers (relative
    standard error about 0.8% at ``lg_k`` 14).
    """
    a = with_port(RawTables(spark, folder).arrivals)
    sketch = F.hll_sketch_agg(F.col("admnum").cast("string"), lg_k)
    return a.groupBy(
        "port",
        F.col("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
    ).agg(F.hll_sketch_estimate(sketch).alias("admissions_est"))


def approx_age_quantiles_by_port(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate age quartiles per port from bounded-size quantile sketches."""
    r = with_port(current(spark, folder)).where(
        F.col("port").isNotNull() & F.col("i94bir").isNotNull() & (F.col("i94bir") >= 0)
    )
    q = r.groupBy("port").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("i94bir", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "port",
        "records",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def sample_arrivals_by_port(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A ``fraction`` sample of current records, independent per record and repeatable.

    A record is kept when a seeded hash of its id falls below ``fraction``,
    so each record has the same chance in every stratum, the sample never
    depends on partitioning, and the same seed gives the same sample.
    """
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("cicid"), F.lit(seed)), F.lit(scale))
    r = with_port(current(spark, folder))
    return r.where(bucket < F.lit(int(fraction * scale))).select("port", "cicid", "arrdate", "i94visa")


# ---------------------------------------------------------------- reference SQL
PORT_MONTHS = """port_months AS (
  SELECT upper(trim(i94port)) AS port, CAST(i94yr AS INTEGER) AS year,
         CAST(i94mon AS INTEGER) AS month, sum(count) AS visits
  FROM current_arrivals WHERE i94port IS NOT NULL GROUP BY 1, 2, 3)"""
MONTHS = "months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))"
DAILY = """daily AS (
  SELECT upper(trim(i94port)) AS port, DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS day,
         sum(count) AS visits
  FROM current_arrivals WHERE i94port IS NOT NULL GROUP BY 1, 2),
day_grid AS (
  SELECT p.port, CAST(d.d AS DATE) AS day, coalesce(daily.visits, 0.0) AS visits
  FROM (SELECT DISTINCT port FROM daily) p
  CROSS JOIN generate_series(DATE '2016-01-01', DATE '2017-12-31', INTERVAL 1 DAY) d(d)
  LEFT JOIN daily ON daily.port = p.port AND daily.day = CAST(d.d AS DATE))"""

MONTHLY_PORT_ARRIVALS_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT upper(trim(i94port)) AS port, CAST(i94yr AS INTEGER) AS year,
       CAST(i94mon AS INTEGER) AS month, sum(count) AS visits, count(*) AS records,
       count(DISTINCT admnum) AS admissions
FROM current_arrivals GROUP BY 1, 2, 3""",
)

TOP_PORTS_PER_MONTH_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_MONTHS,
    """SELECT year, month, port, visits, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY visits DESC) AS rnk FROM port_months)
WHERE rnk <= 10""",
)

COUNTRY_NAMES = """country_names AS (
  SELECT country_code, min(country) AS country FROM location_codes
  WHERE country_code IS NOT NULL GROUP BY country_code)"""

TOP_ORIGINS_PER_PORT_SQL = sql_with(
    CURRENT_ARRIVALS,
    COUNTRY_NAMES,
    """origins AS (
  SELECT upper(trim(i94port)) AS port, CAST(i94res AS INTEGER) AS residence_code,
         sum(count) AS visits
  FROM current_arrivals WHERE i94port IS NOT NULL AND i94res IS NOT NULL GROUP BY 1, 2)""",
    """SELECT o.port, o.residence_code, n.country AS residence_country, o.visits,
       CAST(o.rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY port ORDER BY visits DESC) AS rnk FROM origins) o
LEFT JOIN country_names n ON n.country_code = o.residence_code
WHERE o.rnk <= 5""",
)

_CALENDAR_MONTHS = """calendar AS (
  SELECT p.port, m.month, coalesce(v.visits, 0.0) AS visits
  FROM (SELECT DISTINCT port FROM port_months) p CROSS JOIN months m
  LEFT JOIN (SELECT port, month, sum(visits) AS visits FROM port_months GROUP BY 1, 2) v
    ON v.port = p.port AND v.month = m.month)"""

PORT_SEASONALITY_INDEX_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_MONTHS,
    MONTHS,
    _CALENDAR_MONTHS,
    """SELECT port, month, visits, visits * 12 / sum(visits) OVER (PARTITION BY port) AS "index"
FROM calendar""",
)

VISITS_BY_PORT_MONTH_PIVOT_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_MONTHS,
    "SELECT port, "
    + ", ".join(
        f"sum(CASE WHEN month = {m} THEN visits ELSE 0.0 END) AS {name}"
        for m, name in zip(range(1, 13), MONTH_COLUMNS)
    )
    + ", sum(visits) AS total FROM port_months GROUP BY port",
)

_YEAR_MONTH_GRID = """grid AS (
  SELECT p.port, y.year, m.month, coalesce(v.visits, 0.0) AS visits
  FROM (SELECT DISTINCT port FROM port_months) p
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2016, 2018)) y
  CROSS JOIN months m
  LEFT JOIN port_months v ON v.port = p.port AND v.year = y.year AND v.month = m.month)"""

PORT_MONTH_OVER_MONTH_CHANGE_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_MONTHS,
    MONTHS,
    _YEAR_MONTH_GRID,
    """SELECT port, year, month, visits, prev_visits, visits - prev_visits AS change,
       CASE WHEN prev_visits <> 0 THEN (visits - prev_visits) / prev_visits END AS pct_change
FROM (SELECT *, lag(visits) OVER (PARTITION BY port ORDER BY year, month) AS prev_visits
      FROM grid)""",
)

PORT_YEAR_OVER_YEAR_CHANGE_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_MONTHS,
    MONTHS,
    _YEAR_MONTH_GRID,
    """SELECT port, month, visits_2016, visits_2017,
       CASE WHEN visits_2016 <> 0 THEN (visits_2017 - visits_2016) / visits_2016 END AS growth
FROM (SELECT port, month, sum(CASE WHEN year = 2016 THEN visits ELSE 0.0 END) AS visits_2016,
             sum(CASE WHEN year = 2017 THEN visits ELSE 0.0 END) AS visits_2017
      FROM grid GROUP BY port, month)""",
)

DAILY_ARRIVALS_CALENDAR_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT port, arrival_day, CAST(isodow(arrival_day) AS INTEGER) AS weekday, visits,
       departures_same_day
FROM (SELECT upper(trim(i94port)) AS port,
             DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_day, sum(count) AS visits,
             count(*) FILTER (WHERE depdate = arrdate) AS departures_same_day
      FROM current_arrivals GROUP BY 1, 2)""",
)

ROLLING_7DAY_PORT_ARRIVALS_SQL = sql_with(
    CURRENT_ARRIVALS,
    DAILY,
    """SELECT port, day, visits,
       sum(visits) OVER (PARTITION BY port ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7d
FROM day_grid""",
)

DETECT_ARRIVAL_SPIKES_SQL = sql_with(
    CURRENT_ARRIVALS,
    DAILY,
    """SELECT port, day, visits, s / n AS mean, (n * visits - s) / sqrt(n * q - s * s) AS z FROM (
  SELECT *, CAST(count(*) OVER w AS DOUBLE) AS n, sum(visits) OVER w AS s,
         sum(visits * visits) OVER w AS q
  FROM day_grid WINDOW w AS (PARTITION BY port, isodow(day)))
WHERE n * q - s * s > 0 AND n * visits - s > 0
  AND (n * visits - s) * (n * visits - s) >= 9 * (n * q - s * s)""",
)

AIRLINE_VOLUME_BY_PORT_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT port, airline, visits, flights, visits / sum(visits) OVER (PARTITION BY port) AS share
FROM (SELECT upper(trim(i94port)) AS port, airline, sum(count) AS visits,
             count(DISTINCT (fltno, arrdate))
               FILTER (WHERE fltno IS NOT NULL AND arrdate IS NOT NULL) AS flights
      FROM current_arrivals WHERE i94mode = 1 AND i94port IS NOT NULL GROUP BY 1, 2)""",
)

FLIGHT_ARRIVALS_PER_DAY_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT airline, fltno, DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_day,
       upper(trim(i94port)) AS port, count(*) AS passengers,
       count(DISTINCT i94res) AS residence_countries
FROM current_arrivals
WHERE airline IS NOT NULL AND fltno IS NOT NULL AND fltno <> 'UNKNOWN'
GROUP BY 1, 2, 3, 4""",
)

MODE_MIX_BY_PORT_SQL = sql_with(
    CURRENT_ARRIVALS,
    f"""SELECT port, mode, visits, visits / sum(visits) OVER (PARTITION BY port) AS share
FROM (SELECT upper(trim(a.i94port)) AS port, coalesce(m.mode, 'unknown') AS mode,
             sum(a.count) AS visits
      FROM current_arrivals a
      LEFT JOIN (SELECT travel_mode_code, min(mode) AS mode FROM travel_modes GROUP BY 1) m
        ON m.travel_mode_code = {code_text_sql('a.i94mode')}
      WHERE a.i94port IS NOT NULL GROUP BY 1, 2)""",
)
