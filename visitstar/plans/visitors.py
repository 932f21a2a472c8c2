"""Visitor mix analytics: who arrives, why, for how long, and from where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import age_band, arrival_day, clean_text, code_text, decade_age_band, season
from ..operators import broadcast_checked, current_records
from ..tables import RawTables
from .sql_common import CURRENT_ARRIVALS, code_text as code_text_sql, sql_with
from .traffic import COUNTRY_NAMES, country_names


def _share(partition: list[str]):
    return F.col("visits") / F.sum("visits").over(Window.partitionBy(*partition))


def _label(codes: DataFrame, code: str, label: str, what: str) -> DataFrame:
    """A code table reduced to one label per code (the smallest) and size-checked."""
    one = codes.groupBy(code).agg(F.min(label).alias(label))
    return broadcast_checked(one, what=what)


def purpose_labels(t: RawTables) -> DataFrame:
    return _label(t.travel_purposes, "travel_purpose_code", "travel_purpose", "travel purposes")


def mode_labels(t: RawTables) -> DataFrame:
    return _label(t.travel_modes, "travel_mode_code", "mode", "travel modes")


def visits_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Visits by residence country, visa category, purpose, mode, age band and gender."""
    t = RawTables(spark, folder)
    r = current_records(t.arrivals, through="visatype")
    names = broadcast_checked(country_names(t.location_codes), what="country names")
    visas = _label(t.visa_types, "visa_code", "visa_category", "visa types")
    j = (
        r.join(names, r["i94res"] == names["country_code"], "left")
        .join(visas, r["visatype"] == visas["visa_code"], "left")
        .join(purpose_labels(t), code_text(r["i94visa"]) == F.col("travel_purpose_code"), "left")
        .join(mode_labels(t), code_text(r["i94mode"]) == F.col("travel_mode_code"), "left")
    )
    return j.groupBy(
        F.col("country").alias("residence_country"),
        "visa_category",
        "travel_purpose",
        "mode",
        age_band("i94bir").alias("age_band"),
        "gender",
    ).agg(F.sum("count").alias("visits"))


def _with_purpose(t: RawTables) -> DataFrame:
    r = current_records(t.arrivals, through="count")
    p = purpose_labels(t)
    return r.join(p, code_text(r["i94visa"]) == p["travel_purpose_code"], "left").withColumnRenamed(
        "travel_purpose", "purpose"
    )


def age_band_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-year age profile of visitors for each travel purpose."""
    r = _with_purpose(RawTables(spark, folder))
    a = r.groupBy("purpose", decade_age_band("i94bir").alias("age_band")).agg(
        F.sum("count").alias("visits")
    )
    return a.select("purpose", "age_band", "visits", _share(["purpose"]).alias("share"))


def purpose_mix_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Travel purpose mix per year and season."""
    r = _with_purpose(RawTables(spark, folder))
    a = r.groupBy(
        F.col("i94yr").cast("int").alias("year"), season("i94mon").alias("season"), "purpose"
    ).agg(F.sum("count").alias("visits"))
    return a.select("year", "season", "purpose", "visits", _share(["year", "season"]).alias("share"))


def gender_mix_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Gender composition of visitors per country of citizenship."""
    t = RawTables(spark, folder)
    r = current_records(t.arrivals, through="gender").where(F.col("i94cit").isNotNull())
    g = clean_text("gender")

    def visits_where(cond):
        return F.sum(F.when(cond, F.col("count")).otherwise(0.0))

    a = r.groupBy(F.col("i94cit").cast("int").alias("citizenship_code")).agg(
        F.sum("count").alias("visits"),
        visits_where(g == "F").alias("female"),
        visits_where(g == "M").alias("male"),
        visits_where(g.isNotNull() & ~g.isin("F", "M")).alias("other"),
        visits_where(g.isNull()).alias("unknown"),
    )
    names = broadcast_checked(country_names(t.location_codes), what="country names")
    j = a.join(names, a["citizenship_code"] == names["country_code"], "left")
    fm = F.col("female") + F.col("male")
    return j.select(
        "citizenship_code",
        "country",
        "visits",
        "female",
        "male",
        "other",
        "unknown",
        F.when(fm != 0, F.col("female") / fm).alias("female_share"),
    )


def stays(records: DataFrame) -> DataFrame:
    """Records with ``stay`` = departure minus arrival day, NULL when unknown or negative."""
    stay = F.col("depdate") - F.col("arrdate")
    return records.withColumn("stay", F.when(stay >= 0, stay))


def stay_length_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Length-of-stay distribution per visa type: mean, lower median, 90th percentile, max.

    The exact percentiles keep one counter per distinct stay length (whole
    days), so their memory is bounded by the range of stays, not by visits.
    """
    r = stays(current_records(RawTables(spark, folder).arrivals, through="visatype"))
    return r.groupBy(clean_text("visatype").alias("visatype")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("stay").alias("with_stay"),
        F.avg("stay").alias("mean_stay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").alias("median_stay"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY stay)").alias("p90_stay"),
        F.max("stay").alias("max_stay"),
    )


def admitted_until() -> F.Column:
    """The admitted-until date (``dtaddto``, mmddyyyy); NULL for 'D/S' or unreadable text."""
    return F.try_to_timestamp(F.col("dtaddto"), F.lit("MMddyyyy")).cast("date")


def overstay_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Per visa type, visitors who departed after their admitted-until date.

    Over current records: records, with_admit_date (a readable admitted-until
    date), departed_with_date (that and a departure), overstays (departure
    day after the admitted-until date), and the mean and longest overstay in
    days among overstays.
    """
    r = current_records(RawTables(spark, folder).arrivals, through="visatype")
    until = admitted_until()
    late = F.datediff(arrival_day("depdate"), until)
    over = F.when(late > 0, late)
    return r.groupBy(clean_text("visatype").alias("visatype")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(until).alias("with_admit_date"),
        F.count_if(F.col("depdate").isNotNull() & until.isNotNull()).alias("departed_with_date"),
        F.count(over).alias("overstays"),
        F.avg(over).alias("mean_overstay_days"),
        F.max(over).cast("long").alias("max_overstay_days"),
    )


def visa_post_origin_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which visa-issuing posts serve visitors from each country of residence."""
    r = current_records(RawTables(spark, folder).arrivals, through="visapost").where(
        F.col("visapost").isNotNull() & F.col("i94res").isNotNull()
    )
    a = r.groupBy(F.col("i94res").cast("int").alias("residence_code"), "visapost").agg(
        F.sum("count").alias("visits")
    )
    return a.select("residence_code", "visapost", "visits", _share(["residence_code"]).alias("share"))


def port_states(locations: DataFrame) -> DataFrame:
    """One state per US port code (the smallest, should a code repeat)."""
    return (
        locations.where(F.col("country") == "United States")
        .where(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.min("state").alias("port_state"))
    )


def address_state_vs_port_state(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors entering through a port outside the state they give as their address."""
    t = RawTables(spark, folder)
    ports = broadcast_checked(port_states(t.location_codes), what="port states")
    known_states = broadcast_checked(
        port_states(t.location_codes).select(F.col("port_state").alias("addr_state")).distinct(),
        what="states",
    )
    r = current_records(t.arrivals, through="count")
    j = r.join(ports, r["i94port"] == ports["state_code"], "inner").withColumn(
        "addr", clean_text("i94addr")
    )
    j = j.join(known_states, j["addr"] == known_states["addr_state"], "left")

    def visits_where(cond):
        return F.sum(F.when(cond, F.col("count")).otherwise(0.0))

    same = F.col("addr") == F.col("port_state")
    other = F.col("addr_state").isNotNull() & (F.col("addr") != F.col("port_state"))
    a = j.groupBy("port_state").agg(
        F.sum("count").alias("visits"),
        visits_where(same).alias("same_state"),
        visits_where(other).alias("other_state"),
        visits_where(~F.coalesce(same, F.lit(False)) & ~F.coalesce(other, F.lit(False))).alias(
            "unknown_addr"
        ),
    )
    known = F.col("same_state") + F.col("other_state")
    return a.withColumn("out_of_state_share", F.when(known != 0, F.col("other_state") / known))


def visits_cube_purpose_mode_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with every subtotal over purpose, mode and visa type (a cube).

    ``grouping_id`` is 4 when purpose is rolled up, plus 2 for mode, plus 1
    for visa type, so a NULL value that is not rolled up stays distinct from
    a subtotal.
    """
    r = current_records(RawTables(spark, folder).arrivals, through="visatype").select(
        F.col("i94visa").cast("int").alias("purpose"),
        F.col("i94mode").cast("int").alias("mode"),
        clean_text("visatype").alias("visatype"),
        "count",
    )
    return r.cube("purpose", "mode", "visatype").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("count").alias("visits")
    ).select("purpose", "mode", "visatype", "grouping_id", "visits")


# ---------------------------------------------------------------- reference SQL
LABELS = """purposes AS (SELECT travel_purpose_code, min(travel_purpose) AS travel_purpose
             FROM travel_purposes GROUP BY 1),
modes AS (SELECT travel_mode_code, min(mode) AS mode FROM travel_modes GROUP BY 1),
visas AS (SELECT visa_code, min(visa_category) AS visa_category FROM visa_types GROUP BY 1)"""

_DECADE_BAND = """CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN i94bir >= 90 THEN '90+'
     ELSE CAST(CAST(floor(i94bir / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
          || CAST(CAST(floor(i94bir / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END"""

VISITS_BY_PROFILE_SQL = sql_with(
    CURRENT_ARRIVALS,
    COUNTRY_NAMES,
    LABELS,
    f"""SELECT n.country AS residence_country, v.visa_category, p.travel_purpose, m.mode,
       CASE WHEN a.i94bir IS NULL OR a.i94bir < 0 THEN 'unknown' WHEN a.i94bir < 18 THEN '0-17'
            WHEN a.i94bir < 35 THEN '18-34' WHEN a.i94bir < 55 THEN '35-54' ELSE '55+' END
         AS age_band,
       a.gender, sum(a.count) AS visits
FROM current_arrivals a
LEFT JOIN country_names n ON n.country_code = a.i94res
LEFT JOIN visas v ON v.visa_code = a.visatype
LEFT JOIN purposes p ON p.travel_purpose_code = {code_text_sql('a.i94visa')}
LEFT JOIN modes m ON m.travel_mode_code = {code_text_sql('a.i94mode')}
GROUP BY 1, 2, 3, 4, 5, 6""",
)

_WITH_PURPOSE = f"""with_purpose AS (
  SELECT a.*, p.travel_purpose AS purpose FROM current_arrivals a
  LEFT JOIN purposes p ON p.travel_purpose_code = {code_text_sql('a.i94visa')})"""

AGE_BAND_BY_PURPOSE_SQL = sql_with(
    CURRENT_ARRIVALS,
    LABELS,
    _WITH_PURPOSE,
    f"""SELECT purpose, age_band, visits, visits / sum(visits) OVER (PARTITION BY purpose) AS share
FROM (SELECT purpose, {_DECADE_BAND} AS age_band, sum(count) AS visits
      FROM with_purpose GROUP BY 1, 2)""",
)

PURPOSE_MIX_BY_SEASON_SQL = sql_with(
    CURRENT_ARRIVALS,
    LABELS,
    _WITH_PURPOSE,
    """SELECT year, season, purpose, visits,
       visits / sum(visits) OVER (PARTITION BY year, season) AS share
FROM (SELECT CAST(i94yr AS INTEGER) AS year,
             CASE WHEN i94mon IN (12, 1, 2) THEN 'winter' WHEN i94mon IN (3, 4, 5) THEN 'spring'
                  WHEN i94mon IN (6, 7, 8) THEN 'summer' WHEN i94mon IN (9, 10, 11) THEN 'autumn'
             END AS season, purpose, sum(count) AS visits
      FROM with_purpose GROUP BY 1, 2, 3)""",
)

GENDER_MIX_BY_ORIGIN_SQL = sql_with(
    CURRENT_ARRIVALS,
    COUNTRY_NAMES,
    """g AS (
  SELECT CAST(i94cit AS INTEGER) AS citizenship_code, sum(count) AS visits,
         sum(CASE WHEN upper(trim(gender)) = 'F' THEN count ELSE 0.0 END) AS female,
         sum(CASE WHEN upper(trim(gender)) = 'M' THEN count ELSE 0.0 END) AS male,
         sum(CASE WHEN upper(trim(gender)) NOT IN ('F', 'M') THEN count ELSE 0.0 END) AS other,
         sum(CASE WHEN gender IS NULL THEN count ELSE 0.0 END) AS unknown
  FROM current_arrivals WHERE i94cit IS NOT NULL GROUP BY 1)""",
    """SELECT g.citizenship_code, n.country, g.visits, g.female, g.male, g.other, g.unknown,
       CASE WHEN g.female + g.male <> 0 THEN g.female / (g.female + g.male) END AS female_share
FROM g LEFT JOIN country_names n ON n.country_code = g.citizenship_code""",
)

STAY_LENGTH_BY_VISA_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT upper(trim(visatype)) AS visatype, count(*) AS records, count(stay) AS with_stay,
       avg(stay) AS mean_stay, quantile_disc(stay, 0.5) AS median_stay,
       quantile_disc(stay, 0.9) AS p90_stay, max(stay) AS max_stay
FROM (SELECT *, CASE WHEN depdate - arrdate >= 0 THEN depdate - arrdate END AS stay
      FROM current_arrivals)
GROUP BY 1""",
)

VISA_POST_ORIGIN_MIX_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT residence_code, visapost, visits,
       visits / sum(visits) OVER (PARTITION BY residence_code) AS share
FROM (SELECT CAST(i94res AS INTEGER) AS residence_code, visapost, sum(count) AS visits
      FROM current_arrivals WHERE visapost IS NOT NULL AND i94res IS NOT NULL GROUP BY 1, 2)""",
)

PORT_STATES = """port_states AS (
  SELECT state_code, min(state) AS port_state FROM location_codes
  WHERE country = 'United States' AND state_code IS NOT NULL GROUP BY state_code)"""

ADDRESS_STATE_VS_PORT_STATE_SQL = sql_with(
    CURRENT_ARRIVALS,
    PORT_STATES,
    """j AS (
  SELECT p.port_state, a.count, upper(trim(a.i94addr)) AS addr,
         upper(trim(a.i94addr)) IN (SELECT port_state FROM port_states WHERE port_state IS NOT NULL)
           AS addr_known
  FROM current_arrivals a JOIN port_states p ON p.state_code = a.i94port),
s AS (
  SELECT port_state, sum(count) AS visits,
         sum(CASE WHEN addr = port_state THEN count ELSE 0.0 END) AS same_state,
         sum(CASE WHEN addr_known AND addr <> port_state THEN count ELSE 0.0 END) AS other_state,
         sum(CASE WHEN (addr = port_state) IS NOT TRUE
                   AND (addr_known AND addr <> port_state) IS NOT TRUE THEN count ELSE 0.0 END)
           AS unknown_addr
  FROM j GROUP BY port_state)""",
    """SELECT *, CASE WHEN same_state + other_state <> 0
                 THEN other_state / (same_state + other_state) END AS out_of_state_share
FROM s""",
)

VISITS_CUBE_PURPOSE_MODE_VISA_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT purpose, mode, visatype, CAST(GROUPING(purpose, mode, visatype) AS INTEGER) AS grouping_id,
       sum(count) AS visits
FROM (SELECT CAST(i94visa AS INTEGER) AS purpose, CAST(i94mode AS INTEGER) AS mode,
             upper(trim(visatype)) AS visatype, count FROM current_arrivals)
GROUP BY CUBE (purpose, mode, visatype)""",
)

OVERSTAY_BY_VISA_SQL = sql_with(
    CURRENT_ARRIVALS,
    """SELECT upper(trim(visatype)) AS visatype, count(*) AS records,
       count(until) AS with_admit_date,
       count(*) FILTER (WHERE depdate IS NOT NULL AND until IS NOT NULL) AS departed_with_date,
       count(*) FILTER (WHERE late > 0) AS overstays,
       avg(late) FILTER (WHERE late > 0) AS mean_overstay_days,
       CAST(max(late) FILTER (WHERE late > 0) AS BIGINT) AS max_overstay_days
FROM (SELECT *, (DATE '1960-01-01' + CAST(depdate AS INTEGER)) - until AS late
      FROM (SELECT *, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until
            FROM current_arrivals))
GROUP BY 1""",
)
