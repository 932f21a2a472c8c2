"""Builders of the star schema: staged visits, dimensions and the visits fact.

Each builder takes and returns DataFrames; reading and writing stay outside
(see ``visitstar.plans.build``). Defaults keep the warehouse's established
rules (state sums, fan-out joins on state and country); corrections are named
options.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import clean_text, code_text, region_to_state
from ..operators import broadcast_checked, left_join_row_count, lookup, split_by_predicate, stable_row_ids

UNITED_STATES = "United States"

# Airport types the airports dimension leaves out (NULL types are dropped too).
EXCLUDED_AIRPORT_TYPES = ("closed", "heliport", "seaplane_base")


# ---------------------------------------------------------------- staging
def stage_visits(raw_arrivals: DataFrame) -> DataFrame:
    """Select the sixteen fact fields of raw arrivals under their analytic names.

    No filter, cast or deduplication: one output row per input row.
    """
    return raw_arrivals.select(
        *[F.col(old).alias(new) for old, new in schemas.STAGE_RENAMES.items()]
    )


def split_locations(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split location codes into (countries, ports).

    Ports are rows whose country is exactly 'United States'; every other
    non-NULL country is a country row. A NULL country is in neither.
    """
    ports, countries = split_by_predicate(locations, F.col("country") == UNITED_STATES)
    return countries, ports


def split_locations_labelled(locations: DataFrame) -> DataFrame:
    """Both sides of ``split_locations`` in one relation with a ``side`` column."""
    return locations.where(F.col("country").isNotNull()).select(
        F.when(F.col("country") == UNITED_STATES, "port").otherwise("country").alias("side"),
        *locations.columns,
    )


def ports_of(locations: DataFrame) -> DataFrame:
    return split_locations(locations)[1]


def countries_of(locations: DataFrame) -> DataFrame:
    return split_locations(locations)[0]


# ---------------------------------------------------------------- temperatures
TEMPERATURE_NATURAL_KEY = ("country", "state", "month", "p_loc_id", "c_loc_id")


def temperature_rows(
    readings: DataFrame, locations: DataFrame, match_country: bool = False
) -> DataFrame:
    """The temperature dimension's rows before ids, with their natural key.

    Readings are averaged per (country, state, month) as stored; the count
    includes NULL readings. Each group is copied to every port whose state
    equals the reading's state (country ignored unless ``match_country``),
    and the reading's country name is matched to a non-US country code.
    The natural key is (reading country, reading state, month, port
    location id, country location id).
    """
    groups = readings.groupBy("country", "state", "month").agg(
        F.avg("avg_temp").alias("temp_average"),
        F.count(F.lit(1)).alias("stat_count"),
    )
    ports = broadcast_checked(
        ports_of(locations).select(
            F.col("state").alias("p_state"),
            F.col("state_code").alias("p_state_code"),
            F.col("city").alias("p_city"),
            F.col("location_code_id").alias("p_loc_id"),
        ),
        what="ports",
    )
    cond = groups["state"] == ports["p_state"]
    if match_country:
        cond = cond & (groups["country"] == F.lit(UNITED_STATES))
    with_ports = groups.join(ports, cond, "left")
    countries = broadcast_checked(
        countries_of(locations).select(
            F.col("country").alias("c_country"),
            code_text(F.col("country_code")).alias("c_code"),
            F.col("location_code_id").alias("c_loc_id"),
        ),
        what="countries",
    )
    both = with_ports.join(countries, with_ports["country"] == countries["c_country"], "left")
    return both.select(
        *TEMPERATURE_NATURAL_KEY,
        F.col("month").alias("temp_month"),
        F.col("p_state_code").alias("i94_state_code"),
        F.col("c_code").alias("i94_country_code"),
        "temp_average",
        "stat_count",
        F.col("p_city").alias("temp_city"),
        F.col("p_state").alias("temp_state"),
        F.col("country").alias("temp_country"),
    )


TEMPERATURE_COLUMNS = (
    "temperature_id",
    "temp_month",
    "i94_state_code",
    "i94_country_code",
    "temp_average",
    "stat_count",
    "temp_city",
    "temp_state",
    "temp_country",
)


def temperatures_dim(
    readings: DataFrame, locations: DataFrame, match_country: bool = False
) -> DataFrame:
    """Monthly climate per port and per foreign subdivision, with stable ids.

    ``temperature_id`` is the 0-based rank of the natural key (reading
    country, reading state, month, port location id, country location id;
    ascending, NULLs first); it never depends on partitioning, so a fact
    built later refers to the ids of the stored dimension.
    """
    rows = temperature_rows(readings, locations, match_country)
    order = [F.col(c).asc_nulls_first() for c in TEMPERATURE_NATURAL_KEY]
    return stable_row_ids(rows, order, id_col="temperature_id").select(*TEMPERATURE_COLUMNS)


# ---------------------------------------------------------------- demographics
def _attach_ports(by_state: DataFrame, locations: DataFrame) -> DataFrame:
    ports = broadcast_checked(
        ports_of(locations).select(
            F.col("state").alias("__p_state"), F.col("state_code").alias("i94_state_code")
        ),
        what="ports",
    )
    joined = by_state.join(ports, by_state["state"] == ports["__p_state"], "left")
    return joined.drop("__p_state")


def ethnicity_dim(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per (state, race): mean median age and household size, summed count; every port."""
    by_state = demographics.groupBy("state_code", "race").agg(
        F.avg("median_age").alias("median_age"),
        F.avg("average_household_size").alias("avg_hh_size"),
        F.sum("count").cast("long").alias("count"),
    )
    by_state = by_state.select(
        F.col("state_code").alias("state"), "race", "median_age", "avg_hh_size", "count"
    )
    return _attach_ports(by_state, locations)


POPULATION_COLUMNS = (
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
)


def state_demographics_dim(
    demographics: DataFrame,
    locations: DataFrame,
    median_age: str = "sum",
    one_row_per_city: bool = False,
) -> DataFrame:
    """One row per state and port with population totals.

    By default every input row counts (race rows repeat their city's totals)
    and ``median_age`` is a sum, the warehouse's established figure. With
    ``one_row_per_city`` each (city, state_code) first collapses to one row
    (the maximum of each measure), and ``median_age='avg'`` averages it.
    """
    measures = ("median_age", *POPULATION_COLUMNS, "average_household_size")
    rows = demographics
    if one_row_per_city:
        rows = demographics.groupBy("city", "state_code").agg(
            *[F.max(m).alias(m) for m in measures]
        )
    age = F.sum("median_age") if median_age == "sum" else F.avg("median_age")
    by_state = rows.groupBy("state_code").agg(
        age.cast("double").alias("median_age"),
        *[F.sum(c).cast("long").alias(c) for c in POPULATION_COLUMNS],
        F.avg("average_household_size").alias("avg_hh_size"),
    )
    by_state = by_state.select(
        F.col("state_code").alias("state"),
        "median_age",
        *POPULATION_COLUMNS,
        "avg_hh_size",
    )
    return _attach_ports(by_state, locations)


# ---------------------------------------------------------------- airports
def airports_dim(
    airports: DataFrame,
    locations: DataFrame,
    excluded_types: tuple[str, ...] = EXCLUDED_AIRPORT_TYPES,
    ignore_case: bool = False,
) -> DataFrame:
    """US airports in a port city, minus excluded and NULL types.

    The airport's state (characters 4-5 of ``iso_region``) and municipality
    must equal a port's state and city exactly (or after trimming and
    upper-casing with ``ignore_case``). An airport serving two ports gives
    two rows.
    """
    us = airports.where(F.col("iso_country") == "US").select(
        "ident", "type", "municipality", region_to_state("iso_region").alias("state_code")
    )
    ports = ports_of(locations).select(
        F.col("state").alias("__p_state"),
        F.col("city").alias("__p_city"),
        F.col("state_code").alias("i94_port_code"),
    )
    def key(c: Column) -> Column:
        return clean_text(c) if ignore_case else c

    ports = broadcast_checked(ports, what="ports")
    matched = us.join(
        ports,
        (key(us["state_code"]) == key(ports["__p_state"]))
        & (key(us["municipality"]) == key(ports["__p_city"])),
        "inner",
    )
    if excluded_types is not None:
        matched = matched.where(~F.col("type").isin(list(excluded_types)))
    return matched.select(
        "ident", "type", F.col("municipality").alias("city"), "state_code", "i94_port_code"
    )


# ---------------------------------------------------------------- visits fact
def one_row_per_key(dim: DataFrame, key: list[str]) -> DataFrame:
    """Reduce temperature rows to one per key: highest stat_count, then lowest id.

    A partial aggregate: each task keeps its best row per key before the
    shuffle, so hot keys cost nothing extra.
    """
    best = F.max(
        F.struct(
            F.col("stat_count"),
            (-F.col("temperature_id")).alias("neg_id"),
            F.col("temp_average"),
        )
    )
    return (
        dim.groupBy(*key)
        .agg(best.alias("__best"))
        .select(
            *key,
            (-F.col("__best.neg_id")).alias("temperature_id"),
            F.col("__best.temp_average").alias("temp_average"),
        )
    )


def visits_fact_row_count(staged: DataFrame, temperatures: DataFrame) -> DataFrame:
    """The number of rows of ``visits_fact``, whose ids ``temperatures`` need not have."""
    residence = temperatures.where(F.col("i94_country_code").isNotNull())
    port = temperatures.where(F.col("i94_state_code").isNotNull())
    return left_join_row_count(
        staged,
        [
            (residence, [(code_text("i94_residence"), "i94_country_code"), ("i94_month", "temp_month")]),
            (port, [("i94_port_of_entry", "i94_state_code"), ("i94_month", "temp_month")]),
        ],
    )


def averages_by_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """One temperature row per key from id-less rows: highest stat_count, then smallest natural key.

    The natural key orders rows exactly as their ids would, so this picks
    the same row as the id-based reduction without computing ids.
    """
    best = F.min(
        F.struct(
            (-F.col("stat_count")).alias("neg_count"),
            *[F.col(c) for c in TEMPERATURE_NATURAL_KEY],
            F.col("temp_average"),
        )
    )
    return rows.groupBy(*key).agg(best.alias("__best")).select(
        *key, F.col("__best.temp_average").alias("temp_average")
    )


def average_lookups(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Residence and port lookups of one temperature average per key (size-checked)."""
    residence = averages_by_key(
        rows.where(F.col("i94_country_code").isNotNull()), ["i94_country_code", "temp_month"]
    )
    port = averages_by_key(
        rows.where(F.col("i94_state_code").isNotNull() & (F.col("temp_country") == UNITED_STATES)),
        ["i94_state_code", "temp_month"],
    )
    return (
        broadcast_checked(residence, what="residence temperatures"),
        broadcast_checked(port, what="port temperatures"),
    )


def temperature_lookups(
    temperatures: DataFrame, one_row_per_visit: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The residence and port lookup sides of the temperature dimension.

    Residence rows are keyed by (i94_country_code, temp_month), port rows by
    (i94_state_code, temp_month). With ``one_row_per_visit`` each keeps one
    row per key (highest ``stat_count``, ties to the lowest id) and the port
    side only uses US readings.
    """
    cols = ["temperature_id", "temp_average"]
    residence = temperatures.where(F.col("i94_country_code").isNotNull()).select(
        "i94_country_code", "temp_month", "stat_count", *cols
    )
    port = temperatures.where(F.col("i94_state_code").isNotNull()).select(
        "i94_state_code", "temp_month", "stat_count", "temp_country", *cols
    )
    if one_row_per_visit:
        residence = one_row_per_key(residence, ["i94_country_code", "temp_month"])
        port = one_row_per_key(
            port.where(F.col("temp_country") == UNITED_STATES), ["i94_state_code", "temp_month"]
        )
    residence = broadcast_checked(
        residence.select("i94_country_code", "temp_month", *cols), what="residence temperatures"
    )
    port = broadcast_checked(
        port.select("i94_state_code", "temp_month", *cols), what="port temperatures"
    )
    return residence, port


def visits_fact(
    staged: DataFrame,
    temperatures: DataFrame,
    one_row_per_visit: bool = False,
    with_averages: bool = False,
) -> DataFrame:
    """Staged visits plus residence and port temperature ids.

    The residence id matches the visitor's country code (as whole-number
    text) and month, the port id the port code and month; NULL never
    matches. By default a visit repeats once per matching dimension row, as
    in the warehouse's established fact. With ``one_row_per_visit`` each lookup first
    reduces to one row per key, so every staged row appears exactly once.
    ``with_averages`` also copies both rows' ``temp_average``. The dimension
    is small (places x months x ports) and is broadcast after a size check,
    so the fact side is never shuffled; pass a stored or materialised
    dimension so it is computed once.
    """
    residence, port = temperature_lookups(temperatures, one_row_per_visit)
    res_take = {"temperature_id": "i94_residence_temp_id"}
    port_take = {"temperature_id": "i94_port_temp_id"}
    if with_averages:
        res_take["temp_average"] = "residence_temp_average"
        port_take["temp_average"] = "port_temp_average"
    fact = lookup(
        staged,
        residence,
        on=[(code_text("i94_residence"), "i94_country_code"), ("i94_month", "temp_month")],
        take=res_take,
    )
    return lookup(
        fact,
        port,
        on=[("i94_port_of_entry", "i94_state_code"), ("i94_month", "temp_month")],
        take=port_take,
    )
