"""Declared schemas for the raw inputs and the nine star tables.

Reading with a declared schema skips Spark's inference pass over the data and
fixes the types a job sees no matter what a file happens to contain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

D, S, I, L = T.DoubleType(), T.StringType(), T.IntegerType(), T.LongType()


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, ..."`` with simple type names.

    Built without a Spark session, so schemas can be imported anywhere.
    """
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw arrival records, field names as they land from the border system.
ARRIVALS = struct(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "entdepa string, entdepd string, matflag string, biryear double, dtaddto string, "
    "gender string, airline string, admnum double, fltno string, visatype string, "
    "landed_at timestamp_ntz"
)
ARRIVAL_COLUMNS = ARRIVALS.fieldNames()

LOCATION_CODES = struct(
    "location_code_id int, country_code int, country string, state_code string, "
    "city string, state string"
)
TRAVEL_MODES = struct("travel_mode_code string, mode string")
TRAVEL_PURPOSES = struct("travel_purpose_code string, travel_purpose string")
VISA_TYPES = struct("visa_code string, visa_category string, visa_travel_purpose string")
TEMPERATURE_READINGS = struct(
    "dt date, avg_temp double, avg_temp_uncertainty double, city string, "
    "country string, state string, month int"
)
CITY_DEMOGRAPHICS = struct(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_of_veterans int, "
    "foreign_born int, average_household_size double, state_code string, "
    "race string, count int"
)
AIRPORT_CODES = struct(
    "ident string, type string, name string, elevation_ft int, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

RAW_TABLES: dict[str, T.StructType] = {
    "arrivals": ARRIVALS,
    "location_codes": LOCATION_CODES,
    "travel_modes": TRAVEL_MODES,
    "travel_purposes": TRAVEL_PURPOSES,
    "visa_types": VISA_TYPES,
    "temperature_readings": TEMPERATURE_READINGS,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
}

# Raw arrival field -> staged (analytic) column name, in fact column order.
STAGE_RENAMES: dict[str, str] = {
    "cicid": "i94rec",
    "i94yr": "i94_year",
    "i94mon": "i94_month",
    "i94cit": "i94_citizenship",
    "i94res": "i94_residence",
    "i94port": "i94_port_of_entry",
    "arrdate": "arrival_date",
    "i94mode": "arrival_mode",
    "i94addr": "arrival_state",
    "depdate": "departure_date",
    "i94bir": "i94_age",
    "i94visa": "travel_purpose",
    "count": "count",
    "biryear": "birth_year",
    "gender": "gender",
    "visatype": "visa_type",
}
STAGED_ARRIVALS = T.StructType(
    [T.StructField(new, ARRIVALS[old].dataType) for old, new in STAGE_RENAMES.items()]
)
VISITS_FACT = T.StructType(
    STAGED_ARRIVALS.fields
    + [T.StructField("i94_residence_temp_id", L), T.StructField("i94_port_temp_id", L)]
)


@dataclass(frozen=True)
class TableSpec:
    """A star table: its typed schema, its required (NOT NULL) column and key.

    ``renames`` maps a field name found in the loaded files to the table column
    it fills; ``codes`` are text columns whose numeric values are stored as
    whole-number text ('101', not '101.0').
    """

    name: str
    schema: T.StructType
    required: str
    primary_key: str | None = None
    renames: dict[str, str] = field(default_factory=dict)
    codes: tuple[str, ...] = ()


# The nine warehouse tables. Measures are double (fractions are kept) and the
# fact's temperature references are bigint, like the dimension's id.
STAR_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "i94_visit_details_fact",
            struct(
                "i94rec int, i94_year int, i94_month int, i94_citizenship string, "
                "i94_residence string, i94_port_of_entry string, arrival_date double, "
                "arrival_mode int, arrival_state string, departure_date double, "
                "i94_age int, travel_purpose int, count int, birth_year int, "
                "gender string, visa_type string, residence_temp_id bigint, "
                "port_temp_id bigint"
            ),
            required="i94rec",
            primary_key="i94rec",
            codes=("i94_citizenship", "i94_residence"),
            renames={
                "i94_residence_temp_id": "residence_temp_id",
                "i94_port_temp_id": "port_temp_id",
            },
        ),
        TableSpec(
            "location_codes_dim",
            struct(
                "location_code_id int, country_code string, country string, "
                "state_code string, city string, state string"
            ),
            required="location_code_id",
            codes=("country_code",),
        ),
        TableSpec(
            "travel_mode_dim",
            struct("travel_mode_code string, mode string"),
            required="travel_mode_code",
            primary_key="travel_mode_code",
        ),
        TableSpec(
            "travel_purpose_dim",
            struct("travel_purpose_code string, travel_purpose string"),
            required="travel_purpose_code",
            primary_key="travel_purpose_code",
        ),
        TableSpec(
            "visa_type_codes_dim",
            struct("visa_code string, visa_category string, visa_travel_purpose string"),
            required="visa_code",
        ),
        TableSpec(
            "temperatures_dim",
            struct(
                "temperature_id bigint, temp_month int, i94_state_code string, "
                "i94_country_code string, temp_average double, stat_count bigint, "
                "temp_city string, temp_state string, temp_country string"
            ),
            required="temperature_id",
            primary_key="temperature_id",
        ),
        TableSpec(
            "state_demographics_dim",
            struct(
                "i94_state_code string, median_age double, male_population bigint, "
                "female_population bigint, total_population bigint, "
                "number_of_veterans bigint, foreign_born bigint, avg_hh_size double"
            ),
            required="i94_state_code",
            primary_key="i94_state_code",
        ),
        TableSpec(
            "ethnicity_by_state_dim",
            struct("i94_state_code string, race string, state string, count bigint"),
            required="race",
        ),
        TableSpec(
            "us_airports_size_dim",
            struct(
                "i94_port_code string, state_code string, type string, city string, "
                "ident string"
            ),
            required="i94_port_code",
            primary_key="i94_port_code",
        ),
    ]
}

# Staged visits converted to the fact's declared types (no temperature ids).
CONFORMED_ARRIVALS = TableSpec(
    "conformed_arrivals",
    T.StructType(STAR_TABLES["i94_visit_details_fact"].schema.fields[:16]),
    required="i94rec",
    codes=("i94_citizenship", "i94_residence"),
)
