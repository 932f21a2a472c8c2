"""A stored climate dimension whose ids outlive new readings.

Facts refer to climate rows by ``temperature_id``. The store remembers which id every
row's natural key has, so a refresh with new readings keeps the ids that stored visits
use, numbers new rows on from the highest id ever given, and never gives an id to
another row, not even after its readings are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import materialize, stable_row_ids
from ..schemas import TableSpec, struct
from . import star, warehouse

KEY = star.TEMPERATURE_NATURAL_KEY
STORED_TEMPERATURES = TableSpec(
    "stored_temperatures",
    struct(
        "country string, state string, month int, p_loc_id int, c_loc_id int, temperature_id bigint, "
        "temp_month int, i94_state_code string, i94_country_code string, temp_average double, stat_count bigint, "
        "temp_city string, temp_state string, temp_country string, change string"
    ),
    required="temperature_id",
    primary_key="temperature_id",
)
# ``change`` of rows without readings: only their id is remembered.
GONE = "gone"


def stored_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """The stored dimension as of its last refresh, with what that refresh did to each row."""
    rows = warehouse.read_table(spark, root, STORED_TEMPERATURES)
    return rows.where(F.col("change") != GONE).select(*star.TEMPERATURE_COLUMNS, "change")


def refresh_temperatures(spark: SparkSession, readings: DataFrame, locations: DataFrame, root: str) -> DataFrame:
    """Bring the dimension stored under ``root`` up to date with ``readings``.

    ``readings`` are all readings, not only new ones. The result is written as a new
    version and published once it is complete; until then readers see the old one.
    ``change`` says whether a row is 'new', 'updated' (its number of readings differs)
    or the 'same'. Returns the stored dimension.
    """
    warehouse.create_table(spark, root, STORED_TEMPERATURES)
    known = warehouse.read_table(spark, root, STORED_TEMPERATURES).alias("k")
    rows = materialize(star.temperature_rows(readings, locations)).alias("r")
    same_key = [F.col(f"k.{c}").eqNullSafe(F.col(f"r.{c}")) for c in KEY]
    highest = known.agg(F.max("temperature_id")).first()[0]
    first_new = 0 if highest is None else highest + 1

    change = F.when(F.col("k.change") == GONE, "new").when(F.col("k.stat_count") == F.col("r.stat_count"), "same").otherwise("updated")
    kept = rows.join(known, same_key).select("r.*", "k.temperature_id", change.alias("change"))
    order = [F.col(c).asc_nulls_first() for c in KEY]
    new = stable_row_ids(rows.join(known, same_key, "left_anti"), order, id_col="place").select(
        "*", (F.col("place") + first_new).alias("temperature_id"), F.lit("new").alias("change")
    )
    gone = known.join(rows, same_key, "left_anti").withColumn("change", F.lit(GONE))
    refreshed = kept.unionByName(new.drop("place")).unionByName(gone)
    version, staged = warehouse.stage_version(spark, root, STORED_TEMPERATURES, refreshed)
    warehouse.publish(spark, root, STORED_TEMPERATURES, version, staged.count())
    return stored_temperatures(spark, root)
