"""How climate, season, demographics and airport size together relate to a port's visits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import broadcast_checked, materialize
from ..tables import RawTables
from . import star
from .demographics import port_access, state_figures
from .traffic import monthly_port_arrivals
from .visitors import port_states

INTERCEPT = "intercept"
MONTHS = [f"month_{m}" for m in range(2, 13)]
FACTORS = ["port_temperature", "log_population", "foreign_born_share", "large_airport", *MONTHS]


def port_month_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Log visits (``outcome``) and the ``FACTORS`` of every port and month where all are known."""
    t = RawTables(spark, folder)
    temperatures = star.temperature_rows(t.temperature_readings, t.location_codes)
    figures = state_figures(t).where("total_population > 0 and foreign_born is not null").select(
        F.col("state").alias("port_state"),
        F.log("total_population").alias("log_population"),
        (F.col("foreign_born") / F.col("total_population")).alias("foreign_born_share"),
    )
    access = port_access(star.airports_dim(t.airport_codes, t.location_codes))
    large = access.where("access = 'large'").select(F.col("i94_port_code").alias("state_code"), F.lit(1.0).alias("large"))
    climate = star.average_lookups(temperatures)[1].where("temp_average is not null")
    months = monthly_port_arrivals(spark, folder).where("visits > 0").withColumnRenamed("port", "state_code")
    joined = (
        months.join(broadcast_checked(port_states(t.location_codes), what="port states"), "state_code")
        .join(broadcast_checked(figures, what="state figures"), "port_state")
        .join(climate, (F.col("i94_state_code") == F.col("state_code")) & (F.col("temp_month") == F.col("month")))
        .join(broadcast_checked(large, what="large airports"), "state_code", "left")
    )
    return joined.select(
        F.log("visits").alias("outcome"),
        F.col("temp_average").alias("port_temperature"),
        "log_population",
        "foreign_born_share",
        F.coalesce("large", F.lit(0.0)).alias("large_airport"),
        *[(F.col("month") == int(name.removeprefix("month_"))).cast("double").alias(name) for name in MONTHS],
    )


def least_squares(rows: DataFrame, outcome: str, factors: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``outcome`` on an intercept and ``factors``, none of them NULL.

    One row per factor: ``factor``, ``coefficient``, ``observations`` and ``r_squared``. A
    factor that does not vary is left out, with a NULL coefficient; so are all without
    rows. ``r_squared`` is NULL if the outcome does not vary. Spark sums up products of the
    columns' distances from their means, so only one number for each pair of columns
    reaches the driver, and large values lose no digits.
    """
    columns = [outcome, *factors]
    first = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.min(c) != F.max(c) for c in columns]).first()
    n, means, varies = first[0], first[1 : len(columns) + 1], first[len(columns) + 1 :]
    kept = [i for i in range(1, len(columns)) if n and varies[i]]
    coefficients: dict[str, float] = {}
    r_squared = None
    if n:
        used = [0, *kept]
        apart = [F.col(columns[i]) - F.lit(float(means[i])) for i in used]
        pairs = [(i, j) for i in range(len(used)) for j in range(i, len(used))]
        sums = np.zeros((len(used), len(used)))
        for (i, j), total in zip(pairs, rows.agg(*[F.sum(apart[i] * apart[j]) for i, j in pairs]).first()):
            sums[i, j] = sums[j, i] = total
        # Scaled to equal spread, so that the rank does not depend on units.
        spread = np.sqrt(np.diag(sums))
        scaled = np.linalg.lstsq(sums[1:, 1:] / np.outer(spread[1:], spread[1:]), sums[1:, 0] / spread[1:], rcond=1e-12)[0]
        slopes = scaled / spread[1:]
        coefficients = {columns[i]: float(s) for i, s in zip(kept, slopes)}
        coefficients[INTERCEPT] = float(means[0] - sum(s * means[i] for i, s in zip(kept, slopes)))
        r_squared = float(slopes @ sums[1:, 0] / sums[0, 0]) if varies[0] else None
    found = [(name, coefficients.get(name), n, r_squared) for name in [INTERCEPT, *factors]]
    return rows.sparkSession.createDataFrame(found, "factor string, coefficient double, observations bigint, r_squared double")


def visit_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What a port's monthly visits go along with, all factors taken together."""
    return least_squares(materialize(port_month_factors(spark, folder)), "outcome", FACTORS)
