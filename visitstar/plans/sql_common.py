"""Common table expressions shared by the reference SQL of the queries.

The reference SQL restates in plain DuckDB what a query returns, over views
named like the raw tables, and tests compare each Spark query with it.
"""

from __future__ import annotations

from ..schemas import ARRIVAL_COLUMNS


def sql_with(*parts: str) -> str:
    """Join CTE definitions (``name AS (...)``) and a final SELECT into one statement."""
    *ctes, body = parts
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def code_text(expr: str) -> str:
    """A numeric code as whole-number text ('101'), like ``functions.code_text``."""
    return (
        f"(CASE WHEN {expr} = floor({expr}) THEN CAST(CAST({expr} AS DECIMAL(38,0)) AS VARCHAR) "
        f"ELSE CAST({expr} AS VARCHAR) END)"
    )


def clean(expr: str) -> str:
    return f"upper(trim({expr}))"


_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ["landed_at", *ARRIVAL_COLUMNS])

# One row per record id: the latest landing, ties to the greatest row (NULL lowest).
CURRENT_ARRIVALS = f"""current_arrivals AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY {_LATEST_FIRST}) AS __rn
    FROM arrivals) WHERE __rn = 1)"""

US_PORTS = "us_ports AS (SELECT * FROM location_codes WHERE country = 'United States')"
FOREIGN_COUNTRIES = (
    "foreign_countries AS (SELECT * FROM location_codes WHERE country <> 'United States')"
)

# The temperature dimension with its 0-based, partition-independent ids.
TEMPERATURES_DIM = """temp_groups AS (
  SELECT country, state, month, avg(avg_temp) AS temp_average, count(*) AS stat_count
  FROM temperature_readings GROUP BY country, state, month),
temperatures_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY g.country NULLS FIRST, g.state NULLS FIRST,
              g.month NULLS FIRST, p.location_code_id NULLS FIRST,
              c.location_code_id NULLS FIRST) - 1 AS BIGINT) AS temperature_id,
         g.month AS temp_month, p.state_code AS i94_state_code,
         CAST(c.country_code AS VARCHAR) AS i94_country_code,
         g.temp_average, CAST(g.stat_count AS BIGINT) AS stat_count, p.city AS temp_city,
         p.state AS temp_state, g.country AS temp_country
  FROM temp_groups g
  LEFT JOIN us_ports p ON g.state = p.state
  LEFT JOIN foreign_countries c ON g.country = c.country)"""

# Each temperature lookup reduced to one row per key: highest stat_count, then lowest id.
ONE_ROW_LOOKUPS = """residence_lookup AS (
  SELECT i94_country_code, temp_month, temperature_id, temp_average FROM (
    SELECT *, row_number() OVER (PARTITION BY i94_country_code, temp_month
                                 ORDER BY stat_count DESC, temperature_id) AS __rn
    FROM temperatures_dim WHERE i94_country_code IS NOT NULL) WHERE __rn = 1),
port_lookup AS (
  SELECT i94_state_code, temp_month, temperature_id, temp_average FROM (
    SELECT *, row_number() OVER (PARTITION BY i94_state_code, temp_month
                                 ORDER BY stat_count DESC, temperature_id) AS __rn
    FROM temperatures_dim
    WHERE i94_state_code IS NOT NULL AND temp_country = 'United States') WHERE __rn = 1)"""

STAGED_COLUMNS = """cicid AS i94rec, i94yr AS i94_year, i94mon AS i94_month,
  i94cit AS i94_citizenship, i94res AS i94_residence, i94port AS i94_port_of_entry,
  arrdate AS arrival_date, i94mode AS arrival_mode, i94addr AS arrival_state,
  depdate AS departure_date, i94bir AS i94_age, i94visa AS travel_purpose, count,
  biryear AS birth_year, gender, visatype AS visa_type"""

# Current records with both one-row temperature lookups attached.
VISITS_WITH_TEMPERATURES = f"""visits_with_temperatures AS (
  SELECT a.*, r.temp_average AS residence_temp_average, p.temp_average AS port_temp_average
  FROM current_arrivals a
  LEFT JOIN residence_lookup r
    ON r.i94_country_code = {code_text('a.i94res')} AND r.temp_month = a.i94mon
  LEFT JOIN port_lookup p ON p.i94_state_code = a.i94port AND p.temp_month = a.i94mon)"""

CLIMATE_CTES = (CURRENT_ARRIVALS, US_PORTS, FOREIGN_COUNTRIES, TEMPERATURES_DIM, ONE_ROW_LOOKUPS)
