"""Column expressions for codes, dates and bands.

All are built from Spark's own functions, so they compile into whole-stage
code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival and departure days are counted from this date, the SAS epoch.
SAS_EPOCH = "1960-01-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Upper-cased text without white space of any kind around it; NULL stays NULL."""
    return F.upper(F.btrim(_col(c), F.lit(" \t\n\x0b\f\r\u00a0")))


def clean_port(c: str | Column = "i94port") -> Column:
    """Port code with case and surrounding white space removed."""
    return clean_text(c)


def code_text(c: str | Column) -> Column:
    """A numeric code as whole-number text: 101.0 gives '101'.

    A value with a fraction keeps its fraction ('1.5') so it matches no code;
    NULL stays NULL.
    """
    c = _col(c)
    whole = c.try_cast("decimal(38,0)").cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        (c == F.floor(c)) & whole.isNotNull(), whole
    ).otherwise(c.cast("string"))


def whole_number(c: str | Column, type_name: str = "int") -> Column:
    """A double as an integer type; NULL when it is not a whole number in range."""
    c = _col(c)
    return F.when(c == F.floor(c), c.try_cast(type_name))


def region_to_state(c: str | Column = "iso_region") -> Column:
    """Characters 4 and 5 of an ISO region: 'US-GA' gives 'GA', 'US' gives ''."""
    return F.substring(_col(c), 4, 2)


def arrival_day(c: str | Column = "arrdate") -> Column:
    """Decode a SAS day number (days since 1960-01-01) into a date."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), _col(c).cast("int"))


def age_band(c: str | Column = "i94bir") -> Column:
    """Broad life-stage bands: '0-17', '18-34', '35-54', '55+' or 'unknown'."""
    c = _col(c)
    return (
        F.when(c.isNull() | (c < 0), "unknown")
        .when(c < 18, "0-17")
        .when(c < 35, "18-34")
        .when(c < 55, "35-54")
        .otherwise("55+")
    )


def decade_age_band(c: str | Column = "i94bir") -> Column:
    """Ten-year bands '0-9' ... '80-89', '90+', or 'unknown' for NULL or negative."""
    c = _col(c)
    lower = (F.floor(c / 10) * 10).cast("int")
    return (
        F.when(c.isNull() | (c < 0), "unknown")
        .when(c >= 90, "90+")
        .otherwise(F.concat(lower.cast("string"), F.lit("-"), (lower + 9).cast("string")))
    )


def season(month: str | Column = "i94mon") -> Column:
    """Meteorological season of a month number; December is winter of its own year."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isin(9, 10, 11), "autumn")
    )
