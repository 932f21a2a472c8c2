"""The least-squares fit of monthly visits, against a direct solution."""

import numpy as np
import pytest

from visitstar.plans import drivers

from .compare import duckdb_connection


def solved(rows, names):
    """Coefficients of the columns that vary, the share of variance they explain, and whether they are unique."""
    table = np.array(rows, float)
    kept = [i for i in range(1, table.shape[1]) if np.ptp(table[:, i])]
    matrix = np.column_stack([np.ones(len(table)), table[:, kept]])
    found = np.linalg.lstsq(matrix, table[:, 0], rcond=None)[0]
    rest = table[:, 0] - matrix @ found
    unique = np.linalg.matrix_rank(matrix / np.linalg.norm(matrix, axis=0), tol=1e-9) == matrix.shape[1]
    return dict(zip(["intercept", *[names[i - 1] for i in kept]], found)), 1 - rest.var() / table[:, 0].var(), unique


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_fit_equals_a_direct_solution(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = drivers.port_month_factors(spark, folder).select("outcome", *drivers.FACTORS).collect()
    want, explained, unique = solved(rows, drivers.FACTORS)
    got = {r.factor: r for r in drivers.visit_drivers(spark, folder).collect()}
    assert list(got) == ["intercept", *drivers.FACTORS]
    assert {f for f, r in got.items() if r.coefficient is not None} == set(want)
    assert unique or size == "sf0.001"  # no January there, so the months add up to the intercept
    assert not unique or all(got[f].coefficient == pytest.approx(c, rel=1e-6, abs=1e-8) for f, c in want.items())
    assert {r.observations for r in got.values()} == {len(rows)}
    assert got["intercept"].r_squared == pytest.approx(explained, rel=1e-6)


def test_observations_are_the_ports_and_months_with_known_factors(spark, sf001):
    # Ports whose state has residents and readings in the month.
    want = duckdb_connection(sf001).sql(
        """SELECT count(*) FROM (
             SELECT DISTINCT upper(trim(i94port)) AS port, i94yr, i94mon FROM arrivals
             JOIN location_codes l ON l.state_code = upper(trim(i94port)) AND l.country = 'United States'
             WHERE l.state IN (SELECT upper(state_code) FROM city_demographics WHERE total_population > 0 AND foreign_born IS NOT NULL)
               AND EXISTS (SELECT 1 FROM temperature_readings r WHERE r.country = 'United States'
                           AND r.state = l.state AND r.month = i94mon AND avg_temp IS NOT NULL))"""
    ).fetchall()[0][0]
    assert drivers.port_month_factors(spark, sf001).count() == want


def test_constant_factors_and_outcomes_and_no_rows(spark):
    rows = spark.createDataFrame([(1.0 + 2 * i, float(i), 5.0) for i in range(9)], "y double, a double, b double")
    fit = {r.factor: r for r in drivers.least_squares(rows, "y", ["a", "b"]).collect()}
    assert fit["a"].coefficient == pytest.approx(2) and fit["intercept"].coefficient == pytest.approx(1)
    assert fit["b"].coefficient is None and fit["a"].r_squared == pytest.approx(1)
    flat = drivers.least_squares(rows, "b", ["a"]).collect()
    assert [r.coefficient for r in flat] == pytest.approx([5, 0]) and {r.r_squared for r in flat} == {None}
    assert [tuple(r)[1:] for r in drivers.least_squares(rows.limit(0), "y", ["a"]).collect()] == [(None, 0, None)] * 2
