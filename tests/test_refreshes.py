"""Stored tables that new data refreshes: the climate dimension and the monthly fact."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from visitstar import schemas
from visitstar.operators import current_records, materialize, store_columns
from visitstar.plans import climate_store, monthly_fact, star
from visitstar.plans.quality import QualityCheckError
from visitstar.tables import RawTables

from .compare import normalise, same_rows


def test_refreshed_temperatures_keep_their_ids(spark, sf001, tmp_path):
    t, root = RawTables(spark, sf001), str(tmp_path)

    def refresh(readings):
        return {r.temperature_id: r for r in climate_store.refresh_temperatures(spark, readings, t.location_codes, root).collect()}

    def place(r):
        return (r.temp_country, r.temp_month, r.i94_state_code, r.i94_country_code, r.temp_state)

    some = t.temperature_readings.where("month <= 6 and dt < '1990-01-01'")
    first, second = refresh(some), refresh(t.temperature_readings)
    assert all(place(second[i]) == place(r) for i, r in first.items())
    new = [i for i, r in second.items() if r.change == "new"]
    assert sorted(new) == list(range(len(first), len(second))) and "updated" in {r.change for r in second.values()}
    third = refresh(t.temperature_readings)
    assert {i: r[:-1] for i, r in third.items()} == {i: r[:-1] for i, r in second.items()}
    assert {r.change for r in third.values()} == {"same"}
    built = star.temperatures_dim(t.temperature_readings, t.location_codes).drop("temperature_id")
    assert same_rows(normalise(r[1:-1] for r in third.values()), normalise(built.collect()))


def test_ids_of_rows_without_readings_are_never_given_again(spark, sf001, tmp_path):
    t, root = RawTables(spark, sf001), str(tmp_path)
    january, rest = t.temperature_readings.where("month = 1"), t.temperature_readings.where("month = 2")

    def ids(readings):
        return {r.temperature_id for r in climate_store.refresh_temperatures(spark, readings, t.location_codes, root).collect()}

    before, other = ids(january), ids(rest)
    assert before and other and not before & other
    assert ids(january) == before
    assert ids(january.limit(0)) == set()


@pytest.fixture(scope="module")
def climate(spark, sf001):
    t = RawTables(spark, sf001)
    return materialize(star.temperatures_dim(t.temperature_readings, t.location_codes))


def whole_fact(arrivals, climate):
    return star.visits_fact(star.stage_visits(current_records(arrivals)), climate, one_row_per_visit=True)


def test_monthly_updates_resume_after_a_stop(spark, sf001, climate, tmp_path, monkeypatch):
    arrivals, root = RawTables(spark, sf001).arrivals, str(tmp_path)
    applied = monthly_fact._apply
    seen = []

    def stop_after_two(*args):
        if len(seen) == 2:
            raise RuntimeError("stopped")
        seen.append(args)
        applied(*args)

    monkeypatch.setattr(monthly_fact, "_apply", stop_after_two)
    with pytest.raises(RuntimeError):
        monthly_fact.refresh_fact(spark, arrivals, climate, root, months_per_update=2)
    monkeypatch.undo()
    months = arrivals.select(F.trunc("landed_at", "month")).distinct().count()
    assert len(monthly_fact.pending_months(spark, arrivals, root)) == months - 4
    log = monthly_fact.refresh_fact(spark, arrivals, climate, root)
    assert log.agg(F.sum("inserted")).first()[0] == arrivals.select("cicid").distinct().count()
    got = monthly_fact.read_monthly_fact(spark, root)
    want = whole_fact(arrivals, climate)
    assert same_rows(normalise(got.select(*want.columns).collect()), normalise(want.collect()))
    entries = sorted(map(tuple, log.collect()))
    assert sorted(map(tuple, monthly_fact.refresh_fact(spark, arrivals, climate, root).collect())) == entries


def arrival(record, landed, month, count=1.0):
    values = {"cicid": float(record), "i94yr": 2016.0, "i94mon": float(month), "count": count, "i94port": "ATL", "landed_at": landed}
    return tuple(values.get(c) for c in schemas.ARRIVAL_COLUMNS)


def test_a_correction_moves_a_record_and_leaves_other_months_alone(spark, climate, tmp_path):
    root = str(tmp_path)
    march = [arrival(i, dt.datetime(2016, 3, 5), 1 + i % 3) for i in range(6)]
    april = [arrival(0, dt.datetime(2016, 4, 2), 1), arrival(0, dt.datetime(2016, 4, 9), 2), arrival(9, dt.datetime(2016, 4, 9), 2)]

    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}

    def live():
        return {m: path for m, (path, _) in monthly_fact._live_months(spark, root).items()}

    monthly_fact.refresh_fact(spark, spark.createDataFrame(march, schemas.ARRIVALS), climate, root)
    before, written = live(), files()
    both = spark.createDataFrame(march + april + april, schemas.ARRIVALS)
    log = monthly_fact.refresh_fact(spark, both, climate, root).where("landing_month = '2016-04-01'").collect()
    assert [tuple(r)[1:] for r in log] == [(2016, 2, 1, 1, 4.0)]
    after = live()
    assert after[2016, 3] == before[2016, 3] and after[2016, 1] != before[2016, 1]
    assert written.items() <= files().items()
    stored = monthly_fact.read_monthly_fact(spark, root).collect()
    assert sorted((r.i94rec, r.i94_month) for r in stored) == [(0.0, 2.0), (1.0, 2.0), (2.0, 3.0), (3.0, 1.0), (4.0, 2.0), (5.0, 3.0), (9.0, 2.0)]


def test_a_record_without_key_stops_the_update(spark, climate, tmp_path):
    good = [arrival(1, dt.datetime(2016, 3, 5), 1)]
    monthly_fact.refresh_fact(spark, spark.createDataFrame(good, schemas.ARRIVALS), climate, str(tmp_path))
    bad = (None, *arrival(1, dt.datetime(2016, 4, 5), 1)[1:])
    with pytest.raises(QualityCheckError):
        monthly_fact.refresh_fact(spark, spark.createDataFrame([*good, bad], schemas.ARRIVALS), climate, str(tmp_path))
    assert monthly_fact.read_monthly_fact(spark, str(tmp_path)).count() == 1


def test_an_update_stores_only_the_columns_that_it_uses(spark, sf001, climate, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(monthly_fact, "store_columns", lambda df, purpose: stored.append(store_columns(df, purpose)) or stored[-1])
    arrivals = RawTables(spark, sf001).arrivals.where("landed_at < '2016-04-01'")
    monthly_fact.refresh_fact(spark, arrivals, climate, str(tmp_path))
    assert [set(df.columns) for df in stored] == [{*schemas.STAGE_RENAMES, "landed_at", "is_last", "earlier"}]
    assert all(f.endswith(".parquet") for df in stored for f in df.inputFiles())
    assert same_rows(
        normalise(monthly_fact.read_monthly_fact(spark, str(tmp_path)).collect()), normalise(whole_fact(arrivals, climate).collect())
    )
