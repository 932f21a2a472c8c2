"""Operators and builders on small hand-built rows, including odd ones."""

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from visitstar import schemas
from visitstar.functions import code_text, decade_age_band, region_to_state, season
from visitstar.operators import current_records, split_by_predicate, stable_row_ids
from visitstar.plans import star
from visitstar.sources import files

LOC = "location_code_id int, country_code int, country string, state_code string, city string, state string"


def test_split_keeps_null_country_out_of_both_sides(spark):
    df = spark.createDataFrame(
        [("United States",), ("Spain",), (None,), ("united states",)], "country string"
    )
    ports, countries = split_by_predicate(df, F.col("country") == "United States")
    assert ports.count() == 1
    assert sorted(r.country for r in countries.collect()) == ["Spain", "united states"]


def test_region_to_state_takes_characters_four_and_five(spark):
    df = spark.createDataFrame([("US-GA",), ("US-U-A",), ("US",), (None,)], "r string")
    got = [r.s for r in df.select(region_to_state("r").alias("s")).collect()]
    assert got == ["GA", "U-", "", None]


def test_code_text_and_bands(spark):
    df = spark.createDataFrame([(101.0, 95.0, 12), (1.5, 9.0, 3), (None, None, None), (0.0, -1.0, 10)], "c double, a double, m int")
    rows = df.select(code_text("c").alias("t"), decade_age_band("a").alias("b"), season("m").alias("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("101", "90+", "winter"),
        ("1.5", "0-9", "spring"),
        (None, "unknown", None),
        ("0", "unknown", "autumn"),
    ]


def test_monthly_temperature_mean_skips_nulls_but_count_keeps_them(spark):
    readings = spark.createDataFrame(
        [("A", "x", 1, 50.0), ("A", "x", 1, 70.0), ("A", "x", 1, None), ("B", None, 2, None)],
        "country string, state string, month int, avg_temp double",
    )
    locations = spark.createDataFrame([], LOC)
    dim = {(r.temp_country, r.temp_month): r for r in star.temperatures_dim(readings, locations).collect()}
    assert dim[("A", 1)].temp_average == 60.0 and dim[("A", 1)].stat_count == 3
    assert dim[("B", 2)].temp_average is None and dim[("B", 2)].stat_count == 1


def test_state_demographics_default_sums_and_corrected_option(spark):
    cols = "city string, state_code string, race string, median_age double, male_population int, female_population int, total_population int, number_of_veterans int, foreign_born int, average_household_size double, count int"
    demo = spark.createDataFrame(
        [
            ("X", "GA", "r1", 30.0, 50, 50, 100, 1, 10, 2.0, 5),
            ("X", "GA", "r2", 30.0, 50, 50, 100, 1, 10, 2.0, 6),
            ("Y", "GA", "r1", 40.0, 25, 25, 50, None, 5, None, 7),
        ],
        cols,
    )
    locations = spark.createDataFrame([(1, None, "United States", "ATL", "Atlanta", "GA")], LOC)
    default = star.state_demographics_dim(demo, locations).collect()
    assert [(r.median_age, r.total_population, r.i94_state_code) for r in default] == [(100.0, 250, "ATL")]
    fixed = star.state_demographics_dim(demo, locations, median_age="avg", one_row_per_city=True).collect()
    assert [(r.median_age, r.total_population, r.number_of_veterans) for r in fixed] == [(35.0, 150, 1)]


def test_state_join_copies_to_every_port_and_keeps_portless_state(spark):
    demo = spark.createDataFrame(
        [("GA", "r", 30.0, 1.0, 2), ("ZZ", "r", 20.0, 2.0, 3)],
        "state_code string, race string, median_age double, average_household_size double, count int",
    )
    locations = spark.createDataFrame(
        [(1, None, "United States", "ATL", "Atlanta", "GA"), (2, None, "United States", "SAV", "Savannah", "GA")], LOC
    )
    rows = star.ethnicity_dim(demo, locations).collect()
    assert sorted((r.state, r.i94_state_code or "") for r in rows) == [("GA", "ATL"), ("GA", "SAV"), ("ZZ", "")]


def test_airport_city_match_is_case_sensitive_and_excluded_types_drop(spark):
    airports = spark.createDataFrame(
        [
            ("A1", "large_airport", "US", "US-GA", "Atlanta"),
            ("A2", "large_airport", "US", "US-GA", "ATLANTA"),
            ("A3", "heliport", "US", "US-GA", "ATLANTA"),
            ("A4", None, "US", "US-GA", "ATLANTA"),
            ("A5", "balloonport", "US", "US-GA", "ATLANTA"),
        ],
        "ident string, type string, iso_country string, iso_region string, municipality string",
    )
    locations = spark.createDataFrame([(1, None, "United States", "ATL", "ATLANTA", "GA")], LOC)
    got = sorted(r.ident for r in star.airports_dim(airports, locations).collect())
    assert got == ["A2", "A5"]
    loose = star.airports_dim(airports, locations, excluded_types=None, ignore_case=True)
    assert loose.count() == 5


def _fact_fixture(spark):
    readings = spark.createDataFrame(
        [("Spain", s, 4, 60.0 + i) for i, s in enumerate(["R1", "R2", "R3"])] + [("Spain", "R1", 4, 61.0)],
        "country string, state string, month int, avg_temp double",
    )
    locations = spark.createDataFrame([(7, 101, "Spain", None, None, None)], LOC)
    temps = star.temperatures_dim(readings, locations)
    arrivals = spark.createDataFrame(
        [Row(**{c: None for c in schemas.ARRIVAL_COLUMNS} | {"cicid": 1.0, "i94mon": 4.0, "i94res": 101.0, "count": 1.0})],
        schemas.ARRIVALS,
    )
    return star.stage_visits(arrivals), temps


def test_residence_lookup_repeats_visit_per_subdivision_unless_reduced(spark):
    staged, temps = _fact_fixture(spark)
    assert star.visits_fact(staged, temps).count() == 3
    one = star.visits_fact(staged, temps, one_row_per_visit=True).collect()
    # R1 has two readings, the highest stat_count.
    best = [r.temperature_id for r in temps.collect() if r.stat_count == 2]
    assert len(one) == 1 and one[0].i94_residence_temp_id == best[0]


def test_stable_ids_do_not_depend_on_partitioning_and_match_a_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 50), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, n int, v double")
    order = [F.col("k").asc_nulls_first(), F.col("n").asc_nulls_first(), F.col("v").asc_nulls_first()]
    one = {r.v: r.row_id for r in stable_row_ids(df.coalesce(1), order, partitions=1).collect()}
    seven = {r.v: r.row_id for r in stable_row_ids(df.repartition(7), order, partitions=7).collect()}
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[2]))
    brute = {r[2]: i for i, r in enumerate(expected)}
    assert one == seven == brute


def test_current_records_prefers_latest_landing_then_greatest_row(spark):
    t0, t1 = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
    df = spark.createDataFrame(
        [
            (1.0, "a", t0),
            (1.0, None, t1),
            (1.0, "b", t1),
            (2.0, None, t0),
            (2.0, None, t0),
            (3.0, "z", t1),
            (3.0, "y", t0),
        ],
        "cicid double, x string, landed_at timestamp_ntz",
    )
    got = {r.cicid: (r.x, r.landed_at) for r in current_records(df).collect()}
    assert got == {1.0: ("b", t1), 2.0: (None, t0), 3.0: ("z", t1)}


def test_match_country_keeps_foreign_subdivisions_off_us_ports(spark):
    readings = spark.createDataFrame(
        [("United States", "GA", 1, 50.0), ("Spain", "GA", 1, 60.0)],
        "country string, state string, month int, avg_temp double",
    )
    locations = spark.createDataFrame(
        [(1, None, "United States", "ATL", "Atlanta", "GA"), (2, 101, "Spain", None, None, None)], LOC
    )
    default = {(r.temp_country, r.i94_state_code) for r in star.temperatures_dim(readings, locations).collect()}
    assert default == {("United States", "ATL"), ("Spain", "ATL")}
    strict = star.temperatures_dim(readings, locations, match_country=True).collect()
    assert {(r.temp_country, r.i94_state_code, r.i94_country_code) for r in strict} == {
        ("United States", "ATL", None),
        ("Spain", None, "101"),
    }


def test_a_task_sorts_a_small_file_of_a_large_table(spark, tmp_path, monkeypatch):
    # As if the stored rows took 256 MB.
    monkeypatch.setattr(files, "stored_bytes", lambda *_: 256 << 20)
    out = tmp_path / "sorted"
    files.sink_sorted_parquet(spark.range(1000), str(out), "id")
    assert len(list(out.glob("part-*.parquet"))) >= 8
    assert spark.read.parquet(str(out)).count() == 1000
