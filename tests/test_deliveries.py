"""Delivered SAS files, dates in several forms, record versions and visitors present."""

import datetime as dt
import io

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from visitstar import schemas
from visitstar.plans import deliveries, history
from visitstar.sources.sas_tables import load_sas_tables

from .compare import assert_same, duckdb_connection


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (deliveries.load_arrival_dates, deliveries.LOAD_ARRIVAL_DATES_SQL),
        (history.build_arrival_history, history.BUILD_ARRIVAL_HISTORY_SQL),
        (history.visitors_present_per_day, history.VISITORS_PRESENT_PER_DAY_SQL),
    ],
    ids=["load_arrival_dates", "build_arrival_history", "visitors_present_per_day"],
)
def test_query_matches_reference_sql(spark, data_root, part, query, sql):
    folder = f"{data_root}/{part}"
    assert_same(query(spark, folder), duckdb_connection(folder), sql)


def test_whole_files_give_every_record_and_damaged_ones_none(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/arrival_files.parquet").to_pylist()
    whole = {}
    for row in table:
        try:
            whole[row["file_name"]] = pd.read_sas(io.BytesIO(row["content"]), format="sas7bdat", encoding="infer")
        except ValueError:
            pass
    assert 0 < len(whole) < len(table)
    name, frame = next(iter(whole.items()))
    content = next(r["content"] for r in table if r["file_name"] == name)
    # Made up for the test: a file of another format, an empty one and one cut between pages.
    broken = [("text.sas7bdat", b"no such format"), ("empty.sas7bdat", b""), ("cut.sas7bdat", content[: 1024 + 8192])]
    files = spark.createDataFrame(
        [(r["file_name"], r["content"]) for r in table] + broken, "file_name string, content binary"
    )
    records, damaged = load_sas_tables(files, deliveries.FILE_COLUMNS, str(tmp_path / "out"), chunk_rows=50)
    counts = {r["source_file"]: r["count"] for r in records.groupBy("source_file").count().collect()}
    assert counts == {n: len(f) for n, f in whole.items() if len(f)}
    assert {r.file_name for r in damaged.collect()} == {r["file_name"] for r in table} - set(whole) | {b[0] for b in broken}
    got = records.where(records.source_file == name).toPandas()
    assert sorted(got["cicid"]) == sorted(frame["cicid"])
    assert sorted(got["i94addr"].dropna()) == sorted(frame["i94addr"].dropna())


def test_dates_are_recognised_in_four_forms_and_faults_are_named(spark):
    def row(**values):
        return tuple(values.get(c) for c in schemas.ARRIVAL_COLUMNS)

    rows = [
        row(cicid=1.0, arrdate=0.0, dtadfile="20160229", dtaddto=" d/s\t"),
        row(cicid=2.0, arrdate=1.0, dtadfile="02292016", dtaddto="2016-02-29"),
        row(cicid=3.0, arrdate=1.0, dtadfile=" 02/29/2016\n", dtaddto=" "),
        row(cicid=4.0, arrdate=1.5, dtadfile="x"),
        row(cicid=5.0, arrdate=1.0, depdate=1e9, dtaddto="20170229"),
        row(cicid=6.0, dtadfile="00000101"),
        row(cicid=7.0, dtaddto="2017-2-09"),
    ]
    day = dt.date(2016, 2, 29)
    got = deliveries.arrivals_with_dates(spark.createDataFrame(rows, schemas.ARRIVALS)).orderBy("cicid").collect()
    assert [r.rejected_for for r in got] == [None, None, None, "arrdate", "depdate", "dtadfile", "dtaddto"]
    assert [r.added_day for r in got[:3]] == [day] * 3
    assert [r.admitted_until for r in got[:3]] == [None, day, None]
    assert [r.open_ended for r in got] == [True] + [False] * 6
    assert got[0].arrival_day == dt.date(1960, 1, 1)


def test_a_record_without_arrival_day_is_never_present(spark, sf001, tmp_path):
    arrivals = spark.read.parquet(f"{sf001}/arrivals.parquet").limit(50)
    counted = []
    for name, rows in (("known", arrivals), ("unknown", arrivals.unionByName(
        arrivals.limit(1).withColumns({"cicid": F.lit(-1.0), "arrdate": F.lit(None).cast("double"), "depdate": F.lit(None).cast("double")})
    ))):
        rows.write.parquet(f"{tmp_path}/{name}/arrivals.parquet")
        counted.append(sorted(map(str, history.visitors_present_per_day(spark, f"{tmp_path}/{name}").collect())))
    assert counted[0] and counted[0] == counted[1]
