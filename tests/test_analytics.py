"""Queries without reference SQL, checked against brute force or held-out accuracy."""

import math

import numpy as np
from pyspark.sql import functions as F

from visitstar.functions import clean_port
from visitstar.operators import current_records
from visitstar.plans import incremental, traffic
from visitstar.tables import RawTables


def _current(spark, folder):
    return current_records(RawTables(spark, folder).arrivals)


def test_approx_distinct_admissions_within_five_percent(spark, sf01):
    est = traffic.approx_distinct_admissions(spark, sf01)
    exact = (
        RawTables(spark, sf01).arrivals.withColumn("port", clean_port("i94port"))
        .groupBy("port", F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month"))
        .agg(F.count_distinct("admnum").alias("exact"))
    )
    j = est.join(exact, [est.port.eqNullSafe(exact.port), est.year == exact.year, est.month == exact.month])
    worst = j.agg(F.max(F.abs(F.col("admissions_est") - F.col("exact")) / F.col("exact"))).first()[0]
    assert j.count() == exact.count() and worst <= 0.05


def test_age_quartiles_are_data_values_within_rank_tolerance(spark, sf001):
    got = {r.port: r for r in traffic.approx_age_quantiles_by_port(spark, sf001).collect()}
    rows = (
        _current(spark, sf001).withColumn("port", clean_port("i94port"))
        .where("port IS NOT NULL AND i94bir IS NOT NULL AND i94bir >= 0")
        .select("port", "i94bir").collect()
    )
    ages = {}
    for r in rows:
        ages.setdefault(r.port, []).append(r.i94bir)
    assert set(got) == set(ages)
    for port, values in ages.items():
        values.sort()
        n = len(values)
        r = got[port]
        assert r.records == n and r.p25 <= r.p50 <= r.p75
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_sample_is_repeatable_unique_current_and_within_bounds(spark, sf01):
    a = traffic.sample_arrivals_by_port(spark, sf01, seed=3)
    b = traffic.sample_arrivals_by_port(spark, sf01, seed=3)
    rows = a.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert len({r.cicid for r in rows}) == len(rows)
    cur = _current(spark, sf01).withColumn("port", clean_port("i94port"))
    assert a.join(cur, ["port", "cicid", "arrdate", "i94visa"], "left_anti").count() == 0
    sizes = {r.port: r["count"] for r in cur.groupBy("port").count().collect()}
    picked = {r.port: r["count"] for r in a.groupBy("port").count().collect()}
    for port, n in sizes.items():
        assert abs(picked.get(port, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_upsert_equals_current_records(spark, sf001):
    got = sorted(map(tuple, incremental.upsert_arrival_corrections(spark, sf001).collect()), key=str)
    want = sorted(map(tuple, _current(spark, sf001).collect()), key=str)
    assert got == want


def _lloyd(vectors, order, k, rounds=100):
    centers = [vectors[p] for p in order[:k]]
    assign = None
    for _ in range(rounds):
        new = {p: int(np.argmin([np.linalg.norm(v - c) for c in centers])) for p, v in vectors.items()}
        if new == assign:
            break
        assign = new
        for i in range(k):
            members = [vectors[p] for p, c in assign.items() if c == i]
            if members:
                centers[i] = np.mean(members, axis=0)
    return assign
