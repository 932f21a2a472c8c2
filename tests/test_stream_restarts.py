"""Streams that stop within a batch and go on later give what one run over all files gives."""

import os

import pytest
from pyspark.sql import functions as F

from visitstar.operators import materialize
from visitstar.plans import star
from visitstar.streaming import arrivals as streams
from visitstar.tables import RawTables


def _late_rows(spark, tables, landing, checkpoint, out):
    on_time, late = streams.stream_route_late_rows(spark, landing, checkpoint, out, files_per_batch=1)
    return on_time.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))


def _enriched(spark, tables, landing, checkpoint, out):
    climate = materialize(star.temperatures_dim(tables.temperature_readings, tables.location_codes))
    return streams.stream_enrich(spark, landing, climate, checkpoint, out, files_per_batch=1)


def _quality(spark, tables, landing, checkpoint, out):
    return streams.stream_landing_quality(spark, landing, tables.location_codes, checkpoint, out, files_per_batch=1)


def _counts(spark, tables, landing, checkpoint, out):
    return streams.stream_port_month_counts(spark, landing, checkpoint, out, files_per_batch=1)


def _current(spark, tables, landing, checkpoint, out):
    return streams.stream_current_state(spark, landing, checkpoint, out, files_per_batch=1)


def _rows(df):
    return sorted(map(str, df.collect()))


def _forget_last_batch(checkpoint):
    """Leave the checkpoint as after a stop between a batch's output and its completion mark."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    os.remove(os.path.join(commits, f".{last}.crc"))


@pytest.mark.parametrize("job", [_late_rows, _enriched, _quality, _counts])
def test_restart_neither_loses_nor_repeats_rows(spark, sf001, tmp_path, job):
    tables = RawTables(spark, sf001)
    # Corrections of one record land in different files.
    parts = [tables.arrivals.where(F.pmod(F.xxhash64("landed_at"), F.lit(3)) == i).coalesce(1) for i in range(3)]
    whole, landing = str(tmp_path / "whole"), str(tmp_path / "landing")
    for part in parts:
        part.write.mode("append").parquet(whole)
    want = _rows(job(spark, tables, whole, str(tmp_path / "whole-checkpoint"), str(tmp_path / "whole-out")))
    assert want

    for part in parts[:2]:
        part.write.mode("append").parquet(landing)
    checkpoint, out = str(tmp_path / "checkpoint"), str(tmp_path / "out")
    job(spark, tables, landing, checkpoint, out)
    _forget_last_batch(checkpoint)
    parts[2].write.mode("append").parquet(landing)
    assert _rows(job(spark, tables, landing, checkpoint, out)) == want
    assert _rows(job(spark, tables, landing, checkpoint, out)) == want


@pytest.mark.parametrize("job", [_late_rows, _current, _counts])
def test_batches_are_not_held_in_memory(spark, sf001, tmp_path, monkeypatch, job):
    tables = RawTables(spark, sf001)
    landing = str(tmp_path / "landing")
    tables.arrivals.limit(100).write.parquet(landing)
    held = []
    monkeypatch.setattr(type(tables.arrivals), "persist", lambda df, *level: held.append(df) or df)
    assert job(spark, tables, landing, str(tmp_path / "checkpoint"), str(tmp_path / "out")).count()
    assert not held
