"""Current-state merges and streams: restart, reruns and batch order give one table."""

import datetime as dt
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from visitstar import schemas
from visitstar.operators import current_records
from visitstar.plans import incremental
from visitstar.streaming import arrivals as streams


def _arrivals(spark):
    base = {c: None for c in schemas.ARRIVAL_COLUMNS}
    rows = []
    for i in range(40):
        day = dt.datetime(2016, 1, 1 + i % 20, 12)
        rows.append(Row(**base | {"cicid": float(i % 15), "i94port": "ATL", "count": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "landed_at": day, "depdate": float(i)}))
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.ARRIVALS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_takes_late_rows_and_any_restart(spark, tmp_path):
    arrivals = _arrivals(spark)
    want = _rows(current_records(arrivals))
    root = str(tmp_path / "store")
    # A stop within 2016-01-07, and rows of 2016-01-02 that come only later.
    early = arrivals.where((F.col("landed_at") < "2016-01-08") & ~((F.dayofmonth("landed_at") == 2) & (F.col("depdate") > 10)))
    incremental.merge_landings(spark, early, root, days_per_commit=3)
    waiting = {r.landing_day.day: r for r in incremental.merge_progress(spark, arrivals, root).collect()}
    assert (waiting[2].status, waiting[2].resumes_here, waiting[7].status, waiting[9].status) == ("partial", True, "merged", "pending")
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    incremental.merge_landings(spark, arrivals, root, days_per_commit=1)
    spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert _rows(incremental.read_current_state(spark, root)) == want
    assert {r.status for r in incremental.merge_progress(spark, arrivals, root).collect()} == {"merged"}
    incremental.merge_landings(spark, arrivals, root)
    incremental.compact(spark, root)
    assert _rows(incremental.read_current_state(spark, root)) == want


def test_unfinished_and_replayed_merges_change_nothing(spark, tmp_path):
    arrivals, root = _arrivals(spark), str(tmp_path / "store")
    incremental.merge_batch(spark, root, arrivals.where("cicid < 9"), tag="0")
    want = _rows(incremental.read_current_state(spark, root))
    arrivals.write.parquet(f"{root}/changes-unfinished")  # written, but never committed
    incremental.merge_batch(spark, root, arrivals, tag="0")
    assert _rows(incremental.read_current_state(spark, root)) == want


def test_many_small_merges_keep_what_is_read_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_CHANGE_SETS", 3)
    arrivals, root = _arrivals(spark), str(tmp_path / "store")
    for i in range(9):
        incremental.merge_batch(spark, root, arrivals.where(F.col("depdate") % 9 == i), tag=str(i))
        assert len(incremental._log(spark, root).inputFiles()) <= 3
        assert len(incremental.stored_versions(spark, root).select(F.input_file_name()).distinct().collect()) <= 3 * 8
    want = _rows(current_records(arrivals))
    assert _rows(incremental.read_current_state(spark, root)) == want
    assert {r.status for r in incremental.merge_progress(spark, arrivals, root).collect()} == {"merged"}
    # Batches from before a compaction are still known.
    files = incremental._log(spark, root).inputFiles()
    incremental.merge_batch(spark, root, arrivals, tag="0")
    assert incremental._log(spark, root).inputFiles() == files


def test_stream_dedupe_restart_emits_no_row_twice(spark, tmp_path):
    landing = tmp_path / "landing"
    arrivals = _arrivals(spark)
    arrivals.limit(20).write.parquet(str(landing / "a"))
    checkpoint, sink = str(tmp_path / "cp"), str(tmp_path / "sink")
    streams.stream_dedupe(spark, str(landing / "a"), checkpoint, sink)
    first = spark.read.parquet(sink).count()
    again = streams.stream_dedupe(spark, str(landing / "a"), checkpoint, sink)
    assert again.count() == first == arrivals.limit(20).distinct().count()
    assert os.path.isdir(os.path.join(checkpoint, "offsets"))


def test_sorted_sink_keeps_key_order_across_files_and_splits_a_hot_key(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from visitstar.sources.files import sink_sorted_parquet

    hot = [("HOT", float(i)) for i in range(600)]
    rest = [(f"P{i % 7}", float(1000 + i)) for i in range(300)] + [(None, 5000.0)]
    df = spark.createDataFrame(hot + rest, "port string, id double")
    out = str(tmp_path / "sorted")
    sink_sorted_parquet(df, out, "port", tiebreak="id", file_bytes=3000)
    runs = []
    for f in sorted(glob.glob(out + "/part-*.parquet")):
        ports = pq.read_table(f).column("port").to_pylist()
        if ports:
            runs.append(ports)
    flat = [p for run in runs for p in run]
    assert flat == sorted(flat, key=lambda p: (p is not None, p or ""))
    assert sum(1 for run in runs if "HOT" in run) >= 2


def test_sorted_files_come_near_the_wanted_size_whatever_the_session_sets(spark, tmp_path):
    import os

    from visitstar.sources.files import sink_sorted_parquet

    df = spark.range(200_000).select(F.hash("id").alias("key"), F.xxhash64("id").alias("value"))
    sizes = []
    for partitions in ("3", "20"):
        out, kept = str(tmp_path / partitions), spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        sink_sorted_parquet(df, out, "key", file_bytes=400_000)
        spark.conf.set("spark.sql.shuffle.partitions", kept)
        sizes.append([os.path.getsize(f"{out}/{f}") for f in os.listdir(out) if f.endswith(".parquet")])
    assert len(sizes[0]) == len(sizes[1]) > 3
    assert all(200_000 < size < 800_000 for found in sizes for size in found)
