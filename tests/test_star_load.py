"""Loading the nine star tables into one warehouse, over and over."""

import csv
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from visitstar.sources.files import read_stored, sink_parquet_partitioned


def test_partition_values_come_back_unchanged(spark, tmp_path):
    values = ["ATL", "atl", "007", "7", "", " ", None, "~", "~x", "__HIVE_DEFAULT_PARTITION__", "a/b=c%", "NULL"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, port string")
    path = str(tmp_path / "ports")
    sink_parquet_partitioned(rows, path, "port")
    stored = read_stored(spark, path, rows.schema, "port")
    assert [r.port for r in stored.orderBy("id").collect()] == values
    for value in ("", "007"):
        one = stored.where(F.col("port") == value)
        assert [r.id for r in one.collect()] == [values.index(value)]
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: []" not in plan and len(one.inputFiles()) >= 1
