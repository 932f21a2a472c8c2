"""Odd values in codes, dates and names."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitstar.functions import clean_port
from visitstar.sources.sas import one_task_per_path


def test_white_space_of_any_kind_is_trimmed(spark):
    df = spark.createDataFrame([("\tatl \n",), ("n y",), (None,)], "i94port string")
    assert [r[0] for r in df.select(clean_port()).collect()] == ["ATL", "N Y", None]


def test_every_file_gets_its_own_task(spark):
    files = one_task_per_path(spark, [f"file{i}" for i in range(24)])
    assert files.select(F.spark_partition_id()).distinct().count() == 24
