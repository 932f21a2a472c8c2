"""Quality checks report every failure before raising once."""

import pytest

from visitstar.plans.quality import (
    QualityCheckError,
    SqlCheck,
    duplicate_keys,
    enforce,
    quality_report,
    run_sql_checks,
)


def test_gate_reports_null_key_and_empty_table_in_one_error(spark):
    with_null = spark.createDataFrame([(None,), ("a",)], "k string")
    empty = spark.createDataFrame([], "k string")
    report = quality_report({"t1": with_null, "t2": empty}, {"t1": "k", "t2": "k"})
    with pytest.raises(QualityCheckError) as err:
        enforce(report)
    assert sorted(err.value.failed) == ["t1.not_null:k", "t2.not_empty"]
    assert len(err.value.report) == 4


def test_sql_check_without_rows_or_with_null_fails(spark):
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("one_row")
    checks = [
        SqlCheck("no_row", "SELECT a FROM one_row WHERE a > 5", "0"),
        SqlCheck("null_cell", "SELECT CAST(NULL AS INT)", "0"),
        SqlCheck("zero", "SELECT count(*) FROM one_row WHERE a > 5", "0"),
    ]
    got = {r.check_name: (r.observed, r.passed) for r in run_sql_checks(spark, checks).collect()}
    assert got == {"no_row": (None, False), "null_cell": (None, False), "zero": ("0", True)}


def test_duplicate_keys_groups_nulls_as_one_value(spark):
    df = spark.createDataFrame([("ATL",), ("ATL",), (None,), (None,), ("SAV",)], "k string")
    got = sorted((r.key_value or "", r.occurrences) for r in duplicate_keys(df, "t", "k").collect())
    assert got == [("", 2), ("ATL", 2)]
