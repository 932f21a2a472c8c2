"""Physical plans: pushdown, pruning and broadcast joins reach the scans."""

from visitstar.plans import incremental, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_port_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(profiles.preview_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(i94port), EqualTo(i94port,XXX)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(profiles.late_landing_report(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "cicid" not in schema and "landed_at" in schema and "arrdate" in schema


def test_port_read_prunes_partitions(spark, sf001):
    plan = _plan(incremental.read_fact_for_port(spark, sf001))
    assert "PartitionFilters: [isnotnull(i94_port_of_entry" in plan
