"""The JSON copies of built tables, which the warehouse loads."""

import os
from visitstar.sources.files import sink_json


def test_compressed_json_is_cut_into_files_that_many_tasks_can_read(spark, tmp_path):
    folder = str(tmp_path / "rows")
    sink_json(spark.range(100).coalesce(1), folder, compression="gzip", rows_per_file=30)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 4
    assert spark.read.schema("id bigint").json(folder).count() == 100
