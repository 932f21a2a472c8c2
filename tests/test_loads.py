"""Typed loads, refreshes and sinks on small files written by the tests."""

import json
import os

import pytest
from visitstar.sources.files import sink_json


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: [(v is None, "" if v is None else str(v)) for v in t])


def test_json_sink_leaves_out_null_fields(spark, tmp_path):
    out = str(tmp_path / "j")
    sink_json(spark.createDataFrame([("a", None)], "x string, y string"), out)
    line = [f for f in os.listdir(out) if f.endswith(".json")]
    text = "".join(open(os.path.join(out, f)).read() for f in line)
    assert json.loads(text.strip()) == {"x": "a"}
