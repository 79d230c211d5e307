"""Jobs on landing folders, growing tables, repeated uploads and missing answers, against plain Python."""

import math

import numpy as np
from tablescope.sources import readers


def test_scan_json_sets_malformed_lines_apart(spark, tmp_path):
    # Made-up lines, some broken on purpose.
    good = ['{"a": 1, "n": {"x": [1.5]}}', ' {"a": 2, "b": "é"}\r', "{}"]
    bad = ['{"a": "text"} trailing', '[{"a": 6}]', '{"a": ', "7", "{'a': 1,}"]
    (tmp_path / "x.json").write_text("\n".join([*good, "", *bad, "  "]))
    got = readers.scan_json(spark, str(tmp_path / "x.json"))
    assert got.dtypes == [("_corrupt_record", "string"), ("a", "bigint"), ("b", "string"), ("n", "struct<x:array<double>>")]
    rows = got.collect()
    assert {r._corrupt_record for r in rows if r._corrupt_record} == set(bad) and len(rows) == len(good) + len(bad)
    assert sorted((r.a, r.b) for r in rows if r.a) == [(1, None), (2, "é")]
    assert got.where("_corrupt_record is not null").count() == len(bad)
    (tmp_path / "y.json").write_text(good[0])
    assert readers.scan_json(spark, str(tmp_path / "y.json")).columns == ["a", "n"]
    assert readers.scan_json(spark, str(tmp_path), schema="b string, a int").dtypes == [("_corrupt_record", "string"), ("b", "string"), ("a", "int")]
