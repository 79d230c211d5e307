"""Re-send removal of sensor readings against a brute-force grouping in Python."""

import math

from tablescope.operators import sensors

SCHEMA = "reading_id long, station_code string, temperature double, status string"


def _key(row):
    # NULL equals NULL and NaN equals NaN; text is compared exactly.
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row[1:])


def test_dedupe_keeps_smallest_id_per_group_and_maps_every_dropped_id(spark):
    # Made-up readings: a hot group of many copies, NULL and NaN measures,
    # status differing only in case or a trailing blank, and -0.0 beside 0.0.
    rows = [(1000 + i, "ST-0007", 21.5, "ok") for i in range(300)]
    rows += [
        (7, None, None, None), (3, None, None, None),
        (11, "ST-0001", float("nan"), "ok"), (12, "ST-0001", float("nan"), "ok"),
        (20, "ST-0002", 1.0, "OK"), (21, "ST-0002", 1.0, "ok"), (22, "ST-0002", 1.0, "ok "),
        (30, "ST-0003", -0.0, "ok"), (31, "ST-0003", 0.0, "ok"),
        (40, "ST-0004", 2.0, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept = sensors.kept_readings(df)
    got_kept = {r["reading_id"]: tuple(r) for r in kept.collect()}
    dropped = {r["dropped_id"]: r["kept_id"] for r in sensors.dropped_readings(df, kept).collect()}

    groups = {}
    for row in rows:
        groups.setdefault(_key(row), []).append(row)
    want_kept = {min(g)[0]: min(g) for g in groups.values()}
    assert set(got_kept) == set(want_kept)
    for rid, row in want_kept.items():
        assert _key(got_kept[rid]) == _key(row)
    # The kept row carries its own values: -0.0 keeps its sign.
    assert math.copysign(1.0, got_kept[30][2]) == -1.0
    want_dropped = {r[0]: min(g)[0] for g in groups.values() for r in g if r[0] != min(g)[0]}
    assert dropped == want_dropped
    assert len(got_kept) + len(dropped) == len(rows)
