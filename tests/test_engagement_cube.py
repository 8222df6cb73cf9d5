"""The engagement cube counts each id once per grouping, without shuffling rows once per grouping."""

from collections import defaultdict
from itertools import product

import pyarrow as pa

from pulseboard.operators import history

SCHEMA = "event_date date, action string, platform string, region string, user_id string, content_id string"


def test_cube_counts_ids_once_and_shuffles_no_repeated_rows(spark):
    # Rows made up for the test, with repeats and missing ids.
    values = [(f"2024-03-{1 + i % 3:02}", "abc"[i % 3], "xy"[i % 2], "rs"[i % 5 % 2], f"u{i % 7}", f"c{i % 11}") for i in range(200)]
    values += [("2024-03-01", "a", "x", "r", None, "c1"), ("2024-03-01", "a", "x", "r", "u1", None)] * 2
    events = spark.createDataFrame(values, SCHEMA.replace(" date,", " string,", 1)).withColumn("event_date", history.F.to_date("event_date"))
    want = defaultdict(lambda: [0, set(), set()])
    for *keys, user, content in values:
        for kept in product((True, False), repeat=4):
            entry = want[tuple(k if keep else None for k, keep in zip(keys, kept))]
            entry[0] += 1
            entry[1].update({user} - {None})
            entry[2].update({content} - {None})
    cube = history.engagement_cube(events)
    got = {(r[0] and str(r[0]), *r[1:4]): tuple(r[4:]) for r in cube.collect()}
    assert got == {k: (n, len(users), len(content)) for k, (n, users, content) in want.items()}
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()


def test_ids_are_never_split(monkeypatch):
    monkeypatch.setattr(history, "_CUBE_ROWS", 4)
    ids = [None, None, None, None, None, "a", "b", "b", "b", "b", "b", "b", "b", "c", "d", "d"]
    batches = [pa.record_batch({"id": pa.array(ids[i : i + 3], pa.string())}) for i in range(0, len(ids), 3)]
    tables = [t["id"].to_pylist() for t in history._whole_ids(iter(batches))]
    assert sum(tables, []) == ids
    assert len(tables) > 1 and sum(len(set(t)) for t in tables) == len(set(ids))
