"""Streaming jobs: watermarks, restarts without duplicates, merged rollups, totals."""

import datetime as dt
import json
import os
import time

import pandas as pd
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from pulseboard.operators import dashboard, ingest
from pulseboard.plans import streams
from pulseboard.sources import tables


def _segment(folder, name, rows):
    """Write made-up log rows as one Parquet segment with a later modification time."""
    pdf = pd.DataFrame(rows, columns=["log_partition", "log_offset", "broker_ts", "msg_key", "payload"])
    pdf["broker_ts"] = pd.to_datetime(pdf["broker_ts"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    path = os.path.join(folder, name)
    pdf.to_parquet(path, index=False)
    stamp = time.time() + len(os.listdir(folder))
    os.utime(path, (stamp, stamp))


def _msg(user, when, action="view", region="eu-west"):
    return json.dumps({"event_id": f"e-{user}-{when}", "user_id": user, "content_id": "c", "action": action,
                       "platform": "web", "region": region, "session_id": "s", "timestamp": when})


# Batches of the watermark sequence: (user, event time) on 2024-01-01.
SEQUENCE = [
    [("a", "10:00:10"), ("b", "10:00:50"), ("a", "10:00:59")],
    [("c", "10:01:04")],
    [("c", "10:00:58")],
    [("a", "10:01:06")],
    [("b", "10:01:30")],
    [("d", "10:00:30")],
    [("a", "10:03:00")],
]


def _write_sequence(folder):
    offset = 0
    for i, batch in enumerate(SEQUENCE):
        rows = []
        for user, t in batch:
            rows.append((0, offset, f"2024-01-01 {t}", user, _msg(user, f"2024-01-01T{t}")))
            offset += 1
        _segment(folder, f"seg-{i:03d}.parquet", rows)


def test_stream_action_totals_equal_batch(spark, data_dir, scratch):
    src = str(data_dir / "odd")
    got = streams.stream_action_totals(spark, src, out_dir=scratch)
    want = dashboard.action_totals(ingest.accepted_events(tables.wire_events(spark, src)))
    assert_same_rows(spark_rows(got), spark_rows(want), ordered=True)


def test_stream_ingest_restart_job(spark, data_dir, scratch):
    src = str(data_dir / "odd")
    got = streams.stream_ingest_restart(spark, src, out_dir=scratch)
    want = ingest.accepted_events(tables.wire_events(spark, src))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _forget_last_commit(checkpoint):
    """Remove the newest batch commit so the next start re-runs that batch.

    This stands for a crash after the batch's output was written but before
    the batch was recorded as done. The checkpoint is the test's own.
    """
    commits = sorted((p for p in os.listdir(os.path.join(checkpoint, "commits")) if p.isdigit()), key=int)
    os.remove(os.path.join(checkpoint, "commits", commits[-1]))
    crc = os.path.join(checkpoint, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return int(commits[-1])
