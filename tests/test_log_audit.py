"""Log audits against plain-Python computations on the odd-row tables."""

import json
from collections import Counter, defaultdict

import pytest

import reference_parse
from pulseboard.operators import log_audit
from pulseboard.schemas import EVENT_FIELDS
from pulseboard.sources import tables


@pytest.fixture(scope="module")
def log_rows(spark, data_dir):
    return tables.wire_events(spark, str(data_dir / "odd")).collect()


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return tables.wire_events(spark, str(data_dir / "odd"))


def test_log_partition_stats(log, log_rows):
    want = {}
    groups = defaultdict(list)
    for r in log_rows:
        groups[r.log_partition].append(r)
    for p, rs in groups.items():
        keys = Counter(r.msg_key for r in rs if r.msg_key is not None)
        rejected = sum(1 for r in rs if reference_parse.parse(r.payload)[0] is not None)
        want[p] = (
            len(rs), min(r.log_offset for r in rs), max(r.log_offset for r in rs),
            min(r.broker_ts for r in rs), max(r.broker_ts for r in rs),
            sum(1 for r in rs if r.msg_key is None), len(keys), rejected,
            (max(keys.values()) / len(rs)) if keys else 0.0,
        )
    got = {r.log_partition: tuple(r)[1:] for r in log_audit.log_partition_stats(log).collect()}
    assert got.keys() == want.keys()
    for p in want:
        assert got[p][:8] == want[p][:8]
        assert abs(got[p][8] - want[p][8]) < 1e-12


def test_unexpected_payload_keys(log, log_rows):
    seen = defaultdict(list)
    for r in log_rows:
        if r.payload is None:
            continue
        reason, _ = reference_parse.parse(r.payload)
        if reason in (None, "bad_timestamp", "bad_field_type"):
            for k in json.loads(r.payload):
                if k not in EVENT_FIELDS:
                    seen[k].append(r.broker_ts)
    want = {k: (len(v), min(v), max(v)) for k, v in seen.items()}
    got = {r.payload_key: (r.messages, r.first_seen, r.last_seen)
           for r in log_audit.unexpected_payload_keys(log).collect()}
    assert got == want


def test_key_user_mismatch(log, log_rows):
    want = set()
    for r in log_rows:
        reason, row = reference_parse.parse(r.payload)
        if reason is None and (r.msg_key is None or r.msg_key != row[1]):
            want.add((r.log_partition, r.log_offset, r.msg_key, row[1]))
    got = {tuple(r) for r in log_audit.key_user_mismatch(log).collect()}
    assert got == want


def test_reject_summary_adds_up_to_quarantine(log, log_rows):
    want = Counter()
    for r in log_rows:
        reason, _ = reference_parse.parse(r.payload)
        if reason:
            want[(r.broker_ts.replace(minute=0, second=0, microsecond=0), reason)] += 1
    got = {(r.hour, r.reject_reason): r.rejected for r in log_audit.reject_reason_summary(log).collect()}
    assert got == dict(want)
    assert sum(got.values()) == log_audit.ingest_quarantine(log).count()


def test_ingest_throughput_by_partition(log, log_rows):
    want = Counter()
    for r in log_rows:
        reason, _ = reference_parse.parse(r.payload)
        key = (r.log_partition, r.broker_ts.replace(second=0, microsecond=0))
        want[key + ("accepted" if reason is None else "rejected",)] += 1
    got = log_audit.ingest_throughput_by_partition(log).collect()
    assert sum(r.messages for r in got) == len(log_rows)
    for r in got:
        assert r.accepted == want[(r.log_partition, r.minute, "accepted")]
        assert r.rejected == want[(r.log_partition, r.minute, "rejected")]
        assert r.messages == r.accepted + r.rejected
