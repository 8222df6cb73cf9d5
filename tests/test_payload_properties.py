"""Property tests: random payloads agree with the plain-Python reading of the rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import reference_parse
from pulseboard.operators import ingest
from pulseboard.schemas import USER_EVENTS, WIRE_EVENTS

FIELDS = ["event_id", "user_id", "content_id", "action", "platform", "region", "session_id"]

json_scalar = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False,
                        allow_infinity=False), st.text(max_size=12))
timestamps = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)).map(
        lambda d: d.isoformat(timespec="seconds")),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)).map(lambda d: d.isoformat()),
    st.tuples(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)),
              st.sampled_from(["Z", "+04:00", "-11:30", "+00:00"])).map(lambda p: p[0].isoformat() + p[1]),
    st.sampled_from(["", "bad", "2024", "T10:00:00", "2024-02-30T10:00:00", "2024-03-07 10:00:00",
                     "2024-03-07T10:00:00+0400", "2024-03-07T24:00:00"]),
    json_scalar,
)


@st.composite
def payloads(draw):
    obj = {}
    for name in FIELDS:
        if draw(st.booleans()):
            obj[name] = draw(st.one_of(st.text(max_size=10), json_scalar))
    if draw(st.integers(0, 9)) > 0:
        obj["timestamp"] = draw(timestamps)
    if draw(st.booleans()):
        obj["duration_seconds"] = draw(st.one_of(st.integers(-(2**33), 2**33), json_scalar))
    if draw(st.booleans()):
        obj[draw(st.text(min_size=1, max_size=6))] = draw(json_scalar)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    # Made-up corruption of the text, so that malformed payloads are covered too.
    damage = draw(st.sampled_from(["none", "none", "none", "truncate", "suffix", "prefix", "wrap"]))
    if damage == "truncate":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif damage == "suffix":
        text = text + draw(st.sampled_from([" x", "}", "]", ",0]", ",0] x", ",{}", "  \n", "\t"]))
    elif damage == "prefix":
        text = draw(st.sampled_from(["{bad", " ", "[", "\n"])) + text
    elif damage == "wrap":
        text = "[" + text + "]"
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_random_payloads_match_plain_reading(spark, texts):
    rows = [(0, i, dt.datetime(2024, 3, 7, 12, 0, 0), "k", t) for i, t in enumerate(texts)]
    got = ingest.parse_messages(spark.createDataFrame(rows, WIRE_EVENTS)).orderBy("log_offset").collect()
    for r, text in zip(got, texts):
        reason, row = reference_parse.parse(text)
        assert r.reject_reason == reason, text
        if row is not None:
            assert (r.timestamp, r.duration_seconds, r.event_date) == row[7:], text
            for i, name in enumerate(FIELDS):
                value = getattr(r, name)
                # A float's text can be written several ways (1e2, 100.0); only its value is fixed.
                if isinstance(json.loads(text.strip()).get(name), float):
                    assert float(value) == json.loads(text.strip())[name]
                    continue
                assert value == row[i], (name, text)


event_rows = st.tuples(
    *[st.text(max_size=8) for _ in FIELDS],
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2050, 1, 1)).map(
        lambda d: d.replace(microsecond=0)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(st.lists(event_rows, min_size=1, max_size=30))
def test_encode_then_parse_round_trips(spark, rows):
    events = spark.createDataFrame([r + (r[7].date(),) for r in rows], USER_EVENTS)
    messages = ingest.encode_events(events)
    log = messages.selectExpr("0L AS log_partition", "monotonically_increasing_id() AS log_offset",
                              "current_timestamp() AS broker_ts", "key AS msg_key", "value AS payload")
    back = ingest.accepted_events(log)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
