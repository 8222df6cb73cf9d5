"""A plain-Python reading of the message rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\Z")
STRINGS = ("event_id", "user_id", "content_id", "action", "platform", "region", "session_id")


def _no_constants(name):
    raise ValueError(name)


def parse(payload):
    """(reject_reason, row) where row is the fact tuple of an accepted message."""
    if payload is None:
        return "malformed_json", None
    text = payload.strip(" \t\n\r")
    if not text:
        return "malformed_json", None
    try:
        decoder = json.JSONDecoder(parse_constant=_no_constants)
        value, end = decoder.raw_decode(text)
        if end != len(text):
            return "malformed_json", None
    except ValueError:
        return "malformed_json", None
    if not isinstance(value, dict):
        return "not_an_object", None
    ts = value.get("timestamp")
    m = ISO.match(ts) if isinstance(ts, str) else None
    if not m:
        return "bad_timestamp", None
    try:
        when = dt.datetime.fromisoformat(m.group(1) + (m.group(3) or "").replace("Z", "+00:00"))
    except ValueError:
        return "bad_timestamp", None
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    d = value.get("duration_seconds")
    if d is not None and (isinstance(d, bool) or not isinstance(d, int) or not (-(2**31) <= d < 2**31)):
        return "bad_field_type", None

    def text_of(k):
        v = value.get(k)
        if v is None:
            return ""
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    return None, tuple(text_of(k) for k in STRINGS) + (when, d, when.date())
