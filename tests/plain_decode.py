"""Plain-Python decoders for topic messages, used as brute-force checks."""

from __future__ import annotations

import json
import math
import re

PING_TEXT = [
    "line_id", "direction", "journey_pattern_id", "time_frame", "vehicle_journey_id",
    "operator", "block_id", "vehicle_id", "stop_id",
]
PING_DOUBLE = ["congestion", "lon", "lat", "delay"]
PING_FIELDS = [
    "timestamp", "line_id", "direction", "journey_pattern_id", "time_frame", "vehicle_journey_id", "operator",
    "congestion", "lon", "lat", "delay", "block_id", "vehicle_id", "stop_id", "at_stop",
]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _reject_constant(name):
    raise ValueError(name)


def _load(value):
    if value.strip() == "":
        return "empty", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    return None, obj


def _integer(v, bits, allow_text):
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if lo <= v <= hi else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == int(v) and lo <= v <= hi else None
    if allow_text and isinstance(v, str) and INTEGER.match(v):
        n = int(v)
        return n if lo <= n <= hi else None
    return None


def _double(v, allow_text):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        d = float(v)
    elif allow_text and isinstance(v, str) and NUMBER.match(v):
        d = float(v)
    else:
        return None
    return d if math.isfinite(d) else None


def _text(v, allow_numbers):
    if isinstance(v, str):
        return v
    if allow_numbers and isinstance(v, (int, float)) and not isinstance(v, bool):
        return None if isinstance(v, float) else str(v)
    return None


def ping_field(name, v):
    """The value of one ping field, None if it isn't valid."""
    if name in ("timestamp", "at_stop"):
        return _integer(v, 64 if name == "timestamp" else 32, True)
    return _double(v, True) if name in PING_DOUBLE else _text(v, True)


def salvage_ping(value):
    """All fields of a message that holds a time, a vehicle and a place, else None."""
    reason, obj = _load(value)
    if reason:
        return None
    out = {f: ping_field(f, obj.get(f)) for f in PING_FIELDS}
    return None if any(out[f] is None for f in ("timestamp", "vehicle_id", "lat", "lon")) else out


def decode_ping(value):
    """(reason, fields) for one non-null ping message; reason is None when valid."""
    reason, obj = _load(value)
    if reason:
        return reason, None
    if any(f not in obj for f in PING_FIELDS):
        return "missing_field", None
    if any(obj[f] is None for f in PING_FIELDS):
        return "null_field", None
    out = {}
    for f in PING_FIELDS:
        v = obj[f]
        out[f] = ping_field(f, v)
        if out[f] is None and not (f in PING_TEXT and isinstance(v, float)):
            return "bad_type", None
    return None, out


def decode_alert(value):
    reason, obj = _load(value)
    if reason:
        return reason, None
    names = ["timestampStart", "timestampFinish", "vehicleId", "eventTimestamp", "cumAvgSpeed"]
    if any(f not in obj for f in names):
        return "missing_field", None
    if any(obj[f] is None for f in names):
        return "null_field", None
    out = {
        "timestampStart": _integer(obj["timestampStart"], 64, False),
        "timestampFinish": _integer(obj["timestampFinish"], 64, False),
        "vehicleId": _text(obj["vehicleId"], False),
        "eventTimestamp": _integer(obj["eventTimestamp"], 64, False),
        "cumAvgSpeed": _double(obj["cumAvgSpeed"], False),
    }
    if any(v is None for v in out.values()):
        return "bad_type", None
    return None, out
