"""Plain-Python statement of the payload rules, used as a brute-force check.

It decodes one payload at a time with Python's ``json`` module and applies
the strict or lenient rules literally. Tests compare it with the Spark
decoder entry by entry.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("id", "event_time", "temperature", "humidity")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
WHOLE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
MILLIS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?")


class _Pairs(list):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _time(text, strict):
    if not isinstance(text, str):
        return None
    if not (WHOLE if strict else MILLIS).fullmatch(text):
        return None
    base, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if frac:
        t += dt.timedelta(milliseconds=int(frac.ljust(3, "0")))
    return t


def _number(value, text_rule):
    """(ok, float) for a JSON number or numeric text; None value = absent."""
    if isinstance(value, bool):
        return False, None
    if isinstance(value, (int, float)):
        return True, float(value)
    if isinstance(value, str) and text_rule.fullmatch(value):
        return True, float(value)
    return False, None


def decode(raw: bytes | None, strict: bool):
    """Return (reason, reading) for one payload; reading is a dict or None."""
    if raw is None:
        return "not_json", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text, object_pairs_hook=_Pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(obj, _Pairs):
        return "not_object", None
    names = [k for k, _ in obj]
    if len(set(names)) != len(names):
        return "not_object", None
    if strict and set(names) - set(FIELDS):
        return "unknown_field", None
    d = dict(obj)
    t = _time(d.get("event_time"), strict)
    if t is None:
        return "bad_event_time", None
    out = {"event_time": t}
    v = d.get("id")
    if v is None:
        out["id"] = 0 if strict else None
    else:
        ok, num = _number(v, INTEGER if strict else DECIMAL)
        if not ok or math.isnan(num) or not (-2147483649.0 < num < 2147483648.0):
            return "bad_id", None
        out["id"] = int(num)
    for name in ("temperature", "humidity"):
        v = d.get(name)
        if v is None:
            out[name] = 0.0 if strict else None
            continue
        ok, num = _number(v, DECIMAL)
        if not ok:
            return "bad_number", None
        out[name] = num
    return None, out
