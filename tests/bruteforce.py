"""Plain-Python restatements of the payload and history rules, for checking Spark results.

They read the small test tables with pandas and parse each body with the
standard ``json`` module, one row at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

_LOCAL_MIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
_LOCAL_SEC = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
_DATE = re.compile(r"^(\d{4}-\d{2}-\d{2})")
UTC = dt.timezone.utc


def parse_ts(text, utc_suffix=False):
    if not isinstance(text, str):
        return None
    if utc_suffix and text.endswith(" +0000 UTC"):
        text = text[: -len(" +0000 UTC")]
    try:
        if _LOCAL_MIN.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")
        if _LOCAL_SEC.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if _ISO.match(text):
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None
    return None


def parse_day(text):
    if not isinstance(text, str):
        return None
    m = _DATE.match(text)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def round2(x):
    if x is None:
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def first_value(text):
    """First JSON value of the text, ignoring what follows; raises on malformed text."""
    return json.JSONDecoder().raw_decode(text.lstrip())[0]


def exactly_one(text):
    try:
        json.loads(text)
        return True
    except (ValueError, TypeError):
        return False


def current_docs(body):
    """Readings of a payload body as a list of dicts (None for an all-NULL reading)."""
    if body is None or body.strip() == "":
        return []
    if body.lstrip().startswith("["):
        try:
            value = json.loads(body)
        except ValueError:
            return [None]
        return [d if isinstance(d, dict) else None for d in value]
    try:
        value = first_value(body)
    except ValueError:
        return [None]
    return [value if isinstance(value, dict) else None]


def _sub(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, dict) else None


def flatten_current(doc):
    loc = _sub(doc, "location") or {}
    cur = _sub(doc, "current") or {}
    cond = _sub(cur, "condition") or {}
    text = cur.get("last_updated")
    hum = cur.get("humidity")
    return {
        "city": loc.get("name") if isinstance(loc.get("name"), str) else None,
        "region": loc.get("region") if isinstance(loc.get("region"), str) else None,
        "country": loc.get("country") if isinstance(loc.get("country"), str) else None,
        "lat": float(loc["lat"]) if is_number(loc.get("lat")) else None,
        "lon": float(loc["lon"]) if is_number(loc.get("lon")) else None,
        "observed_at": parse_ts(text),
        "obs_date": parse_day(text),
        "temp_c": round2(cur["temp_c"]) if is_number(cur.get("temp_c")) else None,
        "humidity_pct": hum if isinstance(hum, int) and not isinstance(hum, bool) else None,
        "pressure_mb": float(cur["pressure_mb"]) if is_number(cur.get("pressure_mb")) else None,
        "condition": cond.get("text") if isinstance(cond.get("text"), str) else None,
    }


def quarantine_reason(status, body):
    if status != 200:
        return "http_error"
    if body is None or body.strip() == "" or re.fullmatch(r"\s*\[\s*\]\s*", body):
        return "empty"
    if not exactly_one(body):
        return "unparseable"
    value = json.loads(body)
    docs = value if isinstance(value, list) else [value]
    readings = [d for d in docs if _sub(d, "location") is not None and _sub(d, "current") is not None]
    if not readings:
        return "no_reading"
    if any(parse_ts(d["current"].get("last_updated")) is None for d in readings):
        return "bad_time"
    for d in readings:
        t, h = d["current"].get("temp_c"), d["current"].get("humidity")
        if not is_number(t) or not is_number(h) or float(h) != int(float(h)):
            return "bad_value"
    return None


def first_document(body):
    if body is None or not exactly_one(body):
        return None
    value = json.loads(body)
    if isinstance(value, dict):
        return value
    if isinstance(value, list) and value and isinstance(value[0], dict):
        return value[0]
    return None


def history_elements(body):
    try:
        value = first_value(body)
    except (ValueError, AttributeError):
        return []
    return value if isinstance(value, list) else []


def json_kind(container, key):
    if not isinstance(container, dict) or key not in container:
        return "absent"
    v = container[key]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def history_reading(e):
    if not isinstance(e, dict):
        return {"city": None, "obs_date": None, "temp_c": None}
    text = e.get("dt_iso")
    main = e.get("main") if isinstance(e.get("main"), dict) else {}
    t = main.get("temp")
    if isinstance(t, str):
        try:
            t = float(t)
        except ValueError:
            t = None
    return {
        "city": e.get("city_name") if isinstance(e.get("city_name"), str) else None,
        "obs_date": parse_day(text) if isinstance(text, str) else None,
        "temp_c": round2(t) if is_number(t) else None,
    }


def history_quarantine_reason(body):
    if not exactly_one(body):
        return "unparseable"
    value = json.loads(body)
    if not isinstance(value, list):
        return "not_array"
    if not value:
        return "empty"
    if not any(isinstance(e, dict) and isinstance(e.get("weather"), list) and e["weather"] for e in value):
        return "no_conditions"
    if any(parse_ts(e.get("dt_iso") if isinstance(e, dict) else None, utc_suffix=True) is None for e in value):
        return "bad_time"
    return None
