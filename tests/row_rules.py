"""Plain-Python statements of the envelope and typing rules, row by row.

They serve as brute-force checks of the Spark jobs on small tables: the
Spark code must give the same rows as these loops.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

DIMS = {"rectangle": ("width", "height"), "triangle": ("base", "height"), "circle": ("radius",)}


def stamp_text(ts) -> str:
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    if ts.microsecond:
        text += "." + ("%06d" % ts.microsecond).rstrip("0")
    return text


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def _not_json(name):
    raise ValueError(f"{name} is not JSON")


def envelope_reason(line: str):
    """First envelope rejection reason of a landed line, or None.

    Strict JSON: NaN and Infinity are not numbers.
    """
    if not line.strip():
        return "not_json"
    try:
        loose = json.loads(line, parse_constant=_not_json)
    except ValueError:
        return "not_json"
    try:
        obj = json.loads(line, object_pairs_hook=_no_repeats, parse_constant=_not_json)
    except _Repeated:
        return "not_object" if not isinstance(loose, dict) else "duplicate_key"
    if not isinstance(obj, dict):
        return "not_object"
    if not isinstance(obj.get("type"), str):
        return "missing_type"
    return None


def member_text(obj: dict, name: str):
    """A payload member as text: numbers as written, string content, JSON text."""
    if name not in obj or obj[name] is None:
        return None
    value = obj[name]
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def int32(text: str):
    t = text.strip()
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def area(kind: str, ints: list[int], triangle_scale: int = 0) -> Decimal:
    if kind == "rectangle":
        return Decimal(ints[0] * ints[1])
    if kind == "triangle":
        q = Decimal(1).scaleb(-triangle_scale)
        return (Decimal(ints[0] * ints[1]) / 2).quantize(q, ROUND_HALF_UP)
    return Decimal(repr(math.pi * ints[0] * ints[0])).quantize(Decimal("0.01"), ROUND_HALF_UP)


LIMIT = {"rectangle": 10**10, "triangle": 10**10, "circle": 10**8}


def typed(kind: str, value: str, stamp, triangle_scale: int = 0):
    """(reason, key, ints, area) of an envelope payload of a registered kind."""
    obj = json.loads(value)
    texts = [member_text(obj, d) for d in DIMS[kind]]
    if any(t is None for t in texts):
        return "missing_dimension", None, None, None
    ints = [int32(t) for t in texts]
    if any(i is None for i in ints):
        return "not_integer", None, None, None
    a = area(kind, ints, triangle_scale)
    limit = 10**8 if (kind == "triangle" and triangle_scale) else LIMIT[kind]
    if abs(a) >= limit:
        return "area_overflow", None, None, None
    return None, md5(stamp_text(stamp) + "".join(texts)), ints, a
