"""A plain-Python reading of the delivered-file rules, used to check the Spark parser."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from shelfwise.schemas import DECLARED_WIDTHS, FEED_FIELDS

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
DBL_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def split(text: str) -> list[str]:
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))


def convert(raw: str | None, kind: str):
    """(ok, value) for one field; empty is NULL and fine."""
    if raw is None or raw == "":
        return True, None
    if kind == "string":
        return True, raw
    if kind == "date":
        if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", raw):
            return False, None
        try:
            return True, dt.date.fromisoformat(raw)
        except ValueError:
            return False, None
    if kind == "int":
        if not INT_RE.match(raw):
            return False, None
        v = int(raw)
        return (-(2**31) <= v < 2**31), (v if -(2**31) <= v < 2**31 else None)
    if kind == "double":
        return (True, float(raw)) if DBL_RE.match(raw) else (False, None)
    if kind.startswith("decimal"):
        precision, scale = (int(x) for x in kind[8:-1].split(","))
        if not DEC_RE.match(raw):
            return False, None
        try:
            v = Decimal(raw).quantize(Decimal(1).scaleb(-scale))
        except InvalidOperation:
            return False, None
        return (len(v.as_tuple().digits) <= precision), v
    if kind == "boolean":
        return (raw in ("0", "1")), {"1": True, "0": False}.get(raw)
    raise ValueError(kind)


KINDS = [t.simpleString() for _, t in FEED_FIELDS]


def parse(batch_id: int, line_no: int, line: str):
    """('good', record) / ('bad', reason) / None for header and blank lines."""
    text = clean(line, line_no)
    if line_no == 1 or text == "":
        return None
    fields = split(text)
    if len(fields) != 15:
        return "bad", f"field_count:{len(fields)}"
    values = []
    for (name, _), kind, raw in zip(FEED_FIELDS, KINDS, fields):
        ok, v = convert(raw, kind)
        if not ok:
            return "bad", f"unparsable:{name}"
        values.append(v)
    return "good", tuple(values) + (batch_id, line_no)


def width_violations(fields: list[str | None]) -> list[int]:
    out = []
    for (name, _), raw in zip(FEED_FIELDS, fields):
        width = DECLARED_WIDTHS.get(name)
        out.append(int(bool(raw) and width is not None and len(raw) > width))
    return out
