"""A sequential, row-by-row statement of the file rules, to test the distributed load against.

Files are walked one at a time in (received_at, source_file) order, exactly as the rules read.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

from wardstat.schema import ENCOUNTER_COLUMNS, MAX_TEXT_LENGTH, NULL_TOKENS

TOKENS = set(NULL_TOKENS)


def blank(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v in TOKENS


def parse_date(v):
    if blank(v):
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
            m, d, y = v.split("/")
            return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return None


def decimal_of(v):
    if blank(v) or not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", v):
        return None
    try:
        return Decimal(v)
    except InvalidOperation:
        return None


def amount(v):
    d = decimal_of(v)
    if d is None:
        return None
    r = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return r if -(2**31) <= r <= 2**31 - 1 else None


def key(v):
    if blank(v) or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    k = int(v)
    return k if -(2**63) <= k <= 2**63 - 1 else None


def header_ok(header: str) -> bool:
    names = [h.strip(" ").lower().replace(" ", "_") for h in header.split(",")]
    return len(names) == 11 and sorted(names) == sorted(ENCOUNTER_COLUMNS)


def line_reasons(r) -> set[str]:
    out = set()
    for c in ("admit_date", "discharge_date"):
        if not blank(r[c]) and parse_date(r[c]) is None:
            out.add("bad_date")
    for c in ("billing_amount", "health_insurance_amount"):
        if not blank(r[c]) and amount(r[c]) is None:
            out.add("bad_number")
    if not blank(r["feedback"]) and decimal_of(r["feedback"]) is None:
        out.add("bad_number")
    for c, n in MAX_TEXT_LENGTH.items():
        if not blank(r[c]) and len(r[c]) > n:
            out.add("too_long")
    if key(r["patient_id"]) is None:
        out.add("blank_key")
    return out


def decide(files: pd.DataFrame, lines: pd.DataFrame, stored_keys: set[int] | None):
    """Returns {source_file: (accepted, sorted reasons, line count)} and the accepted keys."""
    loaded = set(stored_keys or ())
    by_file = {f: g for f, g in lines.groupby("source_file")}
    out = {}
    for f in files.sort_values(["received_at", "source_file"]).itertuples():
        g = by_file.get(f.source_file, lines.iloc[0:0])
        reasons = set()
        if not header_ok(f.header):
            reasons.add("header")
        keys = []
        for r in g.to_dict("records"):
            reasons |= line_reasons(r)
            k = key(r["patient_id"])
            if k is not None:
                keys.append(k)
        if len(keys) != len(set(keys)):
            reasons.add("repeated_key")
        if any(k in loaded for k in keys):
            reasons.add("known_key")
        accepted = not reasons
        if accepted:
            loaded |= set(keys)
        out[f.source_file] = (accepted, sorted(reasons), len(g))
    return out
