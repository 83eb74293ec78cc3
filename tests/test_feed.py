"""Feed id assignment and merge against a brute-force Python version of the rules."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pandas as pd
import pytest
from ledgerlens.sources.tables import read_table


def clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = re.sub(r"^\s+|\s+$", "", v)
    return None if t == "" or t.lower() == "null" else t


def p_id(v):
    t = clean(v)
    if t is None or not re.fullmatch(r"[0-9]+", t) or int(t) > 2**63 - 1:
        return None
    return int(t)


def p_qty(v):
    t = clean(v)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t) or not -2**31 <= int(t) < 2**31:
        return None
    return int(t)


def p_amount(v):
    t = clean(v)
    if t is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return None
    d = decimal.Decimal(t)
    return d if abs(d) < decimal.Decimal("100000000") else None


def p_ts(v):
    t = clean(v)
    m = t and re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})Z?", t)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


PARSERS = {"customer_id": p_id, "product_id": p_id, "seller_id": p_id, "quantity": p_qty,
           "amount": p_amount, "purchased_at": p_ts}


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if hasattr(v, "item"):
        return v.item()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


def test_type_violations_match_python(spark, sf):
    from ledgerlens.operators import quality as Q
    names = ("sellers", "customers", "products", "purchase_feed")
    tables = {t: read_table(spark, sf, t) for t in names}
    got = sorted(tuple(r) for r in Q.type_violations(tables).collect())
    exp = set()
    limits = {"sellers": (("seller_id", "name", 100), ("seller_id", "email", 100)),
              "customers": (("customer_id", "name", 100), ("customer_id", "email", 100), ("customer_id", "phone", 20)),
              "products": (("product_id", "name", 100),)}
    for table, rules in limits.items():
        for r in tables[table].collect():
            for key, col, n in rules:
                v = r[col]
                if v is not None and len(v) > n:
                    exp.add((table, f"length({col}, {n})", str(r[key]), v))
    for r in tables["purchase_feed"].collect():
        for col, parse in PARSERS.items():
            v = r[col]
            if clean(v) is not None and parse(v) is None:
                exp.add(("purchase_feed", f"type({col})", str(r.feed_offset), v))
    assert got == sorted(exp)
