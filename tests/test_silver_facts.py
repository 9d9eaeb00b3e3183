"""Silver transactions and items agree with an independent plain-Python reading."""

import json
import re
import xml.etree.ElementTree as ET
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from ledgerlake.plans import silver
from tests.helpers import norm

MARKER = re.compile(r"-{5}\s*(START|END)\s+OF\s+FILE[^\n]*-{5}")
ROOT = re.compile(r"</?SalesData[^>]*>")
RECORD = re.compile(r"<Transaction(?:\s[^>]*)?>.*?</Transaction\s*>", re.S)
STR_OR_COMMENT = re.compile(r'("(?:[^"\\]|\\.)*")|//[^\n]*')
PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def dec(text, places):
    if text is None or not PLAIN.fullmatch(text):
        return None
    v = Decimal(text).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return v if len(v.as_tuple().digits) - max(0, -v.as_tuple().exponent) <= 12 - places or places == 0 else None


def parse_date(text):
    if text is None:
        return None
    for pat, fmt in ((r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
                     (r"\d{1,2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")):
        if re.fullmatch(pat, text):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    m = re.fullmatch(r"(\d{4}-\d{1,2}-\d{1,2})T(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?", text)
    if m:
        try:
            datetime.strptime(m.group(0), "%Y-%m-%dT%H:%M:%S" if m.group(4) else "%Y-%m-%dT%H:%M")
            return datetime.strptime(m.group(1), "%Y-%m-%d").date()
        except ValueError:
            return None
    return None


def first_text(el, *path):
    for tag in path:
        if el is None:
            return None
        el = el.find(tag)
    if el is None:
        return None
    t = (el.text or "").strip()
    return t or None


def to_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def expected(base):
    con = duckdb.connect()
    frags = con.execute(f"SELECT file_name, raw_text FROM read_parquet('{base}/clienta_xml_fragments.parquet')").fetchall()
    whole = ROOT.sub("", MARKER.sub("", "".join(t for _, t in sorted(frags))))
    heads, items = [], []
    for no, m in enumerate(RECORD.finditer(whole), start=1):
        x = ET.fromstring(m.group(0))
        a2 = dec(first_text(x, "Payment", "Amount"), 2)
        heads.append(("A", (no,), first_text(x, "TransactionID"), first_text(x, "Order", "OrderID"),
                      first_text(x, "Order", "Customer", "CustomerID"), first_text(x, "Payment", "Method"),
                      a2, None if a2 is None else a2.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP),
                      parse_date(first_text(x, "Order", "OrderDate"))))
        its = x.find("Items")
        for it in (list(its) if its is not None else []):
            items.append(("A", first_text(x, "TransactionID"), first_text(it, "SKU"), first_text(it, "Description"),
                          dec(first_text(it, "Quantity"), 0), dec(first_text(it, "UnitPrice"), 1)))
    docs = con.execute(f"SELECT file_name, raw_text FROM read_parquet('{base}/clientc_json_raw.parquet')").fetchall()
    for name, raw in docs:
        clean = STR_OR_COMMENT.sub(lambda m: m.group(1) or "", MARKER.sub("", raw))
        try:
            doc = json.loads(clean, parse_float=Decimal)
        except ValueError:
            continue
        for i, t in enumerate(doc.get("transactions") or []):
            def g(*p, t=t):
                return to_text(_get(t, p))
            a1 = dec(g("payment", "total"), 1)
            heads.append(("C", (name, i), g("id"), g("order", "id"), g("order", "customer", "id"),
                          g("payment", "method"), a1, a1, parse_date(g("order", "date"))))
            for it in (t.get("items") or []) if isinstance(t, dict) and isinstance(t.get("items"), list) else []:
                def gi(*p, it=it):
                    return to_text(_get(it, p))
                items.append(("C", g("id"), gi("sku"), gi("description"), dec(gi("qty"), 0),
                              dec(gi("price", "amount"), 1)))
    seen = {}
    rows = []
    for client, order, tid, oid, cid, method, first, amount, d in sorted(heads, key=lambda h: (h[0], h[1])):
        k = (client, tid)
        dup = k in seen
        seen[k] = True
        reasons = [c for cond, c in [
            (blank(tid), "missing_transaction_id"), (blank(oid), "missing_order_id"),
            (blank(cid), "missing_customer_id"), (blank(method), "missing_payment_method"),
            (amount is None, "missing_payment_amount"), (first is not None and first < 0, "negative_amount"),
            (d is None, "missing_transaction_date"), (dup, "duplicate_transaction_id")] if cond]
        rows.append((tid, client, oid, cid, method, amount, d, int(not reasons), tuple(reasons)))
    item_rows = []
    for client, tid, sku, desc, q, p in items:
        reasons = [c for cond, c in [
            (sku is None or sku == "", "missing_sku"), (q is None, "missing_quantity"),
            (q is not None and q < 0, "negative_quantity"), (p is None, "missing_unit_price"),
            (p is not None and p < 0, "negative_unit_price")] if cond]
        item_rows.append((tid, client, sku, desc, q, p, int(not reasons), tuple(reasons)))
    return rows, item_rows


def blank(v):
    return v is None or v == ""


def _get(obj, path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    if isinstance(obj, (dict, list)):
        return json.dumps(obj)
    return obj


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_transactions_and_items(spark, request, which):
    base = request.getfixturevalue(which)
    exp_t, exp_i = expected(base)
    cols = ["transaction_id", "source_client", "order_id", "customer_id", "payment_method",
            "payment_amount", "transaction_date", "is_valid", "anomaly_reason"]
    got_t = [tuple(r) for r in silver.silver_transactions(spark, base).select(*cols).collect()]
    assert _sorted(got_t) == _sorted(exp_t)
    icols = ["transaction_id", "source_client", "sku", "description", "quantity", "unit_price",
             "is_valid", "anomaly_reason"]
    got_i = [tuple(r) for r in silver.silver_transaction_items(spark, base).select(*icols).collect()]
    assert _sorted(got_i) == _sorted(exp_i)
