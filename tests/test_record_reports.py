"""Record-level reports agree with a plain-Python reading of the landed documents."""

import json
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb

from ledgerlake.plans import analytics, bronze
from tests.test_silver_facts import MARKER, RECORD, ROOT, STR_OR_COMMENT

OPEN = re.compile(r"<Transaction(?:\s[^>]*)?>")


def _docs(base, table):
    con = duckdb.connect()
    return con.execute(f"SELECT file_name, landed_at, raw_text FROM read_parquet('{base}/{table}.parquet')").fetchall()


def xml_records(base):
    """Records with start file, end file, files touched and the landing time of the start file."""
    frags = sorted(_docs(base, "clienta_xml_fragments"))
    texts, bounds = [], []
    pos = 0
    for name, landed, raw in frags:
        clean = ROOT.sub("", MARKER.sub("", raw))
        texts.append(clean)
        bounds.append((pos, pos + len(clean), name, landed))
        pos += len(clean)
    whole = "".join(texts)

    def owner(p):
        return next(i for i, (a, b, _, _) in enumerate(bounds) if a <= p < b)

    out = []
    for m in RECORD.finditer(whole):
        s, e = owner(m.start()), owner(m.end() - 1)
        out.append(dict(text=m.group(0), start=bounds[s][2], end=bounds[e][2], span=e - s + 1,
                        landed=bounds[s][3], delivery=bounds[s][2].rsplit("_", 1)[0]))
    return out, frags


def json_docs(base):
    out = []
    for name, landed, raw in _docs(base, "clientc_json_raw"):
        clean = STR_OR_COMMENT.sub(lambda m: m.group(1) or "", MARKER.sub("", raw))
        strays = sum(len(re.findall("//", m.group(1))) for m in STR_OR_COMMENT.finditer(raw) if m.group(1))
        try:
            doc = json.loads(clean, parse_float=Decimal)
        except ValueError:
            doc = None
        out.append((name, landed, doc, strays))
    return out


def test_json_parse_check(spark, sf_small):
    expected = set()
    for name, _, doc, strays in json_docs(sf_small):
        arr = doc.get("transactions") if isinstance(doc, dict) else None
        expected.add((name, doc is not None, len(arr) if isinstance(arr, list) else None, strays))
    got = {tuple(r) for r in bronze.json_parse_check(spark, sf_small).collect()}
    assert got == expected


def test_cross_fragment_and_baskets(spark, sf_small):
    recs, frags = xml_records(sf_small)
    files = Counter(name.rsplit("_", 1)[0] for name, _, _ in frags)
    per = defaultdict(list)
    for r in recs:
        per[r["delivery"]].append(r)
    expected = {(d, files[d], len(per[d]), sum(1 for r in per[d] if r["span"] > 1),
                 max([r["span"] for r in per[d]], default=1)) for d in files}
    got = {tuple(r) for r in bronze.xml_cross_fragment_records(spark, sf_small).collect()}
    assert got == expected

    lines = Counter()
    for r in recs:
        items = ET.fromstring(r["text"]).find("Items")
        lines[("A", len(list(items)) if items is not None else 0)] += 1
    for _, _, doc, _ in json_docs(sf_small):
        for t in (doc or {}).get("transactions") or []:
            its = t.get("items") if isinstance(t, dict) else None
            lines[("C", len(its) if isinstance(its, list) else 0)] += 1
    got = {(r.source_client, r.lines): r.records for r in analytics.basket_size_distribution(spark, sf_small).collect()}
    assert got == dict(lines)


def _shape(text):
    if text is None:
        return "NULL"
    return "".join("9" if c in "0123456789" else "a" if c.isalpha() else c for c in text)
