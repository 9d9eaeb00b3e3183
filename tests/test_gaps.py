"""Missing files and unfinished records agree with a plain reading of each delivery."""

import re

from pyspark.sql import functions as F

from ledgerlake.plans import gaps


def slow_gaps(files):
    """``files``: name to text; reads the files of a delivery one after another."""
    deliveries = {}
    for name, text in files.items():
        prefix, rest = name.rsplit("_", 1)
        deliveries.setdefault(prefix, {})[int(rest.split(".")[0])] = text
    out = []
    for delivery, parts in deliveries.items():
        missing = [n for n in range(1, max(parts)) if n not in parts]
        starts = [n for n in missing if n - 1 not in missing]
        out += [(delivery, "missing_files", a, next(n for n in range(a, max(parts) + 1) if n not in missing) - 1, None) for a in starts]
        open_at = None
        for n in range(1, max(parts) + 2):
            if n not in parts:
                out += [(delivery, "unfinished_record", open_at[0], *open_at)] if open_at else []
                open_at = None
                continue
            place = 0
            for tag in re.findall(r"<Transaction(?:\s[^>]*)?>|</Transaction\s*>", parts[n]):
                if tag.startswith("</"):
                    open_at = None
                    continue
                out += [(delivery, "unfinished_record", open_at[0], *open_at)] if open_at else []
                place += 1
                open_at = (n, place)
            if open_at and not re.search(r"-{5}\s*END\s+OF\s+FILE[^\n]*-{5}", parts[n]):
                out.append((delivery, "unfinished_record", open_at[0], *open_at))
                open_at = None
    return sorted(out, key=repr)


def test_planted_gaps(spark):
    end = "\n----- END OF FILE: x -----\n"
    one, start, stop = "<Transaction a='1'><TransactionID>1</TransactionID></Transaction >", "<Transaction>", "</Transaction>"
    files = {
        "d/a_01.xml": one + start + end, "d/a_02.xml": "text" + end, "d/a_03.txt": stop + one + end,  # whole
        "d/b_03.xml": one + start + end, "d/b_07.xml": stop + start + start + stop + end,
        "d/c_01.xml": start, "d/c_02.xml": stop + one,  # the first file is cut short
        "d/d_02.xml": one + end + start, "d/e_1_01.xml": start + end, "d/e_1_02.xml": start + stop + end}
    rows = spark.createDataFrame(list(files.items()), "file_name string, raw_text string")
    marks = gaps.file_marks(rows)
    got = gaps.missing_files(marks.select("delivery", "number")).unionByName(gaps.unfinished_records(marks))
    assert sorted(map(tuple, got.collect()), key=repr) == slow_gaps(files)


def test_landed_deliveries(spark, sf_small):
    files = {r.file_name: r.raw_text for feed in gaps.XML_FEEDS for r in spark.read.parquet(f"{sf_small}/{feed}.parquet").collect()}
    got = gaps.landed_file_gaps(spark, sf_small)
    assert sorted(map(tuple, got.collect()), key=repr) == slow_gaps(files)
    assert got.filter(F.col("problem") == "missing_files").count() > 0
