"""CSV text loading: skipped preamble, blank lines, quoting, ragged lines, line numbers."""

import os
import tempfile

from ledgerlake.sources.csv_text import load_csv_text


def test_load_with_tiny_splits(spark):
    root = tempfile.mkdtemp(prefix="csvtext-")
    os.makedirs(os.path.join(root, "c/batch-1"))
    # Made-up export: banner, header, then data with quoting, blanks, short and long lines.
    lines = ["# banner", "a,b,c"]
    expected = {}
    for i in range(3, 400):
        if i % 7 == 0:
            lines.append("")
            continue
        if i % 5 == 0:
            lines.append(f' v{i} , "x, ""y""" ')
            expected[i] = (f"v{i}", 'x, "y"', None)
        elif i % 11 == 0:
            lines.append(f'{i},"",,extra,more')
            expected[i] = (str(i), "", None)
        else:
            lines.append(f"-{i}.5,b{i},  c ")
            expected[i] = (f"-{i}.5", f"b{i}", "c")
    with open(os.path.join(root, "c/batch-1/Data.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = load_csv_text(spark, root, ["a", "b", "c"])
        # Executors come and go, and with them the size of the splits.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1300")
        got = {r.src_line: (r.a, r.b, r.c, r.src_file) for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert set(got) == set(expected)
    for line, vals in expected.items():
        assert got[line][:3] == vals
        assert got[line][3] == "c/batch-1/Data.csv"
