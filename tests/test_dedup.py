"""First-row selection and duplicate flags agree with brute force, hot keys included."""

import random
from collections import defaultdict

from ledgerlake.operators.dedup import flag_later_copies, keep_first


def _rows():
    rng = random.Random(11)
    rows = []
    for i in range(900):
        # Made-up rows: a hot key with a third of all rows, NULL and empty keys, and
        # lines loaded twice (identical copies).
        key = "HOT" if i % 3 == 0 else rng.choice([None, "", "k1", "k2", f"k{i % 40}"])
        line = (f"f{rng.randint(0, 4)}", rng.randint(1, 60))
        row = (key, line[0], line[1], f"v{line[0]}{line[1]}")
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def test_keep_first_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, src_file string, src_line long, v string")
    got = {r.k: (r.src_file, r.src_line, r.v) for r in keep_first(df, ["k"], ["src_file", "src_line"]).collect()}
    best = {}
    for k, f, line, v in rows:
        if k not in best or (f, line, v) < best[k]:
            best[k] = (f, line, v)
    assert got == best


def test_flag_later_copies_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, src_file string, src_line long, v string")
    out = flag_later_copies(df, ["k"], ["src_file", "src_line"], flag="dup",
                            copy_keys=["src_file", "src_line"]).collect()
    firsts = defaultdict(int)
    for r in out:
        if not r.dup:
            firsts[r.k] += 1
    keys = {r[0] for r in rows}
    assert dict(firsts) == {k: 1 for k in keys}
    assert len(out) == len(rows)
    first_pos = {}
    for k, f, line, _ in rows:
        first_pos[k] = min(first_pos.get(k, (f, line)), (f, line))
    assert all((r.src_file, r.src_line) == first_pos[r.k] for r in out if not r.dup)
