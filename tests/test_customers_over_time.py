"""Customer merges resume after a stop and end equal to the silver master; the change
history agrees with a plain-Python walk over the rows."""

import duckdb

from ledgerlake.functions.parse import TRUE_WORDS
from ledgerlake.plans import silver
from ledgerlake.streaming import customers


def _rows(df):
    return sorted((tuple(r) for r in df.drop("extra_attributes").collect()), key=repr)


def test_merge_resumes_with_files_in_any_order(spark, odd_dir, tmp_path):
    feeds = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("clienta_customers", "clientc_customers")}
    files = sorted({r.src_file for df in feeds.values() for r in df.select("src_file").distinct().collect()})
    state_dir = str(tmp_path / "state")
    for step, landed in enumerate((files[1::2], files[1:], files, files)):  # the first file lands last
        base = f"{tmp_path}/{step}"
        for name, df in feeds.items():
            df.filter(df.src_file.isin(landed)).write.parquet(f"{base}/{name}.parquet")
        master = _rows(customers.merge_customer_files(spark, base, state_dir))
        assert master == _rows(silver.silver_customers(spark, base))


def _flag(v):
    import re
    if v is None:
        return 0
    return int(re.sub(r"\s*<--.*", "", v).strip().lower() in TRUE_WORDS)


def test_history_matches_walk(spark, odd_dir):
    con = duckdb.connect()
    rows = []
    for table, client, tier in (("clienta_customers", "A", "loyalty_tier"), ("clientc_customers", "C", "segment")):
        rows += [(client,) + r for r in con.execute(
            f"SELECT DISTINCT customer_id, email, {tier}, is_active, src_file, src_line "
            f"FROM read_parquet('{odd_dir}/{table}.parquet') WHERE customer_id IS NOT NULL AND customer_id <> '' "
            "AND NOT coalesce(lower(customer_id) LIKE '%end of file%', false)").fetchall()]
    by_key = {}
    for client, cid, email, tier, active, f, line in sorted(rows, key=lambda r: (r[0], r[1], r[5], r[6])):
        by_key.setdefault((client, cid), []).append((email, tier, _flag(active), f, line))
    expected = set()
    for (client, cid), seq in by_key.items():
        versions = []
        for email, tier, active, f, line in seq:
            if not versions or versions[-1][0] != (email, tier, active):
                versions.append([(email, tier, active), f, line, 0])
            versions[-1][3] += 1
        for i, (state, f, line, n) in enumerate(versions, start=1):
            expected.add((client, cid, i, *state, f, line, n, i == len(versions)))
    got = {tuple(r) for r in customers.customer_change_history(spark, odd_dir).collect()}
    assert got == expected
