"""Revenue by landing month agrees with a walk over the records in order of arrival."""

from collections import defaultdict

import pytest

from ledgerlake.plans import bronze, restatement, silver


@pytest.mark.parametrize(("folder", "zone"), [("sf_small", "UTC"), ("odd_dir", "Pacific/Auckland")])
def test_restatement(spark, request, folder, zone):
    base = request.getfixturevalue(folder)
    landed = {r.file_name: r.landed_at for r in spark.read.parquet(f"{base}/clienta_xml_fragments.parquet").select("file_name", "landed_at").collect()}
    arrived = {(r.start_file, r.file_pos): max((landed[f], f) for f in landed if r.start_file <= f <= r.end_file)
               for r in bronze.xml_records(spark, base).select("start_file", "file_pos", "end_file").collect()}
    rows = silver.transaction_headers(bronze.xml_records(spark, base), bronze.json_records(spark, base)).drop("extra_attributes").collect()
    rows = sorted(((arrived.get((r.ord_file, r.ord_pos), (r.landed_at, r.ord_file)), (r.ord_file, r.ord_pos), r) for r in rows), key=lambda x: x[:2])
    seen, months = set(), defaultdict(list)
    for (at, _), _, r in rows:
        first = (r.source_client, r.transaction_id) not in seen
        seen.add((r.source_client, r.transaction_id))
        filled = all((r.transaction_id, r.order_id, r.customer_id, r.payment_method, r.transaction_date))
        if first and filled and r.payment_amount is not None and r.amount_first >= 0:
            months[r.source_client, r.transaction_date.replace(day=1), at.date().replace(day=1)].append(r.payment_amount)
    expected, total = set(), defaultdict(int)
    for k in sorted(months):
        total[k[:2]] += sum(months[k])
        expected.add((*k, len(months[k]), sum(months[k]), total[k[:2]]))
    spark.conf.set("spark.sql.session.timeZone", zone)  # months are those of UTC in any session
    try:
        assert {tuple(r) for r in restatement.revenue_restatement(spark, base).collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
