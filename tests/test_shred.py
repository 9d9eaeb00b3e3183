"""XML records of the usual shape are read in one go, others item by item, with equal results."""

from pyspark.sql import functions as F

from ledgerlake.operators import shred

ITEM = "<Item><SKU>a&amp;b</SKU><SKU>z</SKU><Quantity> 3 </Quantity></Item>"
#: Made-up records: the content of a Transaction, the number of items if the shape is the usual one, and the SKUs.
RECORDS = [
    (f"<TransactionID> 7 </TransactionID><Items>{ITEM} {ITEM}</Items>", 2, ["a&b", "a&b"]),
    (f"<TransactionID>7</TransactionID><Items><Thing><SKU>t</SKU></Thing>{ITEM}</Items>", None, ["t", "a&b"]),
    (f"<TransactionID>7</TransactionID><Items>{ITEM}<Item/></Items>", None, ["a&b", None]),
    (f"<TransactionID>7</TransactionID><Items>{ITEM}</Items><Items>{ITEM}{ITEM}</Items>", None, ["a&b"]),
    (f"<TransactionID>7</TransactionID><!-- <Item> --><Items>{ITEM}</Items>", None, ["a&b"]),
    ("<TransactionID>7</TransactionID><Items/>", None, []),
    ("<TransactionID>7</TransactionID>", None, []),
]


def test_all_shapes_give_their_items(spark):
    rows = spark.createDataFrame([(n, f"<Transaction>{r[0]}</Transaction>") for n, r in enumerate(RECORDS)], "n int, transaction_xml string")
    usual = rows.select("n", shred._usual_items(F.col("transaction_xml")).alias("items")).orderBy("n").collect()
    assert [r.items for r in usual] == [r[1] for r in RECORDS]
    got = shred.shred_xml(rows).orderBy("n").collect()
    assert [[i.sku for i in r["items"]] for r in got] == [r[2] for r in RECORDS]
    assert {r.transaction_id for r in got} == {"7"} and got[0]["items"][0].quantity_text == "3"
