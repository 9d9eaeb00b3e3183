"""A document split by many tasks gives the records that a plain JSON parser finds."""

import json
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.large_json import InvalidDocumentError, split_document
from ledgerlake.plans.history import ingest_json_history

#: Made up for the test: the same kinds of value in every layout.
RECORDS = [{"id": "a//b", "items": [{"sku": "x,]}", "n": 1}, {"sku": "\"\\", "n": None}]}, 5, None, [], {}, [[1, 2], [3]], "text, [", True, {"é": [{}]}] * 3


def lines_of(spark, text):
    return spark.createDataFrame(list(enumerate(text.split("\n"), 1)), "src_line bigint, value string")


def records_of(spark, text):
    rows = split_document(lines_of(spark, text)).select("element_no", F.to_json("record").alias("r")).collect()
    return [json.loads(r.r) for r in sorted(rows)], [r.element_no for r in sorted(rows)]


def layouts():
    each = [json.dumps(r) for r in RECORDS]
    document = {"client": "x", "meta": {"transactions": [0], "n": [1, {"a": 2}]}, "transactions": RECORDS, "after": [[1], 2]}
    yield "lines", '----- START OF FILE: x -----\n{"client": "http://x", // note\n"transactions": [\n' + ", // a, [note]\n".join(each) + "\n]}\n----- END OF FILE -----\n"
    yield "leading commas", '{"transactions":[' + "\n  , ".join(each) + "], \"b\": 1}"
    yield "one line", json.dumps(document)
    yield "indented", json.dumps(document, indent=1)
    yield "several a line", '{"transactions": [\n' + re.sub(r"(,\n[^\n]*),\n", r"\1, ", ",\n".join(each)) + "\n]\n}"
    yield "commas alone", '{"transactions": [\n' + "\n,\n".join(each) + "\n]\n}"


@pytest.mark.parametrize("name, text", list(layouts()), ids=lambda v: v if len(v) < 20 else "")
def test_any_layout(spark, name, text):
    assert records_of(spark, text) == (RECORDS, list(range(len(RECORDS))))


def test_empty_array(spark):
    assert records_of(spark, '{"transactions": [\n]}') == ([], [])


@pytest.mark.parametrize("text", [
    '{"transactions": [\n1,\n2\n3]}', '{"transactions": [\n1,\n,2]}', '{"transactions": [\n1,\n2,\n]}', '{"transactions": [\n{"a": 1},\n{"a": }\n]}',
    '{"transactions": [\n{"a": [1}\n]]}', '{"transactions": [1]}\n{}', '', '{"a": {"b": }, "transactions": [1]}', '{"transactions": ["a\nb"]}', '{"transactions": {"a": 1}}'])
def test_invalid_documents(spark, text):
    with pytest.raises(Exception, match="not valid JSON|no array") as found:
        split_document(lines_of(spark, text)).collect()
    assert isinstance(found.value, InvalidDocumentError) or "record" in str(found.value)


def test_file_read_by_many_tasks(spark, tmp_path):
    """60,000 made-up records in splits of 64 KB keep their places."""
    file = tmp_path / "history.json"
    file.write_text('{"transactions": [\n' + ", // see http://x\n".join(f'{{"id": "{i}", "url": "http://x/{i}"}}' for i in range(60_000)) + "\n]}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = ingest_json_history(spark, str(file))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    right = F.expr("variant_get(transaction_json, '$.id', 'bigint') = element_no and variant_get(transaction_json, '$.url', 'string') = concat('http://x/', element_no)")
    assert (rows.count(), rows.filter(right).select("element_no").distinct().count()) == (60_000, 60_000)

    file.write_text('{"transactions": [1, 2')
    with pytest.raises(InvalidDocumentError):
        ingest_json_history(spark, str(file))
    assert spark.table("bronze.json_history").count() == 60_000  # a rejected document replaces nothing
