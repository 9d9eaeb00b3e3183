"""JSON documents give all their records, also when no variant could hold the whole."""

from pyspark.sql import functions as F

from ledgerlake.operators.json_records import explode_records, parse_documents
from ledgerlake.sources.tables import read_documents


def test_document_larger_than_a_variant(spark):
    """23 million small numbers take 46 MB as text, but over 128 MB as a variant."""
    numbers = F.repeat(F.lit("1,"), 23_000_000)
    records = F.lit('1], // made up for the test\n"transactions": [{"id": "a"}, {"id": "http://b"}, 3]}')
    docs = spark.range(1).select(F.lit("f").alias("file_name"), F.lit(None).cast("timestamp").alias("landed_at"),
                                 F.concat(F.lit('{"numbers": ['), numbers, records).alias("raw_text"))
    parsed = parse_documents(docs).drop("stray_slashes")
    assert [tuple(r) for r in explode_records(parsed.filter("parses")).select("element_no", F.to_json("transaction_json")).collect()] == [
        (0, '{"id":"a"}'), (1, '{"id":"http://b"}'), (2, "3")]


def test_documents_are_spread_out_before_they_are_parsed(spark, sf_tiny):
    documents = read_documents(spark, sf_tiny, "clientc_json_raw")
    plan = explode_records(parse_documents(documents))._jdf.queryExecution().executedPlan().toString()
    parsed, exchange, read = plan.partition("Exchange")
    assert exchange and "from_json" in parsed and "from_json" not in read
