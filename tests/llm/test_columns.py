"""Bounded samples are stable, and names are free whatever their case."""

from ledgerlake.llm.columns import bounded_sample, free_name


def test_bounded_sample(spark):
    rows = spark.range(20_000)
    first = [r.id for r in bounded_sample(rows, 500, "id").collect()]
    assert len(set(first)) == 500 and first == [r.id for r in bounded_sample(rows.repartition(7), 500, "id").collect()]
    assert bounded_sample(rows.limit(30), 500, "id").count() == 30
    assert bounded_sample(rows.limit(0), 500, "id").count() == 0


def test_free_name(spark):
    assert free_name(spark.range(1).selectExpr("id", "1 AS Words", "2 AS words_"), "words") == "words__"
