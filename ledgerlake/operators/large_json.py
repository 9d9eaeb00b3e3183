"""Split one JSON document of any size at the elements of its record array.

A raw line break can't stand in a JSON string, so every line of a document can be read on
its own: many tasks read one file.  A line that is a list of whole values stays as it is;
any other is cut at its brackets.  Running totals over these pieces then tell how deep each
one lies, which element it belongs to, and whether the commas are where they must be.  Only
positions and counts travel for that; texts meet them once.

One line, one element, and all that stands outside the array must each fit in a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.json_records import END_OF_TEXT, clean_json_text, parse_whole_json
from ledgerlake.operators.sequence import running_totals
from ledgerlake.session import fresh_path

#: A bracket, a run of text without brackets outside strings, or a quote that nothing closes.
PIECE = r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++|"'
PLACE = ["src_line", "piece_no"]


class InvalidDocumentError(ValueError):
    """A text that is not one valid JSON object with the record array."""


def _trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _list_body(text: Column) -> tuple[Column, Column, Column]:
    """``text`` without a comma at either end, and whether it has one in front and behind."""
    trimmed = _trim(text)
    leads = trimmed.startswith(",")
    rest = F.when(leads, F.substr(trimmed, F.lit(2))).otherwise(trimmed)
    trails = rest.endswith(",")
    return _trim(F.when(trails, F.left(rest, F.length(rest) - 1)).otherwise(rest)), leads, trails


def listed_values(text: Column) -> Column:
    """The JSON values that ``text`` lists, separated by commas; NULL if it is anything else."""
    body = _list_body(text)[0]
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f'\n,"{END_OF_TEXT}"]')))
    values = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = F.try_variant_get(F.try_element_at(values, F.lit(-1)), "$", "string") == END_OF_TEXT
    return F.when(body == "", F.array().cast("array<variant>")).when(whole, F.slice(values, 1, F.size(values) - 1))


def cut_lines(lines: DataFrame, keep_lists: bool = True) -> DataFrame:
    """The pieces of ``lines (src_line, value)``: ``src_line, piece_no, piece, listed`` with
    the number of values that a piece lists, or NULL.  ``keep_lists`` leaves lines whole that
    list values."""
    cleaned = lines.select("src_line", clean_json_text(F.col("value")).alias("text")).filter(_trim("text") != "")
    counted = cleaned.withColumn("listed", F.size(listed_values(F.col("text"))))
    whole = F.array(F.struct(F.col("text").alias("piece"), F.col("listed").alias("listed")))
    cut = F.transform(F.regexp_extract_all("text", F.lit(PIECE), 0), lambda p: F.struct(p.alias("piece"), F.size(listed_values(p)).alias("listed")))
    return counted.select("src_line", F.posexplode(F.when(F.col("listed").isNotNull() & F.lit(keep_lists), whole).otherwise(cut)).alias("piece_no", "p")).select(
        *PLACE, "p.piece", "p.listed").filter(_trim("piece") != "")


def place_pieces(pieces: DataFrame) -> DataFrame:
    """Where each piece lies: ``depth`` (open brackets before it), ``step`` (how it changes
    that), and how many parts (brackets opened in the root), elements, values and commas of
    parts come before it."""
    opens, closes = F.col("piece").isin("[", "{"), F.col("piece").isin("]", "}")
    _, leads, trails = _list_body(F.col("piece"))
    commas = leads.cast("int") + trails.cast("int") + F.greatest(F.col("listed") - 1, F.lit(0))
    narrow = pieces.select(*PLACE, F.when(opens, 1).when(closes, -1).otherwise(0).alias("step"), "listed",
                           F.coalesce(commas, F.lit(0)).alias("commas"), leads.cast("int").alias("leads"))
    placed = running_totals(narrow, PLACE, ["step"]).withColumnRenamed("before_step", "depth")
    member = (F.col("depth") == 2) & (F.col("step") >= 0)
    counted = placed.select(
        *PLACE, "step", "depth", "listed", "leads", ((F.col("depth") == 1) & (F.col("step") == 1)).cast("int").alias("parts"),
        member.cast("int").alias("elements"), F.when(member, F.when(F.col("step") == 1, 1).otherwise(F.coalesce("listed", F.lit(0)))).otherwise(0).alias("values"),
        F.when(member, F.col("commas")).otherwise(0).alias("commas"))
    return running_totals(counted, PLACE, ["parts", "elements", "values", "commas"])


def _text_of(pieces: DataFrame, text: Column) -> str:
    """The ``text`` of few pieces in their order."""
    ordered = F.sort_array(F.collect_list(F.struct(*PLACE, text.alias("text"))))
    return pieces.agg(F.array_join(F.transform(ordered, lambda p: p["text"]), "\n")).first()[0]


def _parsed(spark, text: str, path: str, kind: str):
    """Whether ``text`` is one JSON value, and what it has at ``path``."""
    value = parse_whole_json(F.col("text"))
    return spark.createDataFrame([(text,)], "text string").select(value.isNotNull(), F.try_variant_get(value, path, kind)).first()


def split_document(lines: DataFrame, array_key: str = "transactions") -> DataFrame:
    """One row ``element_no, record`` for each element of the array ``array_key`` in the
    root object of the document with ``lines (src_line, value)``.

    Banners and ``//`` comments are removed as in smaller documents.  Raises
    :class:`InvalidDocumentError` if the document isn't valid JSON or lacks the array; what
    is wrong within one element is found when the rows are computed, and fails that job.
    """
    spark = lines.sparkSession
    stored = fresh_path(spark, "json_pieces")
    cut_lines(lines).write.parquet(stored)
    if spark.read.parquet(stored).limit(2).count() == 1:  # the whole document is one line
        stored = fresh_path(spark, "json_pieces")
        cut_lines(lines, keep_lists=False).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    placed_path = fresh_path(spark, "json_places")
    place_pieces(pieces).write.parquet(placed_path)
    placed = spark.read.parquet(placed_path)

    # The root object with the number of each part in place of its contents tells which part is the array.
    root = placed.filter("depth < 2 or (depth = 2 and step = -1)").join(pieces.drop("listed"), PLACE)
    number = (F.col("before_parts") + 1).cast("string")
    numbered = F.when(F.col("parts") == 0, F.col("piece")).when(F.col("piece") == "[", F.concat(F.lit("["), number)).otherwise(
        F.concat(F.lit('{"part":'), number))
    valid, part = _parsed(spark, _text_of(root, numbered), f"$.{array_key}[0]", "bigint")
    if not valid:
        raise InvalidDocumentError("the document is not valid JSON")
    if part is None:
        raise InvalidDocumentError(f"the document has no array {array_key}")
    inside = (F.col("before_parts") == part) & (F.col("depth") >= 2) & ~((F.col("depth") == 2) & (F.col("step") == -1))
    members = placed.filter(inside)
    if not _parsed(spark, _text_of(placed.filter(~inside).join(pieces.drop("listed"), PLACE), F.col("piece")), "$", "variant")[0]:
        raise InvalidDocumentError("the document is not valid JSON outside its records")

    # Before its nth value, an array has n - 1 commas; after the last one, none is left over.
    start = placed.filter((F.col("parts") == 1) & (F.col("before_parts") == part - 1)).first()
    values, commas = F.col("before_values") - start.before_values, F.col("before_commas") - start.before_commas
    direct = members.filter("depth = 2")
    misplaced = (F.col("values") > 0) & (commas + F.col("leads") != values) | (F.col("step") == 0) & F.col("listed").isNull()
    wrong, n_values, n_commas = direct.agg(F.count(F.when(misplaced, 1)), F.coalesce(F.sum("values"), F.lit(0)), F.coalesce(F.sum("commas"), F.lit(0))).first()
    if wrong or n_commas != max(n_values - 1, 0):
        raise InvalidDocumentError("the document is not valid JSON between its records")

    lists = direct.filter("step = 0").select(*PLACE, values.alias("first_no")).join(pieces, PLACE).select(
        "first_no", F.posexplode(listed_values(F.col("piece"))).alias("i", "record")).select((F.col("first_no") + F.col("i")).alias("element_no"), "record")
    # The other elements were cut at their brackets, as they share lines or take several.
    element = F.col("before_elements") + F.col("elements")
    cut = members.filter("depth > 2 or step = 1").select(*PLACE, element.alias("element"), F.when(F.col("depth") == 2, values).alias("no")).join(pieces, PLACE)
    joined = cut.groupBy("element").agg(F.max("no").alias("element_no"), F.sort_array(F.collect_list(F.struct(*PLACE, "piece"))).alias("parts"))
    record = parse_whole_json(F.array_join(F.transform("parts", lambda p: p["piece"]), "\n"))
    checked = F.coalesce(record, F.raise_error(F.format_string("record %d is not valid JSON", "element_no")).cast("variant"))
    return lists.unionByName(joined.select("element_no", checked.alias("record")))
