"""Read header fields and items out of XML and JSON transaction records.

XML records are parsed with Spark's ``from_xml``.  Every element is declared as an
array so that the *first* occurrence at each level can be taken (a scalar field
would keep the last one), and leaves are strings so that ids such as ``007`` keep
their text.  The parser decodes entities and trims values; an empty element gives
NULL.  JSON records are variants read by path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Header fields of an XML record, as a from_xml schema.
XML_HEADER_SCHEMA = (
    "TransactionID array<string>, "
    "Order array<struct<OrderID: array<string>, OrderDate: array<string>, "
    "Customer: array<struct<CustomerID: array<string>>>>>, "
    "Payment array<struct<Method: array<string>, Amount: array<string>>>")

#: Fields of one item element, as a from_xml schema.
XML_ITEM_SCHEMA = ("SKU array<string>, Description array<string>, "
                   "Quantity array<string>, UnitPrice array<string>")

#: A whole XML record of the usual shape, whose items are all called Item.
XML_RECORD_SCHEMA = f"{XML_HEADER_SCHEMA}, Items array<struct<Item: array<struct<{XML_ITEM_SCHEMA.replace(' array', ': array')}>>>>, _corrupt_record string"

#: The first Items element (self-closing or not); group 1 is its content.
FIRST_ITEMS = r"(?s)<Items(?:\s[^>]*?)?(?:/>|>(.*?)</Items\s*>)"
#: Any child element, self-closing or with content up to its own closing tag.
CHILD_ELEMENT = r"(?s)<([A-Za-z_][\w.:-]*)(?:\s[^>]*?)?(?:/>|>.*?</\1\s*>)"
#: A record whose only Items element holds nothing but Item elements, without comments or
#: CDATA. Nothing in it is tried twice, so a record is read in one go.
USUAL_RECORD = (r"^[^<]*+(?:<(?!/?Items|!)[^<]*+)*+<Items>\s*+"
                r"(?:<Item>[^<]*+(?:<(?!/?Item>|/?Items|!)[^<]*+)*+</Item>\s*+)*+"
                r"</Items>[^<]*+(?:<(?!/?Items|!)[^<]*+)*+\z")

#: JSON paths of the header fields.
JSON_HEADER_PATHS = {
    "transaction_id": "$.id",
    "order_id": "$.order.id",
    "customer_id": "$.order.customer.id",
    "payment_method": "$.payment.method",
    "amount_text": "$.payment.total",
    "date_text": "$.order.date",
}

#: JSON paths of the item fields, relative to one item.
JSON_ITEM_PATHS = {
    "sku": "$.sku",
    "description": "$.description",
    "quantity_text": "$.qty",
    "unit_price_text": "$.price.amount",
}

_XML_OPTIONS = {"mode": "PERMISSIVE"}


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _text(col: Column) -> Column:
    """Element text: trimmed, empty gives NULL."""
    return F.nullif(F.trim(col), F.lit(""))


def _header_columns(r: Column) -> list[Column]:
    order = _first(r["Order"])
    customer = _first(order["Customer"])
    payment = _first(r["Payment"])
    return [
        _text(_first(r["TransactionID"])).alias("transaction_id"),
        _text(_first(order["OrderID"])).alias("order_id"),
        _text(_first(customer["CustomerID"])).alias("customer_id"),
        _text(_first(payment["Method"])).alias("payment_method"),
        _text(_first(payment["Amount"])).alias("amount_text"),
        _text(_first(order["OrderDate"])).alias("date_text"),
    ]


def xml_header_fields(xml: Column) -> list[Column]:
    """Header columns of an XML record as raw text (amount and date unparsed)."""
    return _header_columns(F.from_xml(xml, XML_HEADER_SCHEMA, _XML_OPTIONS))


def _item_columns(r: Column) -> list[Column]:
    return [
        _text(_first(r["SKU"])).alias("sku"),
        _text(_first(r["Description"])).alias("description"),
        _text(_first(r["Quantity"])).alias("quantity_text"),
        _text(_first(r["UnitPrice"])).alias("unit_price_text"),
    ]


def xml_item_elements(xml: Column) -> Column:
    """Array of the child elements (any tag) of the record's first Items element."""
    inner = F.regexp_extract(xml, FIRST_ITEMS, 1)
    return F.regexp_extract_all(inner, F.lit(CHILD_ELEMENT), 0)


def xml_item_fields(item_xml: Column) -> list[Column]:
    """Item columns of one XML item element as raw text."""
    return _item_columns(F.from_xml(item_xml, XML_ITEM_SCHEMA, _XML_OPTIONS))


def _usual_items(xml: Column) -> Column:
    """The number of items, if the record's only Items element holds nothing but Item elements; or else NULL."""
    ends = F.length(xml) - F.length(F.replace(xml, F.lit("</Item>"), F.lit("")))
    return F.when(xml.rlike(USUAL_RECORD), (ends / len("</Item>")).cast("int"))


def json_fields(v: Column, paths: dict[str, str]) -> list[Column]:
    """Columns read as untrimmed text from a variant; JSON null or a missing key gives NULL."""
    return [F.try_variant_get(v, path, "string").alias(name) for name, path in paths.items()]


def json_items(v: Column) -> Column:
    """The record's items as an array of variants (NULL when missing or not an array)."""
    return F.try_variant_get(v, "$.items", "array<variant>")


#: Raw-text columns every shredded record carries.
HEADER_COLUMNS = ("transaction_id", "order_id", "customer_id", "payment_method", "amount_text", "date_text")
ITEM_FIELDS = ("sku", "description", "quantity_text", "unit_price_text")


def shred_xml(records):
    """Add the raw-text header columns and an ``items`` array to XML records.

    Done once when bronze records are stored: the parser then runs once per record,
    and later filters on derived flags cannot re-run it per rule.
    """
    if "items" in records.columns:
        return records
    xml = F.col("transaction_xml")
    columns = records.columns
    read = records.withColumn("_read", F.from_xml(xml, XML_RECORD_SCHEMA, _XML_OPTIONS))
    found = F.get(F.col("_read.Items"), 0)["Item"]
    usual = F.col("_read._corrupt_record").isNull() & (F.size(found) == _usual_items(xml))
    # A parser for each call costs more than the parsing, so only records of another shape are read item by item.
    read = read.withColumn("_usual", F.coalesce(usual, F.lit(False)))
    fields = ("TransactionID", "Order", "Payment")
    head = F.when(F.col("_usual"), F.struct(*[F.col(f"_read.{f}") for f in fields])).otherwise(F.from_xml(xml, XML_HEADER_SCHEMA, _XML_OPTIONS))
    items = F.when(F.col("_usual"), F.transform(found, lambda x: F.struct(*_item_columns(x)))).otherwise(
        F.transform(xml_item_elements(xml), lambda x: F.struct(*xml_item_fields(x))))
    return read.select(*columns, head.alias("_head"), items.alias("items")).select(*columns, *_header_columns(F.col("_head")), "items")


def shred_json(records):
    """Add the raw-text header columns and an ``items`` array to JSON records."""
    if "items" in records.columns:
        return records
    items = F.transform(json_items(F.col("transaction_json")), lambda x: F.struct(
        *json_fields(x, JSON_ITEM_PATHS)))
    return records.select("*", *json_fields(F.col("transaction_json"), JSON_HEADER_PATHS),
                          items.alias("items"))
