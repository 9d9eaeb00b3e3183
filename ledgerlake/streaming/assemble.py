"""Streaming file ingest with held XML records kept in Spark's state store.

One streaming query reads both landing sub-folders.  Per landed file, stateless
steps emit the XML records that open and close inside the file and every JSON
record.  Each XML file's unfinished edges (the text before its first record and an
unfinished last record) go to ``applyInPandasWithState`` grouped by delivery: the
state holds the last fragment taken, an unfinished record and fragments that
arrived ahead of a missing predecessor, and a record is emitted as soon as its
closing fragment arrives.  The three branches are appended to one Parquet sink;
the checkpoint makes sink and state exactly-once across stops.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from ledgerlake.operators import json_records as jr
from ledgerlake.operators import xml_records as xr
from ledgerlake.streaming.ingest import LANDED_SCHEMA, RECORD_SCHEMA, fragment_number

EDGE_SCHEMA = (StructType().add("delivery", "string").add("file_name", "string").add("frag", "long")
               .add("lead", "string").add("opens", "boolean").add("tail", "string").add("tail_file", "string")
               .add("tail_pos", "long").add("landed", "timestamp"))
HELD_STATE = (StructType().add("last_frag", "long").add("open_text", "string").add("open_file", "string")
              .add("open_pos", "long").add("open_landed", "timestamp").add("part_landed", "timestamp")
              .add("part_file", "string").add("waiting", "string"))
_OPEN = r"<Transaction(?:\s[^>]*)?>"


def _edge_resolver():
    """Per delivery: take fragments in order, completing held records.  A closure,
    so it is shipped to Python workers by value."""
    record = re.compile(rf"^({_OPEN}.*?</Transaction\s*>)", re.S)
    out_cols = RECORD_SCHEMA.fieldNames()

    def resolve(key, pdfs, group_state):
        if group_state.exists:
            last, o_text, o_file, o_pos, o_landed, p_landed, p_file, waiting = group_state.get
            waiting = json.loads(waiting) if waiting else []
        else:
            last, o_text, o_file, o_pos, o_landed, p_landed, p_file, waiting = (None,) * 7 + ([],)
        for pdf in pdfs:
            for r in pdf.to_dict("records"):
                waiting.append({k: (None if pd.isna(v) else (v.isoformat() if hasattr(v, "isoformat") else v))
                                for k, v in r.items()})
        for r in waiting:
            r["frag"] = int(r["frag"]) if r["frag"] is not None else None
            r["tail_pos"] = int(r["tail_pos"]) if r["tail_pos"] is not None else None
        waiting.sort(key=lambda r: (r["frag"] is None, r["frag"] or 0))
        emitted = []
        rest = []
        for f in waiting:
            expected = 1 if last is None else int(last) + 1
            if rest or f["frag"] != expected:
                rest.append(f)
                continue
            landed = pd.Timestamp(f["landed"]).to_pydatetime()
            if o_text is not None:
                # The part that landed last completes the record, whatever its number.
                p_landed, p_file = max((p_landed, p_file), (landed, f["file_name"]))
                text = o_text + (f["lead"] or "")
                m = record.match(text)
                if m or f["opens"]:  # the next record opens here, so this one never closes
                    emitted.append(("xml" if m else "xml_unclosed", o_file, int(o_pos), m.group(1) if m else text, o_landed, p_landed, p_file))
                    o_text = None
                else:
                    o_text = text
            if f["tail"] is not None:
                o_text, o_file, o_pos, o_landed = f["tail"], f["tail_file"], f["tail_pos"], landed
                p_landed, p_file = landed, f["file_name"]
            last = f["frag"]
        group_state.update((last, o_text, o_file, o_pos, o_landed, p_landed, p_file, json.dumps(rest)))
        yield pd.DataFrame(emitted, columns=out_cols)

    return resolve


def xml_split(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per landed XML file, without aggregation: the records closed inside it, and one
    edge row (text before its first record, unfinished last record)."""
    pieces = files.select(
        "file_name", "landed_at",
        F.split(xr.clean_fragment_text(F.col("raw_text")), rf"(?={_OPEN})", -1).alias("pieces"))
    has_lead = ~F.get(F.col("pieces"), 0).rlike("^" + _OPEN)
    pieces = pieces.withColumn("has_lead", has_lead).withColumn("n", F.size("pieces"))
    # The outer form adds no filter, which Spark would move before the documents are spread out.
    records = F.transform("pieces", lambda piece: F.regexp_extract(piece, rf"(?s)^({_OPEN}.*?</Transaction\s*>)", 1))
    closed = pieces.select("file_name", "landed_at", "has_lead", F.posexplode_outer(records).alias("pos", "rec")).filter(F.col("rec") != "")
    closed = closed.select(
        F.lit("xml").alias("feed"), "file_name",
        (F.col("pos") + F.when(F.col("has_lead"), 0).otherwise(1)).cast("int").alias("position"),
        F.col("rec").alias("record_text"), "landed_at", F.col("landed_at").alias("complete_at"), F.col("file_name").alias("complete_file"))
    last = F.get(F.col("pieces"), F.col("n") - 1)
    last_open = last.rlike("^" + _OPEN) & (F.regexp_extract(last, rf"(?s)^({_OPEN}.*?</Transaction\s*>)", 1) == "")
    n_open = F.col("n") - F.when(F.col("has_lead"), 1).otherwise(0)
    edges = pieces.select(
        xr.delivery_of(F.col("file_name")).alias("delivery"), "file_name",
        fragment_number(F.col("file_name")).alias("frag"),
        F.when(F.col("has_lead"), F.get(F.col("pieces"), 0)).otherwise(F.lit("")).alias("lead"),
        (n_open > 0).alias("opens"), F.when(last_open, last).alias("tail"), F.when(last_open, F.col("file_name")).alias("tail_file"),
        F.when(last_open, n_open).cast("long").alias("tail_pos"),
        F.col("landed_at").alias("landed"))
    return closed, edges


def ingest_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int) -> DataFrame:
    """Bronze records of every landed file, in the columns of ``RECORD_SCHEMA``."""
    def landed(feed: str) -> DataFrame:
        return (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(f"{landing_dir}/{feed}"))
    xml, js = landed("xml"), landed("json")
    # As in the batch job, documents are spread out before they are split: one task may read them all.
    closed, edges = xml_split(xml.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name"))
    seams = edges.groupBy("delivery").applyInPandasWithState(
        _edge_resolver(), RECORD_SCHEMA, HELD_STATE, "append", GroupStateTimeout.NoTimeout)
    json_rows = jr.explode_records(jr.parse_documents(js)).withColumnRenamed("transaction_json", "v").select(
        F.lit("json").alias("feed"), "file_name", (F.col("element_no") + 1).cast("int").alias("position"),
        F.to_json("v").alias("record_text"), "landed_at", F.col("landed_at").alias("complete_at"), F.col("file_name").alias("complete_file"))
    return closed.unionByName(seams).unionByName(json_rows)


def run_ingest(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = 8) -> DataFrame:
    """Process every file now in ``landing_dir`` that earlier runs did not, then stop;
    returns all records written so far."""
    query = (ingest_stream(spark, landing_dir, files_per_trigger).writeStream.format("parquet")
             .option("path", f"{state_dir}/records").option("checkpointLocation", f"{state_dir}/checkpoint_ingest")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/records")


def unfinished_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Deliveries with a record that has not closed yet or fragments that wait for an
    earlier one: ``delivery, last_fragment, open_file, waiting_files``."""
    held = spark.read.format("statestore").load(f"{state_dir}/checkpoint_ingest").select("key.delivery", "value.groupState.*")
    files = F.transform(F.from_json("waiting", "array<struct<file_name string>>"), lambda w: w["file_name"])
    return held.select("delivery", F.col("last_frag").alias("last_fragment"), F.when(F.col("open_text").isNotNull(), F.col("open_file")).alias("open_file"),
                       files.alias("waiting_files")).filter("open_file is not null or size(waiting_files) > 0")
