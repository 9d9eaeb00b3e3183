"""Who is who: addresses and names that several customer records share."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.parse import valid_email
from ledgerlake.plans import silver
from ledgerlake.sources.tables import read_feed


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source_client, customer_id, name, email`` of the customer master and, for ids that
    it does not have, of the web shops' sign-ups."""
    known = silver.stored(spark, base_dir, "customers").select(
        "source_client", "customer_id", F.concat_ws(" ", "first_name", "last_name").alias("name"), "email").filter("customer_id != ''")
    signed_up = read_feed(spark, base_dir, "customer_signups").filter("customer_id != ''").select(
        "source_client", "customer_id", F.col("customer_name").alias("name"), "email")
    return known.unionByName(signed_up.join(known, ["source_client", "customer_id"], "left_anti"))


def cross_client_shared_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses known at both clients, with customers and id range on each side.

    One row per address, however many customers share it.
    """
    signed_up = read_feed(spark, base_dir, "customer_signups").select("source_client", "customer_id", "email")
    rows = silver.stored(spark, base_dir, "customers").select("source_client", "customer_id", "email").unionByName(signed_up)
    key = F.translate("email", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held = rows.filter((F.col("customer_id") != "") & valid_email(F.col("email"))).select(
        key.alias("email_key"), "source_client", "customer_id").distinct()

    def side(client: str) -> list[Column]:
        own = F.when(F.col("source_client") == client, F.col("customer_id"))
        tag = client.lower()
        return [F.count(own).alias(f"customers_{tag}"), F.min(own).alias(f"first_id_{tag}"), F.max(own).alias(f"last_id_{tag}")]

    return held.groupBy("email_key").agg(*side("A"), *side("C")).filter("customers_a > 0 and customers_c > 0")


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """The words of a name without accents, case, punctuation or order."""
    def key(name: str | None) -> str | None:
        if name is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(sorted(re.findall(r"[^\W_]+", plain.lower())))
    return names.map(key)


def customer_merge_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids of one client that seem to belong to one person, and the id to keep.

    Records match by e-mail without its +tag and by the words of the name.  Each group is
    summed up in one row, which its members then meet.
    """
    email = F.regexp_replace(F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")), r"^([^+]*)\+[^@]*@", "$1@")
    people = _customers(spark, base_dir).select("source_client", "customer_id", "email", email.alias("email_key"), name_key("name").alias("name_key"))
    people = people.filter("email_key != '' and name_key != ''")
    keys = ["source_client", "email_key", "name_key"]
    groups = people.groupBy(*keys).agg(F.min(F.struct("customer_id", "email")).alias("keep"), F.count("*").alias("group_size")).filter("group_size > 1")
    return people.join(groups, keys).filter("customer_id != keep.customer_id").select(
        "source_client", "customer_id", F.col("keep.customer_id").alias("merge_into"), "email_key", "name_key",
        (F.col("email") == F.col("keep.email")).alias("same_email"), "group_size")
