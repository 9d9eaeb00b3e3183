"""Secrets in texts: candidates by shape, false positives removed by a random forest.

A candidate is a long run of key characters with a digit or a known prefix, or whatever
follows a word that announces a secret.  The forest looks at its length,
how often it changes between letters and digits, how much of it the corpus knows as words,
the path of the text and the words around it.  It learns from labelled findings; without
any of one's own, findings in unmistakable formats serve.

Everything here is a Spark expression, join or aggregate, or Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import bounded_sample, free_name, read_table
from ledgerlake.session import shared_dir

CONTEXT_CHARS = 40

#: Words that announce a secret, and those that announce a harmless identifier.
ANNOUNCING = "pass(word|wd|phrase)?|pwd|token|secret|credential|auth|api.?key|private.?key"
ANNOUNCES = rf"(?i)({ANNOUNCING})[\"']?\s*(=|:|is)?\s*[\"']?$"
#: Between an announcing word and its value: an assignment, or white space alone.
ASSIGNS = r"(=|:|\sis\s)\s*[\"']?$"
_BETWEEN = r"[\"']?(\s{0,3}[=:]\s{0,3}|\s{1,3}(is\s{1,3})?)[\"']?"
#: What follows an announcement, without the punctuation of the sentence around it.
_ANNOUNCED = rf"(?<=[\s\"'=:])(?!is\s)(?=[^\s\"'`<>=:]{{4}})(?<=(?i:{ANNOUNCING}){_BETWEEN})[^\s\"'`<>]{{3,}}[^\s\"'`<>.,;:)\]}}]"
_KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]|AKIA|ASIA)[A-Za-z0-9+/_-]{16,}"
CANDIDATE = f"{_ANNOUNCED}|{_KEY}"
HARMLESS = r"(?i)(commit|sha-?(1|256)|md5|checksum|uuid|guid|version|order|invoice|card|account|isbn|page|id)\W*$"
#: Prefixes that only access keys of well-known services have.
KEY_PREFIX = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^sk_live_|^xox[abprs]-|^glpat-|^AIza"
TEST_PATH = r"(?i)(test|example|sample|mock|fixture|docs?/)"

#: A word of the dictionary occurs in so many distinct texts, and in such a share of them.
DICTIONARY_TEXTS, DICTIONARY_SHARE = 20, 1e-4
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 20, 6
MIN_PROBABILITY = 0.5

FEATURES = ("length", "letter_to_digit", "digit_to_letter", "case_changes", "digits", "known_words", "test_path", "announced", "assigned", "harmless", "quoted")
MASK = "[secret removed]"


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """``doc_id, start, value, before, after, path`` of every candidate; offsets count code points."""
    where = F.col(path) if path and path in docs.columns else F.lit(None)
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), where.cast("string").alias("path")).filter(
        F.col("text").rlike(CANDIDATE)).select(
        "*", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE).alias("between"))
    ends = F.aggregate(F.sequence(F.lit(1), F.size("values")), F.array(F.lit(0)), lambda out, k: F.concat(out, F.array(
        F.element_at(out, -1) + F.length(F.get("between", k - 1)) + F.length(F.get("values", k - 1)))))  # of each value, after a 0
    each = found.withColumn("ends", ends).select("doc_id", "path", "text", "ends", F.posexplode("values").alias("k", "value"))
    end = F.get("ends", F.col("k") + 1)
    start = end - F.length("value")
    return each.select("doc_id", start.alias("start"), "value", F.substring("text", F.greatest(F.lit(1), start - CONTEXT_CHARS + 1),
                       F.least(F.lit(CONTEXT_CHARS), start)).alias("before"), F.substring("text", end + 1, F.lit(1)).alias("after"), "path")


def dictionary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` of three letters or more that occur in many texts.

    Copies of a text count once, and candidates do not make words of their own letters.
    """
    texts = docs.select(F.col(text).alias("text")).filter("text is not null").distinct()
    split = F.array_distinct(F.split(F.lower(F.regexp_replace("text", CANDIDATE, " ")), "[^a-z]+"))
    words = F.array_append(F.filter(split, lambda w: F.length(w) >= 3), F.lit(""))  # the empty word counts the texts
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= DICTIONARY_TEXTS).checkpoint()
    total = counts.filter("word = ''").select(F.col("n").alias("texts"))
    return counts.filter("word != ''").join(F.broadcast(total)).filter(F.col("n") >= DICTIONARY_SHARE * F.col("texts")).select("word")


def describe(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with their ``FEATURES``."""
    parts = candidates.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    known = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known_letters"))
    known = known.checkpoint()  # Spark can then split the candidates of a value that many texts hold
    size = F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / size

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    return candidates.join(known, "value", "left").select(
        *candidates.columns, size.cast("double").alias("length"), share("[A-Za-z](?=[0-9])").alias("letter_to_digit"),
        share("[0-9](?=[A-Za-z])").alias("digit_to_letter"), share("[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("case_changes"),
        share("[0-9]").alias("digits"), F.coalesce(F.col("known_letters") / size, F.lit(0.0)).alias("known_words"),
        flag(F.col("path").rlike(TEST_PATH)).alias("test_path"), flag(F.col("before").rlike(ANNOUNCES)).alias("announced"),
        flag(F.col("before").rlike(ASSIGNS)).alias("assigned"),
        flag(F.col("before").rlike(HARMLESS)).alias("harmless"), flag(F.col("after").isin("'", '"')).alias("quoted"))


def label_known_formats(described: DataFrame) -> DataFrame:
    """Findings whose format or announcement leaves no doubt, with ``label`` 1 for secrets."""
    assigned = (F.col("announced") == 1) & (F.col("assigned") == 1) & (F.col("known_words") <= 0.6) & (F.col("digits") < 1)
    secret = F.col("value").rlike(KEY_PREFIX) | ((F.col("announced") == 1) & (F.col("letter_to_digit") > 0)) | assigned
    harmless = (F.col("digits") == 1) | (F.col("known_words") > 0.6) | (F.col("harmless") == 1)
    return described.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).filter("label is not null")


def sample_labels(labelled: DataFrame, size: int = TRAINING_FINDINGS) -> DataFrame:
    """At most ``size`` rows of each label, picked by ``finding``, which tells findings with equal features apart."""
    secret = F.col("label") == 1
    return bounded_sample(labelled.filter(secret), size, "finding").unionByName(bounded_sample(labelled.filter(~secret), size, "finding"))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source", labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, end, value, probability`` of every secret found.

    ``labelled``: columns ``FEATURES`` and ``label`` (1.0 for true secrets); at most
    ``TRAINING_FINDINGS`` of each label are learnt from.  If all have one label, no candidate is
    held for false.  Null texts hold no secrets; repeated rows repeat theirs.
    """
    shared_dir(docs.sparkSession)
    described = describe(find_candidates(docs, doc_id, text, path).checkpoint(), dictionary(docs, text)).checkpoint()
    if labelled is None:
        labelled, finding = label_known_formats(described), F.xxhash64("doc_id", "start", "value", "before")
    else:
        finding = F.monotonically_increasing_id()
    sample = sample_labels(labelled.select(*FEATURES, F.col("label").cast("double").alias("label"), finding.alias("finding")))
    columns = ("doc_id", "start", (F.col("start") + F.length("value")).alias("end"), "value")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = vectors.transform(sample).select("features", "label").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return described.select(*columns, F.lit(1.0).alias("probability"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(sample)
    return forest.transform(vectors.transform(described)).select(
        *columns, vector_to_array("probability")[1].alias("probability")).filter(F.col("probability") >= MIN_PROBABILITY)


def whole(value: Column) -> Column:
    """Pattern for ``value`` where it is no part of a longer word."""
    quoted = F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; all else stays.

    Rows that share an id share their secrets.
    """
    key, values = free_name(docs, "secret_key"), free_name(docs, "secrets")
    found = scan(docs, doc_id, text, path).groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("value").alias("found")).select(
        key, F.transform(F.reverse(F.array_sort(F.transform("found", lambda v: F.struct(F.length(v), v.alias("v"))))), lambda s: s["v"]).alias(values))
    masked = F.aggregate(F.coalesce(values, F.array().cast("array<string>")), F.col(text), lambda t, v: F.regexp_replace(t, whole(v), F.lit(MASK)))
    joined = docs.join(found, docs[doc_id].eqNullSafe(found[key]), "left")
    return joined.select(*(masked.alias(c) if c == text else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, shortened value and probability of every secret in the documents."""
    found = scan(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "start", "end", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"), "probability")
