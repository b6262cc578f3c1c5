"""Portfolio-to-account JSON documents: parsing, validation and the effective map.

A document is meant to be one JSON object {"portfolio": "account", ...}. Parsing runs in
Arrow batches on the executors with the standard JSON decoder, which is strict about
syntax and trailing text and keeps repeated keys in document order; everything after
the parse (rules, ordering, last-entry-wins) is DataFrame work.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = T.StructType([
    T.StructField("entry", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()),
])

PARSED = T.StructType([
    T.StructField("valid_json", T.BooleanType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("entries", T.ArrayType(ENTRY)),
])

# Document rules are checked in this order; once valid_json or object fails nothing else is.
DOC_RULES = ["valid_json", "object", "non_empty"]
ENTRY_RULES = ["key_non_empty", "value_string", "value_non_empty"]


class _Pairs(list):
    """The members of one JSON object, repeated keys kept, in document order."""


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def _kind(value) -> str:
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, _Pairs):
        return "object"
    if isinstance(value, list):
        return "array"
    return "number"


def _clean(text: str) -> str:
    """Text that UTF-8 can carry: unpaired surrogates from \\u escapes become U+FFFD."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def parse_document(body: str | None) -> dict:
    """Parse one document into validity flags and its members in order."""
    if body is None:
        return {"valid_json": False, "is_object": False, "entries": None}
    try:
        # the size of whole numbers is not limited in JSON, and their values are not needed
        value = json.loads(body, object_pairs_hook=_Pairs, parse_constant=_reject_constant, parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return {"valid_json": False, "is_object": False, "entries": None}
    if not isinstance(value, _Pairs):
        return {"valid_json": True, "is_object": False, "entries": None}
    entries = [{"entry": i, "key": _clean(k), "value": _clean(v) if isinstance(v, str) else None, "kind": _kind(v)}
               for i, (k, v) in enumerate(value)]
    return {"valid_json": True, "is_object": True, "entries": entries}


def _parse_documents(bodies: pd.Series) -> pd.DataFrame:
    """Arrow-batched parse of document bodies."""
    return pd.DataFrame([parse_document(b) for b in bodies], columns=[f.name for f in PARSED.fields])


# Marked nondeterministic so that the optimizer evaluates the parse once per document
# instead of copying it into filters pushed below the projection.
parse_documents = F.pandas_udf(_parse_documents, PARSED).asNondeterministic()


def parsed(docs: DataFrame) -> DataFrame:
    """Documents with their parse: doc_id, path, received_at, valid_json, is_object, entries."""
    return docs.select("doc_id", "path", "received_at", parse_documents(F.col("body")).alias("p")).select(
        "doc_id", "path", "received_at", "p.valid_json", "p.is_object", "p.entries")


def _entry_violations(entries_col):
    def per_entry(e):
        return F.array(
            F.when(e["key"] == "", F.struct(F.lit("key_non_empty").alias("rule"), e["entry"].alias("entry"), e["key"].alias("key"))),
            F.when(e["kind"] != "string", F.struct(F.lit("value_string").alias("rule"), e["entry"].alias("entry"), e["key"].alias("key"))),
            F.when((e["kind"] == "string") & (e["value"] == ""),
                   F.struct(F.lit("value_non_empty").alias("rule"), e["entry"].alias("entry"), e["key"].alias("key"))),
        )
    return F.flatten(F.transform(F.coalesce(entries_col, F.array()), per_entry))


def with_violations(parsed_docs: DataFrame) -> DataFrame:
    """Parsed documents with violations: an array of (rule, entry, key), empty when valid."""
    nothing = F.lit(None).cast("bigint")
    none_key = F.lit(None).cast("string")

    def doc_rule(name):
        return F.struct(F.lit(name).alias("rule"), nothing.alias("entry"), none_key.alias("key"))

    rules = (F.when(~F.col("valid_json"), F.array(doc_rule("valid_json")))
             .when(~F.col("is_object"), F.array(doc_rule("object")))
             .otherwise(F.concat(F.when(F.size("entries") == 0, F.array(doc_rule("non_empty"))).otherwise(F.array()),
                                 _entry_violations(F.col("entries")))))
    return parsed_docs.withColumn("violations", F.array_compact(rules))


def validate_account_map(docs: DataFrame) -> DataFrame:
    """Every rule each document breaks: (doc_id, rule, entry, key)."""
    return (with_violations(parsed(docs))
            .select("doc_id", F.explode("violations").alias("v"))
            .select("doc_id", "v.rule", "v.entry", "v.key"))


def valid_entries(docs: DataFrame) -> DataFrame:
    """Members of documents that break no rule: doc_id, received_at, entry, portfolio, account."""
    checked = with_violations(parsed(docs)).filter(F.size("violations") == 0)
    return (checked.select("doc_id", "received_at", F.explode("entries").alias("e"))
            .select("doc_id", "received_at", F.col("e.entry").alias("entry"),
                    F.col("e.key").alias("portfolio"), F.col("e.value").alias("account")))


def entry_order():
    """Order of map entries: later documents win, then later positions within one."""
    return F.struct("received_at", "doc_id", "entry")


def effective_map(docs: DataFrame) -> DataFrame:
    """One row per portfolio with the account of its last entry among valid documents.

    max_by aggregates partially before the shuffle, so a portfolio repeated in many
    documents costs one row per map task.
    """
    return (valid_entries(docs).groupBy("portfolio")
            .agg(F.max_by("account", entry_order()).alias("account")))


def map_with_provenance(entries: DataFrame) -> DataFrame:
    """Last entry per portfolio with the document and time it came from (and its position)."""
    latest = F.max_by(F.struct("account", "doc_id", F.col("received_at").alias("updated_at"), "entry"), entry_order())
    return (entries.groupBy("portfolio").agg(latest.alias("w"))
            .select("portfolio", "w.account", "w.doc_id", "w.updated_at", "w.entry"))


def account_map_conflicts(docs: DataFrame) -> DataFrame:
    """Portfolios mapped to two or more distinct accounts, with the winning account."""
    return (valid_entries(docs).groupBy("portfolio")
            .agg(F.array_sort(F.collect_set("account")).alias("accounts"),
                 F.count(F.lit(1)).alias("entries"),
                 F.max_by("account", entry_order()).alias("winner"))
            .filter(F.size("accounts") >= 2))


def map_document_summary(docs: DataFrame) -> DataFrame:
    """Per document: validity, entries, distinct keys and entries overridden later."""
    checked = with_violations(parsed(docs))
    entries = valid_entries(docs)
    last = entries.groupBy("portfolio").agg(F.max(entry_order()).alias("last"))
    overridden = (entries.join(last, "portfolio")
                  .groupBy("doc_id").agg(F.count_if(entry_order() != F.col("last")).alias("overridden")))
    summary = checked.select(
        "doc_id", (F.size("violations") == 0).alias("valid"),
        F.when(F.col("is_object"), F.size("entries").cast("bigint")).alias("entries"),
        F.when(F.col("is_object"), F.size(F.array_distinct(F.transform("entries", lambda e: e["key"]))).cast("bigint"))
        .alias("distinct_keys"))
    return (summary.join(overridden, "doc_id", "left")
            .select("doc_id", "valid", "entries", "distinct_keys",
                    F.coalesce(F.col("overridden"), F.lit(0)).cast("bigint").alias("overridden")))
