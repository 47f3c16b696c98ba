"""Exact deduplication by progressive refinement.

Documents are equal when their texts are identical after lower-casing A-Z
only.  Three passes narrow the candidates: documents whose byte length
occurs once are unique; of the rest, those whose length and hashed prefix
occur once are unique; only what is left has its full content hashed.
Texts never leave their scan: each pass passes on a key filter of bounded
size, and what is shuffled are keys with map-side counts.

Null text counts as empty.  Repeated rows are documents of their own and
copies of each other.  Columns other than ``doc_id`` and ``text`` are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import (ascii_lower, key_filter, may_match, read_table, remove_documents,
                                 stored, text_of)

#: Characters hashed in the second pass.
PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, hash_unique: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the largest ``doc_id`` stays.  ``text_sha256`` is the
    SHA-256 of the lower-cased text; it is null for documents found unique
    before their full content was needed, unless ``hash_unique`` is set.
    """
    texts = docs.select(F.col("doc_id"), text_of().alias("text"))
    n_bytes = F.octet_length("text")
    prefix = F.xxhash64(ascii_lower(F.substring("text", 1, PREFIX_CHARS)))

    lengths = texts.groupBy(n_bytes.alias("n_bytes")).count().filter("count > 1")
    same_length = may_match(texts, [n_bytes], key_filter(lengths.select("n_bytes")))
    prefixes = (same_length.groupBy(n_bytes.alias("n_bytes"), prefix.alias("prefix"))
                .count().filter("count > 1"))
    survivors = key_filter(prefixes.select("n_bytes", "prefix"))

    full_hash = F.sha2(ascii_lower(F.col("text")), 256)
    hashed = may_match(texts, [n_bytes, prefix], survivors, "left").select(
        "doc_id", F.col("__slot_of_key").isNotNull().alias("survives"), "text")
    hashed = stored(hashed.select(
        "doc_id", "survives",
        (full_hash if hash_unique else F.when(F.col("survives"), full_hash)).alias("text_sha256")),
        "exact_dedup/hashes")

    # Stored, so that both sides of the join come from plain shuffles, which
    # adaptive execution can split where one text has very many copies.
    groups = stored(hashed.filter("survives").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1"), "exact_dedup/groups")
    candidates = hashed.filter("survives").join(groups, "text_sha256", "left")
    unique = hashed.filter("not survives").withColumns({
        "keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    out = candidates.unionByName(unique.select(*candidates.columns))
    keep_id = F.coalesce("keep_id", "doc_id")
    return out.select("doc_id", keep_id.alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay.

    Rows that repeat both id and text are reduced to one as well.  Rows
    without an id always stay.
    """
    decisions = stored(exact_duplicates(docs), "exact_dedup/decisions")
    kept = remove_documents(docs, decisions.filter("not kept").select("doc_id"))
    repeated = stored(decisions.filter("kept and doc_id is not null").groupBy("doc_id").count()
                      .filter("count > 1").select("doc_id"), "exact_dedup/repeated_ids")
    if repeated.isEmpty():
        return kept
    wrapped = kept.select(F.struct(*[kept[c] for c in kept.columns]).alias("__row"))
    again = wrapped.join(repeated, F.col("__row.doc_id") == repeated["doc_id"], "left_semi")
    one_each = again.groupBy(F.col("__row.doc_id").alias("i"),
                             ascii_lower(F.coalesce("__row.text", F.lit(""))).alias("t")) \
        .agg(F.first("__row").alias("__row"))
    return remove_documents(kept, repeated).unionByName(one_each.select("__row.*"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by equal text and name the copy that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), hash_unique=True)
