"""Runnable queries over the document and page tables.

Each reads ``<base>/<table>.parquet``, applies one operator to the whole table
with its production settings, and returns plain columns: ids, counts, digests
and positions that a report or another job can join on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (credentials, decontamination, divergence, exact_dedup, language_id, near_dedup, packing,
                          personal_data, simhash, tokens, url_filter, warc)
from wayfarer.llm.spans import spans_text
from wayfarer.llm.tables import stored
from wayfarer.session import scratch_path
from wayfarer.sources.tables import read_table

# The vocabulary that training sequences are made for, in the folder that
# TOKENIZER_DIR names, its end-of-document id and the model's context length.
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CONTEXT = 4096

# Hosts and paths decided by hand; the longest fitting rule wins.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents"))


def judged_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """For each page, whether its address is allowed, and by which rule."""
    judged = url_filter.judge_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its personal data and the words that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, base, "documents"))
    return found.select(
        "doc_id", *[_count_kind(F.col("spans"), kind) for kind in personal_data.PATTERNS],
        F.sha2(spans_text(F.col("spans")), 256).alias("base_sha256"),
        spans_text(F.concat("spans", "disclosing")).alias("spans"))


def credentials_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the secrets in it; ``live`` spans look like real ones.

    A source stands for an owner, and each of its documents for a repository.
    ``spread`` tells for each secret how many of both have it.
    """
    docs = read_table(spark, base, "documents")
    found = credentials.find_credentials(docs, repository="doc_id", owner="source")
    live = F.transform(F.filter("spans", lambda s: s["live"]), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(credentials.PATTERNS)).alias("order"), s["end"].alias("end"),
        F.lit("live").alias("kind")))
    plain = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(
        "doc_id", *[_count_kind(F.col("spans"), kind) for kind in credentials.PATTERNS],
        F.sha2(spans_text(F.col("spans")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.array_distinct(F.concat(plain, live)))).alias("spans"),
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["owners"].alias("owners"),
                                                s["repositories"].alias("repositories"))).alias("spread"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its language by a model that three quarters taught.

    ``held_out`` marks the other quarter, on which accuracy can be measured.
    """
    docs = read_table(spark, base, "documents")
    model = language_id.learn(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                        F.size("spans").alias("n_spans"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each piece of a document, its place in a training sequence."""
    pieces = tokens.token_pieces(read_table(spark, base, "documents"), tokens.default_vocabulary(VOCABULARY), END_ID,
                                 CONTEXT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), CONTEXT)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each page as read back from web archives: its payload and what it revisits."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, base, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    pages = stored(captures.select("record_id", "record_type", "payload_bytes", "payload_digest", "refers_to",
                                   warc.page_id(F.col("metadata")).alias("page_id")), "captures")
    responses = pages.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    return pages.join(responses, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_page").alias("refers_to"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item found in a document, where, and with how many edits."""
    return decontamination.benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its group of near duplicates and whether it is kept."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"), words=4)


def similar_fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its fingerprint and the group of those close to it."""
    return simhash.fingerprint_groups(read_table(spark, base, "documents"), words=4)


def divergent_sources(spark: SparkSession, base: str) -> DataFrame:
    """For each source of a language, how far its wording is from others, and its typical terms."""
    return divergence.source_divergence(read_table(spark, base, "documents"))
