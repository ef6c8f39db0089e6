"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes what the one before kept.  All but the last return the columns
of ``documents``; the last returns pieces of token ids with their place in a
training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import decontamination, exact_dedup, language_id, near_dedup, packing, tokens
from wayfarer.llm.queries import CONTEXT, END_ID, VOCABULARY
from wayfarer.llm.tables import stored
from wayfarer.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the labelled ones teach; missing labels are filled in.

    A text with most letters in scripts that none of those languages uses goes.
    """
    found = language_id.identify_languages(docs, language_id.learn(docs))
    return (found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("known_script") >= 0.5))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its wording."""
    return near_dedup.without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, each with its training sequence and offset there."""
    pieces = tokens.token_pieces(docs, tokens.default_vocabulary(VOCABULARY), END_ID, CONTEXT)
    return packing.pack(pieces, CONTEXT)


STAGES = [
    ("language", with_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written out before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
