"""A word index of destinations with relevance scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import search_words
from wayfarer.session import stored_copy

# The usual constants of the BM25 score: how soon repeats stop to matter, and
# how much long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def destination_search_index(destinations: DataFrame) -> DataFrame:
    """One row per destination and distinct word of its name and description:
    ``(word, destination_id, in_name, score)``.

    To search, fold the query's words with ``search_words``, look them up and
    add up the scores of each destination.  Case, accents and punctuation
    don't matter; ``in_name`` lets a search prefer names.
    """
    texts = destinations.select(F.col("id").alias("destination_id"), search_words("name").alias("name"),
                                search_words("description").alias("description"))
    found = F.concat(F.transform("name", lambda w: F.struct(w.alias("word"), F.lit(True).alias("in_name"))),
                     F.transform("description", lambda w: F.struct(w.alias("word"), F.lit(False).alias("in_name"))))
    # A text's words lie in one task, so its repeats are summed up before the shuffle.
    words = stored_copy(
        texts.select("destination_id", (F.size("name") + F.size("description")).alias("length"),
                     F.explode(found).alias("found"))
        .groupBy("destination_id", F.col("found.word").alias("word"))
        .agg(F.max("found.in_name").alias("in_name"), F.count(F.lit(1)).alias("times"), F.max("length").alias("length")),
        "words")
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("texts_with"))
    # One row: the number of texts and of all their words.
    corpus = (destinations.agg(F.count(F.lit(1)).alias("texts"))
              .crossJoin(words.agg(F.sum("times").alias("all_words"))))
    texts_with, times = F.col("texts_with"), F.col("times")
    rarity = F.log(1 + (F.col("texts") - texts_with + 0.5) / (texts_with + 0.5))
    relative_length = F.col("length") * F.col("texts") / F.col("all_words")
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
    return (words.join(spread, "word").crossJoin(F.broadcast(corpus))
            .select("word", "destination_id", "in_name",
                    (rarity * (SATURATION + 1) * times / (times + damping)).alias("score")))
