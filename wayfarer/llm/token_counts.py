"""Running token totals by source, language and tokenizer version.

Totals are kept from changes alone.  A batch of inserts, deletes and revised
counts becomes signed amounts, summed per group and stored under the batch's
name; the totals are the sum over all committed batches.  Committing a batch
again changes nothing, whether it failed half-way or was simply delivered
twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.tokens import ship_vocabulary, worker_tokenizer

GROUP = ("source", "lang", "tokenizer")
AMOUNTS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabularies: dict[str, str], text_col: str = "text") -> DataFrame:
    """``(source, lang, tokenizer, tokens)`` for each document and tokenizer version.

    ``vocabularies`` maps a version's name to its file.  A null or empty text
    has 0 tokens; null sources and languages stay null.
    """
    files = {version: ship_vocabulary(docs.sparkSession, path) for version, path in vocabularies.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            for version, name in files.items():
                encode = worker_tokenizer(name).encode
                n = pa.array([len(encode(text.as_py() or "")) // 4 for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([version] * len(texts), pa.string()), n],
                    ["source", "lang", "tokenizer", "tokens"])

    return docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col(text_col)).mapInArrow(
        count, "source string, lang string, tokenizer string, tokens long")


def inserts(counts: DataFrame) -> DataFrame:
    """New documents' token counts as changes."""
    return counts.select(F.lit("insert").alias("change"), *GROUP, "tokens", F.lit(None).cast("long").alias("old_tokens"))


def signed_amounts(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to each group; groups it leaves as they are go.

    An ``insert`` adds a document and its ``tokens``, a ``delete`` takes both
    away, and a ``revise`` replaces ``old_tokens`` by ``tokens``.  Null counts
    are 0, a null source or language is a group of its own, and any other
    change fails.
    """
    tokens, old = (F.coalesce(c, F.lit(0)) for c in ("tokens", "old_tokens"))
    change = F.col("change")
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("null"))))
    document = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0).otherwise(
        unknown.cast("int"))
    amount = F.when(change == "insert", tokens).when(change == "delete", -tokens).otherwise(tokens - old)
    return (changes.select(*GROUP, document.cast("long").alias("documents"), amount.alias("tokens"))
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))


def _complete(spark: SparkSession, root: str, batch: str = "*") -> list[str]:
    """Folders of the batches that Spark has marked complete."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batches/batch={batch}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def commit(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a batch of changes to the totals below ``root``; False if it was there.

    ``batch`` names the delivery: letters, digits, ``-`` and ``_``.  Its folder
    counts only once Spark has marked it complete, and a retry of a batch that
    failed half-way replaces the remains.  Batches may be committed in any
    order; two writers must not commit the same batch at the same time.
    """
    spark = changes.sparkSession
    if not batch or not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a batch name: {batch!r}")
    if _complete(spark, root, batch):
        return False
    signed_amounts(changes).write.mode("overwrite").parquet(f"{root.rstrip('/')}/batches/batch={batch}")
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches.

    Groups whose documents were all deleted are left out; without a batch the
    result is empty.
    """
    folders = _complete(spark, root)
    amounts = spark.read.schema(AMOUNTS).parquet(*folders) if folders else spark.createDataFrame([], AMOUNTS)
    return (amounts.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where(F.col("documents") != 0))
