"""Collected CSV files: read Latin-1 files with differing headers, merge them
by column name and write one UTF-8 CSV dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.relational import union_by_name

# Field values read as missing, besides the empty field.
MISSING_TOKENS = ("NA",)

# Options that keep text exactly: quotes doubled rather than backslashed,
# edge blanks kept, quoted line breaks allowed.
_TEXT_EXACT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_latin1_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """One Latin-1 CSV file (or folder) with its own header, every column as text.

    Columns stay text so leading zeros survive; ``multiline`` allows quoted
    line breaks but makes each file one split, so turn it off for very large
    files without them.
    """
    df = (spark.read.options(**_TEXT_EXACT)
          .option("encoding", "ISO-8859-1")
          .option("multiLine", str(multiline).lower())
          .option("inferSchema", "false")
          .csv(path))
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def write_utf8_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header, replacing earlier output; nulls as empty fields.

    The output is a folder of part files written in parallel; ``single_file``
    funnels all rows through one task to get one file, so keep it for small
    hand-offs.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").options(**_TEXT_EXACT)
        .option("encoding", "UTF-8").option("emptyValue", "").option("nullValue", "")
        .csv(path))


def read_utf8_csv(spark: SparkSession, path: str) -> DataFrame:
    """A dataset written by ``write_utf8_csv``, every column as text."""
    df = (spark.read.options(**_TEXT_EXACT).option("encoding", "UTF-8")
          .option("multiLine", "true").option("inferSchema", "false").csv(path))
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def consolidate_csv(spark: SparkSession, paths, output: str) -> DataFrame:
    """Merge Latin-1 CSV inputs by column name into one UTF-8 CSV dataset.

    Each input is decoded with its own header; a column missing from an input
    is null for its rows; every row is kept.  Returns the written dataset
    read back.
    """
    merged = union_by_name([read_latin1_csv(spark, p) for p in paths])
    write_utf8_csv(merged, output)
    return read_utf8_csv(spark, output)
