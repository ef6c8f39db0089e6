"""How far the wording of each source departs from others in its language.

Terms are counted in numpy within each task.  A term of up to 8 bytes is packed
into one 64-bit word and one of up to 16 into two, so sorting them means sorting
integers, 16 bits at a time, and counting means measuring runs of equal ones.
Longer terms are sorted as bytes, in a bucket for each length.  Spark adds the
counts up and keeps the terms that enough documents use.

Shares are compared in whole numbers, so results do not depend on the order in
which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

MIN_DOCS = 3          # documents of a language that must use a term
TOP_TERMS = 200       # most typical terms returned for each source
SCALE = 1_000_000_000  # shares are counted in billionths
BYTES_AT_ONCE = 1 << 23

# The value of each byte within a term, or 0 where it ends one: A-Z count as
# lower case, and every byte from 0x80 on belongs to a character beyond ASCII.
_IN_TERM = np.zeros(256, np.uint8)
_IN_TERM[0x80:] = np.arange(0x80, 0x100)
_IN_TERM[0x61:0x7B] = _IN_TERM[0x41:0x5B] = np.arange(0x61, 0x7B)

# Masks for the first 0 to 8 bytes of a word.
_FIRST = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)

COUNTS = "lang string, source string, term binary, n long, docs long"


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned words, the last word weighing most."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 8 * word.itemsize, 16):
            digit = (word >> word.dtype.type(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16 bits
    return order


def _runs(docs: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, their lengths, and the documents in each."""
    new = np.ones(len(docs), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    new[1:] |= docs[1:] != docs[:-1]
    return starts, np.diff(starts, append=len(docs)), np.add.reduceat(new, starts, dtype=np.int64)


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Portions of ``(group, term, occurrences, documents)`` over all ``texts``.

    ``groups`` has a small number for each text.
    """
    joined = np.frombuffer(b"\0".join([b"", *texts, bytes(16)]), np.uint8)
    chars = _IN_TERM[joined]
    edges = np.flatnonzero(np.diff(chars != 0)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    docs = np.searchsorted(ends, starts).astype(np.int32)
    of_term = groups.astype(np.uint16)[docs]

    def word(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return sliding_window_view(chars, 8)[at].view(">u8")[:, 0].astype(np.uint64) & _FIRST[size]

    for shortest, longest in ((1, 8), (9, 16)):
        chosen = np.flatnonzero((lengths >= shortest) & (lengths <= longest))
        if not len(chosen):
            continue
        at, size = starts[chosen], lengths[chosen]
        words = [word(at, np.minimum(size, 8))]
        if longest > 8:
            words.insert(0, word(at + 8, size - 8))
        order = radix_order([*words, of_term[chosen]])
        words, group = [w[order] for w in words], of_term[chosen][order]
        first, n, in_docs = _runs(docs[chosen][order], [*words, group])
        packed = np.column_stack([w[first] for w in reversed(words)]).astype(">u8")
        yield group[first], packed.view(f"S{longest}")[:, 0].tolist(), n, in_docs
    for length in np.unique(lengths[lengths > 16]).tolist():
        chosen = np.flatnonzero(lengths == length)
        terms = sliding_window_view(chars, length)[starts[chosen]].view(f"S{length}")[:, 0]
        order = np.argsort(terms, kind="stable")
        order = order[radix_order([of_term[chosen][order]])]
        terms, group = terms[order], of_term[chosen][order]
        first, n, in_docs = _runs(docs[chosen][order], [terms, group])
        yield group[first], terms[first].tolist(), n, in_docs


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where its texts reach BYTES_AT_ONCE."""
    size = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(2)]) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _portions(batch) if batch.num_rows else ():
            numbers: dict[tuple[str, str], int] = {}
            pairs = zip(part.column(0).to_pylist(), part.column(1).to_pylist())
            groups = np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs])
            names = [pa.array(side, pa.string()) for side in zip(*numbers)]
            # Each group has a row without a term, so that none is lost.
            zeros = np.zeros(len(numbers), np.int64)
            found = [(np.arange(len(numbers)), [None] * len(numbers), zeros, zeros)]
            found += count_terms([t or b"" for t in part.column(2).to_pylist()], groups)
            for group, terms, n, docs in found:
                yield pa.RecordBatch.from_arrays(
                    [*(name.take(pa.array(group)) for name in names), pa.array(terms, pa.binary()), pa.array(n),
                     pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences, and documents with the term.

    A term is a run of ASCII letters, in lower case, and characters beyond ASCII.
    Each source of a language also has a row with a null term and zeros.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"))],
                        F.col(text_col).cast("binary").alias("text"))
    return (given.mapInArrow(_counts, COUNTS).groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths of a source's terms, none of which is rare enough for 0."""
    big = "decimal(20,0)"
    return F.lit(1) + F.call_function("div", (n + 1).cast(big) * F.lit(SCALE).cast("decimal(10,0)"), (total + terms).cast(big))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_sources(sources: dict[str, list[tuple[str, int]]]):
    """Sums of all terms' gaps between each two sources of a language.

    ``sources`` has each language's sources with the share of an absent term.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in sorted(set(langs)):
                names = {name: i for i, (name, _) in enumerate(sources[lang])}
                rows = [i for i, other in enumerate(langs) if other == lang]
                if lang not in sums:
                    sums[lang] = np.zeros((len(names), len(names)), np.int64)
                for start in range(0, len(rows), 1024):
                    chosen = batch.column(1).take(pa.array(rows[start:start + 1024]))
                    shares = np.tile(np.array([share for _, share in sources[lang]], np.int64)[:, None], len(chosen))
                    at = np.repeat(np.arange(len(chosen)), [len(uses) for uses in chosen.to_pylist()])
                    uses = chosen.flatten()
                    shares[[names[s] for s in uses.field("source").to_pylist()], at] = uses.field("p").to_numpy()
                    for i, p in enumerate(shares):
                        sums[lang][i] += ((p - shares) ** 2 // shares).sum(1)
        for lang, table in sums.items():
            names = [name for name, _ in sources[lang]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * table.size), pa.array(np.repeat(names, len(names)).tolist(), pa.string()),
                 pa.array(names * len(names), pa.string()), pa.array(table.ravel())], ["lang", "source", "item", "value"])

    return compute


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source apart.

    A language keeps the terms that ``min_docs`` of its documents use.  A
    term's share in a source is smoothed by one occurrence, and the gap of two
    shares p and q is (p - q)^2 / q in whole numbers.

    ``part`` is ``pair`` for each other source of the language, with the sum of
    all terms' gaps as value, and ``term`` for the ``top_terms`` terms that the source
    uses more than its language does.  ``rank`` counts from the largest value;
    ties go by item.  Null languages, sources and texts count as empty text.
    Every row of ``docs`` is a document, repeated ones too.
    """
    counts = stored(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    kept = (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"),
                 F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("docs") >= min_docs))
    kept = stored(kept, "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = (kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total")))
    # The result has a row for every two sources of a language, so the sources
    # alone are few.
    groups = stored(counts.where("term is null").select("lang", "source")
                    .join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                    .na.fill(0, ["terms", "lang_total", "total"])
                    .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))),
                    "sources")
    uses = (kept.select("lang", "term", "in_lang", F.inline("uses")).join(F.broadcast(groups), ["lang", "source"])
            .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"))))

    sources: dict[str, list[tuple[str, int]]] = {}
    for row in groups.where("absent is not null").orderBy("lang", "source").toLocalIterator():
        sources.setdefault(row.lang, []).append((row.source, row.absent))
    by_term = uses.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses"))
    sums = (by_term.select("lang", "uses")
            .mapInArrow(_compare_sources(sources), "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    of_lang = _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    typical = (uses.withColumn("q", of_lang).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(best)).select("lang", "source", F.lit(part).alias("part"),
                                                                         "item", "value", "rank")

    return ranked(pairs, "pair").unionByName(ranked(typical, "term").where(F.col("rank") <= top_terms))
