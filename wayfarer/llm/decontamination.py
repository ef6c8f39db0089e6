"""Benchmark passages in training documents, tolerating small edits.

If a passage with at most k edits is cut into k + 1 pieces, one piece is
unharmed.  An Aho-Corasick automaton finds every exact piece in one pass over
a document, and Myers' bit-parallel edit distance checks the text around it.
Case, punctuation and spacing do not count as edits.

A short item is a single piece: it has to occur as it is, in whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

EDITS = 0.08        # edits allowed, as a share of the item's letters
SHORT = 40          # an item of fewer letters allows no edits
COMMON = 1000       # a short item in over one of so many documents is ordinary wording
ITEMS_AT_ONCE = 20_000  # test items searched in one pass; more take more passes

_WORD = re.compile(r"[^\W_]+")

MATCHES = "doc_id long, item_id long, start int, end int, edits int"


def plain(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return " ".join(_WORD.findall(text.lower()))


def edit_budget(length: int) -> int:
    return int(length * EDITS) if length >= SHORT else 0


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than its edit budget: offset and text."""
    n = edit_budget(len(item)) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pattern:
    """Myers' edit distance of one item to the best-fitting part of a text.

    Python's integers are as wide as the item, so one step of a few bit
    operations handles a text character whatever the item's length.
    """

    def __init__(self, item: str):
        self.length = len(item)
        self.masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(item):
            self.masks[c] |= 1 << i

    def best_end(self, text: str) -> tuple[int, int]:
        """``(edits, end)`` of the part of ``text`` that comes closest."""
        full, top = (1 << self.length) - 1, 1 << self.length - 1
        up, down, score = full, 0, self.length
        best = score, 0
        for i, c in enumerate(text):
            match = self.masks.get(c, 0)
            zero = (((match & up) + up) ^ up) | match | down
            right = down | ~(zero | up) & full
            left = up & zero
            if right & top:
                score += 1
            elif left & top:
                score -= 1
            right = right << 1 & full
            up = (left << 1 & full) | ~(zero | right) & full
            down = right & zero
            if score < best[0]:
                best = score, i + 1
        return best


class Finder:
    """The items to look for, ready to search document after document."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = {item_id: found for item_id, text in items if (found := plain(text))}
        long = {item_id: text for item_id, text in self.items.items() if len(text) >= SHORT}
        self.forward = {i: Pattern(text) for i, text in long.items()}
        self.backward = {i: Pattern(text[::-1]) for i, text in long.items()}
        places = defaultdict(list)
        for item_id, text in self.items.items():
            for at, piece in pieces(text) if item_id in long else [(-1, f" {text} ")]:
                places[piece].append((item_id, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of each item's best match, in ``plain(text)``."""
        best, checked = {}, set()
        # With a blank at both ends, the first and the last word are whole words, too.
        for end, (n, found) in self.automaton.iter(f" {text} "):
            end -= 1
            for item_id, at in found:
                length = len(self.items[item_id])
                if length < SHORT:
                    best.setdefault(item_id, (0, end - length, end))
                    continue
                budget = edit_budget(length)
                # A hit tells where the item begins to within the budget.  Hits
                # come in any order of that, so beginnings are checked in cells:
                # one check covers every occurrence that a hit in its cell can mean.
                cell = (end + 1 - n - at) // (budget + 1)
                if (item_id, cell) in checked or best.get(item_id, (1,))[0] == 0:
                    continue
                checked.add((item_id, cell))
                first = cell * (budget + 1)
                lo, hi = max(0, first - budget), max(0, first + length + 2 * budget)
                edits, stop = self.forward[item_id].best_end(text[lo:hi])
                if edits <= budget and edits < best.get(item_id, (budget + 1,))[0]:
                    back = text[max(0, lo + stop - length - budget):lo + stop][::-1]
                    best[item_id] = edits, lo + stop - self.backward[item_id].best_end(back)[1], lo + stop
        return [(item_id, start, stop, edits) for item_id, (edits, start, stop) in best.items()]


def _original(text: str, start: int, end: int) -> tuple[int, int]:
    """Where a part of ``plain(text)`` stands in ``text``, in whole words."""
    at, first, last = 0, None, 0
    lower = text.lower()
    for word in _WORD.finditer(lower):
        stop = at + word.end() - word.start()
        if first is None and stop > start:
            first = word.start()
        if at < end:
            last = word.end()
        else:
            break
        at = stop + 1
    return first or 0, min(last, len(text))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, start, end, edits)``: each test item found in a document.

    ``benchmark`` has ``item_id`` and ``text``.  An item matches where a part of
    the document is within ``EDITS`` of it; the best place is returned, as
    positions in the document's text.  An item below ``SHORT`` letters matches
    where it stands word for word, the first time.  Null and empty texts and items
    without letters or digits match nothing.  Test items are searched in blocks,
    each in one pass over all documents; repeated items are searched once, rows
    that repeat a document each.
    """
    spark = docs.sparkSession
    items = (benchmark.where("text is not null").groupBy("item_id", "text").count()
             .select(F.col("item_id").cast("long"), "text"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        listed = [(r.item_id, r.text) for r in part.collect()]
        found.append(wanted.mapInArrow(_search(spark.sparkContext.broadcast(listed)), MATCHES))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items.value) if items.value else None
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                if text and finder:
                    rows += [(doc_id, item_id, *_original(text, start, end), edits)
                             for item_id, start, end, edits in finder.matches(plain(text))]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "item_id", "start", "end", "edits"])

    return search


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a test item; all columns stay.

    A short item may be ordinary wording.  It counts unless over one in
    ``COMMON`` documents has it, and more than two.  Rows go by their text, so
    ids may repeat or be null.
    """
    key = F.xxhash64(F.col(text_col)).alias("__text")
    texts = docs.select(key, F.col(text_col).alias("text"))
    found = stored(benchmark_matches(texts, benchmark, "__text").select("doc_id", "item_id"), "benchmark-matches")
    is_short = F.udf(lambda text: len(plain(text or "")) < SHORT, "boolean")
    short = benchmark.where(is_short("text")).select(F.col("item_id").cast("long"))
    most = max(2, docs.count() // COMMON)
    ordinary = (found.join(short, "item_id", "left_semi").groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most))
    leaked = found.join(ordinary, "item_id", "left_anti").select(F.col("doc_id").alias("__text")).distinct()
    return docs.withColumn("__text", key).join(leaked.hint("shuffle_hash"), "__text", "left_anti").select(docs.columns)
