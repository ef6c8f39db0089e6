"""Which language each part of a text is in.

The script of a word narrows the languages it can belong to; letter
combinations score it for each of them; and a Viterbi pass with a penalty for
switching turns the scores into spans, so that a foreign word or two does not
break a sentence apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from wayfarer.llm.tables import in_slices

# The model is learned from about this many labelled documents of each
# language, chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 2_000
FEATURES = 1 << 16
SWITCH_PENALTY = 12.0
CACHED_WORDS = 150_000
UNKNOWN = "und"

# First and last code point of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F), (0xFB50, 0xFDFF)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7A3), (0x1100, 0x11FF)],
}

# A run of letters; scripts written without spaces go letter by letter.
_WORD = re.compile(r"[฀-๿぀-ヿ㐀-鿿]|[^\W\d_฀-๿぀-ヿ㐀-鿿]+")


def script(word: str) -> str:
    """The script of a word's first letter, or ``other``."""
    c = ord(word[0])
    return next((name for name, ranges in SCRIPTS.items() if any(a <= c <= b for a, b in ranges)), "other")


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed groups of two to five letters of all words, word ends marked.

    The second array tells which word each group is from.
    """
    marked = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32)
    word = np.cumsum(marked == ord("<")) - 1
    found, origin, h = [], [], marked.copy()
    for n in range(1, 5):
        h = h[:-1] * np.uint32(0x9E3779B1) + marked[n:]
        inside = word[:-n] == word[n:]
        mixed = h[inside] * np.uint32(0x85EBCA6B)
        found.append((mixed ^ mixed >> np.uint32(15)) % np.uint32(FEATURES))
        origin.append(word[:-n][inside])
    return np.concatenate(found), np.concatenate(origin)


@dataclass
class Model:
    """What was learned: languages, scores of letter groups, scripts of each language."""

    languages: list[str]
    weights: np.ndarray            # letter groups x languages
    scripts: dict[str, np.ndarray]  # script -> which languages use it


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Learn from labelled documents; rows without a label or a text are skipped.

    The sample has an expected ``documents_per_language`` documents of each
    language, whole where there are fewer.  What reaches the driver is one
    number per language and letter group, whatever the size of the corpus.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.col(lang_col) != UNKNOWN))
    sizes = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), {})
    share = F.create_map(*[x for lang, n in sizes.items() for x in (
        F.lit(lang), F.lit(min(1.0, documents_per_language / n)))])
    sample = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share[F.col(lang_col)] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, scripts = {}, Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _WORD.findall(_lower(text.as_py()))
                if words:
                    groups[lang] = groups.get(lang, 0) + np.bincount(letter_groups(words)[0], minlength=FEATURES)
                    scripts.update((lang, script(word)) for word in words)
        rows = [(lang, None, int(f), int(n[f])) for lang, n in groups.items() for f in np.flatnonzero(n)]
        rows += [(lang, name, None, n) for (lang, name), n in scripts.items()]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["lang", "script", "feature", "n"])

    counted = (sample.select(lang_col, text_col).mapInArrow(count, "lang string, script string, feature long, n long")
               .groupBy("lang", "script", "feature").agg(F.sum("n").alias("n")).toPandas())
    column = {lang: i for i, lang in enumerate(languages)}
    weights, seen = np.zeros((FEATURES, len(languages))), {}
    of_groups = counted[counted["script"].isna()]
    weights[of_groups["feature"].astype(int), of_groups["lang"].map(column)] = of_groups["n"]
    for lang, name, n in counted.loc[counted["script"].notna(), ["lang", "script", "n"]].itertuples(index=False):
        seen.setdefault(name, np.zeros(len(languages)))[column[lang]] = n
    words = sum(seen.values()) if seen else np.ones(len(languages))
    weights = np.log((weights + 0.1) / (weights.sum(0) + 0.1 * FEATURES))
    weights -= weights.max(1, keepdims=True)
    # A language uses a script that at least 1 % of its words are in.
    return Model(languages, weights.astype(np.float32), {name: n >= 0.01 * words for name, n in seen.items()})


class WordScorer:
    """Scores of a word for each language, kept for words seen before.

    The last column is 1 for words in a script that some language uses, else 0.
    """

    def __init__(self, model: Model):
        self.model, self.index = model, {}
        self.table = np.zeros((0, len(model.languages) + 1), np.float32)

    def _score(self, words: list[str]) -> np.ndarray:
        groups, word = letter_groups(words)
        n = np.bincount(word, minlength=len(words))
        scores = np.stack([np.bincount(word, column, len(words)) for column in self.model.weights[groups].T], 1)
        # Groups overlap, so a word counts as about one group for each four letters.
        scores *= (np.minimum(4.0, 1 + np.fromiter(map(len, words), float, len(words)) / 4) / n)[:, None]
        known = np.zeros((len(words), 1), np.float32)
        for name in set(map(script, words)):
            fits = self.model.scripts.get(name)
            rows = np.array([script(w) == name for w in words])
            # A script that no language was learned in says nothing.
            known[rows] = fits is not None and fits.any()
            scores[rows] = np.where(fits, scores[rows], -50.0) if known[rows].any() else 0.0
        return np.hstack([(scores - scores.max(1, keepdims=True)).astype(np.float32), known])

    def __call__(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.index))
        if len(self.index) + len(new) > CACHED_WORDS:
            self.index, new = {}, list(set(words))
            self.table = self.table[:0]
        if new:
            self.index.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, self._score(new)])
        return self.table[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]


def best_path(scores: np.ndarray, starts: np.ndarray, penalty: float, block: int = 128) -> np.ndarray:
    """The language of each word that maximises the scores less the penalties.

    ``scores`` holds the words of many texts one after another, and ``starts``
    tells where a text begins: switching is free there.  Blocks of words are
    worked through side by side, first to learn how each block passes scores
    on, then with its true start, so long texts take no longer a word.
    """
    n, k = scores.shape
    blocks = -(-n // block)
    padded = np.zeros((blocks * block, k), np.float32)
    padded[:n] = scores
    cost = np.full(blocks * block, penalty, np.float32)
    cost[starts] = 0
    padded, cost = padded.reshape(blocks, block, k), cost.reshape(blocks, block)

    # through[b, i, j]: the best score of block b that enters in i and leaves in j.
    through = np.where(np.eye(k, dtype=bool), 0, -np.inf).astype(np.float32)[None].repeat(blocks, 0)
    for t in range(block):
        stay = through.max(2, keepdims=True) - cost[:, t, None, None]
        through = np.maximum(through, stay) + padded[:, t, None, :]
    entry = np.zeros((blocks, k), np.float32)
    for b in range(1, blocks):
        entry[b] = (entry[b - 1][:, None] + through[b - 1]).max(0)
        entry[b] -= entry[b].max()

    came = np.empty((blocks, block, k), np.int16)
    now, own = entry, np.arange(k)
    for t in range(block):
        top = now.argmax(1)
        switched = now[np.arange(blocks), top][:, None] - cost[:, t, None]
        came[:, t] = np.where(now >= switched, own, top[:, None])
        now = np.maximum(now, switched) + padded[:, t]
    # Where each block is entered, for every language it may be left in.
    origin = np.broadcast_to(own, (blocks, k)).copy()
    for t in range(block - 1, -1, -1):
        origin = np.take_along_axis(came[:, t], origin, 1)
    last = np.empty(blocks, np.int64)
    last[-1] = now[-1].argmax()
    for b in range(blocks - 1, 0, -1):
        last[b - 1] = origin[b, last[b]]
    path = np.empty((blocks, block), np.int64)
    for t in range(block - 1, -1, -1):
        path[:, t] = last
        last = came[np.arange(blocks), t, last]
    return path.reshape(-1)[:n]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
FOUND = {"lang_pred": StringType(), "score": DoubleType(), "known_script": DoubleType(), "spans": ArrayType(StructType([
    StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("lang", StringType())]))}
# Words decided in one go; texts are never cut.
WORDS_AT_ONCE = 100_000


def _spans(text: str, path: np.ndarray, languages: list[str]) -> list[dict]:
    """Runs of words of one language as positions in the text."""
    turns = set((np.flatnonzero(np.diff(path)) + 1).tolist())
    if not turns:
        first = _WORD.search(text)
        return [{"start": first.start(), "end": len(text), "lang": languages[path[0]]}]
    spans = []
    for i, word in enumerate(_WORD.finditer(text)):
        if i == 0 or i in turns:
            spans.append({"start": word.start(), "end": len(text), "lang": languages[path[i]]})
            if i:
                spans[-2]["end"] = word.start()
    return spans


def _lower(text: str) -> str:
    """Lower case with every letter in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text",
                       keep: Iterable[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``known_script`` and ``spans``; no row moves.

    ``lang_pred`` has the most letters among the text's spans, ``score`` is its
    share of them times how clearly its words speak for it, and ``spans`` are
    ``(start, end, lang)`` in code points.  ``known_script`` is the share of
    letters in scripts that a learned language uses; where it is low, the text
    is in none of the languages, whatever ``lang_pred`` says.  A null text or
    one without letters is ``und`` with both shares 0 and no spans, and so is
    every text if the model knows no language.  ``keep`` names the columns to return, all by default;
    earlier columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in FOUND]

    def decide(texts: list[str], words: list[list[str]], scorer: WordScorer) -> list[tuple]:
        flat = [w for ws in words for w in ws]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        scored = scorer(flat)
        scores, known = scored[:, :-1], scored[:, -1]
        path = best_path(scores, ends - sizes, SWITCH_PENALTY)
        letters = np.fromiter(map(len, flat), np.int64, len(flat))
        languages, rows = scorer.model.languages, []
        for text, a, b in zip(texts, ends - sizes, ends):
            by_language = np.bincount(path[a:b], letters[a:b], len(languages))
            best = int(by_language.argmax())
            own = scores[a:b][path[a:b] == best].sum(0)
            sure = 1 / np.exp(np.clip(own - own[best], -60, 0)).sum()
            rows.append((languages[best], float(by_language[best] / by_language.sum() * sure),
                         float(known[a:b] @ letters[a:b] / letters[a:b].sum()),
                         _spans(text, path[a:b], languages)))
        return rows

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WordScorer(shared.value)
        for batch in in_slices(batches):
            result = [(UNKNOWN, 0.0, 0.0, [])] * batch.num_rows
            places, texts, words, held = [], [], [], 0
            for i, value in enumerate(batch.column(text_at)):
                text = value.as_py() or ""
                found = _WORD.findall(_lower(text)) if scorer.model.languages else []
                # Number signs and the like stand among letters, but are none.
                if any(c.isalpha() for word in found for c in word):
                    places.append(i)
                    texts.append(text)
                    words.append(found)
                    held += len(found)
                if held >= WORDS_AT_ONCE:
                    for place, row in zip(places, decide(texts, words, scorer)):
                        result[place] = row
                    places, texts, words, held = [], [], [], 0
            if texts:
                for place, row in zip(places, decide(texts, words, scorer)):
                    result[place] = row
            new = [pa.array(c, t) for c, t in zip(list(zip(*result)) or [()] * 4, (
                pa.string(), pa.float64(), pa.float64(), _SPANS))]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + new, [*kept, *FOUND])

    schema = StructType([docs.schema[c] for c in kept] + [
        StructField(name, kind) for name, kind in FOUND.items()])
    read = kept if text_col in kept else [*kept, text_col]
    text_at = read.index(text_col)
    return docs.select(read).mapInArrow(identify, schema)


def held_out(id_col: Column) -> Column:
    """A fixed quarter of the documents, kept from learning to measure accuracy."""
    return F.pmod(F.crc32(id_col.cast("string")), F.lit(4)) == 2
