"""Token ids of whole texts, with each distinct word tokenised once per worker.

The tokenizers library spends most of its time on repeated words.  A
vocabulary that drops white space gives a word the same ids wherever it
stands, so a worker keeps the ids of words it has seen and merges only new ones.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm.tables import in_slices

# Words kept per worker; at some 200 bytes each this bounds the cache near 80 MB.
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 100_000



def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_pattern(vocabulary: str) -> str | None:
    """The pattern that cuts words into pieces, if the vocabulary at this path
    lower-cases texts and treats each word on its own; else None."""
    with open(vocabulary, encoding="utf-8") as f:
        config = json.load(f)
    lowers = [n["type"] for n in (config.get("normalizer") or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if not lowers or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, to_bytes = steps
    alone = split["behavior"] == "Removed" and split["invert"] and not to_bytes["add_prefix_space"]
    return split["pattern"]["Regex"] if alone and not to_bytes["use_regex"] else None


def _as_ranks(vocabulary: str) -> dict[bytes, int]:
    """The vocabulary as bytes and ranks, with a space for the end of a word.

    A byte-level vocabulary writes printable bytes as themselves and the
    others as letters from U+0100 on.  Its ids are in merge order, so they
    serve as ranks, and no piece of a word holds a space of its own.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    with open(vocabulary, encoding="utf-8") as f:
        config = json.load(f)
    special = {t["content"] for t in config["added_tokens"]}
    return {bytes(byte[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): rank
            for token, rank in config["model"]["vocab"].items() if token not in special}


WORD_END = "</w>"


class WordTokenizer:
    """``encode`` gives the ids of a text as little-endian unsigned 32-bit bytes.

    New words are merged by tiktoken over the same vocabulary, which is several
    times faster than the full tokenizer.  Texts with special tokens or
    control characters, and vocabularies of another kind, go through the
    tokenizer itself.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary)
        pattern = word_pattern(vocabulary)
        self._pieces = regex.compile(rf"\n|{pattern}") if pattern else None
        if pattern:
            ranks = _as_ranks(vocabulary)
            self._merges = tiktoken.Encoding(os.path.basename(vocabulary), pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                             special_tokens={})
            self._break = ranks[b"\n "]
            special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
            self._unusual = regex.compile("|".join([r"[\x1c-\x1f\x85]", *map(regex.escape, special)]))
        self._seen: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self._seen)
        if len(self._seen) + len(new) > CACHED_WORDS:
            self._seen.clear()
            new = words
        if new:
            # All new words at once, each closed by a line break, which is a
            # piece of its own and so shows where the word's ids end.
            listed = list(new)
            pieces = self._pieces.findall("\n".join(listed) + "\n")
            ids = np.array(self._merges.encode_ordinary(" ".join(pieces) + " "), "<u4")
            breaks, raw = (4 * np.flatnonzero(ids == self._break)).tolist(), ids.tobytes()
            self._seen.update(zip(listed, [raw[a:b] for a, b in zip([0, *(x + 4 for x in breaks)], breaks)], strict=True))

    def encode(self, text: str) -> bytes:
        if self._pieces is None or self._unusual.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # The vocabulary lower-cases character by character: a last sigma is like any other.
        words = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split()
        out = []
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i:i + WORDS_AT_ONCE]
            self._learn(set(some))
            out.append(b"".join(map(self._seen.__getitem__, some)))
        return b"".join(out)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def worker_tokenizer(name: str) -> WordTokenizer:
    """This worker's tokenizer for a file that ``ship_vocabulary`` sent."""
    if name not in _TOKENIZERS:
        _TOKENIZERS[name] = WordTokenizer(SparkFiles.get(name))
    return _TOKENIZERS[name]


def ship_vocabulary(spark: SparkSession, vocabulary: str) -> str:
    """Send a vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, longest: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``longest``.

    Returns ``(doc_id, piece, start, length, token_ids)``: pieces count from 0,
    ``start`` is the number of the document's ids before the piece, and
    ``token_ids`` holds little-endian unsigned 32-bit ids.  Only documents
    longer than ``longest`` have several pieces, and only the last may be
    shorter.  A null or empty text is the end id alone.  Rows that repeat an
    id are tokenised each.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * longest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(name)
        for batch in in_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                rows += [(doc_id, i // step, i // 4, len(ids[i:i + step]) // 4, ids[i:i + step])
                         for i in range(0, len(ids), step)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)
