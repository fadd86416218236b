"""Packing tokenized documents into fixed-length training sequences.

Documents are cut at multiples of the sequence length, so only the rest of each
needs partners. That rest is cut once more, at a multiple of a quarter
sequence, which leaves enough short pieces to fill every sequence. The number of pieces of each length goes into a
cutting-stock plan (:mod:`tradecredit.llm.cutting_stock`) whose size depends
on the sequence length alone. Documents are then ranked within each length,
and the rank decides which planned slot a piece takes. Ranks come from small
groups plus the counts of the groups before them, so a length that many
documents share is spread over many tasks.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradecredit.llm.cutting_stock import plan_bins
from tradecredit.llm.span_crc import ranges
from tradecredit.llm.texts import numbered_words, portions
from tradecredit.session import work_root

# Lengths are planned in this many steps of a sequence.
LENGTH_STEPS = 256
# Pieces of one length that are ranked in one group, on average.
RANKED_ROWS = 1 << 16
# Bytes of text whose distinct words are looked up at a time.
TOGETHER = 8_000_000

# Lower-cases ASCII letters and makes all white space a plain space.
_PLAIN = bytes(32 if 9 <= b < 14 else b + 32 if 65 <= b < 91 else b for b in range(256))
# Tokens never span the edge between an ASCII letter or digit (1) and ASCII punctuation (2). Apostrophes stay, for "'s".
_KINDS = bytes(1 if chr(b).isalnum() else 2 if 32 < b < 127 and b != 39 else 0 for b in range(128)) + bytes(128)


class WordTokens:
    """Token ids of whole texts, for which each distinct word is tokenized once.

    For tokenizers that ignore case and never join characters across white
    space. Ids are little-endian unsigned 32-bit numbers. Nothing is kept from
    one call to the next.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Most tokenizers leave a lower-case ASCII word to their model as it is, which is much faster to ask.
        self.direct = all(
            self.tokenizer.encode(w, add_special_tokens=False).ids == [t.id for t in self.tokenizer.model.tokenize(w)]
            for w in ("a", "ready", "tokenizers")
        )

    def _ask_model(self, words: list[str], ids: list[int], sizes: list[int]) -> None:
        """Add the ids of words and how many each has."""
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            tokens = tokenize(word)
            ids += [t.id for t in tokens]
            sizes.append(len(tokens))

    def _ask_tokenizer(self, words: list[str], ids: list[int], sizes: list[int], joined: bool = False) -> None:
        """As ``_ask_model``. It is faster on ``joined`` words, if the tokenizer takes each for one word, too."""
        for start in range(0, len(words), 1000):
            some = words[start : start + 1000]
            found = self.tokenizer.encode(" ".join(some) if joined else some, is_pretokenized=not joined, add_special_tokens=False)
            number = found.word_ids
            if joined and (None in number or number[-1:] != [len(some) - 1]):
                self._ask_tokenizer(some, ids, sizes)
            else:
                ids += found.ids
                sizes += np.bincount(np.array(number, int), minlength=len(some)).tolist()

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, where each word's begin there, and how many they are."""
        kinds = np.array([2 if not w.isalpha() else 0 if self.direct and w.isascii() and w.islower() else 1 for w in words], np.int8)
        order, ids, sizes = np.argsort(kinds, kind="stable"), [], []
        plain, letters, others = ([words[i] for i in np.flatnonzero(kinds == kind)] for kind in range(3))
        self._ask_model(plain, ids, sizes)
        self._ask_tokenizer(letters, ids, sizes, joined=True)
        self._ask_tokenizer(others, ids, sizes)
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[order], counts[order] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
        return np.array(ids, "<u4"), starts, counts

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case, with spaces wherever tokens surely end; words with special tokens stay as they are."""
        texts = [text or b"" for text in texts.to_pylist()]
        ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        whole = b" ".join([*texts, b""])
        plain = whole.translate(_PLAIN)
        kinds = np.frombuffer(plain.translate(_KINDS), np.uint8)
        edges = np.flatnonzero(kinds[1:] * kinds[:-1] == 2) + 1
        data = np.frombuffer(plain, np.uint8)
        if any(special in plain for special in self.special):
            data, kept, end = data.copy(), np.zeros(len(data), bool), 0
            for found in re.finditer(b"|".join(map(re.escape, self.special)), plain):
                if found.start() >= end:
                    start, end = plain.rfind(b" ", 0, found.start()) + 1, plain.find(b" ", found.end())
                    data[start:end], kept[start:end] = np.frombuffer(whole[start:end], np.uint8), True
            edges = edges[~kept[edges]]
        ends = (ends + np.searchsorted(edges, ends)).astype(np.int32)
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(np.insert(data, edges, 32)))

    def all_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (binary, UTF-8) one after another, and how many each text has."""
        text, word, words = numbered_words(self._spaced(texts))
        ids, starts, sizes = self._word_ids(words.to_pylist())
        return ids[ranges(starts[word], sizes[word])], np.bincount(text, sizes[word], len(texts)).astype(np.int64)

    def ids(self, text: bytes | None) -> bytes:
        return self.all_ids(pa.array([text], pa.binary()))[0].tobytes()


def cut_pieces(ids: np.ndarray, sizes: np.ndarray, length: int) -> pa.Array:
    """Each text's ids in pieces of ``length``; the rest is cut once more, at a multiple of a quarter of it."""
    ends, quarter = np.cumsum(sizes), max(1, length // 4)
    starts = ends - sizes
    rest = starts + sizes // length * length
    whole = np.repeat(starts, sizes // length + 1) + length * ranges(np.zeros_like(sizes), sizes // length + 1)
    cuts = np.unique(np.concatenate([[0], whole, rest + (ends - rest) // quarter * quarter, ends]))
    pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, np.append(starts, len(ids))), pa.int32()), pieces)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """Loaded once for all tasks of a Python worker."""
    return WordTokens(path)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = 2048, end_token: int = 1) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids`` for each piece, where
    ``ids`` holds its token ids as little-endian unsigned 32-bit numbers. Each
    document ends with ``end_token``, so a null or empty text has one token.
    ``tokenizer`` is the path of a tokenizer file; see :class:`WordTokens`.
    """

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for some in portions(texts, TOGETHER):
            ids, sizes = word_tokens(tokenizer).all_ids(some)
            found.append(cut_pieces(np.insert(ids, np.cumsum(sizes), end_token), sizes + 1, length))
        return pa.concat_arrays(found)

    # Marked so that Spark never runs it once for each use of its result.
    cut = cut.asNondeterministic()
    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), cut(F.col("text").cast("binary")).alias("pieces"))
    total = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p)) / 4
    pieces = pieces.select("doc_id", total.cast("long").alias("doc_tokens"), F.posexplode("pieces").alias("piece", "ids"))
    size = (F.octet_length("ids") / 4).cast("long").alias("length")
    # Only the last piece is not at its number times the sequence length.
    start = F.least(F.col("piece").cast("long") * length, F.col("doc_tokens") - size).alias("start")
    return pieces.select("doc_id", start, size, "doc_tokens", "ids")


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece its place in a sequence of at most ``length`` tokens.

    ``pieces`` needs ``doc_id, start, length``; its other columns are kept.
    Adds ``sequence_id``, ``offset`` (from 0, without gaps) and
    ``padded_length``: the sequence's tokens if they are a power of two, else
    ``length``. Rows that are equal in all columns get places of their own. An
    empty table gives an empty result. Input columns with the names of added ones
    are replaced.
    """
    spark = pieces.sparkSession
    work_root(spark)
    pieces = pieces.drop("sequence_id", "offset", "padded_length")
    kept, step = pieces.columns, ceil(length / LENGTH_STEPS)
    mark = F.xxhash64(*pieces.columns)
    pieces = pieces.withColumns({"_steps": F.ceil(F.col("length") / step).cast("int"), "_mark": mark}).checkpoint()
    groups = max(1, ceil(pieces.count() / RANKED_ROWS))
    pieces = pieces.withColumn("_group", F.pmod("_mark", F.lit(groups)))
    counts = pieces.groupBy("_steps", "_group").agg(F.count("*").alias("_count")).checkpoint()
    demand = np.zeros(length // step, np.int64)
    for row in counts.groupBy("_steps").agg(F.sum("_count").alias("n")).collect():
        demand[row["_steps"] - 1] = row.n

    slots, taken, sequence = [], np.zeros(len(demand) + 1, np.int64), 0
    for times, items in plan_bins(demand):
        for steps, each in items.items():
            slots.append((steps, int(taken[steps]), int(taken[steps] + times * each), each, sequence))
            taken[steps] += times * each
        sequence += times
    # A few rows for each pattern; there are at most a few patterns for each length step.
    slots = F.broadcast(spark.createDataFrame(slots, "_steps int, _from long, _to long, _each long, _sequence long"))

    earlier = Window.partitionBy("_steps").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_steps", "_group", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    order = ("doc_id", "start", "_mark")
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("_steps", "_group").orderBy(*order)) - 1)
    ranked = ranked.join(before, ["_steps", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.join(slots, "_steps").filter("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence_id", F.expr("_sequence + (_rank - _from) div _each"))
    sequence = Window.partitionBy("sequence_id")
    running = F.sum("length").over(sequence.orderBy(F.desc("length"), *order, "_rank").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("length").over(sequence)
    padded = F.when(F.bit_count(total) == 1, total).otherwise(F.lit(length).cast("long"))
    return placed.select(*kept, "sequence_id", (running - F.col("length")).alias("offset"), padded.alias("padded_length"))
