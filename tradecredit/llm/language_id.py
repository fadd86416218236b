"""Predicting a text's language from the character runs that each language has.

Each language has a Bloom filter of its frequent runs of three to five
characters. The filters lie side by side, one bit for each language in every
row, so a few lookups tell all languages that have a run. The language that
has most of a text's runs wins, after taking off the runs that its filter
would seem to have by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.session import work_root

RUNS = (3, 4, 5)
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Texts are worked on together up to so many characters.
TEXT_CHARS = 1 << 19
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words of some texts as code points, each word between single spaces, and where each text ends."""
    clean = [f" {NOT_LETTERS.sub(' ', t.lower()).strip()} " for t in texts]
    return np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64), np.cumsum([len(t) for t in clean])


def runs(points: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` characters, by where it starts."""
    found = np.full(max(0, len(points) - size + 1), size, np.uint64)
    for i in range(size):
        found = (found ^ points[i : i + len(found)]) * _MIX
        found ^= found >> np.uint64(29)
    return found


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in a row with up to ``TEXT_CHARS`` together, or one longer text; a null is empty."""
    held, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > TEXT_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


@dataclass
class LanguageFilters:
    """``rows[i, j]`` has bit ``b`` set if language ``64 * j + b`` has a run that hashes to row ``i``."""

    languages: list[str]
    rows: np.ndarray
    hashes: int

    def __post_init__(self):
        full = np.array([np.count_nonzero(self.rows[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))])
        # How often each filter seems to have a run that it lacks.
        self.chance = (full / len(self.rows)) ** self.hashes

    @classmethod
    def of(cls, languages: list[str], language: np.ndarray, run: np.ndarray, hashes: int = 3) -> LanguageFilters:
        """Filters from pairs of a language's place and a run's hash."""
        most = int(np.bincount(language).max(initial=1))
        rows = np.zeros((1 << (8 * most).bit_length(), -(-len(languages) // 64)), np.uint64)
        filters = cls(languages, rows, hashes)
        for at in filters.places(run):
            np.bitwise_or.at(rows, (at, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        return cls(languages, rows, hashes)

    def places(self, run: np.ndarray) -> Iterator[np.ndarray]:
        step = run >> np.uint64(32) | np.uint64(1)
        for i in range(self.hashes):
            yield (run + np.uint64(i) * step & np.uint64(len(self.rows) - 1)).astype(np.int64)

    def holders(self, run: np.ndarray) -> np.ndarray:
        """The languages that have each run, as bits."""
        first, *others = self.places(run)
        found = self.rows[first]
        for at in others:
            found &= self.rows[at]
        return found

    def shares(self, texts: list[str]) -> np.ndarray:
        """The share of each text's runs that each language has, less those expected by chance."""
        points, ends = characters(texts)
        starts = np.concatenate(([0], ends[:-1]))
        had, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for size in RUNS:
            held = self.holders(runs(points, size))
            # Runs that start later would reach into the next text.
            a, b = np.minimum(starts, len(held)), np.maximum(starts, ends - size + 1)
            total += b - a
            for i in range(len(self.languages)):
                sums = np.concatenate(([0], np.cumsum(held[:, i // 64] >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)))
                had[:, i] += sums[np.minimum(b, len(held))] - sums[a]
        return np.clip((had / np.maximum(total, 1)[:, None] - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, texts: list[str]) -> list[dict]:
        best = self.shares(texts)
        chosen = best.argmax(axis=1)
        return [
            {"language": self.languages[i], "score": float(row[i])} if any(map(str.isalpha, text)) else {"language": UNKNOWN, "score": 0.0}
            for text, i, row in zip(texts, chosen, best)
        ]


def learn_languages(documents: DataFrame, most_examples: int = 5000, least_share: float = 2e-5) -> LanguageFilters | None:
    """Fit on ``documents(doc_id, text, lang)`` with a language; null if none has one.

    About ``most_examples`` documents of each language are read, chosen by
    their ids, or all if there are fewer. A run belongs to a language if it
    makes up ``least_share`` of its runs, so a filter holds a bounded number of
    them however long the texts are.
    """
    work_root(documents.sparkSession)
    known = documents.filter("lang is not null and text is not null")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    # One row for each language.
    rates = documents.sparkSession.createDataFrame([(i, x, most_examples / counts[x]) for i, x in enumerate(languages)], "_place int, lang string, _rate double")
    by_chance = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(rates), "lang").filter(by_chance < F.col("_rate"))

    def count(batches):
        for batch in batches:
            place = batch["_place"].to_numpy()
            for i in np.unique(place):
                for some in slices(batch["text"].filter(pa.array(place == i))):
                    points, _ = characters(some)
                    run, n = np.unique(np.concatenate([runs(points, size) for size in RUNS]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"language": np.full(len(run), i, np.int32), "run": run.view(np.int64), "n": n})

    found = sample.select("_place", "text").mapInArrow(count, "language int, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n")).checkpoint()
    totals = found.groupBy("language").agg(F.sum("n").alias("total"))
    often = found.join(F.broadcast(totals), "language").filter((F.col("n") > 1) & (F.col("n") >= least_share * F.col("total")))
    rows = often.select("language", "run").toArrow()
    return LanguageFilters.of(languages, rows["language"].to_numpy(), rows["run"].to_numpy().view(np.uint64))


def language(text: Column, filters: LanguageFilters | None) -> Column:
    """``struct<language string, score double>`` for each text.

    The score is the share of the text's runs that the language has, from 0 to
    1. Ties go to the first language in sorted order. A null text, one
    without letters, and every text without filters gets ``und`` and score 0.
    """
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("language string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        if not filters:
            return pa.array([{"language": UNKNOWN, "score": 0.0}] * len(texts), kind)
        return pa.array([found for some in slices(texts) for found in filters.predict(some)], kind)

    return predicted.asNondeterministic()(text)
