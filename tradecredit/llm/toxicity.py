"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents serves as examples. Examples and
documents are TF-IDF vectors of all their words and word beginnings, with
document frequencies counted over the whole corpus. Terms weigh the more, the
surer they tell toxic examples from clean ones, but none weighs nothing. A
document's nearest examples by cosine vote on it, each with its similarity,
and the share of toxic votes is calibrated on the examples themselves, each
judged by the others.

The examples lie in an inverted index that is cut into blocks of similar
examples. A text's rare terms are summed up over their lists. What its common
terms can add to a block is bounded by their greatest weights there. The block
with the highest bound is evaluated first, then only those that may still hold
one of the nearest examples. The search is exact.
"""

from __future__ import annotations

import re
from dataclasses import InitVar, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.llm.mapped import Mapped
from tradecredit.llm.span_crc import ranges
from tradecredit.llm.texts import numbered_words, portions
from tradecredit.session import work_root

WORD = re.compile(r"\w+")
# ASCII letters, digits, and all that is not ASCII make up words.
_WORDS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
# Beginnings of words of these lengths are terms too, as many languages inflect their endings.
STEMS = (4, 5)
BLOCK = 64
# A term that one in so many examples has is common.
COMMON = 16
# Longer texts are scored, but don't serve as examples.
LONGEST_EXAMPLE = 200_000
# Texts that are compared with the examples at a time.
TOGETHER = 256
# What a term weighs besides its evidence, so that words that tell nothing still count in a text's length.
LEAST_WEIGHT = 0.05
# What the rate of toxic documents weighs against the cosines of the nearest examples.
WEAK_VOTE = 0.1


def counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words and word beginnings of texts, and how often each stands there.

    Returns the places of texts, in order, the codes of their terms and the
    counts, and each term's hash by its code. All texts are split and counted
    together, so that a word that many of them share is taken apart once.
    """
    lowered = [(text or "").lower().encode() for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, lowered)]).astype(np.int32)
    plain = pa.StringArray.from_buffers(len(lowered), pa.py_buffer(ends), pa.py_buffer(b"".join(lowered).translate(_WORDS)))
    text, word, words = numbered_words(plain)
    sizes = pc.utf8_length(words).to_numpy()
    parts = [words, *(pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", "") for size in STEMS)]
    terms = pa.concat_arrays(parts).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(len(parts), -1)
    codes = np.where(sizes > np.array([0, *STEMS])[:, None], codes, -1)[:, word]
    key = np.sort((text * np.int64(len(terms.dictionary)) + codes)[codes >= 0])
    first = np.flatnonzero(np.diff(key, prepend=-1))
    text, code = np.divmod(key[first], max(1, len(terms.dictionary)))
    return text, code, np.diff(first, append=len(key)), np.fromiter(map(xxhash.xxh64_intdigest, terms.dictionary.to_pylist()), np.uint64, len(terms.dictionary))


def signature(text: str) -> int:
    """Equal for copies and, most of the time, for near copies: the least hash of five words in a row."""
    words = WORD.findall(text)
    runs = [" ".join(w) for w in zip(*(words[i:] for i in range(5)))] or [" ".join(words)]
    return min(xxhash.xxh64_intdigest(r) for r in runs) >> 1


def places(known: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Where each term stands among the sorted ``known`` ones; -1 for others."""
    at = np.minimum(np.searchsorted(known, term), len(known) - 1)
    return np.where(known[at] == term, at, -1)


def alike(vectors: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Groups of ``BLOCK`` similar vectors: halves along the direction in which they differ most, halved again."""
    if len(members) <= BLOCK:
        return [members]
    apart = vectors[members] - vectors[members].mean(axis=0)
    along = np.random.default_rng(len(members)).normal(size=vectors.shape[1]).astype(np.float32)
    for _ in range(8):
        along = apart.T @ (apart @ along)
        along /= np.linalg.norm(along) + np.float32(1e-30)
    members = members[np.argsort(apart @ along, kind="stable")]
    half = -(-len(members) // 2 // BLOCK) * BLOCK
    return alike(vectors, members[:half]) + alike(vectors, members[half:])


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, in term-wise lists and in blocks of ``BLOCK`` similar examples.

    ``example``, ``term`` and ``value`` have one entry for each example and each
    of its terms. Of a term that many examples have, each block stores a row
    with a place for each of its examples, and the greatest value.
    """

    example: InitVar[np.ndarray]
    term: InitVar[np.ndarray]
    value: InitVar[np.ndarray]
    n_terms: InitVar[int]
    toxic: np.ndarray
    weight: np.ndarray
    ids: np.ndarray

    def __post_init__(self, example: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int):
        size, blocks = len(self.ids), -(-len(self.ids) // BLOCK)
        common = np.bincount(term, minlength=n_terms) * COMMON >= size
        self.row = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        often = common[term]
        rows = np.zeros((blocks * BLOCK, int(common.sum())), np.float32)
        rows[example[often], self.row[term[often]]] = value[often]
        # Which example stands at each place of the blocks, and the other way round.
        self.member = np.concatenate([*alike(rows, np.arange(size)), np.arange(size, len(rows))])
        self.place = np.argsort(self.member)
        self.rows = np.ascontiguousarray(rows[self.member].reshape(blocks, BLOCK, -1).transpose(0, 2, 1))
        # Rounded up, so that rounding never hides a nearer example.
        self.greatest = np.ascontiguousarray(self.rows.max(axis=2, initial=0).T) * np.float32(1 + 1e-5)
        order = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))
        # Short numbers, as every executor stores them.
        self.listed = self.place[example[order]].astype(np.min_scalar_type(len(rows)))
        self.listed_value = value[order].astype(np.float32)

    def nearest(self, ends: np.ndarray, term: np.ndarray, value: np.ndarray, k: int, without: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples with the highest cosine above 0, and their cosines.

        Text ``i`` has the terms from ``ends[i]`` to ``ends[i + 1]``. It is not
        compared with the example ``without[i]``.
        """
        found = []
        for start in range(0, len(ends) - 1, TOGETHER):
            some = slice(start, start + TOGETHER)
            found += self._nearest(ends[start : start + TOGETHER + 1], term, value, k, None if without is None else without[some])
        return found

    def _nearest(self, ends, term, value, k, without) -> list[tuple[np.ndarray, np.ndarray]]:
        texts = len(ends) - 1
        cosines = np.zeros((texts, len(self.rows), BLOCK), np.float32)
        asked = np.zeros((texts, self.rows.shape[1]), np.float32)
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            sizes = self.lists[term[a:b] + 1] - self.lists[term[a:b]]
            entry = ranges(self.lists[term[a:b]], sizes)
            cosines[i].flat = np.bincount(self.listed[entry], np.repeat(value[a:b], sizes) * self.listed_value[entry], cosines[i].size)
            row = self.row[term[a:b]]
            asked[i, row[row >= 0]] = value[a:b][row >= 0]
        if without is not None:
            out = np.flatnonzero(without >= 0)
            cosines.reshape(texts, -1)[out, self.place[without[out]]] = -np.inf
        # So far only rare terms are summed up. What the common ones add to a block is bounded.
        bound = cosines.max(axis=2) + asked @ self.greatest
        best = bound.argmax(axis=1)
        for block in np.unique(best):
            cosines[best == block, block] += asked[best == block] @ self.rows[block]
        # The most promising block shows how near the others must come.
        least = np.partition(cosines[np.arange(texts), best], -k, axis=1)[:, -k] if k <= BLOCK else np.zeros(texts)
        least = np.maximum(least, 0)
        near = bound >= least[:, None]
        near[np.arange(texts), best] = False
        for block in np.flatnonzero(near.any(axis=0)):
            those = np.flatnonzero(near[:, block])
            cosines[those, block] += asked[those] @ self.rows[block]
        return [self._highest(row, at_least, k) for row, at_least in zip(cosines.reshape(texts, -1), least)]

    def _highest(self, cosines: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero((cosines >= least) & (cosines > 0))
        if len(found) > k:
            found = found[cosines[found] >= np.partition(cosines[found], -k)[-k]]
        found = found[np.lexsort((self.member[found], -cosines[found]))[:k]]
        return self.member[found], cosines[found].astype(float)

    def vote(self, near: tuple[np.ndarray, np.ndarray], prior: float) -> float:
        """The toxic share of the votes; ``prior`` counts as a weak vote."""
        votes = near[1] * self.weight[near[0]]
        return float((votes @ self.toxic[near[0]] + prior * WEAK_VOTE) / (votes.sum() + WEAK_VOTE))


@dataclass
class ToxicityModel:
    index: ExampleIndex
    # The sorted terms of all examples.
    terms: np.ndarray
    # By place; the last is that of terms that no example has.
    term_weights: np.ndarray
    k: int
    # The score of a text without any term of the examples.
    prior: float
    votes: np.ndarray
    rates: np.ndarray

    def score(self, texts: pa.Array) -> list[dict]:
        """Each text's calibrated score and the ids of the examples it rests on."""
        text, code, n, hashed = counted_terms(texts)
        place = places(self.terms, hashed)[code]
        value = (1 + np.log(n)) * self.term_weights[place]
        value /= np.sqrt(np.bincount(text, value**2, len(texts)))[text]
        known = place >= 0
        ends = np.searchsorted(text[known], np.arange(len(texts) + 1))
        found = self.index.nearest(ends, place[known], value[known], self.k)
        votes = np.array([self.index.vote(near, self.prior) for near in found])
        rates = np.where(np.diff(ends) > 0, np.interp(votes, self.votes, self.rates), self.prior)
        return [{"score": score, "examples": self.index.ids[near[0]].tolist()} for score, near in zip(rates.tolist(), found)]


def calibrate(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from votes to the observed rate of toxic examples."""
    order = np.argsort(votes, kind="stable")
    parts = [p for p in np.array_split(order, max(10, len(order) // 40)) if len(p)]
    at = np.array([np.average(votes[p], weights=weight[p]) for p in parts])
    rate = np.array([np.average(toxic[p], weights=weight[p]) for p in parts])
    return np.concatenate([[0.0], at, [1.0]]), np.maximum.accumulate(np.concatenate([[0.0], rate, [rate[-1]]]))


def labelled_examples(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``doc_id, toxic, text`` of up to ``most`` toxic and ``most`` clean documents, without copies and near copies."""
    labels = labels.select(F.col("doc_id").alias("_labelled"), "toxic").filter("toxic in (0, 1)")
    by_chance = (F.xxhash64("_labelled"), "_labelled")
    sample = labels.filter("toxic = 1").orderBy(*by_chance).limit(most).union(labels.filter("toxic = 0").orderBy(*by_chance).limit(most))
    mark = F.arrow_udf(lambda texts: pa.array([signature(t.as_py()) for t in texts], pa.int64()), "long")
    # At most twice ``most`` short rows.
    found = documents.select("doc_id", "text").filter(F.length("text") <= LONGEST_EXAMPLE).join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
    found = found.select("doc_id", "toxic", "text", mark("text").alias("mark"))
    return found.groupBy("mark").agg(F.min_by(F.struct("doc_id", "toxic", "text"), "doc_id").alias("one")).select("one.*").checkpoint()


def learn(documents: DataFrame, labels: DataFrame, most_examples: int = 3000, k: int = 15) -> Mapped | None:
    """Fit a :class:`ToxicityModel` on a sample of ``labels(doc_id, toxic)``; null without toxic examples."""
    work_root(documents.sparkSession)
    examples = labelled_examples(documents, labels, most_examples)
    shares = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    taken = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not taken.get(1):
        return None

    @F.arrow_udf("array<struct<term long, n int>>")
    def counted(texts: pa.Array) -> pa.Array:
        found = []
        for some in portions(texts):
            text, code, n, hashed = counted_terms(some)
            held = pa.StructArray.from_arrays([pa.array(hashed.view(np.int64)[code]), pa.array(n.astype(np.int32))], names=["term", "n"])
            found.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(some) + 1)), pa.int32()), held))
        return pa.concat_arrays(found)

    # A bounded number of texts of bounded length.
    rows = examples.select("doc_id", "toxic", counted.asNondeterministic()("text").alias("terms")).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow().combine_chunks()
    toxic, ids = rows["toxic"].to_numpy().astype(int), rows["doc_id"].to_numpy()
    example = np.repeat(np.arange(len(toxic)), pc.list_value_length(rows["terms"]).to_numpy())
    if not len(example):
        return None
    held = pc.list_flatten(rows["terms"])
    known, term = np.unique(pc.struct_field(held, "term").to_numpy().view(np.uint64), return_inverse=True)
    n = pc.struct_field(held, "n").to_numpy()
    del rows
    held = np.stack([np.bincount(term[toxic[example] == side], minlength=len(known)) for side in (0, 1)])
    weights = term_weights(document_frequencies(documents, known), held, taken.get(0, 0), taken[1])
    weight = np.where(toxic == 1, shares[1] / taken[1], shares.get(0, 0) / max(1, taken.get(0, 0)))
    return Mapped(documents.sparkSession, fit(example, term, n, known, weights, toxic, weight, ids, k))


def fit(example, term, n, known, weights, toxic, weight, ids, k: int) -> ToxicityModel:
    """The model of examples that hold ``term`` ``n`` times each."""
    prior = float(np.average(toxic, weights=weight))
    value = (1 + np.log(n)) * weights[term]
    value /= np.sqrt(np.bincount(example, value**2, len(toxic)))[example]
    index = ExampleIndex(example, term, value, len(known), toxic, weight, ids)
    ends = np.searchsorted(example, np.arange(len(toxic) + 1))
    votes = np.array([index.vote(near, prior) for near in index.nearest(ends, term, value, k, np.arange(len(toxic)))])
    return ToxicityModel(index, known, weights, k, prior, *calibrate(votes, toxic, weight))


def document_frequencies(documents: DataFrame, known: np.ndarray) -> np.ndarray:
    """In how many of all documents each term stands, by place; the last number is that of all documents."""

    def count(batches):
        found = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for texts in portions(batch["text"]):
                _, code, _, hashed = counted_terms(texts)
                place = places(known, hashed)
                np.add.at(found, place[place >= 0], np.bincount(code, minlength=len(hashed))[place >= 0])
                found[-1] += len(texts)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"place": at, "n": found[at]})

    rows = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(known) + 1)
    total[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return total


def term_weights(frequencies: np.ndarray, held: np.ndarray, clean: int, toxic: int) -> np.ndarray:
    """Each term's inverse document frequency times its evidence; the last is for terms that no example has.

    The evidence is the difference of the log odds in toxic and clean
    examples, in standard errors. A term that no example has counts as one of
    a single document without evidence.
    """
    idf = np.log(1 + frequencies[-1] / np.maximum(1, np.append(frequencies[:-1], 1)))
    odds = np.log((held[1] + 0.5) / (toxic - held[1] + 0.5)) - np.log((held[0] + 0.5) / (clean - held[0] + 0.5))
    error = np.sqrt(sum(1 / (h + 0.5) + 1 / (size - h + 0.5) for h, size in zip(held, (clean, toxic))))
    return idf * (LEAST_WEIGHT + np.append(np.abs(odds) / error, 0))


def toxicity(text: Column, model: Mapped | None) -> Column:
    """``struct<score double, examples array<long>>`` for each text: from 0 to 1, and the labelled documents behind it.

    A null or empty text, and one without any term of the examples, gets
    the rate of toxic documents and no examples; without a model the
    score is 0.
    """
    kind = pa.struct([("score", pa.float64()), ("examples", pa.list_(pa.int64()))])

    @F.arrow_udf("score double, examples array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array([{"score": 0.0, "examples": []}] * len(texts), kind)
        learned = model.get()
        return pa.array([row for some in portions(texts) for row in learned.score(some)], kind)

    return scored(text)
