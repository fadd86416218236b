"""Ranked search for words, exact, over posting lists cut into blocks of similar documents.

Documents become vectors over the words that are asked for. A task indexes a
few thousand at a time. There each word's list of documents is cut into blocks of
similar ones, and a block keeps the greatest value of every word in it. A
query's sum over these values bounds all scores in the block, so the block is
left out only if that bound is below the scores already found.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecredit.llm.span_crc import ranges
from tradecredit.session import work_root

# ASCII digits and letters, the latter in lower case, and all that is not ASCII; the rest parts words.
_WORDS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
# Words of queries that are searched for at once.
QUERY_TERMS = 1 << 16
# Vector entries of the documents that are indexed together, and of the block summaries that are kept.
INDEX_ENTRIES = 1 << 18
SUMMARY_ENTRIES = 1 << 23
# A list has up to so many blocks, of about so many documents or more.
BLOCKS, BLOCK = 64, 32
# Documents are compared in so many dimensions to find similar ones.
DIMENSIONS = 16
# How far a document's length counts, in hundredths.
LENGTH_SHARE = 75


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class BlockIndex:
    """Some documents as vectors, by document and by term. Entries are sorted by document; values are 0 or more."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.term, self.value = ids, sizes, term, value
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(term, kind="stable")
        self.documents = np.repeat(np.arange(len(ids)), sizes)[order]
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.greatest, term, value)
        # Signs by chance keep angles between vectors, about.
        signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (n_terms, DIMENSIONS))
        sums = np.zeros((len(ids), DIMENSIONS), np.float32)
        for i in range(DIMENSIONS):
            sums[:, i] = np.add.reduceat(signs[term, i] * value.astype(np.float32), self.starts)
        self.place = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        self.kept: dict[int, tuple] = {}
        self.held = 0

    def entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of some documents, and where each one's begin."""
        sizes = self.sizes[documents]
        return ranges(self.starts[documents], sizes), np.cumsum(sizes) - sizes

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents with their blocks, and the blocks' summaries: terms, greatest values, where each begins."""
        if term in self.kept:
            return self.kept[term]
        listed = self.documents[self.lists[term] : self.lists[term + 1]]
        # Every document joins the most similar of some that stand for the list.
        centres = self.place[listed[:: max(BLOCK, -(-len(listed) // BLOCKS))]]
        block = (self.place[listed] @ centres.T).argmax(axis=1)
        at, _ = self.entries(listed)
        table = np.zeros((len(centres), len(self.greatest)), np.int64)
        np.maximum.at(table.ravel(), np.repeat(block * len(self.greatest), self.sizes[listed]) + self.term[at], self.value[at])
        # At least 1 for the list's own term, so that every block has an entry.
        table[:, term] = np.maximum(table[:, term], 1)
        place = np.flatnonzero(table)
        found = listed, block, place % len(self.greatest), table.ravel()[place], np.searchsorted(place, np.arange(len(centres)) * len(self.greatest))
        if self.held > SUMMARY_ENTRIES:
            self.kept, self.held = {}, 0
        self.kept[term] = found
        self.held += len(place)
        return found

    def search(self, asked: np.ndarray, times: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best(ids, scores)`` with this index's documents for a query that has each of ``asked`` so many ``times``."""
        query = np.zeros(len(self.greatest), np.int64)
        query[asked] = times
        most = self.greatest[asked] * times
        order = np.argsort(-most, kind="stable")
        asked, most = asked[order], most[order]
        # Documents not met before a term have at most what it and the later ones add.
        left = np.cumsum(most[::-1])[::-1]
        met = np.zeros(len(self.ids), bool)
        for term, rest in zip(asked.tolist(), left.tolist()):
            least = best[1][-1] if len(best[0]) == k else 1
            if rest < least:
                break
            listed, block, summary, greatest, begins = self.blocks(term)
            bounds = np.add.reduceat(query[summary] * greatest, begins)
            ranked, begin, end = np.argsort(-bounds, kind="stable"), 0, 1
            while begin < len(ranked) and bounds[ranked[begin]] >= least:
                chosen = np.zeros(len(ranked), bool)
                chosen[ranked[begin:end]] = True
                documents = listed[chosen[block]]
                documents = documents[~met[documents]]
                met[documents] = True
                if len(documents):
                    at, starts = self.entries(documents)
                    best = top(np.append(best[0], self.ids[documents]), np.append(best[1], np.add.reduceat(query[self.term[at]] * self.value[at], starts)), k)
                    least = best[1][-1] if len(best[0]) == k else 1
                begin, end = end, 2 * end + 1
        return best


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, ties to the smaller id."""
    some = scores > 0
    ids, scores = ids[some], scores[some]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_texts(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each of ``queries(item_id, text)`` best: ``item_id, rank, doc_id, score``.

    Words that few of the ``documents(doc_id, text)`` have weigh more, repeats in a document
    count less each time, and long documents need more of them. Only scores
    above 0 are returned, so a query without words, or whose words no document
    has, has no rows. Null and empty texts have no words. Rows without a
    ``doc_id`` or ``item_id`` count in the statistics but are never found or
    asked for. Repeated document rows are found each for itself; repeated
    queries are answered once for each ``item_id``, with their words together.
    """
    spark = documents.sparkSession
    work_root(spark)
    split = F.arrow_udf(lambda texts: pa.array([terms(t.as_py()) for t in texts], pa.list_(pa.binary())), "array<binary>")
    asked = queries.filter("item_id is not null").select("item_id", F.explode(split(F.col("text").cast("binary"))).alias("term"))
    asked = asked.groupBy("item_id", "term").agg(F.count("*").alias("times")).checkpoint()
    # Whole queries, so many at once that their words fit into a task.
    parts = max(1, -(-asked.count() // QUERY_TERMS))
    found = None
    for part in range(parts):
        some = search_some(documents, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k)
        found = some if found is None else found.union(some)
    return found


def search_some(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """As :func:`search_texts`, for a bounded number of ``asked(item_id, term, times)``."""
    rows = asked.orderBy("item_id", "term").toArrow().combine_chunks()
    coded = rows["term"].combine_chunks().dictionary_encode()
    coded = coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded
    wanted, names = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    places = {t: i for i, t in enumerate(names)}

    def count(batches):
        for batch in batches:
            sizes, held = [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                sizes.append(len(words))
                held.append({places[w]: n for w, n in Counter(words).items() if w in places})
            offsets = np.cumsum([0, *map(len, held)])
            entries = (
                pa.array(np.fromiter((t for h in held for t in h), np.int32, offsets[-1])),
                pa.array(np.fromiter((n for h in held for n in h.values()), np.int64, offsets[-1])),
            )
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), e) for e in entries]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "size", "terms", "counts"])

    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    vectors = read.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<long>").checkpoint()
    n, total = vectors.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    frequency = np.zeros(len(names), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more than the queries' words
        frequency[row.term] = row["count"]
    weight = np.floor(1000 * np.log((2 * n + 2) / (2 * frequency + 1))).astype(np.int64)
    kind = rows.schema.field("item_id").type
    items, firsts = np.unique(np.asarray(rows["item_id"].to_pylist()), return_index=True) if len(rows) else (np.empty(0), np.empty(0, int))
    ends, times = np.append(firsts[1:], len(wanted)), rows["times"].to_numpy()

    def answer(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        held, entries = [], 0

        def search():
            sizes = np.concatenate([h[1] for h in held])
            index = BlockIndex(np.concatenate([h[0] for h in held]), sizes, *(np.concatenate([h[i] for h in held]) for i in (2, 3)), len(names))
            for i, (a, b) in enumerate(zip(firsts, ends)):
                best[i] = index.search(wanted[a:b], times[a:b], k, best[i])
            held.clear()

        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch["terms"]), 0))
            step = 2048
            for some in (batch.slice(i, step) for i in range(0, len(batch), step)):
                sizes = pc.list_value_length(some["terms"]).to_numpy().astype(np.int64)
                term, tf = some["terms"].flatten().to_numpy(), some["counts"].flatten().to_numpy()
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * some["size"].to_numpy() * n // total
                value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes)))
                held.append((some["doc_id"].to_numpy(), sizes, term, value))
                entries += len(term)
                if entries >= INDEX_ENTRIES:
                    search()
                    entries = 0
        if held:
            search()
        sizes = [len(b[0]) for b in best]
        columns = [pa.array(np.repeat(items, sizes), kind), *(pa.array(np.concatenate([b[i] for b in best] or [[]]), pa.int64()) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    item = asked.schema["item_id"].dataType.simpleString()
    near = vectors.filter("doc_id is not null").mapInArrow(answer, f"item_id {item}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
