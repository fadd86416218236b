"""Drawing documents that read like a target collection.

Documents and target texts are bags of word runs, hashed into buckets. A
bucket's gain is the log of how much more frequent it is in the target, and a
document's weight is the mean gain of its runs. A random number per document,
fixed by its id, is added, and the highest sums are drawn. That samples
documents in proportion to their weight, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecredit.llm.span_crc import span_crc32
from tradecredit.session import work_root

# Digits, letters and all that is not ASCII stand for themselves, the rest for 0.
_KEEP = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 0 for b in range(256))
# Texts are worked on together up to so many bytes, and runs of words likewise.
TEXT_BYTES = 1 << 20
RUN_BYTES = 1 << 20


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts in one row, each followed by one space: bytes, starts, sizes, and the text of each."""
    raw = np.frombuffer((b"\0".join(texts) + b"\0").translate(_KEEP), np.uint8)
    inside = np.concatenate(([False], raw != 0))
    first, last = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    row = raw[inside[1:] | inside[:-1]]
    row = np.where(row == 0, np.uint8(32), row)
    sizes = last - first
    ends = np.cumsum([len(t) + 1 for t in texts])
    return row, np.cumsum(sizes + 1) - sizes - 1, sizes, np.searchsorted(ends, first, side="right")


def run_buckets(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket and the text of each run of 1 to ``longest`` words, in parts of bounded size."""
    row, starts, sizes, text = words(texts)
    for n in range(longest):
        at = np.flatnonzero(text[n:] == text[: len(text) - n])
        size = starts[at + n] + sizes[at + n] - starts[at]
        part = np.cumsum(size) // RUN_BYTES
        for cut in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            yield span_crc32(row, starts[at[cut]], size[cut]).astype(np.int64) % buckets, text[at[cut]]


def slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in a row with up to ``TEXT_BYTES`` together, or one longer text; a null is empty."""
    held, size = [], 0
    for text in texts:
        text = text.as_py() or b""
        if held and size + len(text) > TEXT_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of ``texts(text)`` fall into each bucket."""

    def count(batches):
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in slices(batch["text"]):
                for bucket, _ in run_buckets(some, longest, buckets):
                    found += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(found), "n": found[found > 0]})

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    rows = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, each bucket counted once more."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([floor(1000 * log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the ``documents(doc_id, text)`` with ``least_words`` or more, to resemble ``target(text)``.

    Returns ``doc_id, n_features, weight, score, rank`` for every document;
    ``rank`` counts the drawn ones from 1 and is null for the others. Equal
    scores go by ``doc_id``. A null or empty text has no words and weight 0. A
    null ``doc_id`` counts as an empty one in the random number and comes
    first among equals. Repeated rows are drawn each for itself. Without target texts the
    documents with the rarest runs weigh most. An empty table gives an empty
    result.
    """
    work_root(documents.sparkSession)
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for some in slices(texts):
            runs, total = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
            for bucket, text in run_buckets(some, longest, buckets):
                runs += np.bincount(text, minlength=len(some))
                # Whole numbers far below 2**53, so the sums are exact.
                total += np.bincount(text, gain[bucket], len(some)).astype(np.int64)
            parts.append((np.bincount(words(some)[3], minlength=len(some)), runs, total // np.maximum(runs, 1)))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    weigh = weigh.asNondeterministic()  # so that it runs once, not once for each field
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = documents.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).checkpoint()

    # Sorted over all partitions: a row's number is its place in its partition plus the rows before that.
    order = (F.col("n_words") < least_words, F.desc("score"), F.col("doc_id"))
    ranked = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = {r.part: r for r in ranked.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= least_words).alias("long")).collect()}
    before, offsets = 0, []
    for at in sorted(sizes):
        offsets.append((at, before))
        before += sizes[at].n
    drawn = percent * sum(r.long for r in sizes.values()) // 100
    # One row for each partition.
    offsets = F.broadcast(documents.sparkSession.createDataFrame(offsets, "_part long, _before long"))
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    ranked = ranked.join(offsets, part == F.col("_part"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
