"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints
that differ in few bits must agree in at least one of a few bands, so each
band of a fingerprint assigns it to a cell in which its partners also lie.
In a cell the fingerprints are sorted by Gray rank with the band in front,
which puts similar bit patterns side by side. An index over that order keeps
in each node the bits that all fingerprints below it share. A search walks
down, adds up the differences to the shared bits and drops a node with all
that lies below it once they exceed the limit.

Copies share a fingerprint and are linked once. A cell that holds too many
fingerprints is split into parts, and every pair of parts is searched.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.operators.components import component_ids
from tradecredit.session import work_root

FAN_OUT = 8
# Fingerprints in a cell, on average; parts of split cells hold up to four times as many.
CELL_ROWS = 8192


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = [b" ".join(w) for w in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in joined), "<u8", len(joined))
    counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Fewer words than a shingle count as one shingle; a null text
    or one without words gets fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, most: int, band: int):
    """Yield arrays of position pairs whose codes differ in at most ``most`` bits and agree in the first ``band``.

    ``codes`` must be in Gray order. Each level of the index holds the shared
    bits of ``FAN_OUT`` nodes of the level below: a mask and their values.
    """
    first_bits = np.uint64(((1 << band) - 1) << (64 - band))
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, codes)]
    while len(levels[-1][0]) > FAN_OUT:
        starts = np.arange(0, len(levels[-1][0]), FAN_OUT)
        ones = np.bitwise_and.reduceat(levels[-1][1], starts)
        some = np.bitwise_or.reduceat(levels[-1][2], starts)
        levels.append((ones | ~some, ones, some))
    for begin in range(0, len(codes), 512):
        query = np.repeat(np.arange(begin, min(begin + 512, len(codes))), len(levels[-1][0]))
        node = np.tile(np.arange(len(levels[-1][0])), min(512, len(codes) - begin))
        differing, known = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, ones, _ = levels[depth]
            apart = (codes[query] ^ ones[node]) & mask[node]
            # Bits that the parent shares too are counted already.
            differing = differing + np.bitwise_count(apart & ~known)
            keep = (differing <= most) & (apart & first_bits == 0)
            query, node, differing, known = query[keep], node[keep], differing[keep], mask[node[keep]]
            if depth:
                below = len(levels[depth - 1][0])
                query, differing, known = (np.repeat(x, FAN_OUT) for x in (query, differing, known))
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                real = node < below
                query, node, differing, known = query[real], node[real], differing[real], known[real]
        once = node < query
        yield query[once], node[once]


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the pairs ``(a, b)`` link; a group's root is its smallest position."""
    while len(a):
        low = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        open_ = roots[a] != roots[b]
        a, b = a[open_], b[open_]
    return roots


def near_duplicates(documents: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` bits.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached, itself included; one row for each
    row of ``documents``. A null ``doc_id`` never names a group, so
    ``component_id`` is null only where no document of the group has an id.
    Documents without words have fingerprint 0 and are linked like any other.
    An empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    work_root(documents.sparkSession)
    prints = documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    groups = fingerprint_groups(prints, most_bits)
    named = groups.join(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``, without an id only if none has one.

    Different texts under one ``doc_id`` are documents of their own.
    """
    work_root(documents.sparkSession)
    prints = documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    order = F.struct(F.col("first_id").isNull(), "first_id", F.col("fingerprint").alias("_print"))
    first = fingerprint_groups(prints, most_bits).groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.first_id").alias("_first"), "first._print")
    doc_id = F.col("doc_id").cast("long")
    named = documents.join(first.select("_first"), doc_id.eqNullSafe(F.col("_first")), "left_semi")
    repeated = prints.groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1").select("_id").checkpoint()
    if repeated.isEmpty():
        return named
    # Only the fingerprint tells which of the documents under one id is meant.
    is_repeated = doc_id.eqNullSafe(F.col("_id"))
    marked = named.join(repeated, is_repeated, "left_semi").withColumn("_fingerprint", fingerprint(F.col("text"), shingle))
    is_first = (F.col("_fingerprint") == F.col("_print")) & doc_id.eqNullSafe(F.col("_first"))
    chosen = marked.join(first, is_first, "left_semi").dropDuplicates(["_fingerprint"]).drop("_fingerprint")
    return named.join(repeated, is_repeated, "left_anti").union(chosen)


def fingerprint_groups(prints: DataFrame, most_bits: int) -> DataFrame:
    """``fingerprint, first_id, component`` of each distinct fingerprint in ``(doc_id, fingerprint)``.

    ``first_id`` is its smallest ``doc_id``, or null, and ``component`` the
    smallest fingerprint of its group.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    bands, width = most_bits + 1, 64 // (most_bits + 1)
    cells = max(1, ceil(distinct.count() / CELL_ROWS))
    code = F.col("fingerprint")
    # Each band in turn is rotated to the front; equal bands meet in one cell.
    turned = [
        F.struct(F.lit(i).alias("band"), F.shiftleft(code, i * width).bitwiseOR(F.shiftrightunsigned(code, 64 - i * width)).alias("code"))
        for i in range(bands)
    ]
    placed = distinct.select("fingerprint", F.explode(F.array(*turned)).alias("turned")).select("fingerprint", "turned.*")
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("band", F.shiftrightunsigned("code", 64 - width)), F.lit(cells)))
    large = placed.groupBy("band", "cell").count().filter(F.col("count") > 4 * CELL_ROWS).checkpoint()
    parts = F.lit(1)
    if not large.isEmpty():
        placed = placed.join(large, ["band", "cell"], "left")
        parts = F.ceil(F.coalesce("count", F.lit(1)) / (2 * CELL_ROWS)).cast("int")
    placed = placed.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("code"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.withColumn("other", other).select("fingerprint", "code", "band", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def links(group: pa.Table) -> pa.Table:
        ids, codes = group["fingerprint"].to_numpy(), group["code"].to_numpy().view(np.uint64)
        order = np.argsort(gray_rank(codes))
        ids, codes, roots = ids[order], codes[order], np.arange(len(ids))
        for a, b in close_pairs(codes, most_bits, width):
            roots = join_roots(roots, a, b)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    found = placed.groupBy("band", "cell", "low", "high").applyInArrow(links, "a long, b long")
    groups = component_ids(found)
    linked = distinct.join(groups, distinct.fingerprint == groups.node, "left")
    return linked.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
