"""Word search, language prediction and resampling, each against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradecredit.llm import lexical_search
from tradecredit.llm.language_id import language, learn_languages
from tradecredit.llm.lexical_search import search_texts
from tradecredit.llm.resampling import resample
from tradecredit.llm.span_crc import span_crc32

TEXTS = "doc_id long, text string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Texts of invented words, some common and some rare, with odd rows among them."""
    chance = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "Mé", "nu", "42") for b in ("ri", "so", "ta", "ß", "XY", "7")]
    rows = [(i, chance.choice([" ", ", ", "-"]).join(chance.choices(vocabulary, [1 / (j + 1) for j in range(30)], k=chance.randint(1, 60)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "... !"), (n + 3, rows[0][1]), (n + 4, "kari " * 5000), (n + 4, "kari " * 5000)]


def test_span_checksums_equal_zlib():
    data = np.random.default_rng(3).integers(0, 256, 9000, dtype=np.uint8)
    starts = np.array([0, 5, 6, 7, 100, 900, 8999])
    sizes = np.array([1, 63, 64, 65, 128, 8000, 1])
    assert span_crc32(data, starts, sizes).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]


def plain_search(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(i, Counter(word.findall(lower(t)))) for i, t in documents]
    n, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n // total
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in word.findall(lower(text)) if t in bag)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("entries", [1 << 18, 300])
def test_search_equals_a_plain_scan(spark, monkeypatch, entries):
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
    documents = made_up_texts(1, 400)
    items = [(1, "kari LOSO 42ß ka"), (2, "Méta méta nuri 427 loß"), (3, "kari kari"), (4, "absent"), (5, None), (6, ""), (7, documents[3][1])]
    found = search_texts(spark.createDataFrame(documents, TEXTS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == plain_search(documents, items, 10)


def test_search_of_or_for_nothing(spark):
    some, none = spark.createDataFrame([(1, "a word")], TEXTS), spark.createDataFrame([], TEXTS)
    assert search_texts(none, some.toDF("item_id", "text")).count() == 0
    assert search_texts(some, none.toDF("item_id", "text")).count() == 0
    named_alike = some.withColumns({"rank": F.lit(1), "score": F.lit("x"), "item_id": F.lit(9)})
    assert [(r.item_id, r.doc_id) for r in search_texts(named_alike, some.toDF("item_id", "text")).collect()] == [(1, 1)]


def test_languages_of_unseen_texts(spark):
    """Made-up languages that share some syllables."""
    chance = random.Random(5)
    syllables = {"aa": ["ka", "ri", "to", "men"], "bb": ["ka", "shu", "pel", "men"], "cc": ["жи", "ра", "мен", "то"]}
    rows = [(i, " ".join("".join(chance.choices(syllables[x], k=3)) for _ in range(30)), x) for i, x in enumerate(random.Random(6).choices(list(syllables), k=600))]
    filters = learn_languages(spark.createDataFrame(rows[:300] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    found = spark.createDataFrame(rows[300:], "doc_id long, text string, lang string").select("lang", language(F.col("text"), filters).alias("f")).collect()
    assert sum(r.lang == r.f.language for r in found) >= 0.98 * len(found)
    assert all(0 <= r.f.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ...!"), (4, "karito " * 200_000)], TEXTS)
    assert [r.f.language for r in odd.orderBy("doc_id").select(language(F.col("text"), filters).alias("f")).collect()] == ["und", "und", "und", "aa"]


def test_languages_without_examples(spark):
    rows = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert learn_languages(rows) is None
    assert rows.select(language(F.col("text"), None).alias("f")).first().f.language == "und"


def plain_resample(documents: list[tuple], target: list[str]) -> list[tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    held = [(i, *features(t)) for i, t in documents]
    s, t = Counter(f for _, _, fs in held for f in fs), Counter(f for x in target for f in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, fs in held:
        weight = sum(map(gain, fs)) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = [(r[0], r[2], r[3], r[4], rank) for rank, r in enumerate(long[: 25 * len(long) // 100], 1)]
    left = long[len(drawn) :] + [r for r in rows if r[1] < 20]
    return sorted(drawn + [(r[0], r[2], r[3], r[4], None) for r in left], key=str)


def test_resampling_equals_a_plain_computation(spark):
    documents, target = made_up_texts(2, 300), ["lori loso lota", None, "kari, loXY"]
    found = resample(spark.createDataFrame(documents, TEXTS).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_resample(documents, target)


def test_resampling_without_rows_or_ids(spark):
    none = spark.createDataFrame([], TEXTS)
    assert resample(none, none).count() == 0
    found = resample(spark.createDataFrame([(None, "a b c " * 9), (1, "d e " * 20)], TEXTS), none, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2]
