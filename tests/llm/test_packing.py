"""Packing against an exact round trip."""

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tradecredit.llm.cutting_stock import plan_bins
from tradecredit.llm.packing import WordTokens, pack, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd characters and sequences.
ODD = [None, "", " \n", "It's. 'S x.'s (a) !.a a!. <|endoftext|>, <|EndOfText|>", "é».a «x» ÀÉ,b a\x1cb a\x85b a　b", "é ſS K İ ΑΣ ½²1a2", "😀.a_b--d …x", "''s 'll'LL"]


def test_word_cache_gives_the_tokenizers_own_ids(spark, data_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    tokenizer, cached = Tokenizer.from_file(PATH), WordTokens(PATH)
    for text in texts:
        ids = np.frombuffer(cached.ids((text or "").encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_texts_tokenized_together_keep_their_own_ids():
    texts = [*ODD, "<|endoftext|>" * 3 + "a.b", "<|endoftext|>", "x.y", *ODD[::-1]]
    ids, sizes = WordTokens(PATH).all_ids(pa.array([t and t.encode() for t in texts], pa.binary()))
    tokenizer = Tokenizer.from_file(PATH)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes))[:-1]] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_tokenizing_many_words_keeps_none_of_them():
    tokens = WordTokens(PATH)
    tracemalloc.start()
    for part in range(4):
        tokens.ids(" ".join(f"{part}x{i}" for i in range(20_000)).encode())
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 500_000


@pytest.mark.parametrize("n", [0, 1, 50, 20_000])
def test_plan_holds_exactly_the_demand(n):
    lengths = np.random.default_rng(n).integers(1, 65, n)
    demand = np.bincount(lengths, minlength=129)[1:]
    held, bins = np.zeros(129, int), 0
    for times, items in plan_bins(demand):
        assert times > 0 and sum(k * v for k, v in items.items()) <= 128
        bins += times
        for k, v in items.items():
            held[k] += times * v
    assert (held[1:] == demand).all()
    assert bins <= np.ceil(lengths.sum() / 128) * 1.01 + 2


def test_sequences_hold_every_token_once(spark, data_dir):
    own = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    rows = [(r.doc_id, r.text, "x") for r in own] + [(10_000 + i, t, None) for i, t in enumerate([*ODD, "long word " * 20_000])]
    rows += [rows[3]] * 3
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string, sequence_id string"), PATH)
    got = pack(pieces.selectExpr("*", "'x' AS offset", "'own' AS _note")).collect()
    assert {r["_note"] for r in got} == {"own"}
    tokenizer = Tokenizer.from_file(PATH)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    for doc_id, text, _ in rows[:-3]:
        pieces = sorted(documents[doc_id], key=lambda r: r.start)[:: 4 if doc_id == rows[3][0] else 1]
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    padded = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert total <= 2048 and {r.padded_length for r in pieces} == {total if total.bit_count() == 1 else 2048}
        padded += pieces[0].padded_length - total
    assert padded < 0.01 * sum(r.length for r in got)


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH)).count() == 0
