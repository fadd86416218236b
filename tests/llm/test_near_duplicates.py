"""SimHash groups against a comparison of all pairs of fingerprints."""

import numpy as np
import pytest
import xxhash

from tradecredit.llm import simhash
from tradecredit.operators.components import component_ids

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    ids, root = sorted(prints), {i: i for i in prints}
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("cell_rows", [8192, 8])
def test_groups_equal_full_comparison(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdeé"), 4))
    texts = [" ".join(word() for _ in range(rng.integers(1, 300))) for _ in range(60)]
    for base in range(0, 20, 2):
        for _ in range(6):
            words = texts[base].split()
            words[rng.integers(len(words))] = word()
            texts.append(" ".join(words))
    texts += [texts[0]] * 5 + [None, "", " \t\n", "One", "one", "ONE two", "long " * 50_000, "a b c\x0bd"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    root = groups(prints)
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert len(set(root.values())) < len(texts) - 20


def test_documents_without_an_id_or_with_a_shared_one_are_kept(spark):
    rng = np.random.default_rng(6)
    a, b, c, d, e = (" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (7, d), (None, e), (9, e), (8, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(a, 0), (b, 0), (c, 7), (d, 7), (e, 8)])
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0)] * 3 + [(0, 8)] + [(7, 7)] * 3 + [(8, 8), (9, 8)]


def test_texts_with_ids_of_their_own_are_fingerprinted_once(spark, capsys):
    docs = spark.createDataFrame([(1, "made up text"), (2, "made up text"), (3, "another one"), (None, "no id")], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs)
    kept.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "made up text"), (3, "another one"), (None, "no id")}


def test_close_pairs_are_complete():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 800, dtype=np.uint64) * np.uint64(2)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 800)).astype(np.uint64)
    codes = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[1] ^ flips[2], base ^ flips[0] ^ flips[1] ^ flips[2] ^ flips[3]]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = {(int(a), int(b)) for part in simhash.close_pairs(codes, 3, 16) for a, b in zip(*part)}
    apart = codes[:, None] ^ codes
    rows, columns = np.where((np.bitwise_count(apart) <= 3) & (apart >> np.uint64(48) == 0))
    assert got == {(int(a), int(b)) for a, b in zip(rows, columns) if a > b}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(200, i) for i in range(100, 150)] + [(7, 7)]
    got = {r.node: r.component for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in [*range(101, 150), 200]}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
