"""Near-duplicate classes against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import minhash
from riskframe.llm.minhash import band_keys, least_agreement, minima, near_duplicates, packed_bits
from riskframe.llm.shingles import TokenSets

DOCS = "doc_id long, text string, set_id string"


def _shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def _classes(rows: list, size: int, percent: int) -> dict:
    sets = {k: _shingles(text, size) for k, text in rows}
    holders = defaultdict(list)
    for k, found in sets.items():
        for shingle in found:
            holders[shingle].append(k)
    pairs = {pair for held in holders.values() for pair in combinations(held, 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least, changed = {k: k for k in sets}, True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {k: (len(sets[k]), least[k], least[k] == k) for k in sets}


def _texts() -> list[str | None]:
    draw = np.random.default_rng(11)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(900)]
    out: list[str | None] = [None, "", " \n", "one", "ONE", "a b c d e", "a b c d e f", "A\tb c\nD e"]
    for size in (9, 15, 60, 200, 900):
        first = draw.choice(words, size).tolist()
        for changes in (0, 0, *[max(1, size // 70)] * 20, *[size // 40] * 20):
            copy = list(first)
            for place in draw.integers(0, size, changes):
                copy[place] = str(draw.choice(words))
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize(("size", "percent", "tile"), [(5, 85, 256), (1, 75, 7)])
def test_classes_equal_all_pairs_comparison(spark, monkeypatch, size, percent, tile):
    monkeypatch.setattr(minhash, "TILE_SETS", tile)
    rows = list(enumerate(_texts()))
    found = near_duplicates(spark.createDataFrame([(*row, "x") for row in rows], DOCS), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _classes(rows, size, percent)


def test_bits_estimate_the_similarity():
    draw = np.random.default_rng(3)
    for percent in (50, 80, 90):
        agreed = []
        for _ in range(60):
            tokens = np.unique(draw.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2))
            common = round(400 * 2 * percent / (100 + percent)) // 2 * 2
            first, second = tokens[:common + (400 - common) // 2], np.delete(tokens, np.s_[common:common + (400 - common) // 2])
            true = len(np.intersect1d(first, second)) / len(tokens)
            least = minima(TokenSets(np.concatenate([first, second]), np.array([0, len(first), len(first) + len(second)])))
            bits = packed_bits(least)
            same = ~(bits[:, 0] ^ bits[:, 1])
            equal = int(np.bitwise_count(same & (same >> np.uint64(1)) & np.uint64(minhash.ODD_BITS)).sum())
            assert equal == np.count_nonzero((least[:, 0] & 3) == (least[:, 1] & 3)) >= least_agreement(int(100 * true))
            assert np.array_equal(band_keys(least)[:, 0] == band_keys(least)[:, 1],
                                  (least[:, 0] == least[:, 1]).reshape(-1, minhash.BAND_ROWS).all(axis=1))
            agreed.append((equal / minhash.MINIMA - 0.25) / 0.75 - true)
        assert abs(np.mean(agreed)) < 0.02


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"t{k}" for k in range(50))
    docs = spark.createDataFrame([(None, text, ""), (None, text, ""), (7, text + " end", ""), (7, text + " end", ""),
                                  (7, "other words than those of the first", ""), (8, None, "")], DOCS)
    found = sorted((r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(7, False), (7, False), (7, True), (7, True), (7, True), (8, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="75 to 100"):
        near_duplicates(docs, percent=60)
