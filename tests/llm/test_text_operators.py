"""Text operators against plain Python versions, with null, empty, repeated and odd rows. All texts are made up."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import decontamination
from riskframe.llm.decontamination import contamination, remove_documents, remove_spans
from riskframe.llm.files import spread_files
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.ngram_join import ngram_classes
from riskframe.llm.packing import best_fit, improve, pack_documents
from riskframe.llm.set_signatures import signatures
from riskframe.llm.shingles import TokenSets
from riskframe.llm.token_shards import permute, read_token_shards, write_token_shards
from riskframe.llm.tokens import token_ids, vocabulary_path

DOCS = "doc_id long, text string, component_id string"


def _texts() -> list[str | None]:
    draw = np.random.default_rng(1)
    words = [f"w{k}é" if k % 7 == 0 else f"w{k}" for k in range(400)]
    out: list[str | None] = [None, "", "  \n", "one", "One", "a b c", "a b c d", "A\tb c\nD"]
    for size in (8, 14, 40, 60, 300):
        first = draw.choice(words, size).tolist()
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(first)
            for place in draw.integers(0, size, changes):
                copy[place] = str(draw.choice(words))
            out.append(" ".join(copy))
    return out


def _shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 75)])
def test_classes_equal_all_pairs_comparison(spark, size, percent):
    rows = [(k, text, "clash") for k, text in enumerate(_texts())]
    found = {r.doc_id: r for r in ngram_classes(spark.createDataFrame(rows, DOCS), size, percent).collect()}
    sets = {k: _shingles(text, size) for k, text, _ in rows}
    least = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                least[a] = least[b] = min(least[a], least[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {
        k: (len(sets[k]), least[k]) for k in sets}


def test_similar_sets_share_the_needed_signatures():
    draw = np.random.default_rng(2)
    for size in (4, 12, 41, 90, 700, 3000):
        first = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        changed = max(0, int(len(first) * 0.15 / 1.85) - 1)
        second = np.unique(np.concatenate([first[changed:], draw.integers(0, 1 << 63, changed, dtype=np.uint64)]))
        sets = TokenSets(np.concatenate([first, second]), np.array([0, len(first), len(first) + len(second)]))
        owner, found, needed = signatures(sets, 85)
        common = np.isin(found, np.intersect1d(found[owner == 0], found[owner == 1]))
        assert any((common & (owner == 0) & (needed == n)).sum() >= n for n in set(needed[owner == 0].tolist()))


def test_contamination_marks_windows_and_short_items(spark):
    passage = " ".join(f"t{k}" for k in range(12))
    items = spark.createDataFrame([(1, passage), (2, "Short item"), (3, None), (4, "...")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Before, {passage.upper()}; after", "x"), (2, "t0 t1 t2 t3 t4 t5 t6 t7 t8", "x"), (3, None, "x"),
        (4, "a short-item, SHORT ITEM", "x"), (5, "", "x"), (6, "clean words É", "x")], DOCS)
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, items).collect()}
    assert found == {1: (14, 12, ["1"]), 2: (9, 0, []), 3: (0, 0, []), 4: (5, 4, ["2"]), 5: (0, 0, []), 6: (3, 0, [])}
    assert {r.doc_id for r in remove_documents(docs, items).collect()} == {2, 3, 5, 6}
    assert {r.doc_id: r.text for r in remove_spans(docs, items).collect()}[1] == "Before, after"
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def _overlap(text: str | None, items: list, size: int) -> tuple[int, int, list[str]]:
    def words(value: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    own, hit, found = words(text), set(), set()
    for key, item in items:
        wanted = words(item)
        length = min(size, len(wanted))
        windows = {tuple(wanted[k:k + length]) for k in range(len(wanted) - length + 1)} if wanted else set()
        for k in range(len(own) - length + 1):
            if tuple(own[k:k + length]) in windows:
                hit |= set(range(k, k + length))
                found.add(str(key))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [2_000_000, 9])
def test_contamination_equals_a_search_word_by_word(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    draw = np.random.default_rng(12)
    source = draw.choice([f"w{k}é" for k in range(30)], 300).tolist()
    cut = [" ".join(source[a:a + n]) for a, n in zip(draw.integers(0, 280, 40), draw.integers(1, 25, 40))]
    shared = " ".join(source[:12])
    items = [*enumerate(cut[:15]), *((100 + k, f"{shared} i{k}") for k in range(30))]
    texts = [f"x, {a}! {b}" for a, b in zip(cut[10:], cut[::-1])] + [f"{shared.upper()} {shared}", None, ""]
    rows = [*enumerate(texts), (3, "another text under a repeated id"), (5, texts[5]), (5, texts[5])]
    found = contamination(spark.createDataFrame([(*row, "x") for row in rows], DOCS),
                          spark.createDataFrame(items, "item_id long, text string"), size=10).collect()
    assert sorted(tuple(r) for r in found) == sorted((k, *_overlap(text, items, 10)) for k, text in rows)


def test_packing_keeps_every_id_and_wastes_little(spark):
    rows = [(k, text, "x") for k, text in enumerate([None, "", "word " * 300, *_texts()])]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), capacity=64).collect()
    assert {k: sum(p.length for p in pieces if p.doc_id == k) for k, _, _ in rows} == {
        k: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for k, text, _ in rows}
    by_sequence: dict[int, list] = {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == np.cumsum([0, *(p.length for p in held[:-1])]).tolist()
        assert sum(p.length for p in held) <= 64
    assert pack_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 6, 3, 5, 5, 1])
    start = np.array([0, 1, 1, 0, 2, 3, 3])
    better = improve(lengths, start, 10)
    assert len(set(better.tolist())) == 3
    assert np.bincount(better, weights=lengths).max() <= 10
    assert len(set(best_fit(lengths, 10).tolist())) == 3


def test_token_ids_equal_the_tokenizer_library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for text in [*filter(None, _texts()), "<|endoftext|", "a  <|endoftext|><|endoftext|>\n\n",
                 "don't <|endoftext|> 日本   x", "  two  spaces\n\n "]:
        assert token_ids(text, vocabulary_path()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_very_long_white_space_is_encoded_whole(space):
    text = f"a b{space * 1_200_000}c"
    wanted = Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert token_ids(text, vocabulary_path()).tolist() == wanted


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(permute(np.arange(size), size, key=3).tolist()) == list(range(size))


def test_token_shards_round_trip(spark, tmp_path):
    rows = [(k, text, "x") for k, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).cache()
    records = read_token_shards(write_token_shards(docs, str(tmp_path), shards=4, length=32)).collect()
    assert sorted(r.position for r in records) == list(range(len(records)))
    stream = [k for r in sorted(records, key=lambda r: r.sequence) for k in r.ids]
    wanted = [k for r in docs.collect() for k in [*token_ids(r.text, vocabulary_path()).tolist(), 0]]
    assert stream == wanted
    assert write_token_shards(docs.limit(0), str(tmp_path), shards=2).count() == 0


def test_many_small_files_are_read_by_many_tasks(spark):
    files = spark.createDataFrame([(f"/archive/{k}",) for k in range(100)], "path string")
    assert spread_files(files).select(F.spark_partition_id()).distinct().count() > 20


def test_languages_are_learned_and_empty_texts_rejected(spark):
    draw = np.random.default_rng(4)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ção", "não", "lh", "que"]}
    rows = [(k, " ".join("".join(draw.choice(parts[lang], 2)) for _ in range(20)), lang)
            for k in range(200) for lang in parts]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    turned = fit_language_model(spark.createDataFrame(rows[::-1], "doc_id long, text string, lang string").repartition(5))
    assert all(np.array_equal(a, b) for a, b in zip(model, turned))
    odd = [(-1, None, None), (-2, "", None), (-3, "12 34", None), (-4, "thetion whthe ingwh", None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string, score string"),
                                                     model).collect()}
    assert [found[-k].lang_pred for k in (1, 2, 3, 4)] == ["und", "und", "und", "aa"]
    assert [found[-k].rejected for k in (1, 2, 3, 4)] == [True, True, True, False]


def test_texts_in_no_learned_language_are_rejected(spark):
    draw = np.random.default_rng(5)
    letters = {"aa": "aeioutnsr", "bb": "jkzwyqxup", "cc": "bcdfghlmv"}
    words = {lang: ["".join(draw.choice(list(chars), draw.integers(2, 8))) for _ in range(200)] for lang, chars in letters.items()}
    rows = [(" ".join(draw.choice(words[lang], draw.integers(5, 200))), lang) for _ in range(600) for lang in letters]
    table = spark.createDataFrame(rows, "text string, lang string")
    for left_out in letters:
        found = identify_languages(table, fit_language_model(table.where(F.col("lang") != left_out))).collect()
        rejected = {lang: np.mean([r.rejected for r in found if r.lang == lang]) for lang in letters}
        assert rejected.pop(left_out) > 0.9 and max(rejected.values()) < 0.01


def test_short_texts_score_alike_in_any_company(spark):
    table = spark.createDataFrame([("tion the", "aa"), ("não lh", "bb")] * 40, "text string, lang string")
    model = fit_language_model(table)
    short = ["th", "ã", "a", "the"]
    alone = [model.judge(pa.array([text]))[0][0] for text in short]
    assert np.allclose(alone, model.judge(pa.array([*short, "não the tion"]))[0][:len(short)])
