"""Collocations against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from riskframe.llm.phrases import collocations
from riskframe.llm.queries import frequent_collocations

DOCS = "doc_id long, text string, lang string, phrase string"


def _plain(docs: list, support: int, longest: int, top: int) -> list:
    seen, totals = Counter(), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                seen.update((lang or "und", tuple(words[k:k + size])) for k in range(len(words) - size + 1))
    phrases = {key: a for key, a in seen.items() if len(key[1]) > 1 and a >= support}
    covered = {(lang, words[i:j]) for (lang, words), a in phrases.items() for i in range(len(words))
               for j in range(i + 2, len(words) + 1) if j - i < len(words) and 100 * a >= 80 * seen[lang, words[i:j]]}
    rows = []
    for (lang, words), a in phrases.items():
        if (lang, words) not in covered:
            parts = [(seen[lang, words[:k]], seen[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    rows.sort()
    rank, out = Counter(), []
    for lang, score, a, phrase, l, r in rows:
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def test_collocations_equal_a_count_of_all_phrases(spark):
    draw = np.random.default_rng(8)
    words = ["The", "the", "of", "été", "日本", "x-1", "a", "b", "New", "York", "City", "hall", "é", "É", *map(str, range(40))]
    weight = 1 / np.arange(1, len(words) + 1)
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\v"]
    docs = []
    for k in range(400):
        parts = [w + str(draw.choice(marks)) for w in draw.choice(words, draw.integers(0, 120), p=weight / weight.sum())]
        if k % 3 == 0:
            parts.insert(len(parts) // 2, "new york city hall ")
        docs.append(("".join(parts), [None, "en", "und", "日", "en"][k % 5]))
    docs += [(None, "en"), ("", None), ("...", "none"), ("a a a a a a a a a", "en"), ("once only", "rare"), docs[1], docs[1]]
    frame = spark.createDataFrame([(1, *row, "x") for row in docs], DOCS).repartition(7)
    for support, longest, top in ((30, 4, 2000), (7, 3, 25), (1, 2, 50)):
        found = sorted(tuple(r) for r in collocations(frame, support, longest, top).collect())
        assert found == sorted(_plain(docs, support, longest, top))
    assert collocations(frame.limit(0)).count() == 0


def test_documents_of_the_test_table(spark, tiny_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in frequent_collocations(spark, tiny_dir).collect()) == sorted(_plain(docs, 30, 4, 2000))
