"""Ranked search against a plain Python version. All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from riskframe.llm.lexical_search import rank_documents, share_terms, term_hashes
from riskframe.llm.queries import ranked_documents

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain(docs: list, items: list, k: int = 10) -> set:
    terms = {key: Counter(_terms(text)) for key, text in docs}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(sum(c.values()) for c in terms.values())
    holding = Counter(term for found in terms.values() for term in found)
    out = set()
    for item, text in items:
        scores = []
        for key, found in terms.items():
            m = 100 - 75 + (75 * sum(found.values()) * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m)) for t in _terms(text) if found[t])
            scores += [(-score, key)] if score else []
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return out


def _rows(found) -> set:
    return {(r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()}


def test_ranking_equals_scoring_every_pair(spark):
    draw = np.random.default_rng(5)
    words = [f"W{k}é" if k % 5 else f"w{k}" for k in range(60)]
    docs = [(k, "-".join(draw.zipf(1.3, draw.integers(1, 60)).clip(max=60).__sub__(1).astype(int).astype(str))
             if k % 9 == 0 else " ".join(draw.choice(words, draw.integers(1, 80)))) for k in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " .,"), (1003, docs[1][1]), (1004, docs[1][1]), (1005, "w0 " * 400_000)]
    items = [(k, " ".join(draw.choice(words, draw.integers(1, 40)))) for k in range(30)]
    items += [(100, None), (101, "unknownterm"), (102, "w5 W5 w5 w10 w10"), (103, "!")]
    found = rank_documents(spark.createDataFrame([(*row, "x") for row in docs], DOCS).repartition(5),
                           spark.createDataFrame([(*row, "x") for row in [*items, items[0]]], ITEMS))
    assert _rows(found) == _plain(docs, items)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "alpha beta", ""), (2, "alpha", ""), (2, "beta gamma", "")], DOCS)
    items = spark.createDataFrame([(None, "gamma", ""), (1, "alpha", "")], ITEMS)
    assert {(r.item_id, r.doc_id) for r in rank_documents(docs, items).collect()} == {(None, 2), (1, 2)}
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_shared_terms_are_united_and_every_query_keeps_its_terms():
    queries = term_hashes(["a b c d x", "a b c d y y", "a b z", "a b c d", ""])
    graph = share_terms(queries)
    members = [graph.terms[graph.node_of == leaf].tolist() for leaf in range(graph.leaves)]
    for left, right in graph.unions:
        members.append(members[left] + members[right])
    for query, nodes in zip(queries, graph.queries):
        assert sorted(term for node in nodes for term in members[node]) == sorted(query.tolist())
    assert len(graph.queries[3]) == 1


def test_benchmark_items_find_their_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert _rows(ranked_documents(spark, tiny_dir)) == _plain([tuple(r) for r in docs], [tuple(r) for r in items])
