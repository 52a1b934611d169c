"""Rows without ids, repeated rows, clashing column names and empty tables. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from riskframe.llm import packing
from riskframe.llm.chat import describe_formatted, format_conversations
from riskframe.llm.decontamination import contamination, remove_documents, remove_spans
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.ngram_join import ngram_classes
from riskframe.llm.packing import pack_documents
from riskframe.llm.tables import UNNUMBERED
from riskframe.llm.token_shards import describe_token_shards, write_token_shards
from riskframe.llm.top_products import top_products
from riskframe.llm.warc import read_archives, write_archives

CLASHING = ["signature", "set_id", "lead", "spans", "at", "words", "start", "length", "piece", "document", "score"]
LONG = " ".join(f"the w{k % 97} and" for k in range(60))
PASSAGE = " ".join(f"t{k}" for k in range(12))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, LONG, "en"), (None, f"{LONG} x", "en"), (None, None, None), (1, LONG, "en"), (1, LONG, "en"),
            (2, f"{PASSAGE} und", "de"), (3, "", None), (4, None, "de"), (None, f"{PASSAGE} or", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", *(f"'x' as {name}" for name in CLASHING))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(None, PASSAGE), (1, None), (2, PASSAGE), (2, PASSAGE)], "item_id long, text string")


def test_documents_without_id_are_compared_too(docs):
    found = sorted((r.doc_id, r.component_id) for r in ngram_classes(docs, 4, 85).collect())
    assert found[:5] == [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4)]
    assert [a >= UNNUMBERED for a, _ in found[5:]] == [True] * 4
    assert sorted(b for _, b in found[5:])[:2] == [1, 1]


def test_every_row_is_judged_by_its_own_text(docs, items):
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in contamination(docs, items).collect()}
    assert found[2] == (12, ["2"]) and sum(hit for hit, _ in found.values()) == 24
    assert sorted(r.text or "" for r in remove_documents(docs, items).collect()) == ["", "", "", LONG, LONG, LONG, f"{LONG} x"]
    cleaned = remove_spans(docs, items)
    assert cleaned.columns == docs.columns
    assert {"und", "or"} <= {r.text for r in cleaned.collect()}


def test_stages_take_odd_and_empty_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = stage(spark, docs, str(tmp_path)).count()
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    # The two texts with the passage share 8 of 10 shingles, so one of them goes.
    assert kept == {"language": 6, "similar documents": 5, "benchmark copies": 7, "packing": 9}


def test_one_row_of_similar_documents_stays(spark):
    rows = [*[(None, LONG)] * 20, *[(7, PASSAGE)] * 5, (None, PASSAGE), (9, PASSAGE), (8, f"{LONG} x"), (8, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(7, PASSAGE), (8, "other words"), (8, f"{LONG} x")]


def test_short_benchmark_items_remove_no_document(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (2, "The"), (3, "w1 and")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, LONG), (2, f"the {PASSAGE}"), (3, "the")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_without_labels_no_language_is_known(spark, docs):
    model = fit_language_model(docs.where("lang is null"))
    found = identify_languages(docs, model).where("text is not null and text <> ''").collect()
    assert {(r.lang_pred, r.rejected) for r in found} == {("und", False)}


def test_token_jobs_take_rows_without_id(docs, tmp_path):
    assert pack_documents(docs).where("doc_id is null").count() == 4
    assert describe_token_shards(write_token_shards(docs.coalesce(1), str(tmp_path), 2)).count() == 1


def test_packing_spreads_documents_without_id(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    rows = [(k if k % 4 == 0 else None, "word " * (k % 9 + 3)) for k in range(600)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=16).collect()
    by_sequence: dict[int, list] = {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset + p.length for p in held] == np.cumsum([p.length for p in held]).tolist()
        assert sum(p.length for p in held) <= 16
    assert len(pieces) == 600


def test_pages_conversations_and_vectors_without_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "a"), (None, None, None), (1, "u", "a"), (1, "u", "a")],
                                  "page_id long, url string, html string")
    found = [(r.page_id, r.record_type, r.refers_to) for r in read_archives(write_archives(pages, str(tmp_path))).collect()]
    assert sorted(found, key=str) == [(1, "response", None), (1, "response", None), (None, "response", None),
                                      (None, "revisit", 1)]
    turns = spark.createDataFrame([(None, 1, "user", "a"), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    assert [r.n_turns for r in describe_formatted(format_conversations(turns)).collect()] == [2]
    vectors = spark.createDataFrame([(None, [9.0, 9.0]), (0, [1.0, 0.5]), (1, [3.0, 0.5]), (2, []), (3, None), (4, [1.0])],
                                    "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_products(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 768 + 128 ** 2)]
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0
