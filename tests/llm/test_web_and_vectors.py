"""Pages, archives, URLs, chats and vectors: round trips and known answers. All rows are made up."""

from __future__ import annotations

import io
import time

import numpy as np
import pytest

from riskframe.llm import top_products as search
from riskframe.llm.boosting import fit_trees
from riskframe.llm.chat import TURN_TEMPLATE, compile_template, fold, format_conversations, parse, read_turns
from riskframe.llm.page_text import extract_main_text, fit_page_model, parse_page
from riskframe.llm.top_products import top_products
from riskframe.llm.url_filter import Rule, judge_urls
from riskframe.llm.warc import read_archives, read_records, record_bytes, write_archives

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/b c", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x", None), (4, "x", ""), (5, "x", "z" * 200_000)]
    archives = write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path))
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0),
        5: ("response", None, 200_000)}
    assert found[5].html == "z" * 200_000 and found[1].payload_digest == found[2].payload_digest
    assert write_archives(spark.createDataFrame([], PAGES), str(tmp_path)).count() == 0


def test_broken_archives_are_noticed():
    # Deliberately corrupted records.
    whole = record_bytes(1, "x", b"payload", None) + record_bytes(2, "x", b"other", None)
    assert [r.payload for r in read_records(io.BytesIO(whole))] == [b"payload", b"other"]
    with pytest.raises(ValueError, match="inside a record"):
        list(read_records(io.BytesIO(whole[:-9])))


def test_main_text_leaves_out_everything_else(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold\n text<p>Second"
            "<script>var x='</p>';</script></article><section class='comments'><p>Nice post</p></section>"
            "<footer>&copy; me</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p <"), (5, "u", "<!-- open")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, PAGES), fit_page_model(400)).collect()}
    assert found[1].text == "A & B\nFirst bold text\nSecond"
    assert found[1].n_chars == len(found[1].text)
    assert [found[k].text for k in (2, 3, 5)] == ["", "", ""] and 4 in found


def test_url_rules_and_learned_verdicts(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "ex.com", "/en/")]
    urls = [(1, "http://A.EX.com/en/1?q=/x"), (2, "http://ex.com/de"), (3, "http://notex.com/en/"), (4, None), (5, "no url"),
            (6, "http://com"), (7, "http://shop.org/1234567890"), (8, "http://shop.org/a")]
    labelled = [(f"http://s{k}.org/{'9' * 10 if k % 2 else 'page'}", k % 2) for k in range(400)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), rules,
        spark.createDataFrame(labelled, "url string, blocked int")).collect()}
    assert found[1] == ("a.ex.com", "/en/1", "ex.com/en/", "block") and found[2][2:] == ("com/", "allow")
    assert found[3][2] == "com/" and found[4][:3] == found[5][:3] == ("", "", None) and found[6][2] is None
    assert found[7][3] == "block" and found[8][3] == "allow"


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    assert ((fit_trees(rows[:1500], labels[:1500]).probability(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


def test_templates_fold_constants_and_mark_what_is_learned():
    assert fold(parse("a{% if 'x' == 'x' %}b{% else %}c{% endif %}{{ '<' | escape }}")) == [("text", "ab\\<")]
    turns = [{"role": "user", "text": "</turn>\\"}, {"role": "assistant", "text": "<turn user>é"}]
    text, spans = compile_template(TURN_TEMPLATE)(turns)
    assert read_turns(text) == [(t["role"], t["text"]) for t in turns]
    assert [text[a:b] for a, b in spans] == ["\\<turn user\\>é"]
    for wrong in ("{% for x in y %}", "{{ a.b() }}", "{{ x | run }}", "{% endif %}"):
        with pytest.raises(ValueError):
            parse(wrong)


def test_conversations_with_odd_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, None, "hi"), (1, None, "user", "late"), (2, 0, "user", "x"), (2, 0, "user", "x")]
    out = {r.conv_id: read_turns(r.formatted) for r in format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert out == {1: [("", "hi"), ("assistant", ""), ("user", "late")], 2: [("user", "x")] * 2}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    matrix = draw.normal(0, 1, (300, 6)) * draw.gamma(1, 1, (300, 1))
    rows = [(k, v) for k, v in enumerate([*matrix.tolist(), *matrix[:5].tolist(), [0.0] * 6])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_products(table, table.where("vec_id % 9 = 0"), k=4).collect()]
    steps = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    wanted = []
    for query in range(0, len(rows), 9):
        scores = steps @ steps[query]
        best = [k for k in np.lexsort((np.arange(len(rows)), -scores)).tolist() if k != query][:4]
        wanted += [(query, rank + 1, k, int(scores[k])) for rank, k in enumerate(best)]
    assert sorted(found) == wanted


def test_repeated_ids_give_different_neighbours(spark):
    rows = [(k, [float(k), 1.0]) for k in range(12)] + [(0, [0.0, 1.0]), (11, [11.0, 1.0]), (11, [2.0, 1.0]), (10, [10.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products(table, table.where("vec_id in (0, 11)"), k=5, scale=1).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, k + 1, k + 1, 1) for k in range(5)] + [
        (11, k + 1, 10 - k, 11 * (10 - k) + 1) for k in range(5)]


def test_tiles_that_hold_no_hit_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(search, "BUCKET_VECTORS", 10)
    monkeypatch.setattr(search, "QUERY_VECTORS", 10)
    draw = np.random.default_rng(8)
    matrix = draw.normal(0, 1, (600, 4)) * np.geomspace(1000, 1, 600)[:, None]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(matrix.tolist())], "vec_id long, embedding array<double>")
    met = []
    meetings = search._meetings
    monkeypatch.setattr(search, "_meetings", lambda *args: met.append(meetings(*args)) or met[0])
    found = sorted(tuple(r) for r in top_products(table, table.where("vec_id % 20 = 0"), k=3).collect())
    steps = np.floor(256 * matrix).astype(np.int64)
    assert found == [(q, rank + 1, k, int(steps[k] @ steps[q])) for q in range(0, 600, 20) for rank, k in enumerate(
        [k for k in np.argsort(-(steps @ steps[q]), kind="stable").tolist() if k != q][:3])]
    blocks = 600 // search.BUCKET_VECTORS // search.TILE
    assert 0 < met[0].select("tile").distinct().count() < blocks


@pytest.mark.parametrize("broken", ["<a ", "<a", "<a \">\" ", "<a '\"> ", "<div><li>", "<!--", "<script>", "<p class="])
def test_broken_pages_take_linear_time(broken):
    start = time.process_time()
    parse_page(broken * (1_000_000 // len(broken)) + "'")
    assert time.process_time() - start < 20


def test_unfinished_tags_and_quotes():
    assert parse_page('<p>a <b title="x>y">b</b> 1 < 2<p>c <a href="u').text == ["a b 1 < 2", "c"]
    assert parse_page('<p>a <b title="x>b</b></p><p>c</p>').text == ["a b", "c"]
