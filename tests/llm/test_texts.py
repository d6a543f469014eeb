"""Encoding, pseudonyms, pages and tool calls."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from telemetra.llm import pages, pieces, pseudonyms, tools

KEY = b"made up for the test"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, model_path, mid_dir):
    model = SentencePieceProcessor(model_file=model_path)
    odd = [None, "", " ", "  a   b\n\nc\t é日本 🙂 ", "x" * 3000 + " " * 21, "====----////", "thththe" * 40]
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").limit(200)
    docs = docs.union(spark.createDataFrame([(-i, text) for i, text in enumerate(odd)], docs.schema)).withColumn("n_tokens", F.lit("x"))
    for row in pieces.encode_pieces(docs, model_path).collect():
        assert row.token_ids == model.encode(row.text or "") and row.decoded == (row.text or "") and row.n_tokens == len(row.token_ids)
    assert pieces.encode_pieces(docs.limit(0), model_path).count() == 0


def test_pieces_give_back_literal_marks(spark, model_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(model_path))
    texts = ["Load ▁▂▃▅▇ today", "▁", " ▁ ▁▁a▁b\n▁", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in pieces.encode_pieces(docs, model_path).collect()}
    assert [found[i].decoded for i in range(4)] == [text or "" for text in texts]
    assert {row.doc_id: row.text for row in corpus_pipeline.encode_texts(spark, docs, "").collect()} == dict(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 10**19).flatmap(lambda size: st.tuples(st.just(size), st.integers(0, size - 1))))
def test_permutation_is_reversible(case):
    size, value = case
    moved = pseudonyms.permute(value, size, KEY)
    assert 0 <= moved < size and pseudonyms.permute(moved, size, KEY, reverse=True) == value


def test_permutation_hits_every_value():
    assert sorted(pseudonyms.permute(value, 365, KEY) for value in range(365)) == list(range(365))


def test_account_numbers_keep_their_checksum():
    valid, moved = b"GB29 NWBK 6016 1331 9268 19", pseudonyms.pseudonymise(b"GB29 NWBK 6016 1331 9268 19", KEY)[0]
    assert moved[:2] == b"GB" and moved[5:9] == b"NWBK" and len(moved) == len(valid)
    digits = "".join(str(int(c, 36)) for c in (moved[4:] + moved[:4]).decode().replace(" ", ""))
    assert int(digits) % 97 == 1
    for text in (b"GB28 NWBK 6016 1331 9268 19", b"version 1.2.3.4", b"v1.2.3.4"):
        assert pseudonyms.pseudonymise(text, KEY) == (text, 0)


def test_job_takes_its_key_from_the_session(spark, small_dir):
    def texts():
        return {row.doc_id: row.text for row in pseudonyms.pseudonymous_documents(spark, small_dir).where("n_replaced > 0").collect()}

    assert texts() != texts()
    spark.conf.set(pseudonyms.KEY_SETTING, "made up for the test")
    try:
        assert texts() == texts() != {}
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_pseudonyms(spark):
    # Personal values made up for the test; the second card number fails its checksum.
    card, bad, day = "4111 1111 1111 1111", "4111111111111112", "2024-02-29"
    text = f"Pay {card} or {bad} on {day}, not 2023-02-29. Ask Ann.7@mail.example.com, +1 (017) 555-7713, from 10.0.0.7 or 999.1.1.1."
    docs = spark.createDataFrame([(1, text), (2, f"again {card}."), (3, None), (4, "")], "doc_id int, text string")
    found = {row.doc_id: row for row in pseudonyms.replace_personal_values(docs, KEY).collect()}
    new = found[1].text
    assert found[1].n_replaced == 5 and found[3].text is None and found[4].text == ""
    assert all(value in new for value in (bad, "2023-02-29", "999.1.1.1", "+1 (", "@mail.example.com"))
    assert not any(value in new for value in (card, day, "Ann.7", "555-7713", "10.0.0.7"))
    assert new[4:23] == found[2].text[6:25] and [len(part) for part in new[4:23].split()] == [4] * 4
    assert pseudonyms.pseudonymise(new.encode(), KEY, reverse=True)[0].decode() == text


@pytest.mark.parametrize(
    "value",
    [
        "+49 30 1234567", "+44 (0)20 7946 0958", "+33123456789", "+353 1 234 5678", "(555) 123-4567", "555-123-4567", "555.123.4567", "030 1234567",
        "0171/2345678", "01 23 45 67 89", "12/03/1999", "12.03.1999", "31.12.1999", "12/31/1999", "3/7/2001", "28-02-2003", "2003/02/28",
        'api_key: "00112233445566778899aabbccddeeff"', "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR14 2004 1010 0505 0001 3M02 606",
    ],
)
def test_pseudonyms_keep_the_format(value):
    # Personal values made up for the test.
    text = f"Given {value}, and so on."
    new, count = pseudonyms.pseudonymise(text.encode(), KEY)
    assert count == 1 and value not in new.decode()
    assert re.sub("[0-9a-f]", "0", new.decode()) == re.sub("[0-9a-f]", "0", text)
    assert pseudonyms.pseudonymise(new, KEY, reverse=True) == (text.encode(), 1)


def test_articles(spark):
    # Pages made up for the test.
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Menu</ul></nav>
    <div class="cookie notice">Cookies?</div><article class="post"><header><h1>A &amp; B</h1></header><p>One<br>two <b>three</b>
    <div class="comments">First!</div><p>last<aside>See also</aside></article><footer>&copy; us</footer>"""
    plain = "<body><div>Our site, our rules</div><div><p>Page %d</p></div>"
    rows = [(0, "https://a.example/1", page), (1, None, None), (2, "x", ""), (3, "https://a.example/2", "no markup &lt;")]
    rows += [(10 + i, f"http://B.example/{i}", plain % i) for i in range(12)]
    found = {row.page_id: row.text for row in pages.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[0] == "A & B\nOne two three\nlast" and (found[1], found[2], found[3]) == ("", "", "no markup <")
    assert [found[10 + i] for i in range(12)] == [f"Page {i}" for i in range(12)]


def test_menus_recur_whatever_their_links(spark):
    # Pages made up for the test.
    page = "<body><div><ul><li><a href='/%d'>Place %d</a></li><li>All places</li></ul></div><div><p>Story %d of the town</p></div>"
    rows = [(i, "http://a.example/", page % (i, i, i)) for i in range(12)]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"Story {i} of the town" for i in range(12)}


def test_site_blocks_inside_articles(spark):
    # Pages made up for the test.
    own = "<body><nav>Menu</nav><article><p>Story %d of the town and its people</p><div>Call us today</div><p>End %d</p></article>"
    same = "<body><div>Visit %d</div><div><article><div><p>The one story that all pages tell</p><p>It has an end</p></div><p>Seen %d</p></article></div>"
    rows = [(i, f"http://a.example/{i}", own % (i, i)) for i in range(12)] + [(20 + i, f"http://b.example/{i}", same % (i, i)) for i in range(12)]
    found = {row.page_id: row.text for row in pages.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in range(12)] == [f"Story {i} of the town and its people\nEnd {i}" for i in range(12)]
    assert [found[20 + i] for i in range(12)] == [f"The one story that all pages tell\nIt has an end\nSeen {i}" for i in range(12)]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="no-sidebar"><p>Text</p>',
        '<body class="sidebar"><div id="page" class="has-header"><p>Text</p></div>',
        '<article class="post comments-open"><p>Text</p><div class="comments-list"><article>First!</article></div></article>',
        '<form id="page"><div class="widget"><article><p>Text</p></article></div><div class="comments"><article>First!</article></div></form>',
        '<main class="widget"><p>Text</p><div class="related"><article>More</article></div></main>',
        '<div class="site-header">Top</div><p>Text</p>',
        '<svg class="icon"/><iframe src="x" /><p>Text</p>',
        '<p>Text</p><svg><title>Logo</title></svg><div class="user-comments">First!</div><ol class="commentlist"><li>Me too</ol>',
        '<object data="x"><p>Text</p><div id="disqus_thread">First!</div>',
    ],
)
def test_classes_count_as_a_whole_and_spare_the_article(page):
    # Pages made up for the test.
    assert pages._article(page, set()) == "Text"


def test_tool_calls(spark):
    # Calls made up for the test.
    schema = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"},"n":{"type":"integer","minimum":1}},"additionalProperties":false}'
    chain = [(1, f"c{i}", 100 - i, "find", '{"q":"é", "n":%d}' % (i + 1), f"c{i - 1}" if i else None) for i in range(40)]
    wrong = [(2, "a", 1, "find", '{"n":1}', None), (2, "b", 2, "find", "{", None), (2, "c", 3, "none", "{}", None), (2, "d", 4, "find", '{"q":"x"}', None)]
    circle = [(3, "x", 1, "find", '{"q":"x"}', "y"), (3, "y", 2, "find", '{"q":"x"}', "x"), (None, "z", 1, "find", "{}", None)]
    calls = spark.createDataFrame([*chain, *chain[:3], *wrong, *circle], "chat long, call_id string, turn int, tool string, arguments string, after string")
    results = calls.where("call_id != 'd'").select("chat", "call_id", F.lit('say "hi"').alias("content"), F.lit(1).alias("turn"))
    found = tools.link_tool_calls(calls, results, spark.createDataFrame([("find", schema)], "tool string, schema string"))
    rows = found.orderBy("chat", "depth", "turn").collect()
    assert [row.call_id for row in rows if row.chat == 1] == [f"c{i}" for i in range(40)]
    assert rows[0].message == '{"arguments":{"n":1,"q":"é"},"id":"c0","name":"find","result":"say \\"hi\\""}'
    errors = {row.call_id: row.error for row in rows if row.chat != 1}
    assert errors == {
        "a": "$.q: missing", "b": "arguments are not JSON", "c": "unknown tool", "d": "no result",
        "x": "calls build on each other in a circle", "y": "calls build on each other in a circle",
    }
