"""Page text, packing, sharding, token files, fingerprints, URL lists and personal data on small built rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edimatch.llm import html_text, order_minhash, packing, personal_data, sharding, token_codes, url_lists

LONG = "A sentence of the article that is long enough to count as running text on its own, with a few more words."
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_article_is_kept_and_everything_around_it_goes():
    page = f"""<html><head><title>T</title><script>if (a<b) t="</p>"</script></head><body><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies. {LONG}</div>
      <article><h1>Short &amp; sweet</h1><p>{LONG}<br>Next&nbsp; <b>li</b>ne</p><aside>{LONG}</aside><p>End.</p>
      <section id="comments"><p>{LONG}</p></section></article><footer>&copy; {LONG}</footer></body>"""
    assert html_text.main_text(page) == f"Short & sweet\n{LONG} Next line\nEnd."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain words", "plain words"), ("<p>a &lt;b&gt; c", "a <b> c"), ("<p>x < y", "x < y"),
    ("<script>never closed", ""), ("<div><a href=x>Menu</a></div>", ""), (f"<div>{LONG}</div><!-- cut", LONG)])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_marked_article_is_kept_whole():
    link, advert = '<p><a href="/s">{}</a></p>', '<div class="ad">Buy now</div>'
    page = f"""<body><div>{LONG}</div><article>{link.format("Series")}<h1>Title</h1><p>{LONG}</p>{advert * 4}<p>Short end.</p>
      {link.format("A source")}{link.format("Another")}{link.format("Third")}{link.format("Fourth")}<p>Ed.</p></article><p>{LONG}</p>"""
    assert html_text.main_text(page) == f"Series\nTitle\n{LONG}\nShort end.\nA source\nAnother\nThird\nFourth\nEd."
    assert html_text.main_text(f"<nav>Menu</nav><article>{link.format('Only a link')}</article>") == "Only a link"
    assert LONG in html_text.main_text(f"<article>{link.format('Read on')}</article><div>{LONG}</div>")


ARTICLE = f"<article><h1>Title</h1><p>{LONG}</p><p>End.</p></article>"


@pytest.mark.parametrize("page", [
    f'<div class="layout no-sidebar">{ARTICLE}</div>',
    f'<div class="site has-sidebar"><nav>Menu</nav>{ARTICLE}</div>',
    ARTICLE.replace("<article>", '<article class="post category-social">'),
    f'<div class="sidebar">{ARTICLE}</div>',
    f'<form id="page"><div>Menu</div>{ARTICLE}<footer>{LONG}</footer></form>',
    f"<form><nav>{LONG}</nav><h1>Title</h1><p>{LONG}</p><p>End.</p><footer>{LONG}</footer></form>",
    f'<article><h1>Title</h1><section id="related-work"><p>{LONG}</p></section><div id="menu-structure">End.</div></article>',
    f'<main><p>You are here</p>{ARTICLE}<article class="card"><h2>More</h2><p>{LONG[:95]}</p></article><p>All rights reserved</p></main>',
    f"<aside><article><p>{LONG}</p></article></aside>{ARTICLE}",
    f'{ARTICLE}<section id="comments"><article><p>{LONG}{LONG}</p></article></section>',
    ARTICLE.replace("</article>", f'<div class="comments-area"><p>{LONG * 3}</p></div></article>')])
def test_names_neither_lose_nor_add_article_text(page):
    assert html_text.main_text(page) == f"Title\n{LONG}\nEnd."


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T</title><body><p>{0}<p>{0}",
    "<head><title>T</title><p>{0}</p><p>{0}</p>",
    "<head><title>T</title>{0}<p>{0}",
    '<p class="ad">Buy now<p>{0}<p>{0}',
    '<div><p class="share">Share <span>this</span></div><p>{0}</p><p>{0}</p>',
    '<article><p>{0}<p class="ad">Buy <b>now</b><div>{0}</div></article>',
    '<section><p class="ad">Buy now</section>{0}<p>{0}',
    '<ul><li><span class="ad">Buy now<li>{0}<li>{0}</ul>',
    '<table><tr><td><p class="ad">Buy now<td>{0}<tr><td>{0}</table>',
    '<nav><div><p>Home</div><nav>More</nav><p>Menu</nav><p>{0}<p>{0}'])
def test_end_tags_may_be_left_out(page):
    assert html_text.main_text(page.format(LONG)) == f"{LONG}\n{LONG}"


@given(st.lists(st.integers(1, 100), max_size=80))
@settings(max_examples=60, deadline=None)
def test_best_fit_fills_no_sequence_beyond_its_capacity(lengths):
    lengths.sort(reverse=True)
    where, position, sizes = packing.best_fit(lengths, (25, 50, 100))
    filled = [0] * len(sizes)
    for length, sequence, at in zip(lengths, where, position):
        assert at == filled[sequence]
        filled[sequence] += length
    assert sum(filled) == sum(lengths)
    assert all(size == min(c for c in (25, 50, 100) if c >= n) for n, size in zip(filled, sizes))


def test_documents_are_packed_whole_with_long_ones_cut(spark):
    lengths = spark.createDataFrame([(1, 10_000), (2, 1), (3, 4096), (3, 4096), (4, 700)], "doc_id long, n_tokens long")
    rows = packing.pack_documents(lengths).collect()
    assert [(r.first_token, r.n_tokens) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 1] == [(0, 4096), (4096, 4096), (8192, 1808)]
    assert sum(r.n_tokens for r in rows) == 18_893
    assert packing.pack_documents(lengths.limit(0)).count() == 0


def test_differencing_balances_better_than_dealing_in_turn():
    rng = random.Random(6)
    sizes = [rng.randrange(1, 10_000) for _ in range(600)]
    sums = [0] * 5
    for size, shards in zip(sizes, sharding.difference([[s, 0, 0, 0, 0] for s in sizes])):
        assert sorted(shards) == list(range(5))
        sums[shards[0]] += size
    assert max(sums) - min(sums) <= 5
    assert sharding.difference([]) == []


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    texts = [None, None, "", "copy", "copy", "é"] + [f"text {i}" * (i % 7) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.sharded(docs, 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    places = {}
    for r in rows:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert all(len(shards) == 1 for shards in places.values())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.sharded(docs.limit(0), 6).count() == 0


@given(st.lists(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 300), max_size=600), max_size=4))
@settings(max_examples=40, deadline=None)
def test_token_file_round_trip_and_random_access(documents):
    packed = token_codes.pack(list(range(len(documents))), [np.array(d, "<u4").tobytes() for d in documents])
    file, tokens = token_codes.TokenFile(io.BytesIO(packed)), [t for d in documents for t in d]
    assert file.all_tokens().tolist() == tokens
    assert np.diff(file.first).tolist() == [len(d) for d in documents]
    for at in {0, len(tokens) // 2, len(tokens) - 1} if tokens else ():
        assert file.token(at) == tokens[at]


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_encoded_documents_equal_the_library(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [None, "", "It's 12½ o'clock, WE'LL see!", "<|endoftext|>", "ΣΑΣ é", "a b\x1cc", "word " * 3000]
    docs = spark.createDataFrame([(90 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    files = token_codes.write_token_files(docs, VOCABULARY, str(tmp_path / "tokens"))
    rows, library, start = sorted(token_codes.read_token_files(files).collect()), Tokenizer.from_file(VOCABULARY), 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_likeness_follows_edits_and_order():
    words = [f"w{i}" for i in range(300)]
    moved = words[150:] + words[:150]
    texts = [" ".join(words), " ".join(words[:290]), " ".join(words[:150]), " ".join(moved), "other words only", None, "", "one"]
    prints = order_minhash.sketches(pa.array(texts), 256)
    alike = [(prints[0] == p).mean() for p in prints]
    assert alike[0] == 1 and 0.8 < alike[1] < 1 and 0.1 < alike[2] < 0.45 and alike[4] < 0.05
    assert 0.3 < alike[3] < 0.7  # the same words: a plain min-hash would give nearly 1
    assert (prints[5] == prints[6]).all() and not (prints[6] == prints[7]).all()
    alone = order_minhash.sketches(pa.array([texts[2]]), 256)
    assert (alone[0] == prints[2]).all()


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = dt.date
    entries = spark.createDataFrame([
        ("Shop.example", "spam", True, day(2024, 3, 1)), ("shop.example", "spam", False, day(2024, 5, 1)),
        ("news.example/Ads/", "ads", True, day(2024, 1, 1)), (None, "spam", True, day(2024, 1, 1))],
        "pattern string, category string, listed boolean, entered_on date")
    captures = spark.createDataFrame([
        (1, "https://www.shop.example:443/x?y", day(2024, 2, 29)), (2, "https://www.shop.example:443/x?y", day(2024, 3, 1)),
        (3, "http://shop.example", day(2024, 5, 1)), (4, "http://news.example/ads/1#top", day(2024, 6, 1)),
        (5, "http://news.example/adsense", day(2024, 6, 1)), (6, "http://myshop.example", day(2024, 4, 1)),
        (7, None, day(2024, 4, 1)), (8, "http://shop.example", None), (2, "https://www.shop.example:443/x?y", day(2024, 3, 1))],
        "page_id long, url string, fetched_on date")
    rows = url_lists.judged_captures(captures, entries).collect()
    assert sorted((r.page_id, *r.categories) for r in rows if r.is_listed) == [(2, "spam"), (2, "spam"), (4, "ads")]
    assert len(rows) == 9


def test_columns_with_clashing_names(spark):
    captures = spark.createDataFrame([(1, "http://a.example", dt.date(2024, 1, 1), "mine")], "page_id long, url string, fetched_on date, categories string")
    entries = spark.createDataFrame([("a.example", "ads", True, dt.date(2024, 1, 1))], "pattern string, category string, listed boolean, entered_on date")
    assert url_lists.judged_captures(captures, entries).first().categories == ["ads"]
    # A made-up address.
    docs = spark.createDataFrame([(1, "to a.b@mail.example", "m", "r", 7)], "doc_id long, text string, more string, row string, n_chars long")
    assert [tuple(r) for r in personal_data.mask_personal_data(docs).collect()] == [(1, "to <email>", "m", "r", 10)]


def test_place_in_long_texts(monkeypatch):
    words = " ".join(f"w{i * i % 977}" for i in range(3000))
    usual = order_minhash.sketches(pa.array([words, "a b"]))
    monkeypatch.setattr(order_minhash, "PLACE_BITS", 10)
    monkeypatch.setattr(order_minhash, "LONG_PLACE_BITS", 24)
    assert (order_minhash.sketches(pa.array([words, "a b"])) == usual).all()


def test_formats_of_personal_data():
    # Addresses and numbers made up for the test.
    text = "Ask a.b@mail.example or +1 (555) 010-0199, host 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111."
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.spans_by_format(text)]
    assert found == [("email", "a.b@mail.example"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert personal_data.masked("é a@b.example!", []) == "é <email>!"
    assert personal_data.spans_by_format("1" * 50_000 + "a" * 50_000 + "@") == []


def test_identifiers_are_learnt_from_the_words_before_them(spark):
    # Customer records made up for the test: most contacts are e-mail addresses, some a code.
    texts = [f"record {'x' * (i % 5)} best contact: user{i}@mail.example thanks" for i in range(40)]
    texts += ["note the best contact: QX-77120-B please", "in the 2024-season we met", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.more] for r in personal_data.personal_data(docs).collect()}
    assert len(more) == len(texts)
    assert {i: found for i, found in more.items() if found} == {40: ["QX-77120-B"]}


def test_identifiers_are_learnt_over_any_number_of_steps(spark):
    # Addresses and codes made up for the test: each step's words precede codes of the step before and new ones.
    codes = [[f"user{i}@mail.example" for i in range(6)]] + [[f"QX-{step}{i}-77B" for i in range(6)] for step in range(6)]
    texts = [f"note step{step} contact: {code} thanks" for step in range(6) for code in codes[step] + codes[step + 1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id][s.start:s.end] for r in personal_data.personal_data(docs).collect() for s in r.more}
    assert found == {code for step in codes[1:] for code in step}
