"""Main text by labelled pages and WARC archives by round trips; all pages are made up."""

from __future__ import annotations

import itertools
import random

import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import jobs, main_text, warc

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<main><article><h1>Tea &amp; <i>cake</i></h1><p>First&nbsp;line\n of <b>text</b>.<p>Second<br>line.<div class="ad">Buy!</div>
<blockquote>Quote &eacute;</blockquote><script>var x="</p>";</script><form>Mail <input></form></article>
<section id="comments"><p>Nice, long and thoughtful comment by a reader of this page.</p></section></main>
<aside>More</aside><footer>&copy; us</footer>"""


def test_article_without_surroundings(spark):
    pages = spark.createDataFrame([(1, PAGE, 5), (2, None, 5), (3, "", 5), (4, "<p", 5), (5, PAGE, 5)], "page_id long, html string, text int")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == got[5] == "Tea & cake\nFirst line of text.\nSecond line.\nQuote é"
    assert got[2] == got[3] == ""
    assert main_text.extract_main_text(pages.where("false")).count() == 0


def test_pages_without_names_are_told_by_the_classifier():
    prose = "This is a long sentence with many words in it, and it goes on. Then it ends here. " * 2
    named = "<nav><a>One</a></nav><nav><a>Two</a></nav><article>" + f"<p>{prose}</p>" * 4 + "</article><footer><a>End</a></footer>"
    weights = main_text.train([named] * 50)
    plain = "<div><a>Start</a></div><div><a>Shop</a></div>" + f"<div>{prose}</div>" * 4 + "<div><a>Imprint</a></div>"
    assert main_text.main_text(plain, weights) == "\n".join([prose.strip()] * 4)


def test_names_do_not_decide_alone():
    prose = "This is a long sentence with many words in it, and it goes on. Then it ends here. " * 2
    body = f"<p>{prose}</p>" * 4
    weights = main_text.train([f"<nav><a>One</a></nav><nav><a>Two</a></nav><article>{body}</article><footer><a>End</a></footer>"] * 50)
    text = "\n".join([prose.strip()] * 4)
    assert main_text.main_text(f'<div class="with-sidebar"><article>{body}</article></div>', weights) == text
    teaser = "<article><a>Read on</a></article><div><a>Shop</a></div>" + f"<div>{prose}</div>" * 4 + "<div><a>Imprint</a></div>"
    assert text in main_text.main_text(teaser, weights)


def test_asides_adverts_and_comments_inside_the_article():
    prose = "This is a long sentence with many words in it, and it goes on. Then it ends here. " * 2
    weights = main_text.train(["<nav><a>One</a></nav><article>" + f"<p>{prose}</p>" * 4 + "</article><footer><a>End</a></footer>"] * 50)
    for extra in (f"<aside>{prose}</aside>", f'<div class="advert">{prose}</div>', f'<div class="comment-list"><p>{prose}</p><p>{prose}</p></div>'):
        page = f"<article><p>{prose}</p>{extra}<p>{prose}</p></article>"
        assert main_text.main_text(page, weights) == "\n".join([prose.strip()] * 2)


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 8)
        gain = [rng.uniform(-2, 2) for _ in range(n)]
        ties = {(a, b): rng.random() for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}
        cost = lambda side: sum(-min(g, 0) if s else max(g, 0) for g, s in zip(gain, side)) + sum(c for (a, b), c in ties.items() if side[a] != side[b])
        best = min(cost(side) for side in itertools.product((False, True), repeat=n))
        assert cost(main_text.content_side(gain, ties)) == pytest.approx(best)


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [(1, "http://a/", "x"), (2, "http://b/ c", "x"), (3, None, None), (4, "http://d/", ""), (5, "u", long), (6, "v", long), (7, "w", long + "!"), (7, "w", long + "!"), (None, "n", "y")]
    path = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = warc.reassemble(warc.read_records(spark, path)).collect()
    assert len(got) == len(rows)
    page = lambda name: name and name.strip("<>").removeprefix(warc.URN).split("-")[0]
    found = [(page(r.record_id), r.type, page(r.refers_to), bytes(r.payload)) for r in got]
    text = long.encode()
    assert sorted(found, key=str) == sorted([
        ("1", "revisit", "2", b""), ("2", "response", None, b"x"), ("3", "revisit", "4", b""), ("4", "response", None, b""),
        ("5", "revisit", "6", b""), ("6", "response", None, text), ("7", "response", None, text + b"!"), ("7", "response", None, text + b"!"),
        ("", "response", None, b"y"),
    ], key=str)


def test_lost_segments_are_noticed(spark):
    path = warc.write_archives(spark.createDataFrame([(1, "u", "z" * 200_000)], "page_id long, url string, html string"))
    records = warc.read_records(spark, path)
    assert records.count() > 3
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassemble(records.where("segment is null or segment != 3")).collect()


def test_chunks():
    for text in ("", "a", "é" * 10_000):
        assert warc.unchunked(warc.chunked(text).encode()) == text.encode()
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_pages_without_id_come_back_without_one(spark, tmp_path):
    rows = [(None, "x"), (-5, "x"), (7, "y"), (None, None)]
    spark.createDataFrame([(i, "http://a.test/", h) for i, h in rows], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in jobs.warc_round_trip(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([(None, 1, "revisit", -5), (-5, 1, "response", None), (7, 1, "response", None), (None, 0, "response", None)], key=str)


def test_archives_take_less_room_than_their_payloads(spark):
    text = "<p>A sentence that stands on the page again and again.</p>" * 2000
    pages = spark.createDataFrame([(i, "http://a.example/", f"{i}{text}") for i in range(5)], "page_id long, url string, html string")
    path = warc.write_archives(pages)
    files = spark.read.format("binaryFile").load(path).select("length").collect()
    assert sum(f.length for f in files) < len(text)
    got = {r.payload.decode() for r in warc.reassemble(warc.read_records(spark, path)).collect()}
    assert got == {f"{i}{text}" for i in range(5)}
