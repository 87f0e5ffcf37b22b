"""Web archive and main text, over small invented pages."""

from __future__ import annotations

import base64
import hashlib
from itertools import product

from textmill.llm import main_text, warc


def test_archive_round_trip(spark, scratch):
    pages = [(3, "u3", "<p>é"), (1, None, "<p>é"), (2, "u2", None), (4, "u\r\nX: y", ""), (5, "u5", "other"), (5, "u5", "other")]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, payload string")
    warc.write_archive(frame, f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    index = {r.page_id: r for r in warc.archive_index(spark, f"{scratch}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in index.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert index[page_id].payload_bytes == len(data)
        assert index[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    for row in warc.read_records(spark, f"{scratch}/archive").collect():
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert rest[length:] == b"\r\n\r\n" and rest[:length] == (bytes(row.payload) if row.refers_to is None else b"")


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar"><header>Site name</header>
      <nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav><!-- <p>hidden</p> -->
      <article><h1>A &amp; B</h1><p>First   paragraph<br>goes on.<p>Second <b>one</b>.</p></article>
      <div class="comments"><p>What a fine article this is, I have read it twice and liked it.</p></div>
      <form>Name <input></form><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == "A & B\nFirst paragraph goes on.\nSecond one."
    assert main_text.main_text("") == ""


def test_main_text_survives_class_names_on_wrappers():
    story = [f"Paragraph {i} tells at some length what happened on the day, who was there to see it, and what they said of it later." for i in range(4)]
    body = "".join(f"<p>{p}</p>" for p in story)
    comments = '<div class="comments"><article class="comment"><p>' + "I have read it twice and liked it a great deal. " * 6 + "</p></article></div>"
    links = '<nav><a href="/">Home</a></nav>'
    for inner in (f"<article>{body}</article>{comments}", f'<div class="content">{body}</div>{comments}', body, f'<div>{body}</div><div class="ad">Buy now.</div>'):
        for wrapper in ('div class="container has-sidebar"', 'div id="search-page"', "form"):
            page = f"<body>{links}<{wrapper}>{inner}</{wrapper.split()[0]}><footer>About us</footer></body>"
            assert main_text.main_text(page) == "\n".join(story), page


def test_deep_and_unclosed_elements_take_seconds():
    cells = "<table>" + "<tr><td>A cell with some words in it." * 20_000
    assert main_text.main_text(cells).count("\n") == 19_999
    nested = '<div class="ad">text' * 20_000 + "</section>" * 20_000
    assert len(main_text.read_page(nested).blocks) == 20_000


def test_minimum_cut_is_cheapest():
    prefer = [2.0, -0.5, 0.4, -1.0, 0.9, -0.2]
    joined = {(0, 1): 1.0, (1, 2): 0.7, (2, 3): 0.6, (3, 4): 0.8, (4, 5): 0.5, (1, 4): 0.4}
    edges = [{} for _ in prefer]
    for (a, b), weight in joined.items():
        edges[a][b] = edges[b][a] = weight

    def cost(labels) -> float:
        return sum(abs(p) for p, x in zip(prefer, labels) if (p > 0) != x) + sum(w for (a, b), w in joined.items() if labels[a] != labels[b])

    assert abs(cost(main_text.minimum_cut(prefer, edges)) - min(map(cost, product([False, True], repeat=6)))) < 1e-9


def test_pages_without_html(spark):
    frame = spark.createDataFrame([(1, None), (2, "")], "page_id bigint, html string")
    assert [r.text for r in main_text.extract_main_text(frame).collect()] == ["", ""]
    assert main_text.extract_main_text(frame.where("false")).count() == 0
