"""Web pages: main text and archives."""

import base64
import hashlib

import pytest

from loanlens.llm import archives, htmltext

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body class="main">
<header>Site</header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice">We use cookies {n}</div>
<article><h1>Title {n}</h1><p class="byline">Written by staff<p>First &amp; <b>bold</b>
 text&nbsp;{n}<br>more<div class="adBox">Buy {n}</div><p>Second {n}</article>
<div id="comments"><article>Nice {n}</article></div><aside>x</aside><footer>&copy; {n}</footer>"""


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    return {r.page_id: r.text for r in htmltext.extract_text(pages).collect()}


def test_template_and_surroundings_go(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.replace("{n}", str(i)), "own") for i in range(8)]
    found = texts(spark, rows)
    assert found == {i: f"Title {i}\nFirst & bold text {i} more\nSecond {i}" for i in range(8)}


def test_few_or_equal_pages_keep_their_text(spark):
    page = "<article><h1>A</h1><p>Same</article>"
    rows = [(i, "http://b.example/", page, None) for i in range(9)] + [(10, None, "plain <i>text</i>", None), (11, None, None, None)]
    rows += [(12, "::", "", None), (13, "http://c.example", "<p>" * 300 + "deep <!-- open", None), (14, "x", "a < b <", None)]
    found = texts(spark, rows)
    assert {found[i] for i in range(9)} == {"A\nSame"}
    assert [found[i] for i in (10, 11, 12, 13, 14)] == ["plain text", "", "", "deep", "a < b <"]
    assert texts(spark, []) == {}


def test_constant_elements_beside_varying_ones_are_template(spark):
    page = "<div>menu</div><div>Story {n}</div><div>copyright</div>"
    rows = [(i, f"http://d.example/{i}", page.replace("{n}", str(i)), None) for i in range(8)]
    closed = "<article><p>Read this first{more}<p>Part {n}<p>Write to us</article>"
    more = ["", "<ul><li>Point {n}</ul>", "<p>Aside {n}"]
    rows += [(i, f"http://e.example/{i}", closed.replace("{more}", more[i % 3]).replace("{n}", str(i)), None) for i in range(10, 28)]
    found = texts(spark, rows)
    assert {found[i] for i in range(8)} == {f"Story {i}" for i in range(8)}
    assert [found[i] for i in (12, 13, 14)] == ["Part 12", "Point 13\nPart 13", "Aside 14\nPart 14"]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout has-sidebar"><div><p>{story}</div><div class="sidebar">Elsewhere {n}</div></div>',
        '<h1></h1><div class="text-widget">{story}</div><div class="ad">Buy {n}</div>',
        '<form><div class="menu">Menu {n}</div><p>{story}</form>',
        '<div class="ad">Buy {n}</div><div class="comments-open"><p>{story}<div class="comments">I liked {n}</div></div>',
        '<p>{story}<div class="comments">' + "A long reply to {n}. " * 9 + "</div>",
        '<article><p>{story}</article><div class="ad">' + "Buy {n}. " * 20 + "</div>",
    ],
)
def test_marked_elements_go_unless_they_hold_the_story(page):
    assert htmltext.main_text(page.replace("{story}", "A story of some length about {n}").replace("{n}", "7")) == "A story of some length about 7"


def test_an_article_keeps_its_headline():
    assert htmltext.main_text('<article><header class="entry-header"><h1>Title</h1></header><p>Story</article>') == "Title\nStory"


def test_a_story_beside_article_cards_stays():
    cards = "".join(f"<article>Teaser {i}</article>" for i in range(9))
    assert htmltext.main_text(f"<div><p>A story of some length</div>{cards}").startswith("A story of some length\nTeaser 0")
    assert htmltext.main_text("<p>Home<article>A story of some length</article>") == "A story of some length"


def test_very_deep_and_very_wide_pages(spark):
    deep = '<div class="c{c}">' * 5000 + "Story {n}" + "</div>" * 5000
    rows = [(i, "http://h.example/", deep.replace("{n}", str(i)).replace("{c}", "ad" if i == 3 else "x"), None) for i in range(4)]
    for i in range(4, 8):
        parts = "".join(f"<{tag}>{k} of {i}</{tag}>" for k in range(5000) for tag in [("div", "section", "h2")[k * i % 3]])
        rows.append((i, "http://i.example/", parts, None))
    found = texts(spark, rows)
    assert [found[i] for i in range(4)] == [f"Story {i}" for i in range(4)]
    assert [found[i] for i in range(4, 8)] == ["\n".join(f"{k} of {i}" for k in range(5000)) for i in range(4, 8)]


def test_copies_of_a_page_do_not_make_its_text_template(spark):
    page = "<article><p>Story {n}{more}</article>"
    rows = [(i, f"http://f.example/{i}", page.replace("{more}", "<ul><li>A list</ul>").replace("{n}", "0"), None) for i in range(9)]
    rows += [(i, f"http://f.example/{i}", page.replace("{more}", "").replace("{n}", str(i)), None) for i in range(9, 20)]
    # Five different pages of many have a remark in common.
    rows += [(i, f"http://g.example/{i}", page.replace("{more}", "<p>Sold out" if i < 25 else "").replace("{n}", str(i)), None) for i in range(20, 50)]
    found = texts(spark, rows)
    assert {found[i] for i in range(9)} == {"Story 0\nA list"}
    assert found[10] == "Story 10"
    assert found[20] == "Story 20\nSold out"


def test_matching_finds_the_largest_common_tree():
    a, b = (htmltext.parse(p)[0] for p in ("<div><p>1</p><ul><li>x</ul></div>", "<div><h2>0</h2><p>1</p></div><section></section>"))
    assert htmltext.matched(a, b) == 3
    assert [(x.label if x else None, y.label if y else None) for x, y in htmltext.aligned(a.children, b.children)] == [
        ("div", "div"),
        (None, "section"),
    ]


def test_long_rows_of_siblings_are_aligned_as_a_whole():
    a, b = ([htmltext.Place(f"div {k}") for k in row] for row in (range(900), range(-700, 900, 2)))
    pairs = [(x.label, y.label) for x, y in htmltext.aligned(a, b) if x and y]
    assert pairs == [(f"div {k}", f"div {k}") for k in range(0, 900, 2)]


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    names = {1: "URL IP-address Archive-date Content-type Archive-length"}
    names[2] = names[1].replace("Archive-length", "Result-code Checksum Location Offset Filename Archive-length")
    more = "" if version == 1 else "200 - - 0 f.arc "
    block = f"{version} 0 test\n{names[version]}\n".encode()
    rows = [("filedesc://f.arc", block), *records]
    return b"\n".join(f"{url} 10.0.0.1 20010203040506 text/html {more}{len(body)}\n".encode() + body for url, body in rows) + b"\n"


def test_archives_round_trip(spark):
    page = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n<p>\r\n\r\nWARC/1.1\r\n\r\n"
    files = [
        (5, arc(1, [("http://a/ b", page), ("http://a/2", b"no header"), ("http://a/3", b"")])),
        (-9, arc(2, [("http://b/", page.replace(b"X: y", b"X: z"))])),
        (7, arc(2, [])),
        (8, None),
    ]
    found = archives.converted(spark.createDataFrame(files, "archive bigint, content binary")).collect()
    rows = {(r.archive, r.number): (r.type, r.payload_bytes, r.refers_to, r.url) for r in found}
    payload = page.partition(b"\r\n\r\n")[2]
    assert rows == {
        (5, 0): ("response", len(payload), None, "http://a/ b"),
        (5, 1): ("response", 9, None, "http://a/2"),
        (5, 2): ("response", 0, None, "http://a/3"),
        (-9, 0): ("revisit", len(payload), 5, "http://b/"),
    }
    digests = {r.digest for r in found if r.payload_bytes == len(payload)}
    assert digests == {base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def test_a_damaged_payload_shows_when_read(spark, tmp_path):
    body = b"HTTP/1.0 200 OK\r\n\r\nall is well"
    files = spark.createDataFrame([(1, arc(1, [("http://a/1", body), ("http://a/2", body)]))], "archive bigint, content binary")
    whole = "".join(r.value + archives.END.decode() for r in archives.warc_records(files).collect()).encode()
    # Deliberately corrupted for the test, at unchanged length.
    (tmp_path / "a.warc").write_bytes(whole.replace(b"all is well", b"all is hell"))
    found = archives.read_warc(spark, str(tmp_path)).collect()
    damaged = base64.b32encode(hashlib.sha1(b"all is hell").digest()).decode()
    assert sorted((r.type, r.digest, r.payload_bytes) for r in found) == [("response", damaged, 11), ("revisit", damaged, 11)]


def test_a_cut_off_record_is_an_error():
    with pytest.raises(ValueError, match="cut off"):
        list(archives.arc_records(arc(1, [("http://a/", b"x" * 50)])[:-20]))
