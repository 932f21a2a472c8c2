"""All pages here are made up for the tests."""

import html
import random
import re

from visitstar.llm import page_text

SCHEMA = "page_id bigint, url string, html string"


def extracted(spark, rows):
    return {r.page_id: r for r in page_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_article_without_its_surroundings(spark):
    source = (
        "<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B&nbsp;</h1><p>one <b>two</b>\n three<br>four"
        "<p>five<aside>side</aside><form><input>mail</form><!-- no > --><div id=comments><p>me too</div><p>six</article>"
        "<footer>&copy; f</footer></body></html>"
    )
    got = extracted(spark, [(1, "http://a.b/c", source), (2, None, None), (3, "http://a.b/c", "")])
    assert got[1].text == "A & B\none two three\nfour\nfive\nsix"
    assert got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "")


def test_elements_around_the_article_are_not_beside_it():
    def text(source):
        return [t for place, t in page_text.page_lines(source) if place != page_text.IS_BESIDE]

    story = "<article><p>A long story of the day</p></article>"
    menu = "<nav>Menu</nav>"
    assert text(f"<html class='no-menu'><body class='has-sidebar'>{menu}{story}</body></html>") == ["A long story of the day"]
    assert text(f"<body>{menu}<div class='content no-sidebar'>{story}</div></body>") == ["A long story of the day"]
    assert text(f"<body><form>{menu}<div class='no-ads'>{story}</div></form></body>") == ["A long story of the day"]
    assert text(f"<main>Home<div class='no-sidebar'>{story}</div></main>") == ["Home", "A long story of the day"]
    assert text(f"<body><form>{menu}<div>Words without an article element</div></form></body>") == ["Words without an article element"]
    beside = "<div class='related'><article>Another</article></div><div id='comments'><article class='comment'>Me too</article></div>"
    assert text(f"<body>{story}{beside}<aside>{story * 3}</aside><form>Mail</form></body>") == ["A long story of the day"]


# Names that have a word for boilerplate in them, and stand in an article.
VAGUE = """<header><h1>Title</h1></header><h2 id="related-work">Related work</h2><h2 id="social-impact">Social impact</h2>
<p class="notice-text">Take note</p><section id="widget"><p>About widgets</p></section><div class="share-price">12.50</div>
<h2 id="comments">Comments on the text</h2>"""
VAGUE_LINES = ["Title", "Related work", "Social impact", "Take note", "About widgets", "12.50", "Comments on the text"]


def test_vaguely_named_parts_of_an_article_stay_unless_the_nearest_page_has_them(spark):
    def page(own, shared):
        return f"<header>Site</header><article>{own}<div class='post-share-links'>{shared}</div></article><div class='ad'>Buy</div>"

    urls = ["http://a.com/x/1", "http://a.com/x/2", "http://b.com/1"]
    rows = [(0, urls[0], page(VAGUE, "Tell a friend")), (1, urls[1], page("<p>Other", "Tell a friend")), (2, urls[2], page(VAGUE, "Tell a friend"))]
    lines = {i: r.text.split("\n") for i, r in extracted(spark, rows).items()}
    assert lines == {0: VAGUE_LINES, 1: ["Other"], 2: [*VAGUE_LINES, "Tell a friend"]}


def test_lines_shared_with_the_nearest_page_go(spark):
    def page(body):
        return f"<body><div>Site name</div><div>{body}</div><div>All about us</div></body>"

    rows = [(i, f"https://h.example/{'a' if i < 3 else 'b'}/{i}?q=1", page(f"text {i}")) for i in range(6)]
    got = extracted(spark, [*rows, (6, "https://other.example/a/1", page("alone"))])
    assert all(got[i].text == f"text {i}" for i in range(6))
    assert got[6].text == "Site name\nalone\nAll about us"


def test_copies_lose_the_lines_shared_with_other_pages(spark):
    def page(body):
        return f"<body><div>Site name</div>{body}<div>All about us</div></body>"

    rows = [(i, f"https://h.example/a?v={i}", page("<p>copied</p>")) for i in range(5)]
    rows += [(i, f"https://h.example/{i}", page("<p>copied</p>")) for i in range(5, 8)]
    rows += [(8, "https://h.example/named", "<body><article>named</article></body>"), (9, "https://h.example/z", page("<p>other</p>"))]
    rows += [(i, f"https://i.example/{i}", page(f"<article>story {i}</article>")) for i in (10, 11)]
    got = extracted(spark, rows)
    assert [got[i].text for i in range(12)] == ["copied"] * 8 + ["named", "other", "story 10", "story 11"]


def test_common_subsequence_is_longest():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = page_text.shared_lines(a, b)
        assert len(found) == best[-1][-1] and found == sorted(set(found))
        rest = iter(b)
        assert all(a[i] in rest for i in found)


def test_every_page_keeps_its_whole_article(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()
    got = page_text.extract_page_text(spark, f"{data_root}/odd").collect()
    assert len(got) == len(rows)
    want = {}
    for r in rows:
        inner = re.search(r"<article>(.*)</article>", r.html or "", re.S)
        blocks = re.split(r"</?(?:h1|p|br)[^>]*>", inner[1]) if inner else []
        texts = [" ".join(html.unescape(re.sub(r"</?b>", "", b)).split()) for b in blocks]
        want.setdefault(r.page_id, set()).add("\n".join(filter(None, texts)))
    assert all(r.text in want[r.page_id] for r in got)
