"""Web pages: main text and URL verdicts.  All pages and hosts are made up for the tests."""

from __future__ import annotations

import random
import time

from stowage.llm import host_reputation, page_text
from stowage.llm.html_tree import parse

PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body>
<div class="top">Our site</div><nav><a href="/a">Menu</a></nav>
<p>First &amp;  second<br>line {n}<p>Next <b>block {n}</b></p>
<div class="comments"><p>A reader</p></div><form>Name</form><footer>End {n}</footer>"""


def test_template_and_other_parts_are_left_out(spark):
    rows = [(i, f"http://site.example/{i}", PAGE.replace("{n}", str(i))) for i in range(12)]
    rows += [(90, None, None), (91, "http://one.example/", "<article><h1>Title</h1>Text"), (92, "x", "")]
    found = {r["page_id"]: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "First & second line 3\n\nNext block 3"
    assert found[91]["text"] == "Title\n\nText"
    assert (found[90]["text"], found[92]["n_chars"]) == ("", 0)


def test_longest_rule_wins_and_reputation_decides_the_rest(spark):
    urls = [
        "https://A.Example.org/es/1?q=/x",
        "http://example.org/fr/1",
        "http://notexample.net/es/1",
        None,
        "no scheme",
        "http://host.net?x=1",
        *[f"http://bad.example.net/{i}" for i in range(60)],
        *[f"http://good.example.net/{i}" for i in range(60)],
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, "bad." in (u or "")) for i, u in enumerate(urls)][6:], "page_id long, bad boolean")
    found = {r["page_id"]: r for r in host_reputation.judge_urls(pages, outcomes, ["org/"], ["example.org/es/"]).collect()}
    assert tuple(found[0])[1:5] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (found[1]["rule"], found[1]["verdict"]) == ("org/", "allow")
    assert all((found[i]["host"], found[i]["path"], found[i]["verdict"]) == ("", "", "allow") for i in (3, 4))
    assert (found[5]["host"], found[5]["path"]) == ("host.net", "")
    assert (found[10]["verdict"], found[100]["verdict"]) == ("block", "allow")


def test_deeply_nested_pages_keep_their_text(spark):
    html = f"{'<div>' * 3000}Deep{'</div>' * 3000}"
    pages = spark.createDataFrame([(i, "http://deep.example/", f"{html}<p>Text {i}") for i in range(12)], "page_id long, url string, html string")
    assert {r["text"] for r in page_text.extract_text(pages).collect()} == {f"Text {i}" for i in range(12)}


def test_copies_of_an_article_are_no_template(spark):
    html = "<body><p>Our site</p><div class='ad'>Advert {i}</div><div><p>{text}</p></div>"
    texts = ["The same story"] * 48 + [f"Story {i}" for i in range(12)]
    pages = spark.createDataFrame([(i, "http://copies.example/", html.format(i=i, text=t)) for i, t in enumerate(texts)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()} == dict(enumerate(texts))


def test_only_the_text_of_the_template_is_left_out(spark):
    html = "<body><p>{top}</p><div><p>Story {i}</p></div>"
    rows = [(i, "http://tops.example/", html.format(i=i, top="Our site" if i < 18 else f"Opening {i}")) for i in range(20)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[3], found[19]) == ("Story 3", "Opening 19\n\nStory 19")


def test_layout_names_keep_the_article():
    for names in ("no-sidebar", "right-sidebar", "has-navbar-fixed-top", "search"):
        assert page_text.article_text(f"<html><body class='{names}'><p>Text</p><div class='sidebar'>Links</div></body></html>") == "Text"
    for names in ("post comments-open", "has-comments", "related"):
        assert page_text.article_text(f"<div class='no-sidebar'><article class='{names}'><p>Text</p><div id='comments'>A reader</div></article></div>") == "Text"
    assert page_text.article_text("<p>Text</p><div class='wide site-footer'>End</div>") == "Text"


def test_hosts_without_labels_are_judged_by_their_domain_or_suffix(spark):
    urls = [f"http://{name}{i % 6}.{name}.{top}/{i}" for name, top in (("bad", "com"), ("good", "com"), ("worse", "biz")) for i in range(60)]
    new = ["http://new.bad.com/", "http://new.good.com/", "http://new.other.biz/", "http://new.other.info/"]
    pages = spark.createDataFrame(list(enumerate([*new, *urls])), "page_id long, url string")
    outcomes = spark.createDataFrame([(i + len(new), "good" not in u) for i, u in enumerate(urls)], "page_id long, bad boolean")
    found = {r["page_id"]: r for r in host_reputation.judge_urls(pages, outcomes, [], []).collect()}
    assert [found[i]["verdict"] for i in range(4)] == ["block", "allow", "block", "allow"]
    assert [found[i]["labelled"] for i in range(4)] == [0] * 4


def test_pages_have_the_label_of_the_document_with_their_text(spark):
    html = "<body><nav>Menu</nav><article><h1>{t}</h1><p><b>{t}</b> goes\n on</p><p>and ends</p></article>"
    pages = spark.createDataFrame([(i, html.format(t=t)) for i, t in enumerate(["One", "Two", "Three"])], "page_id long, html string")
    docs = spark.createDataFrame([(7, "Two goes on\nand ends"), (8, "One goes on and ends"), (0, "Another text"), (9, "")], "doc_id long, text string")
    outcomes = spark.createDataFrame([(7, True), (8, False), (0, True), (9, True)], "doc_id long, bad boolean")
    assert {tuple(r) for r in page_text.page_outcomes(pages, docs, outcomes).collect()} == {(0, False), (1, True)}


def test_a_closing_notice_is_template_after_any_number_of_paragraphs(spark):
    html = "<body><h1>Story {i}</h1>{text}<p>All rights reserved.</p>"
    rows = [(i, "http://notice.example/", html.format(i=i, text="".join(f"<p>Part {i} {k}</p>" for k in range(i % 5)))) for i in range(20)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n\n".join([f"Story {i}", *(f"Part {i} {k}" for k in range(i % 5))]) for i in range(20)}


def test_each_layout_of_a_host_has_its_template(spark):
    layouts = ["<div class='news p{i}'><p>News desk</p><p>Story {i}</p></div>", "<section class='shop'><table><tr><td>Our shop</table><p>Story {i}</p></section>"]
    rows = [(i, "http://two.example/", layouts[i % 2].format(i=i)) for i in range(40)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(40)}


def test_only_the_main_article_is_returned():
    story = "<article><h1>Title</h1><p>The story</p>{inside}</article>"
    comment = "<article class='comment'><p>A reader with a comment that is longer than the story</p></article>"
    assert page_text.article_text(story.format(inside=comment)) == "Title\n\nThe story"
    assert page_text.article_text(story.format(inside="") + comment) == "Title\n\nThe story"
    teasers = "<div class='more-stories'><article>Another story, told at length elsewhere</article></div><article>Brief</article>"
    assert page_text.article_text(teasers + story.format(inside="")) == "Title\n\nThe story"
    assert page_text.article_text(f"<main><h2>Section</h2>{story.format(inside='')}</main>{teasers}") == "Section\n\nTitle\n\nThe story"
    assert page_text.article_text(f"<main><p>Plain</p></main>{story.format(inside='')}") == "Plain"


def test_many_siblings_are_matched_in_bounded_time():
    def page(numbers):
        return page_text.Shape.of(parse("<dl>" + "".join(f"<dt>Term {n}<dd>{n * 7}" for n in numbers) + "<dt>End</dl>"))

    start = time.process_time()
    first = page(range(2000))
    _, pairs = page_text.match(first, page([*range(-5, 900), *range(905, 2100)]))
    assert time.process_time() - start < 2
    # Each element has a partner; of all such matches, none has more equal pairs.
    assert len(pairs) == len(list(first.walk()))
    assert sum(a.content == b.content for a, b in pairs) == 2191


def test_matching_finds_the_largest_match():
    """Compared with every way of pairing siblings in order."""

    def largest(a, b):
        if a.key != b.key:
            return 0

        def best(xs, ys):
            return max(best(xs[1:], ys), best(xs, ys[1:]), largest(xs[0], ys[0]) + best(xs[1:], ys[1:])) if xs and ys else 0

        return 1 + best(a.parts, b.parts)

    def grow(rng, depth):
        return "".join(f"<{t}>{rng.choice('xy')}{grow(rng, depth - 1) if depth else ''}</{t}>" for t in rng.choices(["b", "i", "u"], k=rng.randrange(4)))

    rng = random.Random(5)
    for _ in range(200):
        a, b = (page_text.Shape.of(parse(grow(rng, 2))) for _ in range(2))
        worth, pairs = page_text.match(a, b)
        assert worth >> 32 == len(pairs) == largest(a, b)


def test_empty_table_and_clashing_columns(spark):
    fields = "page_id long, url string, html string, host string, text string, layout string, first int"
    rows = [(1, None, "<p>One", "h", "t", "l", 1), (None, "http://a.example/", "<p>Two", None, None, None, None), (1, None, "<p>One", "h", "t", "l", 1)]
    assert page_text.extract_text(spark.createDataFrame([], fields)).count() == 0
    found = page_text.extract_text(spark.createDataFrame(rows, fields)).collect()
    assert sorted(((r["page_id"], r["text"]) for r in found), key=str) == [(1, "One"), (1, "One"), (None, "Two")]


def test_registered_domains(spark):
    cases = {
        "www.shop.example.co.uk": ("co.uk", "example.co.uk"), "example.co.uk:8080": ("co.uk", "example.co.uk"), "co.uk": ("co.uk", "co.uk"),
        "a.b.example.com": ("com", "example.com"), "example.de": ("de", "example.de"), "disco.example.uk": ("uk", "example.uk"), "disco.uk": ("uk", "disco.uk"),
        "10.0.0.7:80": ("10.0.0.7", "10.0.0.7"), "[::1]:80": ("[::1]", "[::1]"), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *host_reputation.domain_parts(hosts["host"])).collect()} == cases


def test_long_lists_of_siblings_match_as_well_as_short_ones(monkeypatch):
    """Made-up lists with few texts and some nesting, so that many matches are possible."""
    draw = random.Random(4)

    def listed(n: int) -> page_text.Shape:
        parts = [draw.choice(("<p>{}</p>", "<i>{}</i>", "<div><p>{}</p><b>x</b></div>", "<div><b>{}</b></div>")).format(draw.randrange(4)) for _ in range(n)]
        return page_text.Shape.of(parse("<main>" + "".join(parts) + "</main>"))

    for n in (5, 12, 30):
        a, b = listed(n), listed(n + 3)
        monkeypatch.setattr(page_text, "MOST_CELLS", 10**9)
        short = page_text.match(a, b)
        monkeypatch.setattr(page_text, "MOST_CELLS", 0)
        assert page_text.match(a, b) == short
