"""Main text of pages: markup, left-out elements and site templates. All pages are made up for the test."""

import random

import pytest

from pulseboard.llm.page_text import Page, main_text

ARTICLE = "<article><h1>Title &amp; more</h1><p>First  <b>bold</b>\n text.<br>Next<p>Second&nbsp;one &lt;p&gt;</article>"
WANT = "Title & more\nFirst bold text. Next\nSecond one <p>"


@pytest.mark.parametrize("around", [
    "{}", "<nav><ul><li>Menu</ul></nav>{}<footer>End</footer>", "<form id=page><div>{}</div></form>",
    "<body class='has-sidebar'><div class='sidebar-layout'>{}<div class='sidebar'><p>Side</div></div>",
    "<script>if (a < b) '</p>'</script><style>p > a {{}}</style><!-- <p>no</p> -->{}<aside>Aside</aside>",
    "<div class=cookie-notice>We use cookies</div>{}<section id='comments'><article><p>Nice!</article></section>",
    "<main><div class=ads>Buy</div>{}</main>", "<p>Intro<div role='banner'>Site</div>{}",
])
def test_article_is_kept_alone(around):
    assert Page(around.format(ARTICLE)).text() == WANT


@pytest.mark.parametrize("source,text", [
    ("", ""), ("plain", "plain"), ("a < b &amp; c &am", "a < b & c &am"), ("<p>one<p>two", "one\ntwo"), ("<br>", ""),
    ("<article></article><p>outside", ""), ("<article><p>a<span class=ad>x</span> b<aside>c</aside></article>", "a b"),
    ("<article><p>text</p><article><p>a comment</p></article></article>", "text"),
    ("<form><h1>Page</h1><p>in a form</p></form>", "Page\nin a form"), ("<form><p>Name</p><input></form>", ""),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"), ("<p>cut <a href='x", "cut"), ("<!-- open <p>x", ""),
    ("<main><h2>Head</h2><p>x</p></main><p>y</p>", "Head\nx"), ("<P CLASS='Text'>Upper</P>", "Upper"),
    ("<p title='a > b'>quoted", "quoted"), ("<div>" * 3000 + "deep", "deep"),
])
def test_markup(source, text):
    assert Page(source).text() == text


def site(spark, pages):
    return spark.createDataFrame(
        [(i, u, h, 1, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, page int, template string"
    )


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_template_of_a_host_is_removed(spark):
    rng = random.Random(1)
    top, side = "<div><ul><li>Start</li><li>About us</li></ul></div>", "<div><p>Read our weekly letter, it is free and good</p></div>"
    texts = [(words(rng, 30), words(rng, 5 + i % 9)) for i in range(40)]
    # A text published at many addresses, and a short answer on two pages, stay.
    texts += [texts[0]] * 30
    body = [f"<p>{a}</p><div><p>{b}</p></div>" for a, b in texts]
    pages = [(f"https://news.example.com/{i}", f"<html><body>{top}{b}{side}<!-- {i} --></body></html>") for i, b in enumerate(body)]
    pages += [(f"http://other.example.com/{i}", f"<p>{words(rng, 20)}</p>{side if i < 3 else ''}") for i in range(30)]
    pages += [(None, f"{top}<p>no address</p>"), ("https://news.example.com/empty", None), ("not an address", "")]
    got = {r["page_id"]: r for r in main_text(site(spark, pages)).collect()}
    assert len(got) == len(pages)
    for i, (a, b) in enumerate(texts):
        assert got[i]["text"] == f"{a}\n{b}"
    assert all(got[70 + i]["text"].endswith("free and good") == (i < 3) for i in range(30))
    assert got[100]["text"] == "Start\nAbout us\nno address"
    assert [got[i]["text"] for i in (101, 102)] == ["", ""] and all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_article_paragraphs_stay_however_common(spark):
    rng = random.Random(2)
    note = "<div><p>Sign up for all our news</p></div>"
    pages = [(f"https://a.example.com/{i}", f"<article><p>{words(rng, 9)}</p><p>To be continued.</p>{note}</article>") for i in range(12)]
    for r in main_text(site(spark, pages)).collect():
        assert r["text"].count("\n") == 1 and r["text"].endswith("To be continued.")


def test_empty_table_and_repeated_rows(spark):
    assert main_text(site(spark, [])).count() == 0
    rows = site(spark, [("https://a.example.com/1", ARTICLE)])
    assert [r["text"] for r in main_text(rows.union(rows)).collect()] == [WANT] * 2
