import html
import os
import re
import time

from lapsewise.llm.html_text import extract_main_text, main_text

WORDS = "Several words make a line of text that is long enough. " * 3


def test_whole_table(spark, odd):
    """On pages with one article, the text is that of the article's blocks."""
    pages = spark.read.parquet(os.path.join(odd, "pages.parquet"))
    got = extract_main_text(pages.withColumn("text", pages["page_id"])).collect()
    assert len(got) == pages.count()
    for r in got:
        article = re.search(r"<article>(.*?)</article>", r["html"] or "", re.S)
        blocks = re.sub(r"</?(p|h1|br)>", " ", re.sub(r"</?b>", "", article[1])) if article else ""
        assert r["text"] == " ".join(html.unescape(blocks).split())


def test_page_without_article_element():
    page = f"""<head><title>No</title></head><body class="has-sidebar"><div class="top-menu"><a href="/">Home</a> {WORDS}</div>
      <div><a href=/a>One link</a> <a href=/b>Another link</a></div>
      <div id=story><h2>The  title</h2><p>{WORDS}<p>Sho<i>rt</i>.<p>x &lt; y&nbsp;&amp; z<br>{WORDS}<form>Your mail <input name="q>"></form>
      <aside>{WORDS}</aside><script>var t = "</p>{WORDS}"</script><p>The end.</div>
      <div class="cookie-notice">{WORDS}</div><section id="userComments"><p>{WORDS}</p></section><footer>{WORDS}"""
    assert main_text(page) == f"The title {WORDS}Short. x < y & z {WORDS}The end."


def test_comments_inside_the_article():
    page = f"<main><article><header>{WORDS}</header><h1>T</h1><p>A.</p><div class='ad'>{WORDS}</div><p>B.</p><ol class='comments'><li>{WORDS}</ol></article></main>{WORDS}"
    assert main_text(page) == "T A. B."


def test_body_outside_article_elements():
    teaser = "<article><h3>Another story</h3><p>Read it here.</p></article>"
    body = f"<div><h1>Title</h1><p>{WORDS * 9}</p><p>Short.</p><p>{WORDS * 9}</p></div>"
    want = f"Title {WORDS * 9}Short. {WORDS * 9}".strip()
    for page in (teaser * 3 + body, body + teaser * 3, teaser + body + teaser):
        assert main_text(page) == want
    assert main_text(f"<main>{teaser}</main>{body}").endswith(want)


def test_article_in_an_element_named_as_something_else():
    text = f"<h1>Title</h1><p>{WORDS}</p><p>Short.</p>"
    comments = f"<div id='comments'>{WORDS * 9}</div>"
    for begin, end in (("<article class='post category-reviews'>", "</article>"), ("<div class='content has-sidebar'>", "</div>"),
                       ("<form id='form1'>", "</form>"), ("<div class='sidebar-left'><form><div role='search'>", "</div></form></div>"),
                       ("<span class='comments-open'>", "</span>")):
        for page in (begin + text + end, f"<div class='ad'>{WORDS}</div>{begin}{text}<div class='ad'>{WORDS}</div>{end}<p>Imprint</p>"):
            assert main_text(page).removesuffix(" Imprint") == f"Title {WORDS}Short.", page
    assert main_text(f"<article>{text}</article>{comments}") == f"Title {WORDS}Short."
    assert main_text(f"<p>{WORDS}wo<span class='ad'>x</span>rd <i class='share'>y</i>.</p>") == f"{WORDS}word ."


def test_article_is_kept_to_its_edges():
    links = "".join(f"<li><a href='/{i}'>Source number {i}</a></li>" for i in range(6))
    listed = " ".join(f"Source number {i}" for i in range(6))
    menu = "<ul>" + "".join(f"<li><a href='/m{i}'>Menu entry {i}</a></li>" for i in range(9)) + "</ul>"
    for inner, text in (
        (f"<h1>Title</h1><p>{WORDS * 4}</p><ul>{links}</ul><p>The end.</p>", f"Title {WORDS * 4}{listed} The end."),
        (f"<h1>Title</h1><p>{WORDS * 4}</p><p><a href='/more'>Read the report</a></p>", f"Title {WORDS * 4}Read the report"),
        (f"<h1><a href='/here'>A linked title</a></h1><p>{WORDS * 4}</p>", f"A linked title {WORDS * 4}"),
        (f"<div class='entry-header'><h1>Title</h1><p>By someone</p></div><p>{WORDS * 4}</p>", f"Title {WORDS * 4}"),
        (f"<header><p>News</p><h1><a href='/here'>Title</a></h1></header><p>{WORDS * 4}</p><footer>Filed under x</footer>", f"Title {WORDS * 4}"),
    ):
        for before, after in (("", ""), (menu, menu), (f"<header><h1>The site</h1></header>{menu}<div><article>", f"</article></div><div>{menu}</div><footer>{WORDS}</footer>")):
            page = before + (inner if "<article>" in before else f"<article>{inner}</article>") + after
            assert main_text(page) == text.strip(), page


def test_odd_pages():
    cases = {"": "", "<p></p>": "", "<p>plain": "plain", "just text &amp; more": "just text & more", "<!-- open": "", "a < b": "a < b", "<nav>x</nav>": ""}
    for page, text in cases.items():
        assert main_text(page) == text
    begun = time.time()
    for part in ("<a", "</", "<a '", '<a "', "<script", "<!--", "<div>", "</div>", "<p>x", "&am"):
        main_text(part * 50_000)
    assert time.time() - begun < 60
