import re
import time
from html import unescape

from skipwise.llm.page_text import Page, extract_main_text

# Pages made up for the test.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body
class="no-sidebar"><nav><ul><li><a href="/">Home</a></li></ul></nav><header>Site</header><div class="ad">Buy</div>
<article><header><h1>Tea &amp; milk</h1></header><p><b>First &lt;line&gt;<br>goes  on.<p>Sec<i>ond</i> &copy; &am &#233;</p>
<aside>More</aside><ul><li>one<li>two</ul><form>Name <input></form><section id="comments"><p>Nice!</p></section>
</article><footer>&copy; me</footer></body></html>"""


def test_article_without_the_rest():
    assert Page(ARTICLE).main_text(set()) == "Tea & milk\nFirst <line> goes on.\nSecond © &am é\none\ntwo"


def test_page_without_article_takes_main_part_or_body():
    assert Page("<body><p>a</p><main>b<div>c</div></main>").main_text(set()) == "b\nc"
    assert Page("x &amp").main_text(set()) == "x &"
    assert Page("<div>a<!-- b --><p>c<div>d</div></p></td>e<hr>f").main_text(set()) == "a\nc\nd\ne\nf"


def test_wrappers_of_the_story_stay_whatever_their_name():
    story = "<article class='post tag-social'><p>A story of some length</p></article>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='has-sidebar'", "form", "div role='form'"):
        assert Page(f"<{wrapper}>{story}<div class='ad'>Buy</div></{wrapper.split()[0]}>").main_text(set()) == "A story of some length"
    assert Page("<div id='social'><div role='main' class='no-sidebar'>a</div></div>").main_text(set()) == "a"
    comments = "<div id='comments'><article class='comment'>Very nice story</article></div>"
    related = "<div class='related'><article>Next</article></div>"
    assert Page(f"<div class='has-sidebar'>{story}{comments}{related}</div>").main_text(set()) == "A story of some length"
    long_comment = comments.replace("story", "story, and now I tell mine")
    assert Page(f"<div class='has-sidebar'>{story}</div>{long_comment}").main_text(set()).startswith("A story of some length")
    assert Page(f"<div hidden>{story}</div><p>b</p>").main_text(set()) == "b"


def test_names_of_sections_do_not_drop_them_from_the_story():
    kept = ("<section id='related-work'><h2>Related work</h2><p>a</p></section><h2 id='social-impact'>Social impact</h2>"
            "<h3 id=cookies>Cookies</h3><p id='ad-2'>b</p><div class='share-prices'>c</div>")
    gone = ("<section id='comments'><p>x</p></section><div class='comment-list 1'>x</div><div class='ad'>x</div><p class='ad-slot'>x</p>"
            "<ul class='social-links'><li>x</ul><div id='related-posts'>x</div><form>x</form><div class='post newsletter'>x</div>")
    for around in ("article", "main"):
        page = Page(f"<body><{around}><p>Text</p>{kept}{gone}</{around}></body>")
        assert page.main_text(set()) == "Text\nRelated work\na\nSocial impact\nCookies\nb\nc"


def test_deep_pages_take_linear_time():
    began = time.process_time()
    deep = Page("<div>" * 8000 + "<p>a" * 8000)
    assert deep.main_text({0}).count("a") == 8000
    assert time.process_time() - began < 3


def test_a_small_article_does_not_replace_the_story():
    card = "<article>Read next</article>"
    assert Page(f"<main><p>The whole story stands here</p>{card}</main>").main_text(set()) == "The whole story stands here\nRead next"
    assert Page(f"<div>The whole story stands here</div>{card}").main_text(set()) == "The whole story stands here\nRead next"
    assert Page("<main>Top</main><article>The whole story stands here</article>").main_text(set()) == "The whole story stands here"


def test_templates_do_not_depend_on_the_size_of_the_host(spark):
    box = "<div>Follow us today</div>"
    rows = [(i, "http://a.example/", f"<article><p>story {i}</p>{box if i < 6 else ''}</article>") for i in range(100)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["text"] for r in got.collect()} == {f"story {i}" for i in range(100)}


def test_templates_go_and_copies_stay(spark):
    def html(i, words):
        return (f"<body><div><p>Welcome to our site</p></div><section><p>{words}</p></section>"
                f"<div class='x{i % 2}'>Page {i}</div></body>")

    rows = [(i, "http://A.example/" + str(i), html(i, f"story {i}"), "old") for i in range(12)]
    rows += [(20 + i, "http://b.example/", html(7, "one story"), "old") for i in range(12)]
    rows += [(40, None, None, None), (41, "http://[bad", "", None), (42, "http://a.example/", "<p>Alone</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"story {i}\nPage {i}" for i in range(12))
    assert all(got[20 + i] == "Welcome to our site\none story\nPage 7" for i in range(12))
    assert (got[40], got[41], got[42]) == ("", "", "Alone")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_repeated_paragraphs_of_articles_stay_but_boxes_go(spark):
    box = "<div>Follow us today</div>"
    rows = [(i, "http://a.example/", f"<article><p>Same opening.</p>{box}<p>story {i}</p></article>") for i in range(9)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["text"] for r in got.collect()} == {f"Same opening.\nstory {i}" for i in range(9)}


def test_simple_pages_equal_a_pattern_based_reading(spark):
    import os

    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    for row in extract_main_text(pages).collect():
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        blocks = re.split("</?(?:p|h1)>", article)
        texts = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks]
        assert row["text"] == "\n".join(t for t in texts if t)
